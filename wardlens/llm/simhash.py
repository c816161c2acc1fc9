"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, then split into ``radius + 2`` bit blocks. Two fingerprints
within the Hamming radius match on at least two blocks, so they share one of the shards keyed by a
pair of blocks. A BK-tree is built for each shard and joined to its probes.

An oversized shard is partitioned into cells by the parities of disjoint bit groups. Each differing
bit flips one parity, so a cell only probes the trees of cells whose ids are within the radius of
its own. No match is missed, and each task emits a spanning forest of its matches, not every pair.
"""

import operator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlens.llm import bktree
from wardlens.llm.columns import documents, restore_original_rows
from wardlens.llm.components import connected_components, label_local_components
from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import Batches, map_batches, map_texts, slice_by_size
from wardlens.llm.words import arrow_to_list
from wardlens.plans.lookups import Lookup, get_broadcast_limit, salted_join
from wardlens.plans.scratch import checkpoint

HASH_SEED = 42
MAX_TREE_NODES = 4096

_SHARD_KEYS = ["pair", "key"]
_NODES_PER_BATCH = 2**17


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the minimum id in the connected component. Null, empty and blank texts have fingerprint zero and
    are linked like any other. All rows are returned, including duplicates. Rows with a null id are
    linked but never supply the component id, so it is null if all ids in the component are. Empty
    input returns no rows. ``max_tree_nodes`` tunes the BK-tree size and does not affect the result.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    components = _min_per_component(
        fingerprints, F.col("doc_id"), radius, max_tree_nodes
    )
    return salted_join(fingerprints, components, ["fingerprint"], "inner").select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with nulls sorted last. Ties are broken by text hash, and
    exact duplicates are reduced to one row.
    """

    def build_row_key(text_hash: Column) -> Column:
        row_key = F.struct(F.col("doc_id").isNull(), F.zeroifnull("doc_id"), text_hash)
        # Matching key types on both sides let the join below reuse the window's shuffle of the texts.
        return row_key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>")

    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    components = _min_per_component(
        fingerprints, build_row_key(F.col("text_hash")), radius, max_tree_nodes
    )
    representative_keys = components.filter("own = least").select("least")
    keyed_docs = documents(docs, keep_row=True).withColumn(
        "least", build_row_key(F.xxhash64("text"))
    )
    # Spark also applies this window limit before the shuffle, so heavy duplication causes no skew.
    row_number = F.row_number().over(Window.partitionBy("least").orderBy("doc_id"))
    deduplicated = (
        keyed_docs.drop("text").withColumn("turn", row_number).filter("turn = 1")
    )
    return restore_original_rows(
        deduplicated.join(representative_keys, "least", "semi"), docs
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed integer)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        texts = arrow_to_list(chunk["text"].cast(pa.large_binary()))
        fingerprints = np.array(
            [simhash(text, shingle_words) for text in texts], np.uint64
        )
        return {
            **{c: chunk[c] for c in ("doc_id", "text_hash")},
            "fingerprint": fingerprints.view("i8"),
        }

    hashed_docs = documents(docs).withColumn("text_hash", F.xxhash64("text"))
    return map_texts(
        hashed_docs,
        fingerprint_chunk,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a full text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    if not (words := text.lower().split()):
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(
            hashes[start : start + 2**15].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    The trees are broadcast if their measured size fits the limit; otherwise a shuffle join is used.
    """
    if not 0 <= radius <= 30:
        raise ValueError("the radius must be from 0 to 30 bits")
    spark = distinct_fingerprints.sparkSession
    trees = checkpoint(
        _build_trees(
            _partition_into_cells(distinct_fingerprints, radius, max_tree_nodes)
        )
    )
    size_bytes, max_cell_bits = trees.agg(
        F.sum(128 + 16 * F.size("prints")), F.max("cell_bits")
    ).first()

    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(max_cell_bits or 0), distance)
    ]
    mask_array = F.split(F.lit(" ".join(map(str, flip_masks))), " ").cast(
        "array<bigint>"
    )
    # In each pair of cells only the higher id probes the lower, which also keeps ids in the shard's range.
    neighbours = F.transform(mask_array, lambda mask: mask.bitwiseXOR(F.col("cell")))
    lower_neighbours = F.filter(
        neighbours, lambda neighbour: neighbour <= F.col("cell")
    )
    target_cells = F.when(F.col("cell") > 0, lower_neighbours).otherwise(
        F.array("cell")
    )
    probes = trees.select(
        *_SHARD_KEYS,
        F.explode(target_cells).alias("cell"),
        F.col("prints").alias("probes"),
    )

    join_keys = [*_SHARD_KEYS, "cell"]
    build_side = (
        F.broadcast(trees) if (size_bytes or 0) <= get_broadcast_limit(spark) else trees
    )
    joined = (
        probes.repartition(*join_keys)
        .join(build_side, join_keys)
        .select("prints", "edges", "probes")
    )
    return map_batches(
        joined, lambda batches: _search(batches, radius), "a bigint, b bigint"
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Return each fingerprint's minimum ``value`` over its rows (``own``) and component (``least``)."""
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    labels = connected_components(
        link_fingerprints(distinct_fingerprints, radius, max_tree_nodes)
    )
    labelled = distinct_fingerprints.join(
        labels.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    labelled = checkpoint(
        labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    component_mins = labelled.groupBy("label").agg(F.min("own").alias("least"))
    return salted_join(labelled, component_mins, ["label"], "inner").drop("label")


def _partition_into_cells(
    distinct_fingerprints: DataFrame, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Group fingerprints into cells of up to about ``max_tree_nodes``, skipping singleton shards."""
    block_masks = [_strided_bit_mask(start, radius + 2) for start in range(radius + 2)]
    fingerprint = F.col("fingerprint")
    keys = F.array(
        *(fingerprint.bitwiseAND(a | b) for a, b in combinations(block_masks, 2))
    )
    shard_members = distinct_fingerprints.select(
        "fingerprint", F.posexplode(keys).alias(*_SHARD_KEYS)
    )

    oversized_shards = (
        shard_members.groupBy(*_SHARD_KEYS)
        .count()
        .filter(F.col("count") > max_tree_nodes)
    )
    cell_bits = F.ceil(F.log2(F.col("count") / max_tree_nodes)).cast("int")
    oversized_shards = checkpoint(
        oversized_shards.select(*_SHARD_KEYS, cell_bits.alias("cell_bits"))
    )
    cell_id = F.lit(0).cast("bigint")
    for (width,) in oversized_shards.select("cell_bits").distinct().collect():
        cell_id = F.when(
            F.col("cell_bits") == width, _parity_bits(fingerprint, width)
        ).otherwise(cell_id)
    return (
        Lookup(oversized_shards, _SHARD_KEYS)
        .join(shard_members)
        .groupBy(
            *_SHARD_KEYS,
            cell_id.alias("cell"),
            F.zeroifnull("cell_bits").alias("cell_bits"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("prints"))
        .filter("cell_bits > 0 OR size(prints) > 1")
    )


def _strided_bit_mask(start: int, step: int) -> int:
    """Return a signed 64-bit mask with every ``step``-th bit set, beginning at ``start``."""
    return sum(-(2**bit) if bit == 63 else 2**bit for bit in range(start, 64, step))


def _parity_bits(fingerprint: Column, width: int) -> Column:
    """Return an integer column whose bit ``i`` is the parity of the ``i``-th of ``width`` bit groups."""
    # Use contiguous groups so they span the strided blocks, two of which are constant in a shard.
    masks = [
        sum(
            _strided_bit_mask(bit, 64)
            for bit in range(64)
            if bit * width // 64 == group
        )
        for group in range(width)
    ]
    terms = (
        F.bit_count(fingerprint.bitwiseAND(mask)).cast("bigint") % 2 * 2**group
        for group, mask in enumerate(masks)
    )
    return reduce(operator.add, terms)


def _build_trees(cells: DataFrame) -> DataFrame:
    def add_tree_edges(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                Ragged.of_lists(batch["prints"]).sizes, _NODES_PER_BATCH
            ):
                edges = bktree.build_trees(Ragged.of_lists(batch["prints"][row_slice]))
                yield batch[row_slice].append_column("edges", edges.to_lists())

    return map_batches(
        cells, add_tree_edges, f"{cells.schema.toDDL()}, edges array<bigint>"
    )


def _search(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        sizes = (
            Ragged.of_lists(batch["prints"]).sizes
            + Ragged.of_lists(batch["probes"]).sizes
        )
        for row_slice in slice_by_size(sizes, _NODES_PER_BATCH):
            trees, edges, probes = map(Ragged.of_lists, batch[row_slice].columns)
            all_fingerprints = np.concatenate([trees.values, probes.values])
            fingerprints, vertex_ids = np.unique(all_fingerprints, return_inverse=True)
            labels = np.arange(len(fingerprints))
            for probe, node in bktree.search(trees, edges, probes, radius):
                a = labels[vertex_ids[node]]
                b = labels[vertex_ids[len(trees.values) + probe]]
                labels = label_local_components(len(fingerprints), a, b)[labels]
            is_non_root = fingerprints[labels] != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[labels][is_non_root], "b": fingerprints[is_non_root]}
            )
