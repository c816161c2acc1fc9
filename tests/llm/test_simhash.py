"""Test SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import SKEW_SETTINGS, assert_same_rows, rows_of, settings
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    count_by_columns,
    split_words,
)
from wardlens.llm import bktree, queries, simhash
from wardlens.llm.components import connected_components
from wardlens.llm.ragged import Ragged, sizes_to_offsets


def reference_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    components = reference_components(
        fingerprints, find_pairs_within_radius(set(fingerprints))
    )
    min_doc_ids = {}
    for row, fp in zip(rows, fingerprints):
        if row["doc_id"] is not None:
            min_doc_ids[components[fp]] = min(
                row["doc_id"], min_doc_ids.get(components[fp], row["doc_id"])
            )
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fp:016x}",
            "component_id": min_doc_ids.get(components[fp]),
        }
        for row, fp in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints(seed, count):
    """Generate signed 64-bit fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([3, count])]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bktree_search_matches_linear_scan_of_each_tree(monkeypatch, radius):
    monkeypatch.setattr(bktree, "_FRONTIER", 100)
    rows = [
        make_clustered_fingerprints(1, 150),
        make_clustered_fingerprints(2, 3)[:1],
        make_clustered_fingerprints(3, 60),
    ]
    trees = Ragged(np.concatenate(rows), sizes_to_offsets([len(row) for row in rows]))
    probes = trees.take(np.array([2, 1, 0]))
    batches = bktree.search(trees, bktree.build_trees(trees), probes, radius)
    matches = [pair for batch in batches for pair in zip(*batch)]
    within_radius = (
        bktree.hamming_distance(probes.values[:, None], trees.values) <= radius
    )
    same_tree = probes.owners()[:, None] == trees.owners()
    assert sorted(matches) == [*zip(*np.nonzero(within_radius & same_tree))]


@pytest.mark.parametrize(
    ("radius", "tree_nodes", "changed"),
    [(3, 4096, {}), (3, 4, {}), (4, 16, SKEW_SETTINGS)],
    ids=["whole shards", "split shards", "shuffled trees"],
)
def test_linking_preserves_connectivity_across_shards_and_cells(
    spark, radius, tree_nodes, changed
):
    fingerprints = make_clustered_fingerprints(4, 600).tolist()
    with settings(spark, changed):
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        edges = count_by_columns(
            simhash.link_fingerprints(fingerprints_df, radius, tree_nodes), "a", "b"
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_connected_components_merges_path_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(-1, -n) for n in range(1, 60)]
        + [(500, 501)] * 2
    )
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["a", "b"])
    ).repartition(6)
    labels = rows_of(connected_components(edges_df, links_per_task=60))
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(row["node"] for row in labels) == sorted(expected)
    assert all(row["label"] in expected[row["node"]] for row in labels)
    assert len(count_by_columns(labels, "label")) == 3


def test_deduplicates_edge_case_rows_and_exact_and_near_duplicates(spark):
    original = generate_text(11, 2000)
    duplicates = [
        make_doc(2000 - n, original.upper().replace("É", "é")) for n in range(40)
    ]
    near_duplicates = [
        make_doc(3000 + n, f"{original} {generate_text(n, n % 9)}") for n in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        *near_duplicates,
        make_doc(None, original),
    ]
    docs_df = make_corpus_df(spark, rows)
    expected = reference_duplicate_groups(rows)
    assert_same_rows(simhash.find_near_duplicate_groups(docs_df), expected)
    assert (
        len({row["fingerprint"] for row in expected if row["component_id"] == 1961}) > 5
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = [
        row
        for row, expected_row in zip(rows, expected)
        if row["doc_id"] == expected_row["component_id"]
    ]
    assert count_by_columns(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        count_by_columns(canonical_rows, "doc_id", "text"), 1
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_corpus_df(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_simhash_groups_match_reference_on_sample_data(spark, dataset):
    assert_same_rows(
        queries.simhash_groups(spark, dataset),
        reference_duplicate_groups(load_sample_rows(dataset)),
    )
