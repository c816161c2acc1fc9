"""Pack documents into as few fixed-length training sequences as possible, splitting none that fit.

``chunk_documents`` tokenises and chunks the documents, ``pack`` assigns each chunk a sequence and
offset, and ``assemble_sequences`` concatenates the chunks of each sequence. Packing is global
rather than per partition: it is planned on the length histogram, which has at most ``capacity``
rows, and each chunk's placement follows from its rank among chunks of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.columns import INPUT_ROW_COLUMN, documents, select_typed_columns
from wardlens.llm.encoder import Encoder
from wardlens.llm.packing_plan import Run, plan_packing
from wardlens.llm.ragged import Ragged, concat_ranges
from wardlens.llm.tasks import map_texts
from wardlens.plans.scratch import checkpoint_to_parquet

PLACEMENT_COLUMNS = ("sequence_id", "offset", "by_dominance")

# Chunks are ranked within about this many equal-sized buckets, however skewed their lengths are.
_RANK_BUCKETS = 2**15
_RUNS_SCHEMA = pa.schema(
    {**dict.fromkeys(Run._fields, pa.int64()), "by_dominance": pa.bool_()}
)


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian 32-bit integers). Every input row is
    treated as a document, including duplicates and rows with a null id. A null or empty text
    yields one chunk containing only the end token.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids = broadcast_encoder.value.encode(batch["text"])
        chunk_counts = -(-token_ids.sizes // capacity)
        doc_idx = np.repeat(np.arange(len(token_ids)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        start = chunk_idx * capacity
        chunks = Ragged(
            token_ids.values,
            np.append(token_ids.bounds[doc_idx] + start, len(token_ids.values)),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": chunks.sizes,
            "ids": chunks.to_binary(),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(documents(docs), chunk_batch, schema)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Provably optimal sets of up to three chunks are placed first and flagged ``by_dominance``;
    the rest are packed by best-fit decreasing.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through unless their name collides with an added column. Ties in length are broken
    by ``doc_id`` and ``piece``, so the result doesn't depend on partitioning. Duplicate rows are
    placed separately, and empty input returns no rows.
    """
    typed_df = select_typed_columns(
        chunks, keep_row=True, doc_id="bigint", piece="bigint", length="bigint"
    )
    items = checkpoint_to_parquet(typed_df)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(items.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The number of runs is bounded by the capacity, regardless of the number of chunks.
    run_records = [run._asdict() for run in plan_packing(histogram, capacity)]
    runs_df = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(run_records, _RUNS_SCHEMA)
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    placements = (
        _rank_by_length(items, histogram)
        .join(F.broadcast(runs_df), "length")
        .filter((index_in_run >= 0) & (index_in_run < F.col("items")))
    )
    fields = typed_df.schema[INPUT_ROW_COLUMN].dataType.names
    passthrough_cols = [
        F.col(INPUT_ROW_COLUMN)[field].alias(name)
        for field, name in zip(fields, chunks.columns)
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_run, F.col("per_sequence")
    )
    offset = F.col("offset") + index_in_run % F.col("per_sequence") * F.col("length")
    return placements.select(
        *passthrough_cols,
        sequence_id.alias("sequence_id"),
        offset.alias("offset"),
        "by_dominance",
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids reset. The number of chunks collected
    per sequence is bounded by the capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = placements.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_by_length(items: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting the window key to avoid skew."""
    total = sum(histogram.values())
    bucket_counts = [
        1 + count * min(_RANK_BUCKETS, total) // total for count in histogram.values()
    ]
    bucket_lookup = {
        "length": pa.array(list(histogram), pa.int64()),
        "lanes": pa.array(bucket_counts, pa.int64()),
    }
    salted = items.join(
        F.broadcast(items.sparkSession.createDataFrame(pa.table(bucket_lookup))),
        "length",
    )
    salted = salted.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "piece"), "lanes")
    ).drop("lanes")

    cumulative_window = Window.partitionBy("length").orderBy("lane")
    preceding_count = (F.sum("count").over(cumulative_window) - F.col("count")).alias(
        "before"
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    # Safe to broadcast: there are at most _RANK_BUCKETS + capacity buckets.
    with_offsets = salted.join(F.broadcast(bucket_offsets), ["length", "lane"])
    return with_offsets.withColumn("rank", F.col("before") + rank_in_bucket - 1)
