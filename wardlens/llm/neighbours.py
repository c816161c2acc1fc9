"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector gets a learned binary code and is hash-partitioned by id into shards of bounded size,
so duplicate vectors cause no skew. Queries are split into blocks. Each task takes one shard and
one block, finds every code within each query's Hamming radius, and reranks those rows using the
full-precision vectors.

The radius is adaptive. It grows until any row that beats the query's k-th best would fall within
it at the requested ``confidence``, so close neighbours are found with few probes, and recall holds
on data without close neighbours.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm import multi_index
from wardlens.llm.columns import select_typed_columns
from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import Batches, map_batches, slice_by_size, ship_package
from wardlens.plans.scratch import checkpoint_to_parquet

# Approximate maximum number of vector components per shard or query block.
SHARD_VALUES = 2**20

_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"

SearchFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CodeIndex:
    """A table's valid vectors, their binary codes, and the rotation used to encode them."""

    rows: DataFrame
    size: int
    rotation: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` (cast to doubles) of the searchable rows.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    typed_df = select_typed_columns(vectors, vec_id="bigint", embedding="array<double>")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        typed_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    vectors: DataFrame, bits: int = 128, sample_rows: int = 4096
) -> CodeIndex:
    """Learn a rotation from up to ``sample_rows`` vectors, sampled by hash, and encode all vectors.

    Shorter vectors are zero-padded to the length of the longest.
    """
    if bits < 64 or bits % 64:
        raise ValueError("codes must have a multiple of 64 bits")
    vectors_df = checkpoint_to_parquet(filter_valid_vectors(vectors))
    num_rows, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = vectors_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    rotation = multi_index.learn_rotation(_to_matrix(sample, dim or 1), bits)
    return CodeIndex(_with_codes(vectors_df, rotation), num_rows, rotation)


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.95,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per valid query, or all rows if there are fewer.

    The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score`` (the exact
    inner product). Ties are broken by smaller ``vec_id``. The row with the query's own id is
    excluded. An empty index or query set returns no rows.
    """
    dim = len(index.rotation)

    def search_shard(shard: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
        def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
            codes = Ragged.of_binary(table["code"].combine_chunks()).values.reshape(
                len(table), -1
            )
            return table["vec_id"].to_numpy(), _to_matrix(table, dim), codes

        return multi_index.MultiIndex(*to_arrays(shard)).nearest(
            *to_arrays(block), k, confidence
        )

    queries_df = checkpoint_to_parquet(filter_valid_vectors(queries))
    grid_shape = (
        index.size * dim / shard_values,
        queries_df.count() * dim / shard_values,
    )
    return _search_grid(
        index.rows,
        _with_codes(queries_df, index.rotation),
        *grid_shape,
        search_shard,
        k
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Return the exact nearest neighbours by brute force, in the same format as ``search``."""
    vectors_df = checkpoint_to_parquet(filter_valid_vectors(vectors))
    queries_df = checkpoint_to_parquet(filter_valid_vectors(queries))
    num_rows, dim = vectors_df.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()

    def scan_shard(shard: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
        shard = shard.sort_by("vec_id")
        shard_ids = shard["vec_id"].to_numpy()
        shard_vectors = _to_matrix(shard, dim)
        results = []
        for batch in slice_by_size(np.full(len(block), len(shard_ids)), shard_values):
            query_ids = block["vec_id"][batch].to_numpy()
            query_vectors = _to_matrix(block[batch], dim)
            query_idx, row_idx = np.nonzero(query_ids[:, None] != shard_ids)
            scores = multi_index.inner_products(
                query_vectors, query_idx, shard_vectors, row_idx
            )
            (query_idx, row_idx, scores), _ = multi_index.top_k(
                query_idx, row_idx, scores, k, len(query_ids)
            )
            results.append((query_ids[query_idx], shard_ids[row_idx], scores))
        return tuple(np.concatenate(column) for column in zip(*results))

    grid_shape = (
        num_rows * dim / shard_values,
        queries_df.count() * dim / shard_values,
    )
    return _search_grid(vectors_df, queries_df, *grid_shape, scan_shard, k)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    retrieved = approx_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact_df.join(retrieved, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _search_grid(
    vectors: DataFrame,
    queries: DataFrame,
    num_shards: float,
    num_blocks: float,
    search_fn: SearchFn,
    k: int,
) -> DataFrame:
    """Run ``search_fn`` on every (shard, query block) pair and keep each query's top ``k``."""
    spark = vectors.sparkSession
    ship_package(spark)
    num_shards = max(math.ceil(num_shards), 1)
    num_blocks = max(
        math.ceil(num_blocks),
        math.ceil(2 * spark.sparkContext.defaultParallelism / num_shards),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # Fix the partition count, since tasks are far more expensive than their input size implies.
        num_partitions = min(
            num_shards * num_blocks, 64 * spark.sparkContext.defaultParallelism
        )
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty_result = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        result = search_fn(shard, block) if len(shard) and len(block) else empty_result
        return pa.table(list(result), ["query_id", "vec_id", "score"])

    cogrouped = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = cogrouped.applyInArrow(search_group, _RESULTS_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _with_codes(df: DataFrame, rotation: np.ndarray) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            codes = multi_index.encode(_to_matrix(batch, len(rotation)), rotation)
            offsets = np.arange(len(codes) + 1) * codes.shape[1]
            yield batch.append_column(
                "code", Ragged(codes.ravel(), offsets).to_binary()
            )

    return map_batches(
        df, encode_batches, "vec_id bigint, embedding array<double>, code binary"
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Zero-pad or truncate embeddings to ``dim`` columns; no indexed vector is longer than that."""
    vectors = Ragged.of_lists(table["embedding"])
    matrix = np.zeros((len(vectors), max(dim, vectors.sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < vectors.sizes[:, None]] = vectors.values
    return matrix[:, :dim]
