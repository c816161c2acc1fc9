"""Common DataFrame utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_MERGE_SALT_BUCKETS = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of how
    many versions or duplicates that key has.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def deduplicate_parquet_rows(
    parquet_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows read from Parquet, keeping the greatest in ``order`` for each key.

    The row is chosen using only those columns, then fetched by a semi join on file and row index.
    """
    location_columns = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    df = parquet_df.withColumns(location_columns)
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *location_columns)).alias("_winner")
    )
    locations_df = latest_df.select(
        *keys, *(f"_winner.{name}" for name in location_columns)
    )
    return df.join(locations_df, [*keys, *location_columns], "semi").select(
        *parquet_df.columns
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few literal rows without starting Python workers."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def merge_salt() -> Column:
    """Return a salt column for aggregates with large partial results, such as sketches.

    Every task emits one partial result per group, so a single reducer could receive a million of
    them for a common group. Merging within salt buckets first distributes that work.
    """
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("_lane")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument actions through ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
