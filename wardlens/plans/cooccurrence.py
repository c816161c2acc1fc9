"""Exact co-occurrence counts, computed as a block product of two sparse patient-by-code matrices.

A self-join on patient would make a single task generate every pair for a patient who has the whole
vocabulary, and would generate each common pair once per patient. Instead, the unit of work is a
block of bounded size: a regular patient's two code lists, or about ``CODES_PER_BLOCK`` by
``CODES_PER_BLOCK`` codes of a hot patient. Identical blocks are deduplicated and weighted by count,
blocks are repartitioned across all tasks, and each task pre-aggregates before the next shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.plans.frames import get_shuffle_partitions
from wardlens.plans.groups import RegularGroups, HotGroups, estimate_key_sizes

CODES_PER_BLOCK = 512


def count_cooccurrences(
    codes_df: DataFrame, group_key: str, ascending: bool = False
) -> DataFrame:
    """Count the groups that contain each ``row_code`` and ``column_code`` pair, as ``owners``.

    ``codes_df`` has distinct rows of the ``group_key`` column, ``code`` and two flags, ``is_row``
    and ``is_column``, indicating which matrix axes the code belongs to. With ``ascending``, only
    pairs whose row code sorts before their column code are counted.
    """
    hot_keys, regular_row_count = estimate_key_sizes(
        codes_df, [group_key], max_rows=2 * CODES_PER_BLOCK
    )
    blocks_df = _build_unsplit_blocks(
        RegularGroups([group_key], hot_keys, regular_row_count), codes_df
    )
    if hot_keys is not None:
        blocks_df = blocks_df.unionByName(
            _split_into_blocks(HotGroups([group_key], hot_keys), codes_df)
        )
    # Blocks are small in bytes but expensive to explode, so set the partition count explicitly.
    weighted_df = (
        blocks_df.groupBy("row_codes", "column_codes")
        .count()
        .repartition(get_shuffle_partitions(codes_df.sparkSession))
    )
    pairs_df = weighted_df.select(
        "count", "column_codes", F.explode("row_codes").alias("row_code")
    ).select("count", "row_code", F.explode("column_codes").alias("column_code"))
    if ascending:
        pairs_df = pairs_df.filter(F.col("row_code") < F.col("column_code"))
    return pairs_df.groupBy("row_code", "column_code").agg(
        F.sum("count").alias("owners")
    )


def _collect_axis_codes(axis: str) -> Column:
    codes = F.collect_list(F.when(F.col(f"is_{axis}"), F.col("code")))
    return F.sort_array(codes).alias(f"{axis}_codes")


def _build_unsplit_blocks(groups: RegularGroups, codes_df: DataFrame) -> DataFrame:
    grouped = groups.rows_of(codes_df).groupBy(*groups.keys)
    return grouped.agg(_collect_axis_codes("row"), _collect_axis_codes("column")).drop(
        *groups.keys
    )


def _split_into_blocks(groups: RegularGroups, codes_df: DataFrame) -> DataFrame:
    """Split each group's code matrix into blocks, each with a row and a column code list."""
    hot_codes_df = groups.rows_of(codes_df)
    bucket_counts_df = hot_codes_df.groupBy(*groups.keys).agg(
        F.ceil(F.count_if("is_row") / CODES_PER_BLOCK).alias("height"),
        F.ceil(F.count_if("is_column") / CODES_PER_BLOCK).alias("width"),
    )
    with_counts_df = groups.attach(
        hot_codes_df, bucket_counts_df.filter("height > 0 AND width > 0"), "inner"
    )

    def bucket_and_replicate(
        axis: str, count_column: str, other_axis: str, other_count_column: str
    ) -> DataFrame:
        """Hash an axis's codes into buckets and replicate each per bucket of the other axis."""
        bucket = F.pmod(F.xxhash64("code"), F.col(count_column)).alias(f"{axis}_band")
        other_buckets = F.explode(F.sequence(F.lit(0), F.col(other_count_column) - 1))
        return (
            with_counts_df.filter(f"is_{axis}")
            .groupBy(*groups.keys, bucket, other_count_column)
            .agg(_collect_axis_codes(axis))
            .withColumn(f"{other_axis}_band", other_buckets)
        )

    row_buckets_df = bucket_and_replicate("row", "height", "column", "width")
    column_buckets_df = bucket_and_replicate("column", "width", "row", "height")
    # Force a sort-merge join, because Spark's size estimates don't account for the replication.
    blocks_df = row_buckets_df.join(
        column_buckets_df.hint("merge"), [*groups.keys, "row_band", "column_band"]
    )
    return blocks_df.select("row_codes", "column_codes")
