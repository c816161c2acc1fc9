"""Ordered per-group computations that stay parallel under key skew.

A window processes each group in a single task. That is the cheapest plan for regular patients, but
does not scale to a placeholder patient with a third of the table's rows. ``apply_per_group`` lets a
computation be written once and run both ways: regular groups share a single shuffle, while hot
groups are range-partitioned into ordered slices whose running aggregates are merged exactly.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.plans.frames import get_shuffle_partitions
from wardlens.plans.scratch import checkpoint

GROUP_ROWS_SETTING = "spark.wardlens.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.wardlens.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Caps the broadcast list of hot keys. A key left off the list is processed unsplit, which gives
# the same result, and holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# Expected sample size for a key at the row limit, enough to estimate its size within 10%.
_SAMPLED_ROWS = 1_000

# Slices are hash-partitioned across tasks, so use several per task to balance the load.
_PARTS_PER_TASK = 4
_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over all preceding rows of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    initial: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, operator.add, 0)


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return a running minimum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.min, F.least)


class HotKeys(NamedTuple):
    """A table of at most ``MAX_HOT_KEYS`` keys, and the number of partitions for their rows."""

    table: DataFrame
    parts: int


class KeySizeEstimate(NamedTuple):
    """The hot keys, if any, and the estimated total row count of all other keys."""

    hot: HotKeys | None
    ordinary_rows: int


def estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> KeySizeEstimate:
    """Find keys over the session's row limit or ``max_rows``, and estimate the remaining row count.

    Sizes are estimated from a sample of the key columns. They only affect the query plan: every row
    is processed, and the result does not depend on them.
    """
    spark = df.sparkSession
    row_limit = min(
        max_rows, int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    )
    fraction = min(_SAMPLED_ROWS / row_limit, 1.0)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    sizes_df = sample_df.groupingSets([keys, []], *keys).agg(
        (F.count("*") / fraction).alias("count"), F.grouping_id().alias("_total")
    )
    # The grand total row sorts first, and is missing only if the sample is empty.
    total_and_hot_df = sizes_df.filter(
        (F.col("_total") > 0) | (F.col("count") > row_limit)
    )
    arrow_sizes = (
        total_and_hot_df.orderBy(F.desc("_total"), F.desc("count"))
        .limit(1 + MAX_HOT_KEYS)
        .toArrow()
    )
    total_rows, *hot_sizes = arrow_sizes["count"].to_pylist() or [0]
    if not hot_sizes:
        return KeySizeEstimate(None, round(total_rows))
    required_tasks = math.ceil(sum(hot_sizes) / row_limit)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(required_tasks, get_shuffle_partitions(spark)),
    )
    hot_keys_df = spark.createDataFrame(
        arrow_sizes.slice(1).drop_columns(["count", "_total"])
    )
    return KeySizeEstimate(
        HotKeys(hot_keys_df, _PARTS_PER_TASK * num_tasks),
        round(total_rows - sum(hot_sizes)),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> HotKeys | None:
    """Return the keys over the session's row limit or ``max_rows``, or None if there are none."""
    return estimate_key_sizes(df, keys, max_rows).hot


def null_safe_broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a table with one row per hot key or slice, treating null keys as equal."""
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    broadcast_df = F.broadcast(small_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, reduce(operator.and_, join_conditions), how).drop(
        *key_aliases.values()
    )


class RegularGroups:
    """Groups that each fit in one task: all keys not in ``hot``, about ``row_count`` rows in all."""

    def __init__(
        self, keys: Sequence[str], hot: HotKeys | None = None, row_count: int = 0
    ) -> None:
        self.keys = list(keys)
        self.hot = hot
        self.row_count = row_count

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return these groups' rows, partitioned by key so later per-group steps need no shuffle.

        The partition count is based on the row count. Spark would use the compressed size, but
        narrow rows take about twenty times as much memory once they are hashed and sorted.
        """
        if self.hot is not None:
            df = null_safe_broadcast_join(df, self.hot.table, self.keys, "anti")
        spark = df.sparkSession
        required_tasks = self.row_count / int(
            spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
        )
        if required_tasks <= 1:
            return df.repartition(*self.keys)
        # With fewer partitions than the session setting, a join would shuffle these rows again.
        min_partitions = get_shuffle_partitions(spark)
        return df.repartition(
            min_partitions * math.ceil(required_tasks / min_partitions), *self.keys
        )

    def per_record(
        self, df: DataFrame, record_id: str, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``rows_of``, but also merge each record's duplicates in tasks of bounded size.

        ``merge`` may only combine rows with the same group keys and ``record_id`` column value.
        """
        return merge(self.rows_of(df))

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``lookup_df``, which must have at most one row per group, on the group keys."""
        return df.join(lookup_df, self.keys, how)

    def running(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates over each group's preceding rows, sorted by ``order``."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: F.coalesce(
                    spec.aggregate(spec.value).over(preceding_window),
                    F.lit(spec.initial),
                )
                for name, spec in aggregates.items()
            }
        )


class HotGroups(RegularGroups):
    """The skewed groups in ``hot``, which are never shuffled whole into a single task."""

    def rows_of(self, df: DataFrame) -> DataFrame:
        # Range partitioning reads its input twice, so checkpoint to avoid rescanning the source.
        return checkpoint(
            null_safe_broadcast_join(df, self.hot.table, self.keys, "semi")
        )

    def per_record(
        self, df: DataFrame, record_id: str, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        # Regroup by record ID, since a heavily duplicated record can be a hot key itself.
        hot_df = self.rows_of(df)
        return apply_per_group(
            hot_df,
            [record_id],
            lambda record_groups: merge(record_groups.rows_of(hot_df)),
        )

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        # One row per hot key, so at most MAX_HOT_KEYS rows are broadcast.
        hot_lookup_df = null_safe_broadcast_join(
            lookup_df, self.hot.table, self.keys, "semi"
        )
        return df.join(F.broadcast(hot_lookup_df), self.keys, how)

    def running(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        partitioned_df = df.repartitionByRange(self.hot.parts, *self.keys, *order)
        # Range boundaries are nondeterministic; checkpoint so both reads below see the same slices.
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        slice_keys = [*self.keys, _SLICE]

        slice_totals_df = sliced_df.groupBy(*slice_keys).agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        carry_aggregates = {
            f"_carry_{name}": aggregates[name]._replace(value=F.col(name))
            for name in aggregates
        }
        carry_df = (
            RegularGroups(self.keys)
            .running(slice_totals_df, [_SLICE], **carry_aggregates)
            .drop(*aggregates)
        )

        within_slice_df = RegularGroups(slice_keys).running(
            sliced_df, order, **aggregates
        )
        merged_columns = {
            name: spec.merge(F.col(f"_carry_{name}"), F.col(name))
            for name, spec in aggregates.items()
        }
        joined_df = null_safe_broadcast_join(
            within_slice_df, carry_df, slice_keys, "inner"
        )
        return joined_df.withColumns(merged_columns).drop(_SLICE, *carry_aggregates)


def apply_per_group(
    df: DataFrame, keys: Sequence[str], work: Callable[[RegularGroups], DataFrame]
) -> DataFrame:
    """Run ``work`` separately on the regular and hot groups, and union the results.

    ``df`` is only used to estimate group sizes, which eagerly scans its key columns once.
    ``work`` must read its input through ``RegularGroups.rows_of`` or ``RegularGroups.per_record``.
    """
    hot_keys, regular_row_count = estimate_key_sizes(df, keys)
    regular_df = work(RegularGroups(keys, hot_keys, regular_row_count))
    return (
        regular_df
        if hot_keys is None
        else regular_df.unionByName(work(HotGroups(keys, hot_keys)))
    )
