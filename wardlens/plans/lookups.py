"""Joins from large, skewed tables to tables of unknown size."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.groups import HotKeys, find_hot_keys, null_safe_broadcast_join

BROADCAST_BYTES_SETTING = "spark.wardlens.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Maximum number of keys to push down to a scan as individual equality predicates.
_MAX_IN_LIST_KEYS = 128


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table of scalar and array columns is estimated to fit the broadcast limit."""
    return table.agg(_estimate_total_bytes(table)).first()[0] <= get_broadcast_limit(
        table.sparkSession
    )


def _estimate_total_bytes(table: DataFrame) -> Column:
    concatenated = F.concat_ws(
        "", *(name for name, dtype in table.dtypes if "string" in dtype)
    )
    array_cols = (name for name, dtype in table.dtypes if dtype.startswith("array"))
    element_count = sum(
        (F.zeroifnull(F.array_size(name)) for name in array_cols),
        F.lit(0).cast("bigint"),
    )
    return F.zeroifnull(
        F.sum(
            16 * (len(table.columns) + 1)
            + 8 * element_count
            + F.octet_length(concatenated)
        )
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    known_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Shuffle join ``df`` to ``table``, salting hot keys to spread their rows across all tasks.

    Only the rows of ``table`` with a hot key are replicated. ``how`` is inner, left, semi or anti.
    Hot keys are detected eagerly unless ``known_hot_keys`` is provided.
    """
    hot_keys = known_hot_keys or find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(table, list(keys), how)
    hot_keys_df = hot_keys.table.withColumn("_salts", F.lit(hot_keys.parts))
    num_salts = F.coalesce("_salts", F.lit(1)).cast("bigint")
    # Hashing the partition id spreads duplicate rows and keeps the salt deterministic on task retry.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_salts)
    salted_df = null_safe_broadcast_join(df, hot_keys_df, keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_df = null_safe_broadcast_join(table, hot_keys_df, keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table whose size is estimated once to choose between a broadcast and a salted join."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        self.small = fits_broadcast(table)

    def refilled(self, table: DataFrame) -> "Lookup":
        """Return a copy with new values for the same keys, without re-estimating the size."""
        lookup = copy(self)
        lookup.table = table
        return lookup

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, semi or anti."""
        if self.small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


class KeySet(Lookup):
    """The distinct keys of a batch, used to fetch matching rows from a large stored table.

    In addition to the join, a predicate on the last key column is pushed down to the scan: equality
    checks for a small key set, otherwise a min/max range. This enables page skipping in files
    sorted by that column.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        key_col = F.col(keys[-1])
        stats_df = table.agg(
            _estimate_total_bytes(table), F.count("*"), F.min(key_col), F.max(key_col)
        )
        size_bytes, key_count, min_key, max_key = stats_df.first()
        self.small = size_bytes <= get_broadcast_limit(table.sparkSession)
        self._near = key_col.between(F.lit(min_key), F.lit(max_key))
        if 0 < key_count <= _MAX_IN_LIST_KEYS:
            # Parquet prunes pages by each equality predicate, but only by the range of an IN list.
            self._near = _any_of(
                [key_col == F.lit(row[0]) for row in table.select(key_col).collect()]
            )

    def rows_in(self, stored_df: DataFrame, how: str = "semi") -> DataFrame:
        """Return the rows of ``stored_df`` that match one of the keys; ``how`` is semi or inner."""
        return self.join(stored_df.filter(self._near), how)


def _any_of(predicates: list[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
