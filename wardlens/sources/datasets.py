"""Read the tables of a dataset by name.

A dataset is one of:

* a directory containing ``<table>.parquet`` files or directories;
* the output location of a wardlens job, such as an OMOP deployment;
* ``catalog:<database>``, a database in the session's catalog.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from wardlens.plans.frames import map_concurrently
from wardlens.sources.schemas import full_schema, required_schema
from wardlens.sources.store import Store

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has the wrong type."""


def read_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """Read a table and enforce its declared schema."""
    loader = _find_table_loader(spark, str(dataset), table)
    if loader is None:
        raise LookupError(f"{dataset} has no table {table}")
    return enforce_schema(loader(), table)


def has_table(spark: SparkSession, dataset: str, table: str) -> bool:
    """Return whether the table exists in the dataset."""
    return _find_table_loader(spark, str(dataset), table) is not None


def read_tables(spark: SparkSession, dataset: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a dataset, listing files and validating schemas concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, dataset, table), tables
    )


def read_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the raw FHIR messages, repartitioning if there are too few partitions to use all cores.

    Parsing a payload costs far more than shuffling it. Large enough inputs are not repartitioned.
    """
    messages = read_table(spark, dataset, "fhir_messages")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        messages.repartition(num_cores)
        if messages.rdd.getNumPartitions() <= num_cores
        else messages
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, raising ``SchemaError`` on missing or mistyped ones.

    Reading Parquet with an explicit schema would silently fill a missing column with nulls; here
    only optional columns are null-filled. Timestamps without a time zone are interpreted as UTC.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in full_schema(table):
        name, expected_type = field.name, field.dataType
        if actual_types.get(name) == expected_type:
            columns.append(name)
        elif (
            actual_types.get(name) == TimestampNTZType()
            and expected_type == TimestampType()
        ):
            columns.append(
                F.concat(F.col(name).cast("string"), F.lit("Z")).cast(expected_type)
            )
        elif name in actual_types:
            actual_type = actual_types[name].simpleString()
            errors.append(
                f"column {name} is {actual_type}, not {expected_type.simpleString()}"
            )
        elif name in required_schema(table).names:
            errors.append(f"column {name} is missing")
        else:
            columns.append(F.lit(None).cast(expected_type))
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(*columns).toDF(*full_schema(table).names)


def _find_table_loader(
    spark: SparkSession, dataset: str, table: str
) -> Callable[[], DataFrame] | None:
    """Return a loader for the table, which may have an ``omop_`` prefix, or None if not found."""
    candidates = (f"omop_{table}", table)
    if dataset.startswith(CATALOG_PREFIX):
        qualified_names = (
            f"{dataset.removeprefix(CATALOG_PREFIX)}.{name}" for name in candidates
        )
        return next(
            (
                partial(spark.table, n)
                for n in qualified_names
                if spark.catalog.tableExists(n)
            ),
            None,
        )
    store = Store(spark, dataset)
    if matches := [name for name in candidates if name in store]:
        return partial(store.read, matches[0])
    parquet_path = store.root / f"{table}.parquet"
    return (
        partial(spark.read.parquet, parquet_path.uri) if parquet_path.exists() else None
    )
