"""Jobs that load raw FHIR data into flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import fhir, omop
from wardlens.operators.quality import DuplicateKeyError
from wardlens.plans.frames import union_by_name
from wardlens.sources import flat_tables, ndjson
from wardlens.sources.catalog import register_views
from wardlens.sources.datasets import read_messages
from wardlens.sources.fhir_schema import RESOURCES
from wardlens.sources.store import TableLayout, Store, publish_table
from wardlens.streaming.batches import start_foreach_batch_query

KEY_COLLISIONS = "key_collisions"
REJECTED_LINES = "rejected_lines"

_LINE_COLUMNS = ["source_system", "source_file", "payload"]
_LINE_FIELDS = [
    "last_updated",
    *(c for c in flat_tables.MAIN_COLUMNS if c != "message_id"),
]
LINE_TABLES = {
    **{
        f"{name.lower()}_lines": TableLayout(
            [*_LINE_COLUMNS, *_LINE_FIELDS, *schema.details]
        )
        for name, schema in RESOURCES.items()
    },
    REJECTED_LINES: TableLayout([*_LINE_COLUMNS, "reason"]),
}


def flatten_messages(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Normalize raw FHIR messages into eight flat tables and a quarantine table.

    Returns the main columns and the raw JSON of every stored resource.
    """
    store = Store(spark, target)
    flat_tables.replace(store, fhir.parse_messages(read_messages(spark, dataset)))
    store.commit()
    return flat_tables.read_resources(store).select(
        *flat_tables.MAIN_COLUMNS, "raw_json"
    )


def open_flat_tables(spark: SparkSession, target: str) -> None:
    """Register the flat tables that exist in ``target`` as SQL views, such as ``patient``."""
    store = Store(spark, target)
    stored_types = (name for name in RESOURCES if name.lower() in store)
    register_views(
        {name.lower(): flat_tables.read(store, name) for name in stored_types}
    )


def quarantine_messages(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Publish and return the invalid FHIR messages, each with its rejection reason."""
    parsed = fhir.parse_messages(read_messages(spark, dataset))
    return publish_table(target, flat_tables.QUARANTINE_TABLE, fhir.quarantine(parsed))


def assign_keys(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Publish and return the surrogate keys of every resource and its patient.

    Raises:
        DuplicateKeyError: Distinct ids hash to the same key. All collisions are recorded in
            the ``key_collisions`` table.
    """
    store = Store(spark, target)
    resources = fhir.parse_current_resources(read_messages(spark, dataset))
    keys = store.replace("surrogate_keys", omop.surrogate_keys(resources))
    collisions = store.replace(KEY_COLLISIONS, omop.key_collisions(keys))
    store.commit()
    if collision := collisions.first():
        raise DuplicateKeyError(
            f"{collision.first_id!r} and {collision.last_id!r} share key {collision.key}"
        )
    return keys


def load_export(spark: SparkSession, export: str, target: str) -> DataFrame:
    """Load new bulk export files and return line and resource counts by source system and outcome.

    Valid lines are written to one table per resource type and rejected lines, unchanged, to
    ``rejected_lines``. Every row records its source file. Previously loaded files are skipped.
    """
    lines = ndjson.stream_export(spark, export)
    start_foreach_batch_query(
        fhir.parse_messages(lines), target, "load_export", _write_line_tables
    ).awaitTermination()

    store = Store(spark, target)
    if REJECTED_LINES not in store:
        _write_line_tables(
            fhir.parse_messages(spark.createDataFrame([], lines.schema)), store
        )
        store.commit()
    return (
        union_by_name(store.read(name) for name in LINE_TABLES)
        .groupBy(
            "source_system", F.coalesce("reason", "resource_type").alias("outcome")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("resource_id").alias("resource_count"),
        )
    )


def _write_line_tables(parsed: DataFrame, store: Store) -> None:
    resource_table = F.concat(F.lower("resource_type"), F.lit("_lines"))
    target_table = F.when(F.col("reason").isNull(), resource_table).otherwise(
        REJECTED_LINES
    )
    store.add_each(parsed.withColumn("table", target_table), "table", LINE_TABLES)
