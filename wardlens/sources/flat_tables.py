"""Read and write the eight flat FHIR tables (one per resource type) and the quarantine table.

Each flat table holds the resource and patient IDs, the primary code and times, type-specific
columns, the raw JSON, and the message's source system and arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.labels import map_values
from wardlens.operators.fhir import QUARANTINE_COLUMNS, RESOURCE_KEY, VERSION_ORDER
from wardlens.plans.frames import latest_per_key, deduplicate_parquet_rows
from wardlens.sources.fhir_schema import RESOURCES
from wardlens.sources.store import TableLayout, Store

QUARANTINE_TABLE = "fhir_quarantine"
MAIN_COLUMNS = [
    *RESOURCE_KEY,
    "patient_id",
    "message_id",
    "code",
    "status",
    "start_time",
    "end_time",
    "value",
    "unit",
]
_PROVENANCE_COLUMNS = ["raw_json", "last_updated", "source_system", "received_at"]
_LAYOUTS = {
    **{
        name.lower(): TableLayout(
            [*MAIN_COLUMNS, *schema.details, *_PROVENANCE_COLUMNS],
            RESOURCE_KEY,
            VERSION_ORDER,
        )
        for name, schema in RESOURCES.items()
    },
    QUARANTINE_TABLE: TableLayout(QUARANTINE_COLUMNS, ["message_id"], ["received_at"]),
}


def upsert(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Upsert parsed messages into the tables and return the written rows without their payloads.

    The write needs no shuffle and reads no existing data. Versions are merged on read, so
    late-arriving older versions and duplicate messages never appear in the results.
    """
    is_rejected = F.col("reason").isNotNull()
    routed_df = parsed_df.withColumns(
        {
            "table": F.when(is_rejected, QUARANTINE_TABLE).otherwise(
                F.lower("resource_type")
            ),
            "raw_json": F.when(~is_rejected, F.col("payload")),
            "payload": F.when(is_rejected, F.col("payload")),
        }
    )
    return store.add_each(routed_df, "table", _LAYOUTS, ["resource_id"]).drop(
        "raw_json", "payload"
    )


def replace(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Rebuild the tables from parsed messages and return the written rows, as ``upsert`` does."""
    store.forget(*_LAYOUTS)
    return upsert(store, parsed_df)


def get_latest_versions(written_df: DataFrame) -> DataFrame:
    """Return the latest version of each resource among the rows returned by ``upsert``."""
    # Derive the type from the partition column so that filters on it prune other tables' files.
    resource_type = map_values("table", {name.lower(): name for name in RESOURCES})
    resources_df = written_df.filter(F.col("table") != QUARANTINE_TABLE).withColumn(
        "resource_type", resource_type
    )
    return latest_per_key(
        resources_df.drop("table", *QUARANTINE_COLUMNS[1:]), RESOURCE_KEY, VERSION_ORDER
    )


def read(store: Store, resource_type: str) -> DataFrame:
    """Read one type's table, with type-specific code and time column names like ``birth_date``."""
    renames = {
        common_name: field.column
        for common_name, field in RESOURCES[resource_type].fields().items()
    }
    return store.read(resource_type.lower()).withColumnsRenamed(renames)


def read_resources(store: Store) -> DataFrame:
    """Read the latest version of every stored resource, with the columns common to all types."""
    return deduplicate_parquet_rows(
        _read_all_versions(store), RESOURCE_KEY, VERSION_ORDER
    )


def read_versions(store: Store) -> DataFrame:
    """Read the key, ordering columns and patient ID of all versions, including superseded ones."""
    return _read_all_versions(store).select(*RESOURCE_KEY, *VERSION_ORDER, "patient_id")


def _read_all_versions(store: Store) -> DataFrame:
    paths = [path for name in RESOURCES for path in store.folders(name.lower())]
    patient_schema = store.history("patient").schema
    common_schema = StructType(
        [patient_schema[name] for name in (*MAIN_COLUMNS, *_PROVENANCE_COLUMNS)]
    )
    return store.spark.read.schema(common_schema).parquet(*paths)
