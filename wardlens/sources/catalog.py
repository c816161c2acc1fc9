"""Register tables, views and functions in the Spark catalog for use in SQL."""

from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.store import CHANGE_SEQUENCE_COLUMN, TOMBSTONE_COLUMN, Store

_CATALOG_LOCK = Lock()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_function(
    spark: SparkSession, name: str, params: Sequence[str], body: str
) -> None:
    """Register a temporary SQL UDF with numeric ``params``. Spark inlines it in the query plan."""
    signature = ", ".join(f"{param} DOUBLE" for param in params)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURN {body}")


def register_table(store: Store, name: str, database: str, description: str) -> None:
    """Register a stored table in the catalog, making it visible to all sessions that share it.

    A table with only a base snapshot is registered as an external table, and one with later deltas
    as a view, so replacing an entry never touches data files. A rerun with the same schema switches
    to the new files in a single step. Column descriptions come from the schema's ``comment``s.
    """
    spark = store.spark
    table = f"{database}.{name}"
    comment = _quote_sql_string(description)
    base_dir, *delta_dirs = store.folders(name)
    schema = store.history(name).schema
    identifier = f"IDENTIFIER({_quote_sql_string(table)})"
    with _CATALOG_LOCK:
        db_location = _quote_sql_string(f"{store.root.uri}/_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_string(database)}) LOCATION {db_location}"
        )
        table_type = (
            spark.catalog.getTable(table).tableType
            if spark.catalog.tableExists(table)
            else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(f"{table} exists and owns its data; it won't be replaced")
        if (
            table_type == "EXTERNAL"
            and not delta_dirs
            and spark.table(table).schema == schema
        ):
            spark.sql(
                f"ALTER TABLE {identifier} SET LOCATION {_quote_sql_string(base_dir)}"
            )
            spark.sql(f"COMMENT ON TABLE {identifier} IS {comment}")
            spark.catalog.refreshTable(table)
            return
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {identifier}")
        if delta_dirs:
            query = _build_snapshot_query(store, name)
            spark.sql(
                f"CREATE OR REPLACE VIEW {identifier} COMMENT {comment} AS {query}"
            )
        else:
            spark.sql(f"DROP VIEW IF EXISTS {identifier}")
            spark.catalog.createTable(table, base_dir, "parquet", schema, description)


def _build_snapshot_query(store: Store, name: str) -> str:
    """Build the SQL equivalent of ``Store.read`` for a table with keyed upserts or deletes."""
    base, *deltas = (
        f"parquet.`{path.replace('`', '``')}`" for path in store.folders(name)
    )
    columns = ", ".join(store.history(name).columns)
    key = ", ".join(store.key(name))
    delta_queries = (
        f"SELECT {columns}, {TOMBSTONE_COLUMN}, {CHANGE_SEQUENCE_COLUMN} FROM {delta}"
        for delta in deltas
    )
    return f"""
        WITH changes AS ({" UNION ALL ".join(delta_queries)}), winners AS (
            SELECT max_by(struct({columns}, {TOMBSTONE_COLUMN}), {CHANGE_SEQUENCE_COLUMN}) AS winner
            FROM changes GROUP BY {key})
        SELECT {columns} FROM (SELECT winner.* FROM winners) WHERE {TOMBSTONE_COLUMN} IS NOT TRUE
        UNION ALL SELECT {columns} FROM {base} ANTI JOIN changes USING ({key})"""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
