"""A directory-based table store with atomic multi-table commits.

Spark writes each table, or each batch of changes to it, to a new subfolder. A job finishes by
committing a small JSON manifest that lists the subfolders of every table, and readers use the
latest manifest. As a result, a failed job has no visible effect, a rerun creates no duplicates,
and a table can be overwritten by a query that reads it. Files are never deleted; see
``Store.unused_folders``.

A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.plans.frames import (
    map_concurrently,
    latest_per_key,
    deduplicate_parquet_rows,
)
from wardlens.sources.files import Location

TOMBSTONE_COLUMN = "_withdrawn"
CHANGE_SEQUENCE_COLUMN = "_change_number"

# Keep pages small, because a point lookup in a sorted file reads one page per key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class TableLayout(NamedTuple):
    """A table's columns and optional ``key``. The latest version of a key by ``order`` is current."""

    columns: Sequence[str]
    key: Sequence[str] = ()
    order: Sequence[str] = ()


@dataclass
class _TableMetadata:
    schema: dict[str, Any]
    folders: list[str]
    file_format: str = "parquet"
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    sorted_by: Sequence[str] = ()


class Store:
    """The latest committed tables under ``root``, plus this instance's uncommitted writes.

    ``progress`` holds job bookmarks. It is committed atomically with the tables, so the two stay
    consistent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.progress: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._commits = self.root / "_commits"
        self._writes = count()
        self.next_commit = 1
        if latest_commit := self._commits.last_name("*.json"):
            manifest = json.loads((self._commits / latest_commit).read_text())
            self.progress = manifest["progress"]
            self._tables = {
                name: _TableMetadata(**metadata)
                for name, metadata in manifest["tables"].items()
            }
            self.next_commit = int(latest_commit.removesuffix(".json")) + 1

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folder URIs. There is only one unless rows were added later."""
        if name not in self:
            raise LookupError(f"{self.root.uri} has no table {name}")
        return [f"{self.root.uri}/{folder}" for folder in self._tables[name].folders]

    def key(self, name: str) -> Sequence[str]:
        """Return the key columns on which a table's newer rows supersede older ones."""
        return self._tables[name].key

    def history(self, name: str) -> DataFrame:
        """Return all rows written since the table's last full rewrite, including superseded ones."""
        folders = self.folders(name)
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata.schema)
        return self.spark.read.load(folders, metadata.file_format, schema).select(
            *schema.names
        )

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        base_folder, *change_folders = self.folders(name)
        metadata = self._tables[name]
        key = list(metadata.key)
        schema = StructType.fromJson(metadata.schema)
        if metadata.order:
            return deduplicate_parquet_rows(self.history(name), key, metadata.order)
        if not (key and change_folders):
            return self.history(name)
        changes = self._changes(name, change_folders)
        latest_changes = latest_per_key(changes, key, [CHANGE_SEQUENCE_COLUMN])
        upserts = latest_changes.filter(
            ~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
        ).select(*schema.names)
        base_df = self.spark.read.schema(schema).parquet(base_folder)
        return upserts.unionByName(base_df.join(changes, key, "anti"))

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``template_df``'s schema if it is missing."""
        return self.read(name) if name in self else template_df.limit(0)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return the written data.

        Set ``sorted_by`` to the lookup columns to sort each file and enable data skipping.
        """
        folder = self._write(name, df, sorted_by, partition_by, file_format)
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), [folder], file_format
        )
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return the written data by name."""
        written_dfs = map_concurrently(
            self.spark, lambda item: self.replace(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def add(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Append or upsert rows without rewriting the table's existing data.

        With a ``key``, which must be unique and non-null, rows are upserted. A row whose
        ``TOMBSTONE_COLUMN`` is true deletes the stored row instead.
        """
        is_deleted = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        if name in self:
            output_df = df.withColumns(
                {
                    TOMBSTONE_COLUMN: is_deleted,
                    CHANGE_SEQUENCE_COLUMN: self._change_number(),
                }
            )
        else:
            output_df = df.filter(~is_deleted).drop(TOMBSTONE_COLUMN)
        layout = TableLayout(df.drop(TOMBSTONE_COLUMN).columns, key)
        self._extend(
            name, df, self._write(name, output_df, sorted_by), layout, sorted_by
        )

    def add_each(
        self,
        df: DataFrame,
        table_column: str,
        layouts: Mapping[str, TableLayout],
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append to several tables in one pass without a shuffle, and return the written data.

        ``table_column`` names each row's target table. Each table exposes only the columns in its
        layout.
        """
        folder = self._write("tables", df, sorted_by, [table_column])
        for name, layout in layouts.items():
            partition_folder = f"{folder}/{table_column}={name}"
            (self.root / partition_folder).make_folder()
            self._extend(name, df, partition_folder, layout, sorted_by)
        return self.spark.read.schema(df.schema).parquet(f"{self.root.uri}/{folder}")

    def forget(self, *names: str) -> None:
        """Drop tables from the next commit, so that later writes recreate them from scratch."""
        for name in names:
            self._tables.pop(name, None)

    def compact(self, max_folders: int = 32) -> None:
        """Compact the small, recent folders of each table that has more than ``max_folders``.

        A folder is rewritten only once the combined size of the later folders reaches its own.
        """
        tables_to_compact = [
            name for name in self.names() if len(self.folders(name)) > max_folders
        ]
        map_concurrently(self.spark, self._merge_recent, tables_to_compact)

    def commit(self) -> None:
        """Atomically publish all pending writes. Fails if another writer has committed first."""
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        manifest = json.dumps({"progress": self.progress, "tables": tables})
        (self._commits / f"{self.next_commit:012d}.json").create_file(manifest.encode())
        self.next_commit += 1

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references, for an external retention policy to delete."""
        referenced = {
            folder.split("/")[1]
            for metadata in self._tables.values()
            for folder in metadata.folders
        }
        data_dir = self.root / "data"
        return [
            f"{data_dir.uri}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def _change_number(self) -> Column:
        """Return a sequence number that increases across commits and across writes in a commit."""
        return F.lit(self.next_commit * 2**32 + next(self._writes))

    def _changes(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        change_schema = schema.add(TOMBSTONE_COLUMN, "boolean").add(
            CHANGE_SEQUENCE_COLUMN, "long"
        )
        return self.spark.read.schema(change_schema).parquet(*folders)

    def _merge_recent(self, name: str) -> None:
        metadata = self._tables[name]
        folders = self.folders(name)
        sizes = [Location(self.spark, folder).size() for folder in folders]
        candidate_indexes = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        if start_index := next(candidate_indexes, len(sizes) - 2):
            recent_changes = self._changes(name, folders[start_index:]).hint(
                "rebalance"
            )
            metadata.folders[start_index:] = [
                self._write(name, recent_changes, metadata.sorted_by)
            ]
        else:
            self.replace(name, self.read(name), sorted_by=metadata.sorted_by)

    def _write(
        self,
        name: str,
        df: DataFrame,
        sorted_by: Sequence[str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        folder = f"data/{name}-{uuid.uuid4().hex}"
        writer = df.write
        if sorted_by:
            sorted_df = df.sortWithinPartitions(*partition_by, *sorted_by)
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        writer = writer.format(file_format).option("ignoreNullFields", False)
        writer.partitionBy(*partition_by).save(f"{self.root.uri}/{folder}")
        return folder

    def _extend(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        layout: TableLayout,
        sorted_by: Sequence[str],
    ) -> None:
        schema = StructType(
            [df.schema[column] for column in layout.columns]
        ).jsonValue()
        folders = [*(self._tables[name].folders if name in self else []), folder]
        sort_columns = [column for column in sorted_by if column in layout.columns]
        self._tables[name] = _TableMetadata(
            schema, folders, "parquet", layout.key, layout.order, sort_columns
        )


def publish_table(target: str, name: str, df: DataFrame, **options: Any) -> DataFrame:
    """Overwrite one table in the store at ``target``, commit, and return the written data."""
    store = Store(df.sparkSession, target)
    written_df = store.replace(name, df, **options)
    store.commit()
    return written_df
