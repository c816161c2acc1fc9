"""Tests for reading datasets and publishing tables to a store."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, make_visit, write_dataset
from tests.helpers import column_by_key, rows_of
from wardlens.sources.catalog import register_table
from wardlens.sources.datasets import SchemaError, enforce_schema, read_table
from wardlens.sources.files import Location
from wardlens.sources.store import TOMBSTONE_COLUMN, Store, publish_table


def labels(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    visits = make_df(spark, "visit_occurrence", [])
    invalid_df = visits.drop("person_id").withColumn(
        "visit_start_date", visits.visit_source_value
    )
    with pytest.raises(
        SchemaError, match="person_id is missing.*visit_start_date is string"
    ):
        enforce_schema(invalid_df, "visit_occurrence")


def test_hospital_id_is_optional_for_visits(spark):
    visits = make_df(spark, "visit_occurrence", [make_visit(1, 1, 0, 1)]).drop(
        "hospital_id"
    )
    assert rows_of(enforce_schema(visits, "visit_occurrence"))[0]["hospital_id"] is None


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    received_at = datetime(2021, 3, 14, 2, 30)
    row = {
        "message_id": 1,
        "received_at": received_at,
        "source_system": "a",
        "payload": "",
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "fhir_messages.parquet")
    assert (
        rows_of(read_table(spark, tmp_path, "fhir_messages"))[0]["received_at"]
        == received_at
    )


def test_read_table_supports_folder_store_and_catalog(spark, tmp_path):
    folder = write_dataset(
        tmp_path / "files", visit_occurrence=[make_visit(1, 1, 0, 1)]
    )
    visits = read_table(spark, folder, "visit_occurrence")
    target = str(tmp_path / "it's a store")
    publish_table(target, "omop_visit_occurrence", visits)
    register_table(
        Store(spark, target), "omop_visit_occurrence", "opened", "A hospital's visits"
    )
    for dataset in (target, "catalog:opened"):
        assert rows_of(read_table(spark, dataset, "visit_occurrence")) == rows_of(
            visits
        )


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    labels(spark, id=[1]).write.saveAsTable("default.owned")
    publish_table(tmp_path, "owned", labels(spark, other=[2]))
    with pytest.raises(ValueError, match="owns its data"):
        register_table(Store(spark, tmp_path), "owned", "default", "A rival")
    assert rows_of(spark.table("default.owned")) == [{"id": 1}]


def test_readers_see_only_committed_tables(spark, tmp_path):
    publish_table(tmp_path, "t", labels(spark, id=[1]))
    writer = Store(spark, tmp_path)
    writer.replace_all({"t": labels(spark, id=[2]), "u": labels(spark, id=[3])})
    assert rows_of(writer.read("t")) == [{"id": 2}]

    reader = Store(spark, tmp_path)
    assert reader.names() == ["t"]
    assert rows_of(reader.read("t")) == [{"id": 1}]
    assert sorted(reader.unused_folders()) == writer.folders("t") + writer.folders("u")
    with pytest.raises(LookupError):
        reader.read("u")


def test_upserts_deletes_and_reinserts_survive_compaction(spark, tmp_path):
    def apply_changes(ids, values, deleted):
        store = Store(spark, tmp_path)
        store.add(
            "t",
            labels(spark, id=ids, value=values, **{TOMBSTONE_COLUMN: deleted}),
            ["id"],
        )
        store.commit()
        return column_by_key(Store(spark, tmp_path).read("t"), "id", "value")

    assert apply_changes([1, 2, 3], list("abc"), [False, False, True]) == {
        1: "a",
        2: "b",
    }
    assert apply_changes([1, 2, 4], list("xyz"), [False, True, None]) == {
        1: "x",
        4: "z",
    }
    assert apply_changes([2], ["back"], [False]) == {1: "x", 2: "back", 4: "z"}

    store = Store(spark, tmp_path)
    old_folders = store.folders("t")
    store.compact(max_folders=2)
    store.commit()
    assert len(store.folders("t")) == 1
    assert all(Location(spark, folder).exists() for folder in old_folders)
    assert apply_changes([1], ["gone"], [True]) == {2: "back", 4: "z"}


def test_compacting_small_changes_does_not_rewrite_large_base(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.add("t", spark.range(200_000).selectExpr("id", "0L AS value"), ["id"])
    (base_folder,) = store.folders("t")
    for i in range(70):
        change = {"id": [i % 50], "value": [i], TOMBSTONE_COLUMN: [i == 30]}
        store.add("t", labels(spark, **change), ["id"])
        store.compact(max_folders=16)
    assert store.folders("t")[0] == base_folder and len(store.folders("t")) <= 16
    expected = {i % 50: i for i in range(70) if i != 30}
    assert column_by_key(store.read("t").filter("id < 50"), "id", "value") == expected


def test_last_write_wins_within_a_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    for value in "bca":
        store.add("t", labels(spark, id=[1], value=[value]), ["id"])
    assert column_by_key(store.read("t"), "id", "value") == {1: "a"}


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    first.progress["writer"] = "first"
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert Store(spark, tmp_path).progress == {"writer": "first"}
