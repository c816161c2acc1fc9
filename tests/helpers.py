"""Helpers for comparing query results as plain Python rows."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import takewhile
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.groups import GROUP_ROWS_SETTING
from wardlens.plans.lookups import BROADCAST_BYTES_SETTING

Rows = list[dict[str, Any]]

# Force the skewed-key and non-broadcast query plans on small test data.
SKEW_SETTINGS = {GROUP_ROWS_SETTING: "12", BROADCAST_BYTES_SETTING: "0"}


def rows_of(result: DataFrame | pa.Table) -> Rows:
    """Collect a result as dicts, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def index_by_key(result: DataFrame, *key_columns: str) -> dict[Any, dict[str, Any]]:
    """Index a result's rows by key, asserting that the key is unique."""
    rows = rows_of(result)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def column_by_key(
    result: DataFrame, key_column: str, value_column: str
) -> dict[Any, Any]:
    """Map each key in a result to its value in the given column."""
    return {
        key: row[value_column] for key, row in index_by_key(result, key_column).items()
    }


def run_sql(dataset: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each table of the dataset registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(dataset).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (_sorted_rows(rows) for rows in (actual, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in expected_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_matches_sql(result: DataFrame, dataset: str, sql: str) -> None:
    """Assert that a result has the same columns and rows as the reference SQL query."""
    expected = run_sql(dataset, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, rows_of(expected))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stage_inputs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input record count of each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    record_counts = []

    def iter_stages_newest_first() -> Iterator[Any]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield record_counts
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    record_counts.extend(stage.inputRecords() for stage in new_stages)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sorted_rows(result: DataFrame | Rows) -> Rows:
    def sort_key(row: dict[str, Any]) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_reprs = [
            repr(value) for value in values if not isinstance(value, float)
        ]
        return non_float_reprs, [
            float(f"{value:.9g}") for value in values if isinstance(value, float)
        ]

    return sorted(result if isinstance(result, list) else rows_of(result), key=sort_key)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
