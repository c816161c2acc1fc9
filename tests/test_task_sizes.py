"""Tests that partition sizes stay bounded as the input grows. All data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_measurement, make_visit
from tests.helpers import rows_of, settings
from wardlens.operators.research import yearly_prevalence
from wardlens.operators.vocabulary import ConceptMap
from wardlens.plans import groups

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    limits = {
        groups.TASK_ROWS_SETTING: str(TASK_ROWS),
        groups.GROUP_ROWS_SETTING: "100",
    }
    with settings(spark, limits):
        yield


def collect_with_partition_id(df):
    return rows_of(df.withColumn("task", F.spark_partition_id()))


def max_partition_size(rows):
    return max(Counter(row["task"] for row in rows).values())


def test_non_skewed_row_count_excludes_hot_null_key(spark):
    df = spark.range(1_000).select(
        F.when(F.col("id") < 700, F.col("id") % 50).alias("key")
    )
    hot_keys, non_skewed_count = groups.estimate_key_sizes(df, ["key"])
    assert (rows_of(hot_keys.table), non_skewed_count) == ([{"key": None}], 700)
    assert groups.estimate_key_sizes(df.filter("key = 1"), ["key"]) == (None, 14)
    assert groups.estimate_key_sizes(df.filter("key < 0"), ["key"]) == (None, 0)


@pytest.mark.parametrize("count", [1_000, 6_000])
def test_non_skewed_groups_have_bounded_partition_size(spark, count):
    df = spark.range(count).select(F.floor(F.col("id") / 4).alias("key"), "id")
    rows = collect_with_partition_id(
        groups.apply_per_group(df, ["key"], lambda part: part.rows_of(df))
    )
    assert sorted(row["id"] for row in rows) == list(range(count))
    assert max_partition_size(rows) < 2 * TASK_ROWS


@pytest.mark.parametrize("patients", [2_000, 1], ids=["even", "hot"])
def test_prevalence_counts_records_in_bounded_partitions(spark, capsys, patients):
    labs = [make_measurement(n, "a", 1.0, person_id=n % patients) for n in range(6_000)]
    unobserved = [
        make_measurement(-1, "a", 1.0, 11, person_id=0),
        make_measurement(-2, "a", 1.0),
    ]
    measurements = [*labs, labs[1], *[labs[2]] * 900, *unobserved]
    prevalence = yearly_prevalence(
        make_df(
            spark,
            "person",
            [{"person_id": n, "year_of_birth": 1980} for n in range(4_000)],
        ),
        make_df(
            spark, "visit_occurrence", [make_visit(n, n, 0, 10) for n in range(4_000)]
        ),
        {"measurement": make_df(spark, "measurement", measurements)},
        ConceptMap(make_df(spark, "concept_map", [])),
    )
    prevalence.explain()
    assert [tuple(row.values()) for row in rows_of(prevalence)] == [
        ("measurement", 0, 2021, None, 4, len(labs), patients, 4_000, patients / 4_000)
    ]
    # AQE may coalesce the partitions of any shuffle that has no explicit partition count.
    partition_counts = re.findall(
        r"_id#\w+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert sum(map(int, partition_counts)) >= len(labs) / TASK_ROWS
