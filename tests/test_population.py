"""Tests for population query thresholds and the error bounds of approximate queries."""

import math
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.builders import make_diagnosis, make_df, make_measurement
from tests.helpers import assert_matches_sql, column_by_key, index_by_key, rows_of
from wardlens.operators import associations, labs, population
from wardlens.queries import labs as lab_queries
from wardlens.queries import population as queries
from wardlens.queries.population_sql import EXACT_CONDITION_PREVALENCE
from wardlens.sources.datasets import read_table


def make_conditions_df(spark, baskets):
    person_codes = [
        (person_id, code) for person_id, basket in enumerate(baskets) for code in basket
    ]
    return make_df(
        spark,
        "condition_occurrence",
        [make_diagnosis(n, *row) for n, row in enumerate(person_codes)],
    )


def test_age_bands_change_at_18_40_and_65(spark):
    birth_years = [*(2025 - age for age in (-1, 17, 18, 39, 40, 64, 65)), None]
    person_df = make_df(
        spark, "person", [{"year_of_birth": year} for year in birth_years]
    )
    bands = rows_of(population.age_distribution(person_df, 2025))
    assert [(row["age_group"][0], row["patient_count"]) for row in bands] == [
        (initial, 2) for initial in "MPSY"
    ]


def test_comorbidity_pairs_require_over_ten_patients_and_order_codes_lexicographically(
    spark,
):
    conditions_df = make_conditions_df(
        spark, [["9", "10", "10"]] * 11 + [["a", "b"]] * 10
    )
    assert rows_of(associations.comorbidity_pairs(conditions_df)) == [
        {"condition_a": "10", "condition_b": "9", "co_occurrence_count": 11}
    ]


def test_top_pair_can_consist_of_less_frequent_codes(spark):
    single_baskets = [
        [f"common {n}"] for n in range(associations.NUM_TOP_CODES + 5)
    ] * 20
    pair_baskets = [["common 0", "common 1"]] * 11 + [["rare a", "rare b"]] * 12
    top_pair_df = associations.comorbidity_pairs(
        make_conditions_df(spark, single_baskets + pair_baskets), count=1
    )
    assert column_by_key(top_pair_df, "condition_a", "co_occurrence_count") == {
        "rare a": 12
    }


def test_comorbidity_sets_require_one_percent_support_and_have_no_size_limit(spark):
    large_basket = [*"abcdefxy", *(f"rare {n}" for n in range(500))]
    baskets = [
        large_basket,
        *[list("abcdef")] * 11,
        *[list("xy")] * 10,
        *[["lone"]] * 1178,
    ]
    actual = rows_of(associations.comorbidity_sets(make_conditions_df(spark, baskets)))
    expected = {codes for size in range(2, 7) for codes in combinations("abcdef", size)}
    assert {tuple(row["codes"]) for row in actual} == expected
    assert {(row["patient_count"], row["support"]) for row in actual} == {(12, 0.01)}


def test_outliers_require_over_100_values_and_nonzero_variance(spark):
    values_by_code = {
        "few": [1.0] * 99 + [9.0],
        "enough": [1.0] * 100 + [9.0],
        "flat": [0.1] * 300,
    }
    readings = [
        (code, value)
        for code, values in values_by_code.items()
        for value in [*values, math.nan]
    ]
    measurements_df = make_df(
        spark, "measurement", [make_measurement(n, *r) for n, r in enumerate(readings)]
    )
    assert column_by_key(labs.abnormal_labs(measurements_df), "lab", "z_score") == {
        "enough": 9.95
    }


def test_percentiles_stay_within_rank_error(spark, dataset):
    values_by_series = defaultdict(list)
    for row in rows_of(read_table(spark, dataset, "measurement")):
        code = row["measurement_source_value"]
        value = row["value_as_number"]
        if code is not None and value is not None and math.isfinite(value):
            values_by_series[code, row["unit_source_value"]].append(value)
    estimates = index_by_key(
        lab_queries.approx_lab_percentiles(spark, dataset), *labs.SERIES_KEYS
    )
    assert estimates.keys() == values_by_series.keys()
    for series, row in estimates.items():
        sorted_values = sorted(values_by_series[series])
        size = len(values_by_series[series])
        assert row["measurement_count"] == size
        for name, quantile in labs.PERCENTILES.items():
            min_rank = max(1, math.floor((quantile - 0.002) * size))
            max_rank = min(size, math.ceil((quantile + 0.002) * size) + 1)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_percentiles_of_large_group_are_within_tolerance(spark):
    size = 1_000_000
    measurements_df = spark.range(size).selectExpr(
        "'a' AS measurement_source_value",
        "'u' AS unit_source_value",
        "double(id) value_as_number",
    )
    (row,) = rows_of(labs.approx_lab_percentiles(measurements_df))
    assert all(
        abs(row[name] / size - quantile) < 0.002
        for name, quantile in labs.PERCENTILES.items()
    )


def test_percentiles_ignore_null_and_non_finite_values(spark):
    rows = [
        make_measurement(1, "a", value)
        for value in (2.5, 2.5, None, math.nan, math.inf)
    ]
    (row,) = rows_of(labs.approx_lab_percentiles(make_df(spark, "measurement", rows)))
    assert (row["measurement_count"], row["p025"], row["p975"]) == (2, 2.5, 2.5)


def test_prevalence_of_small_groups_is_exact(spark, dataset):
    estimates_df = queries.get_approx_condition_prevalence(spark, dataset)
    assert_matches_sql(estimates_df, dataset, EXACT_CONDITION_PREVALENCE)


def test_prevalence_of_large_groups_is_within_tolerance_and_ignores_duplicates(spark):
    conditions_df = spark.range(300_000).select(
        (F.col("id") % 200_000).alias("person_id"),
        F.lit("common").alias("condition_source_value"),
        F.when(F.col("id") < 150_000, F.to_date(F.lit("2020-05-05"))).alias(
            "condition_start_date"
        ),
    )

    def estimate_patient_counts(df):
        return column_by_key(
            population.approx_condition_prevalence(df), "period", "approx_patients"
        )

    estimates = estimate_patient_counts(conditions_df)
    for period, exact_count in {
        "2020": 150_000,
        "unknown": 150_000,
        "all": 200_000,
    }.items():
        assert abs(estimates[period] / exact_count - 1) < 0.04
    assert (
        estimate_patient_counts(conditions_df.union(conditions_df).repartition(3))
        == estimates
    )
