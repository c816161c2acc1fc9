"""Boundary tests for the readmission rules, using hand-built patient timelines."""

from datetime import date

from tests.builders import (
    COPD_CODE,
    HF_CODE,
    OTHER_HF_CODE,
    SECOND,
    make_diagnosis,
    make_df,
    make_visit,
)
from tests.helpers import column_by_key, index_by_key, rows_of
from wardlens.concepts import EMERGENCY, OUTPATIENT
from wardlens.operators import features, population, rates, stays
from wardlens.operators.categories import categorize_conditions


def make_visits_df(spark, *timelines):
    """Build a visits DataFrame from one list of (start, end, ...) tuples per patient.

    Visit IDs are 10 * person ID + position, so patient 3's second visit has ID 31.
    The first three rows are duplicated.
    """
    rows = [
        make_visit(10 * person_id + position, person_id, *visit_args)
        for person_id, timeline in enumerate(timelines)
        for position, visit_args in enumerate(timeline)
    ]
    return make_df(spark, "visit_occurrence", rows + rows[:3])


def diagnosed(spark, *records):
    rows = [
        make_diagnosis(condition_id, *record)
        for condition_id, record in enumerate(records)
    ]
    return make_df(spark, "condition_occurrence", rows)


def test_all_cause_readmission_boundary_cases(spark):
    cases = [
        ([(0, 2), (2, 3)], 1),
        ([(0, 2), (32, 33)], 1),
        ([(0, 2), (32 + SECOND, 33)], 0),
        ([(0, 2), (2 - SECOND, 3)], 0),
        ([(0, 2), (5, 6, EMERGENCY, 2)], 1),
        ([(0, 2), (5, 6, OUTPATIENT)], 0),
        ([(0, 2), (5, None)], 1),
        ([(0, 2), (5, 6), (7, 8), (9, 10)], 1),
        ([(0, 0)], 0),
        ([(0, 0), (0, 0)], 1),
        ([(5, 0)], 0),
        ([(5, 0), (2, None)], 1),
    ]
    flags_df = stays.readmission_flags_all_cause(
        make_visits_df(spark, *(timeline for timeline, _ in cases))
    )
    expected = {10 * person_id: flag for person_id, (_, flag) in enumerate(cases)}
    assert column_by_key(flags_df, "visit_occurrence_id", "readmitted_30d") == expected


def test_washout_is_measured_from_previous_stay(spark):
    visits_df = make_visits_df(
        spark,
        [(0, 1), (92 - SECOND, 93)],
        [(0, 1), (92, 93)],
        [(0, 0), (60, 60), (120, 120)],
        [(0, 200), (10, 11), (150, 151)],
        [(0, 1), (50, None), (100, 101)],
    )
    index_admissions = index_by_key(
        stays.readmission_flags_all_cause(visits_df), "visit_occurrence_id"
    )
    assert sorted(index_admissions) == [0, 10, 11, 20, 30, 32, 40, 42]


def test_los_hours_are_truncated_toward_zero(spark):
    visits_df = make_visits_df(spark, [(0, 1 - SECOND)], [(1 - SECOND, 0)], [(71, 73)])
    assert column_by_key(stays.stays(visits_df), "person_id", "los_hours") == {
        0: 23,
        1: -23,
        2: 48,
    }


def test_category_applies_from_first_diagnosis_date(spark):
    visits_df = make_visits_df(
        spark, [(10.5, 11), (20, 21)], [(10.5, 11)], [(10.5, 11)]
    )
    conditions_df = diagnosed(
        spark,
        *[(0, HF_CODE, -900), (0, OTHER_HF_CODE, 5), (0, COPD_CODE, 15)],
        *[(1, HF_CODE, 10), (2, HF_CODE, 11), (2, COPD_CODE, None)],
    )
    flags_df = stays.readmission_flags_by_condition(
        visits_df, categorize_conditions(conditions_df)
    )
    actual = index_by_key(flags_df, "visit_occurrence_id", "hrrp_category")
    expected = {(0, "HF"): 1, (1, "COPD"): 0, (10, "HF"): 0}
    assert {key: row["readmitted_30d"] for key, row in actual.items()} == expected


def test_rate_is_null_without_admissions_and_zero_without_readmissions(spark):
    diagnoses_df = categorize_conditions(diagnosed(spark, (0, HF_CODE)))
    (row,) = rows_of(
        rates.pivot_baselines(
            rates.baseline(make_visits_df(spark, [(1, 2)]), diagnoses_df)
        )
    )
    assert (row["hf_index"], row["hf_rate"], row["ami_index"], row["ami_rate"]) == (
        1,
        0,
        0,
        None,
    )


def test_episode_gap_is_measured_from_latest_discharge(spark):
    timeline = [
        (0, 100),
        (10, 11, EMERGENCY, 2),
        (130, 131, EMERGENCY, None),
        (161 + SECOND, 162),
    ]
    episodes = index_by_key(
        stays.readmission_episodes(make_visits_df(spark, timeline)), "first_visit_id"
    )
    counts = {
        visit_id: (row["stay_count"], row["hospital_count"])
        for visit_id, row in episodes.items()
    }
    assert counts == {0: (3, 2), 3: (1, 1)}


def test_err_of_exactly_one_clears_alert(spark):
    discharges = [make_visit(n, n, 0, 1 if n < 4 else 40) for n in range(25)]
    flags_df = make_df(spark, "visit_occurrence", discharges).selectExpr(
        "*", "'Pneumonia' AS hrrp_category", "int(person_id < 4) AS readmitted_30d"
    )
    alerts = index_by_key(rates.err_alerts(flags_df), "month")
    assert {month: (row["direction"], row["err"]) for month, row in alerts.items()} == {
        date(2021, 1, 1): ("raised", 6.25),
        date(2021, 2, 1): ("cleared", 1.0),
    }


def test_next_admission_rate_counts_overlaps_and_uses_calendar_days(spark):
    visits_df = make_visits_df(
        spark,
        [(0, 5), (2, 3)],
        [(0, 1), (31.9, 33)],
        [(0, 1), (32, 33)],
        [(0, None), (1, 2)],
        [(0, 1), (2, 3, EMERGENCY)],
    )
    assert rows_of(population.next_admission_rate(visits_df)) == [
        {"total_discharges": 9, "readmissions_30d": 2, "readmission_rate_pct": 22.2}
    ]


def test_features_do_not_leak_future_data(spark):
    outpatient_visits = [
        (start, None, OUTPATIENT) for start in (35 - SECOND, 35, 400 - SECOND, 400, 401)
    ]
    visits_df = make_visits_df(spark, [(400, 401.01), *outpatient_visits])
    conditions_df = diagnosed(
        spark,
        (0, "a", 1),
        (0, "a", 2),
        (0, "b", 400),
        (0, "c", 401),
        (0, None, 1),
        (0, "d", None),
    )
    person_df = make_df(spark, "person", [{"person_id": 0, "year_of_birth": 1950}])
    (row,) = rows_of(features.readmission_features(person_df, visits_df, conditions_df))
    assert (row["prior_visits_1yr"], row["total_conditions"]) == (2, 2)
    assert (row["age"], row["length_of_stay"], row["readmitted_30d"]) == (72, 1, 0)
