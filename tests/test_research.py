"""Tests for eras and yearly prevalence, hand-computed on synthetic records."""

from tests.builders import (
    make_diagnosis,
    make_measurement,
    date_at_day,
    make_prescription,
    make_visit,
    write_dataset,
)
from tests.helpers import rows_of
from wardlens.jobs import omop as jobs

CONCEPTS = [
    {"vocabulary": vocabulary, "code": code, "concept_id": concept_id}
    for vocabulary, code, concept_id in [
        ("SNOMED", "a", 5),
        ("SNOMED", "b", 5),
        ("RxNorm", "a", 8),
    ]
]


def test_eras_merge_records_within_gap_of_latest_end_date(spark, tmp_path):
    intervals = [
        ("a", 0, 100),
        ("b", 10, 11),
        ("a", 130, None),
        ("a", 162, 0),
        ("b", 162, 9000),
    ]
    conditions = [
        {
            **make_diagnosis(condition_id, 1, code, start),
            "condition_end_date": date_at_day(end),
        }
        for condition_id, (code, start, end) in enumerate(intervals)
    ]
    excluded = [
        make_diagnosis(7, None, "a"),
        make_diagnosis(8, 1, "unmapped"),
        make_diagnosis(9, 1, "a", None),
    ]
    dataset = write_dataset(
        tmp_path / "in",
        condition_occurrence=[*conditions, *conditions, *excluded],
        drug_exposure=[make_prescription(1, 2, "a", 3)],
        concept_map=CONCEPTS,
    )
    eras = rows_of(jobs.publish_eras(spark, dataset, tmp_path / "out", database="eras"))
    assert sorted(tuple(row.values()) for row in eras) == [
        ("condition_era", 1, 5, date_at_day(0), date_at_day(131), 3),
        ("condition_era", 1, 5, date_at_day(162), date_at_day(9000), 2),
        ("drug_era", 2, 8, date_at_day(3), date_at_day(4), 1),
    ]
    jobs.publish_eras(spark, dataset, tmp_path / "out", gap_days=31, database="eras")
    for session, table in (
        (spark, "condition_era"),
        (spark.newSession(), "eras.condition_era"),
    ):
        assert [row.record_count for row in session.table(table).collect()] == [5]


def test_prevalence_counts_only_known_persons_within_observation_periods(
    spark, tmp_path
):
    birth_years = {1: 1980, 2: 1975, 3: None, 4: 1980}
    dataset = write_dataset(
        tmp_path / "in",
        person=[
            {"person_id": person_id, "year_of_birth": year}
            for person_id, year in birth_years.items()
        ],
        visit_occurrence=[
            *(make_visit(n, n, 10, 400) for n in (1, 2, 3, 9)),
            make_visit(4, 4, 20, 10),
        ],
        condition_occurrence=[
            *[make_diagnosis(1, 1, "a", 10)] * 2,
            make_diagnosis(2, 1, "b", 20),
            make_diagnosis(3, 2, "a", 9),
            make_diagnosis(4, 4, "a", 15),
            make_diagnosis(5, 9, "a", 15),
        ],
        measurement=[make_measurement(1, "unmapped", 1.0, 400, person_id=3)],
        concept_map=CONCEPTS,
    )
    profile = rows_of(jobs.characterize(spark, dataset, tmp_path / "out"))
    assert sorted(tuple(row.values()) for row in profile) == [
        ("condition_occurrence", 5, 2021, None, 4, 2, 1, 2, 0.5),
        ("measurement", 0, 2022, None, None, 1, 1, 1, 1.0),
    ]
