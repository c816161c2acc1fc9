"""Check risk-adjusted ratios, targets and worklists against plain Python on synthetic data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.helpers import (
    SKEW_SETTINGS,
    assert_same_rows,
    index_by_key,
    rows_of,
    run_sql,
    settings,
)
from wardlens.jobs import models as jobs
from wardlens.operators import targeting
from wardlens.program import HRRP
from wardlens.queries.readmissions_sql import READMISSION_FLAGS_BY_CONDITION
from wardlens.sources.store import Store

CATEGORIES = {category.name: category for category in HRRP.categories}
RISK_COLUMN = "readmission_risk"


@pytest.fixture(scope="module")
def admissions():
    """Generate scored admissions, with hospital 9 exactly at the national rate.

    Risks are multiples of 1/8, so that their sums produce exact ties.
    """
    rng = random.Random(8)
    cases = [(9, "Pneumonia", int(i < 4)) for i in range(25)]
    for _ in range(600):
        hospital = rng.choice([1, 1, 1, 2, 3, 4, None])
        readmitted = rng.random() < (0.9 if hospital == 4 else 0.22)
        cases.append((hospital, rng.choice(HRRP.names[:3]), int(readmitted)))
    return [
        {
            "visit_occurrence_id": visit_id,
            "person_id": rng.randrange(60),
            "hospital_id": hospital,
            "hrrp_category": category,
            "readmitted_30d": flag,
            RISK_COLUMN: rng.choice([None, *(eighths / 8 for eighths in range(8))]),
        }
        for visit_id, (hospital, category, flag) in enumerate(cases)
    ]


@pytest.fixture(scope="module")
def table(spark, admissions):
    return spark.createDataFrame(pa.Table.from_pylist(admissions))


@pytest.fixture(params=[{}, SKEW_SETTINGS], ids=["plain", "skewed"])
def either_plan(request, spark):
    with settings(spark, request.param):
        yield


def summarize_cohorts(admissions):
    """Yield (key, size, readmissions, expected count, scored rows) per hospital and category."""
    cohorts = defaultdict(list)
    for row in admissions:
        if row["hospital_id"] is not None:
            cohorts[row["hospital_id"], row["hrrp_category"]].append(row)
    for (hospital, category), rows in cohorts.items():
        expected = len(rows) * Fraction(str(CATEGORIES[category].national_rate))
        scored = [row for row in rows if row[RISK_COLUMN] is not None]
        key = {"hospital_id": hospital, "hrrp_category": category}
        yield key, len(rows), sum(
            row["readmitted_30d"] for row in rows
        ), expected, scored


def test_risk_adjusted_ratios(table, admissions):
    expected = []
    for key, *_, scored in summarize_cohorts(admissions):
        observed, risk = (
            sum(row[name] for row in scored) for name in ("readmitted_30d", RISK_COLUMN)
        )
        metrics = {
            "observed": observed,
            "expected": risk,
            "adjusted_err": observed / risk,
        }
        expected.append({**key, "index_admissions": len(scored), **metrics})
    assert_same_rows(targeting.risk_adjusted_err(table), expected)


def test_intervention_targets(table, admissions, either_plan):
    targets = []
    for key, size, readmitted, expected, scored in summarize_cohorts(admissions):
        excess, prevented = readmitted - expected, 0.0
        ranked = sorted(
            scored, key=lambda row: (-row[RISK_COLUMN], row["visit_occurrence_id"])
        )
        for rank, row in enumerate(ranked, start=1):
            if prevented >= excess:
                break
            prevented += row[RISK_COLUMN] / 2
            targets.append(
                {
                    **key,
                    "target_rank": rank,
                    "visit_occurrence_id": row["visit_occurrence_id"],
                    "index_admissions": size,
                    "readmitted": readmitted,
                    "excess": float(excess),
                    RISK_COLUMN: row[RISK_COLUMN],
                    "prevented": prevented,
                    "target_err": max(0, readmitted - prevented) / float(expected),
                    "excess_removed": prevented >= excess,
                }
            )
    hospitals_on_target = {
        row["hospital_id"] for row in targets if row["excess_removed"]
    }
    assert 1 in hospitals_on_target and 4 not in hospitals_on_target
    assert_same_rows(targeting.intervention_targets(table), targets)


def test_care_worklist(spark, table, admissions, either_plan):
    exposures = defaultdict(list)
    for key, _, readmitted, expected, scored in summarize_cohorts(admissions):
        cost = CATEGORIES[key["hrrp_category"]].readmission_cost
        for row in scored:
            if readmitted > expected and row["person_id"] >= 10:
                exposures[key["hospital_id"], row["person_id"]].append(
                    (row[RISK_COLUMN], cost)
                )
    impact = {
        key: sum(risk * cost for risk, cost in pairs)
        for key, pairs in exposures.items()
    }
    expected_rows, ranks = [], Counter()
    for hospital, person in sorted(impact, key=lambda key: (-impact[key], key)):
        ranks[hospital] += 1
        expected_rows.append(
            {
                "hospital_id": hospital,
                "person_id": person,
                "worklist_rank": ranks[hospital],
                "exposure_rows": len(exposures[hospital, person]),
                "max_risk": max(exposures[hospital, person])[0],
                "financial_impact": impact[hospital, person],
            }
        )
    death = make_df(
        spark, "death", [{"person_id": person_id} for person_id in range(10)]
    )
    worklists = targeting.care_worklist(table, death, size=7)
    assert_same_rows(
        worklists, [row for row in expected_rows if row["worklist_rank"] <= 7]
    )


def test_segment_rates(spark, table, admissions):
    segments = spark.range(40).selectExpr("id AS person_id", "id % 5 + 1 AS segment_id")
    rates = targeting.segment_readmission_rates(table, segments)
    flags = defaultdict(list)
    for row in admissions:
        segment = row["person_id"] % 5 + 1 if row["person_id"] < 40 else 0
        for key in ((segment, row["hrrp_category"]), row["hrrp_category"]):
            flags[key].append(row["readmitted_30d"])
    actual = index_by_key(rates, "segment_id", "hrrp_category")
    assert len(actual) == 18
    for key, row in actual.items():
        cohort, overall = flags[key], flags[key[1]]
        expected = [
            len(cohort),
            sum(cohort),
            sum(cohort) / len(cohort),
            len(overall),
            sum(overall),
        ]
        assert list(row.values())[2:] == expected


def test_admissions_use_stored_scores_and_worklists_are_partitioned(
    spark, small_dataset, tmp_path
):
    model_store = Store(spark, tmp_path / "models")
    jobs.train_readmission_model(model_store, small_dataset)
    model_store.commit()
    risks = index_by_key(jobs.readmission_scores(model_store), "visit_occurrence_id")
    expected = [
        {**row, RISK_COLUMN: risks.get(row["visit_occurrence_id"], {}).get(RISK_COLUMN)}
        for row in rows_of(run_sql(small_dataset, READMISSION_FLAGS_BY_CONDITION))
    ]
    scored = jobs.scored_admissions(spark, small_dataset, model_store.root.uri)
    assert_same_rows(scored.select(*expected[0]), expected)

    worklist_rows = rows_of(
        jobs.publish_worklists(spark, small_dataset, tmp_path / "lists")
    )
    partitions = {
        path.name for path in (tmp_path / "lists").glob("data/*/hospital_id=*")
    }
    assert (
        partitions
        == {f"hospital_id={row['hospital_id']}" for row in worklist_rows}
        != set()
    )
