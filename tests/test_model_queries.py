"""Check every model-fitting query against NumPy reference models fitted on SQL query results."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows_of, run_sql
from tests.test_models import to_matrix
from wardlens.models import mortality, readmission, segments
from wardlens.program import HRRP
from wardlens.queries import all_queries, models_sql, omop_sql, readmissions_sql

CATEGORIES = {category.name: category for category in HRRP.categories}
MODEL_FITTING_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__.endswith(".models") and not hasattr(models_sql, name.upper())
]


@pytest.fixture(scope="module")
def result(spark, dataset):
    """Look up a query's rows by name. Queries run concurrently, as none saturates the machine."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: rows_of(query(spark, dataset)), all_queries()[name]
            )
            for name in [*MODEL_FITTING_QUERIES, "stream_discharge_risk"]
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def stays(dataset):
    """Return stays with a non-null age, scored by a Newton-Raphson logistic regression."""
    rows = with_derived_features(
        rows_of(run_sql(dataset, models_sql.READMISSION_FEATURES))
    )
    risks = fit_reference_model(rows, readmission.TERMS, readmission.LABEL)(rows)
    return {
        row["visit_occurrence_id"]: {**row, "risk": risk}
        for row, risk in zip(rows, risks)
    }


@pytest.fixture(scope="module")
def admissions(dataset, stays):
    """Group index admissions by hospital and category, adding the risk score where available."""
    groups = defaultdict(list)
    for row in rows_of(
        run_sql(dataset, readmissions_sql.READMISSION_FLAGS_BY_CONDITION)
    ):
        if row["hospital_id"] is not None:
            risk = stays.get(row["visit_occurrence_id"], {}).get("risk")
            groups[row["hospital_id"], row["hrrp_category"]].append(
                {**row, "risk": risk}
            )
    return groups


def with_derived_features(rows):
    rows_with_age = (row for row in rows if row["age"] is not None)
    return [{**row, "male": row["gender_concept_id"] == 8507} for row in rows_with_age]


def fit_reference_model(rows, terms, label):
    def build_design_matrix(samples):
        return np.c_[np.ones(len(samples)), to_matrix(samples, terms)]

    design, labels, weights = (
        build_design_matrix(rows),
        to_matrix(rows, [label])[:, 0],
        np.zeros(len(terms) + 1),
    )
    for _ in range(30):
        risks = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * risks * (1 - risks) @ design
        weights += np.linalg.solve(hessian, design.T @ (labels - risks))
    return lambda samples: (
        1 / (1 + np.exp(-build_design_matrix(samples) @ weights))
    ).tolist()


def index_column(rows, column, *keys):
    return {
        tuple(row[k] for k in keys) if keys[1:] else row[keys[0]]: row[column]
        for row in rows
    }


def approx(expected):
    return pytest.approx(expected, rel=1e-3, abs=1e-4)


def compute_excess_readmissions(admissions):
    """Yield (group, scored admissions, excess readmissions) for groups above the national rate."""
    for group, rows in admissions.items():
        expected = len(rows) * CATEGORIES[group[1]].national_rate
        if (excess := sum(row["readmitted_30d"] for row in rows) - expected) > 1e-9:
            yield group, [row for row in rows if row["risk"] is not None], excess


@pytest.mark.parametrize(
    ("name", "above"),
    [
        ("readmission_risk_tiers", -1),
        ("stream_discharge_risk", -1),
        ("high_risk_patients", 0.7),
    ],
)
def test_stay_risks(result, stays, name, above):
    expected = {
        visit_id: row["risk"] for visit_id, row in stays.items() if row["risk"] > above
    }
    assert index_column(
        result(name), "readmission_risk", "visit_occurrence_id"
    ) == approx(expected)


def test_readmission_model(result, stays):
    weights = index_column(result("readmission_model"), "coefficient", "term")
    rows = list(stays.values())
    log_odds = weights.pop("intercept") + to_matrix(rows, weights) @ list(
        weights.values()
    )
    assert 1 / (1 + np.exp(-log_odds)) == approx([row["risk"] for row in rows])


def test_readmission_model_validation(result, stays):
    folds = index_column(
        result("readmission_model_validation"), "fold", "visit_occurrence_id"
    )
    risks = index_column(
        result("readmission_model_validation"), "held_out_risk", "visit_occurrence_id"
    )
    train_rows = [row for visit_id, row in stays.items() if folds[visit_id] != 1]
    held_out_ids = [visit_id for visit_id in stays if folds[visit_id] == 1]
    predict = fit_reference_model(train_rows, readmission.TERMS, readmission.LABEL)
    assert [risks[visit_id] for visit_id in held_out_ids] == approx(
        predict([stays[visit_id] for visit_id in held_out_ids])
    )


def test_mortality_risk_and_benchmarks(result):
    persons = result("mortality_risk")
    hospitals = result("mortality_benchmarks")
    risks = fit_reference_model(persons, mortality.TERMS, mortality.LABEL)(persons)
    assert [row["mortality_risk"] for row in persons] == approx(risks)
    totals = to_matrix(
        hospitals, ["patient_count", "observed_deaths", "expected_deaths"]
    ).sum(axis=0)
    assert totals == approx(
        [len(persons), sum(row["died"] for row in persons), sum(risks)]
    )


def test_segment_queries_match_patient_features(result, dataset):
    segment_by_person = index_column(
        result("patient_segments"), "segment_id", "person_id"
    )
    features = rows_of(run_sql(dataset, models_sql.PATIENT_FEATURES))
    persons = [row for row in features if row["age"] is not None]
    assert segment_by_person.keys() == {row["person_id"] for row in persons}
    assert len(result("segment_profiles")) == 5
    for profile in result("segment_profiles"):
        members = [
            row
            for row in persons
            if segment_by_person[row["person_id"]] == profile["segment_id"]
        ]
        averages = [
            profile[name.replace("total", "avg")] for name in segments.COUNT_FEATURES
        ]
        assert profile["patient_count"] == len(members)
        assert averages == pytest.approx(
            to_matrix(members, segments.COUNT_FEATURES).mean(axis=0), abs=0.0501
        )

    flags = rows_of(run_sql(dataset, readmissions_sql.READMISSION_FLAGS_BY_CONDITION))
    expected = Counter(
        (segment_by_person.get(row["person_id"], 0), row["hrrp_category"])
        for row in flags
    )
    rates = result("segment_readmission_rates")
    assert (
        index_column(rates, "index_admissions", "segment_id", "hrrp_category")
        == expected
    )


def test_clinical_models_deploy(result, stays):
    row_counts = index_column(
        result("clinical_models_deploy"), "output_rows", "model_name"
    )
    assert row_counts[readmission.MODEL_NAME] == len(stays)
    for name in (mortality.MODEL_NAME, segments.MODEL_NAME):
        assert row_counts[name] == len(result(name))


def test_risk_adjusted_and_hierarchical_ratios(result, admissions):
    group_cols = "hospital_id", "hrrp_category"
    scored = {
        key: [row for row in rows if row["risk"]] for key, rows in admissions.items()
    }
    expected = {
        key: sum(row["risk"] for row in rows) for key, rows in scored.items() if rows
    }
    observed = {
        key: sum(row["readmitted_30d"] for row in scored[key]) for key in expected
    }
    assert index_column(result("risk_adjusted_err"), "expected", *group_cols) == approx(
        expected
    )
    assert index_column(result("hierarchical_err"), "observed", *group_cols) == observed
    predicted = sum(row["predicted"] for row in result("hierarchical_err"))
    assert predicted == pytest.approx(sum(observed.values()), rel=0.02)


def test_intervention_targets(result, admissions):
    expected = Counter()
    for group, rows, excess in compute_excess_readmissions(admissions):
        risk_reductions = sorted((row["risk"] / 2 for row in rows), reverse=True)
        expected[group] = sum(np.cumsum(risk_reductions) - risk_reductions < excess)
    targets = result("intervention_targets")
    assert (
        Counter((row["hospital_id"], row["hrrp_category"]) for row in targets)
        == expected
    )


def test_care_worklist(result, admissions):
    impacts = Counter()
    for (hospital, category), rows, _ in compute_excess_readmissions(admissions):
        cost = CATEGORIES[category].readmission_cost
        for row in rows:
            impacts[hospital, row["person_id"]] += row["risk"] * cost
    actual = index_column(
        result("care_worklist"), "financial_impact", "hospital_id", "person_id"
    )
    assert actual and actual == approx({key: impacts[key] for key in actual})


def test_projected_err_alerts(result, admissions):
    def get_month(row, offset_days):
        return (
            (row["visit_end_datetime"] + timedelta(offset_days)).date().replace(day=1)
        )

    expected, ratios = [], {}
    for (hospital, category), rows in admissions.items():
        national_rate, was_above = CATEGORIES[category].national_rate, False
        for month in sorted(
            {get_month(row, offset_days) for row in rows for offset_days in (0, 30)}
        ):
            discharged = [row for row in rows if get_month(row, 0) <= month]
            pending_risks = [
                row["risk"] or national_rate
                for row in discharged
                if get_month(row, 30) > month
            ]
            readmitted = sum(
                row["readmitted_30d"]
                for row in discharged
                if get_month(row, 30) <= month
            )
            ratios[hospital, category, month] = (
                (readmitted + sum(pending_risks)) / len(discharged) / national_rate
            )
            is_above = ratios[hospital, category, month] > 1 + 1e-9
            direction = (
                ["cleared", "raised"][is_above] if is_above != was_above else None
            )
            counts = len(discharged), len(pending_risks), readmitted
            expected.append((hospital, category, month, *counts, direction))
            was_above = is_above
    actual = result("projected_err_alerts")
    assert index_column(
        actual, "projected_err", "hospital_id", "hrrp_category", "month"
    ) == approx(ratios)
    exact_cols = [name for name in actual[0] if not name.startswith("projected")]
    assert Counter(
        tuple(row[name] for name in exact_cols) for row in actual
    ) == Counter(expected)


def test_fhir_to_risk_scores(result, dataset, stays):
    def query_fhir_feed(sql):
        names = ("person", "visit_occurrence", "condition_occurrence", "drug_exposure")
        table_ctes = (
            f"{name} AS (SELECT *, 0 AS hospital_id FROM omop_{name})"
            for name in names[1:]
        )
        ctes = ", ".join(
            [omop_sql.RELATION_CTES, "person AS (FROM omop_person)", *table_ctes]
        )
        return rows_of(run_sql(dataset, f"WITH {ctes} {sql}"))

    living_patients = query_fhir_feed(f"""
        SELECT person_source_value AS patient_id, f.* EXCLUDE (person_id)
        FROM ({models_sql.PATIENT_FEATURES}) f JOIN person USING (person_id)
        ANTI JOIN omop_death USING (person_id)""")
    last_stays = query_fhir_feed(
        f"""
        SELECT f.*, v.patient_id, resource_id FROM ({models_sql.READMISSION_FEATURES}) f
        SEMI JOIN person USING (person_id) ANTI JOIN omop_death USING (person_id)
        JOIN visit_occurrence v USING (visit_occurrence_id)
        QUALIFY row_number() OVER (
            PARTITION BY v.patient_id ORDER BY visit_end_datetime DESC, resource_id DESC) = 1"""
    )
    actual = result("fhir_to_risk_scores")
    assert_same_rows(
        [{name: row[name] for name in living_patients[0]} for row in actual],
        living_patients,
    )

    patients_with_age = [row for row in living_patients if row["age"] is not None]
    stays_with_age = with_derived_features(last_stays)
    mortality_risks = fit_reference_model(
        result("mortality_risk"), mortality.TERMS, mortality.LABEL
    )(patients_with_age)
    readmission_risks = fit_reference_model(
        [*stays.values()], readmission.TERMS, readmission.LABEL
    )(stays_with_age)
    for column, rows, risks in (
        ("mortality_risk", patients_with_age, mortality_risks),
        ("readmission_risk", stays_with_age, readmission_risks),
    ):
        scores = index_column(
            [row for row in actual if row[column] is not None], column, "patient_id"
        )
        assert scores == approx(
            {row["patient_id"]: risk for row, risk in zip(rows, risks)}
        )
    last_stay_ids = index_column(
        [row for row in actual if row["last_stay_id"]], "last_stay_id", "patient_id"
    )
    assert last_stay_ids == index_column(last_stays, "resource_id", "patient_id")
    assert all((row["segment_id"] is None) == (row["age"] is None) for row in actual)
