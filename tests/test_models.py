"""Check fitted models against NumPy reference fits, simulated effects and held-out patients."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_measurement, make_visit, write_dataset
from tests.helpers import assert_same_rows, column_by_key, index_by_key, rows_of
from wardlens.jobs import models as jobs
from wardlens.models import hierarchical, mortality, readmission, segments
from wardlens.models.logistic import LogisticModel
from wardlens.sources.store import Store


@pytest.fixture(scope="module")
def deployment(spark, dataset, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("models"))
    return index_by_key(
        jobs.deploy_models(spark, dataset, target), "model_name"
    ), Store(spark, target)


def to_matrix(rows, columns):
    return np.array([[row[column] for column in columns] for row in rows], dtype=float)


def log_loss(labels, risks):
    return -np.mean(np.log(np.where(labels == 1, risks, 1 - risks)))


def reference_logistic_risks(features, labels):
    design = np.c_[np.ones(len(labels)), features]
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        risks = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (risks * (1 - risks)) @ design
        weights += np.linalg.solve(hessian, design.T @ (labels - risks))
    return risks


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
    for _ in range(50):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def make_synthetic_stays(spark, size, seed=0, **overrides):
    """Generate stays whose readmission log-odds rise with age and prior visits, plus ``effect``."""
    rng = np.random.default_rng(seed)
    age = rng.integers(20, 90, size)
    visits = rng.poisson(2, size)
    log_odds = -3.5 + 0.02 * age + 0.4 * visits + overrides.pop("effect", 0)
    columns = {
        "visit_occurrence_id": np.arange(size),
        "person_id": np.arange(size) // 2,
        "age": age,
        "gender_concept_id": rng.choice([8507, 8532], size),
        "length_of_stay": rng.integers(0, 9, size),
        "total_conditions": rng.poisson(3, size),
        "prior_visits_1yr": visits,
        "readmitted_30d": (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype(int),
    }
    return spark.createDataFrame(pa.table(columns | overrides))


def patients(spark, points):
    columns = dict(zip(segments.COUNT_FEATURES, map(list, zip(*points))))
    return spark.createDataFrame(pa.table({"age": [50] * len(points), **columns}))


def test_deployment_summary_matches_stored_row_counts(deployment):
    summary, store = deployment
    assert len(summary) == 5
    for name, row in summary.items():
        table = name if row["model_type"] == "view" else f"{name}_scores"
        assert row["output_rows"] == store.read(table).count() > 0
    assert summary["drug_condition_matrix"]["training_rows"] is None
    assert (
        summary["mortality_risk"]["training_rows"]
        == summary["mortality_risk"]["output_rows"]
    )


def test_stored_models_reproduce_published_scores(deployment):
    _, store = deployment
    recomputed = {
        "readmission_predictor": readmission.assign_risk_tiers(
            jobs.readmission_scores(store)
        ),
        "mortality_risk": jobs.mortality_scores(store),
        "patient_segments": jobs.segment_scores(store).drop("age"),
        "lab_trend_forecast": jobs.forecast_scores(store),
    }
    for name, scores_df in recomputed.items():
        assert_same_rows(scores_df, store.read(f"{name}_scores"))


def test_score_dataset_uses_deployed_models(spark, dataset, deployment, tmp_path):
    model_store = deployment[1]
    scored_df = jobs.score_dataset(
        spark, dataset, tmp_path, model_store.root.uri, jobs.MORTALITY_AS_OF
    )
    published_df = model_store.read("mortality_risk_scores").drop("died")
    assert_same_rows(scored_df.select(*published_df.columns), published_df)
    assert {row["segment_id"] for row in rows_of(scored_df)} == {1, 2, 3, 4, 5}
    stays_df = Store(spark, tmp_path).read("stay_scores")
    assert_same_rows(stays_df, model_store.read("readmission_predictor_scores"))


def test_stored_models_can_be_called_from_sql(spark, deployment):
    jobs.open_models(spark, deployment[1].root.uri)
    mismatches_sql = """
        SELECT person_id FROM mortality_risk_scores
        WHERE mortality_risk(age, total_conditions, total_visits) IS DISTINCT FROM mortality_risk
        UNION ALL
        SELECT person_id FROM patient_segments_scores
        WHERE patient_segments(total_conditions, total_medications, total_visits)
            IS DISTINCT FROM segment_id"""
    assert spark.sql(mismatches_sql).count() == 0
    assert 0 < spark.sql("SELECT readmission_predictor(70, 1, 4, 3, 2)").first()[0] < 1


@pytest.mark.parametrize(
    ("scores", "model", "risk"),
    [
        (jobs.readmission_scores, readmission, "readmission_risk"),
        (jobs.mortality_scores, mortality, "mortality_risk"),
    ],
)
def test_logistic_models_converge_to_maximum_likelihood(
    deployment, scores, model, risk
):
    matrix = to_matrix(
        rows_of(scores(deployment[1])), [risk, model.LABEL, *model.TERMS]
    )
    assert matrix[:, 0] == pytest.approx(
        reference_logistic_risks(matrix[:, 2:], matrix[:, 1]), abs=5e-4
    )


def test_high_risk_stays_match_top_tier_from_stored_coefficients(deployment):
    store = deployment[1]
    weights = column_by_key(store.read(readmission.MODEL_NAME), "term", "coefficient")
    scored_df = jobs.readmission_scores(store)
    stays = rows_of(readmission.sort_by_risk_desc(scored_df))
    log_odds = to_matrix(stays, readmission.TERMS) @ [
        weights[term] for term in readmission.TERMS
    ]
    risks = [row["readmission_risk"] for row in stays]
    assert risks == pytest.approx(1 / (1 + np.exp(-log_odds - weights["intercept"])))
    assert risks == sorted(risks, reverse=True)

    high_risk_ids = [
        row["visit_occurrence_id"]
        for row in rows_of(readmission.select_high_risk_stays(scored_df))
    ]
    assert high_risk_ids == [
        row["visit_occurrence_id"] for row in stays if row["risk_tier"] == "High"
    ]
    assert high_risk_ids


def test_segment_cost_is_close_to_best_kmeans_restart(deployment):
    rows = rows_of(jobs.segment_scores(deployment[1]))
    counts = to_matrix(rows, segments.COUNT_FEATURES)
    assignments = to_matrix(rows, ["segment_id"])[:, 0] - 1
    points = (counts - counts.mean(axis=0)) / counts.std(axis=0)
    centroids = np.array([points[assignments == k].mean(axis=0) for k in range(5)])
    distances = squared_distances(points, centroids)
    rng = np.random.default_rng(0)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    cost = distances[np.arange(len(rows)), assignments.astype(int)].sum()
    assert cost <= 1.15 * min(reference_kmeans_cost(points, rng) for _ in range(20))


def test_profiles_report_per_segment_averages(deployment):
    segmented_df = jobs.segment_scores(deployment[1])
    persons = rows_of(segmented_df)
    profiles = rows_of(segments.summarize_segments(segmented_df))
    assert profiles == sorted(profiles, key=lambda row: -row["patient_count"])
    for profile in profiles:
        members = [row for row in persons if row["segment_id"] == profile["segment_id"]]
        avg_age, avg_visits = to_matrix(members, ["age", "total_visits"]).mean(axis=0)
        assert profile["patient_count"] == len(members)
        assert (
            abs(profile["avg_age"] - avg_age) <= 0.5
            and abs(profile["avg_visits"] - avg_visits) <= 0.05
        )


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_segment_count_equals_distinct_points_up_to_k(spark, distinct):
    points = [(0, 7, 0)] * 50 + [(n, 7, 10**n) for n in range(1, distinct)]
    persons_df = patients(spark, points)
    segment_ids = {
        row["segment_id"]
        for row in rows_of(segments.fit(persons_df).assign(persons_df))
    }
    assert segment_ids == set(range(1, min(distinct, 5) + 1))


def test_segments_are_independent_of_partitioning(spark):
    persons_df = patients(spark, np.random.default_rng(2).poisson(4, (800, 3)).tolist())
    assert segments.fit(persons_df.repartition(7)) == segments.fit(
        persons_df.coalesce(1)
    )


def test_models_without_training_data_do_not_block_deployment(spark, tmp_path):
    dataset = write_dataset(
        tmp_path / "in",
        person=[{"person_id": 1, "year_of_birth": None}],
        visit_occurrence=[make_visit(1, 1, 0, 1)],
        measurement=[make_measurement(1, "a", 5.0)],
    )
    summary = index_by_key(
        jobs.deploy_models(spark, dataset, tmp_path / "out"), "model_name"
    )
    assert {
        name: (row["training_rows"], row["output_rows"])
        for name, row in summary.items()
    } == {
        "readmission_predictor": (0, 0),
        "mortality_risk": (0, 0),
        "patient_segments": (0, 0),
        "lab_trend_forecast": (1, 12),
        "drug_condition_matrix": (None, 0),
    }


def test_single_class_returns_empty_model_and_separable_fit_stays_finite(spark):
    stays_df = make_synthetic_stays(spark, 200).withColumn("length_of_stay", F.lit(3))
    assert (
        readmission.fit(stays_df.withColumn("readmitted_30d", F.lit(1)))
        == LogisticModel()
    )

    separable_df = stays_df.withColumn(
        "readmitted_30d", (F.col("age") > 60).cast("bigint")
    )
    scored_rows = rows_of(
        readmission.score(readmission.fit(separable_df), separable_df)
    )
    assert (
        log_loss(*to_matrix(scored_rows, ["readmitted_30d", "readmission_risk"]).T)
        < 0.005
    )


def test_risk_tier_lower_bounds_are_exclusive(spark):
    expected = {0.3: "Low", 0.3001: "Medium", 0.7: "Medium", 0.7001: "High", None: None}
    risks_df = spark.createDataFrame(pa.table({"risk": list(expected)}))
    tiered_df = risks_df.withColumn("tier", readmission.risk_tier(F.col("risk")))
    assert column_by_key(tiered_df, "risk", "tier") == expected


def test_cross_validation_does_not_leak_held_out_labels(spark):
    stays_df = make_synthetic_stays(spark, 1500)
    baseline = rows_of(readmission.cross_validate(stays_df))
    assert len({(row["person_id"], row["fold"]) for row in baseline}) == 750
    first_fold = [row for row in baseline if row["fold"] == 1]
    assert 0.1 < len(first_fold) / len(baseline) < 0.3

    in_first_fold = F.col("person_id").isin([row["person_id"] for row in first_fold])
    label = F.when(in_first_fold, 1).otherwise(F.col("readmitted_30d"))
    altered_df = readmission.cross_validate(
        stays_df.withColumn("readmitted_30d", label)
    )
    risks = column_by_key(
        altered_df.filter("fold = 1"), "visit_occurrence_id", "held_out_risk"
    )
    assert risks == pytest.approx(
        {r["visit_occurrence_id"]: r["held_out_risk"] for r in first_fold}
    )


def test_validation_reports_log_loss_auc_and_calibration(spark, dataset, tmp_path):
    held_out = rows_of(jobs.validate_readmission_model(spark, dataset, tmp_path))
    store = Store(spark, tmp_path)
    metrics = index_by_key(store.read("fold_metrics"), "fold")
    assert sorted(metrics) == [1, 2, 3, 4, 5]
    for fold, fold_metrics in metrics.items():
        fold_rows = [row for row in held_out if row["fold"] == fold]
        labels, risks = to_matrix(fold_rows, ["readmitted_30d", "held_out_risk"]).T
        auc = np.mean(np.sign(risks[labels == 1][:, None] - risks[labels == 0]) + 1) / 2
        assert fold_metrics["roc_auc"] == pytest.approx(auc) and auc > 0.6
        assert fold_metrics["log_loss"] == pytest.approx(log_loss(labels, risks))
    tiers = to_matrix(
        rows_of(store.read("tier_calibration")), ["stays", "predicted", "observed"]
    )
    assert tiers[:, 0].sum() == len(held_out)
    assert tiers[:, 1].sum() == pytest.approx(tiers[:, 2].sum(), rel=0.05)


def test_mortality_cohort_and_hospital_benchmarks(spark):
    as_of = date(2024, 1, 1)
    death_dates = {
        1: None,
        2: date(2023, 12, 31),
        3: as_of,
        4: date(2024, 12, 31),
        5: date(2025, 1, 1),
    }
    death_df = make_df(
        spark,
        "death",
        [{"person_id": n, "death_date": d} for n, d in death_dates.items()],
    )
    features_df = spark.range(7).selectExpr(
        "id AS person_id", "id AS age", "0 total_conditions"
    )
    cohort_df = mortality.build_cohort(
        features_df.withColumn("total_visits", F.lit(0)), death_df, as_of
    )
    assert column_by_key(cohort_df, "person_id", "died") == {3: 1, 4: 1, 5: 0, 6: 0}

    visit_specs = [
        (3, 10, 1),
        (3, 10, 2),
        (3, 11, None),
        (4, 10, 2),
        (4, 1095, 1),
        (5, 9, 1),
    ]
    visits = [
        make_visit(n, person_id, day, day, hospital=hospital_id)
        for n, (person_id, day, hospital_id) in enumerate(visit_specs)
    ]
    scored_df = cohort_df.withColumn("mortality_risk", F.lit(0.25))
    ratios_df = mortality.benchmark_hospitals(
        scored_df, make_df(spark, "visit_occurrence", visits), as_of
    )
    assert column_by_key(ratios_df, "hospital_id", "mortality_ratio") == {
        2: 4.0,
        1: 0.0,
        None: 0.0,
    }


def test_hospital_effects_are_recovered_with_shrinkage(spark):
    rng = np.random.default_rng(4)
    true_effects = np.r_[rng.normal(0, 0.4, 60), 9.0]
    hospital_ids = np.r_[rng.integers(0, 60, 30_000), 60, 60]
    categories = ["tiny"] * 3 + ["HF"] * (len(hospital_ids) - 3)
    admissions_df = make_synthetic_stays(
        spark,
        len(hospital_ids),
        hospital_id=hospital_ids,
        hrrp_category=categories,
        effect=true_effects[hospital_ids],
    )
    rows = rows_of(hierarchical.hierarchical_err(admissions_df))
    assert all(0 < row["err"] < 5 for row in rows)
    *large_hospitals, small_outlier = sorted(
        (row for row in rows if row["hrrp_category"] == "HF"),
        key=lambda row: row["hospital_id"],
    )
    estimated_effects, observed, predicted = to_matrix(
        large_hospitals, ["hospital_effect", "observed", "predicted"]
    ).T
    assert np.corrcoef(estimated_effects, true_effects[:60])[0, 1] > 0.93
    assert small_outlier["effect_variance"] == pytest.approx(
        true_effects[:60].var(), rel=0.25
    )
    assert predicted.sum() == pytest.approx(observed.sum(), rel=0.001)
    assert small_outlier["observed"] == 2 and 1 < small_outlier["err"] < 1.4


def test_risk_adjustment_is_robust_to_extreme_feature_values(spark):
    stays_df = make_synthetic_stays(spark, 20_000).withColumn(
        "hrrp_category", F.lit("HF")
    )
    case_mix_df = stays_df.withColumn(
        "hospital_id", F.least("prior_visits_1yr", F.lit(5))
    )
    outliers_df = stays_df.filter("visit_occurrence_id < 10000").withColumns(
        {
            "hospital_id": F.col("visit_occurrence_id") % 6,
            "prior_visits_1yr": F.lit(200_000),
            "readmitted_30d": F.lit(1),
        }
    )
    ratios_df = hierarchical.hierarchical_err(case_mix_df.unionByName(outliers_df))
    assert all(abs(row["hospital_effect"]) < 0.15 for row in rows_of(ratios_df))
