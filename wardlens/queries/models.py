"""Queries that train the clinical models on a dataset and report on their scores."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import models as jobs
from wardlens.jobs.models import STAY_TABLES
from wardlens.models import hierarchical, mortality, readmission, segments
from wardlens.operators import features, stays, targeting
from wardlens.operators.categories import categorize_conditions
from wardlens.plans.frames import map_concurrently
from wardlens.plans.scratch import create_scratch_dir
from wardlens.queries.readmissions import readmission_flags_by_condition
from wardlens.sources.datasets import read_table, read_tables
from wardlens.sources.store import Store


def clinical_models_deploy(spark: SparkSession, dataset: str) -> DataFrame:
    """Train, save and score all five clinical models, and summarize the published output."""
    return jobs.deploy_models(spark, dataset, create_scratch_dir(spark))


def readmission_features(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each stay's demographics, comorbidities, visit history and readmission label."""
    return features.readmission_features(*read_tables(spark, dataset, *STAY_TABLES))


def readmission_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Train the 30-day readmission model and return its stored coefficients."""
    store = _train_models(spark, dataset, jobs.train_readmission_model)
    return store.read(readmission.MODEL_NAME).withColumnRenamed(
        "positive_rows", "readmitted_rows"
    )


def readmission_risk_tiers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each stay's readmission risk and tier, sorted by descending risk."""
    store = _train_models(spark, dataset, jobs.train_readmission_model)
    return readmission.sort_by_risk_desc(
        readmission.assign_risk_tiers(jobs.readmission_scores(store))
    )


def high_risk_patients(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the stays in the highest risk tier, with their model features."""
    store = _train_models(spark, dataset, jobs.train_readmission_model)
    return readmission.select_high_risk_stays(jobs.readmission_scores(store))


def readmission_model_validation(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each stay's out-of-sample risk, from a model trained without that patient."""
    return jobs.validate_readmission_model(spark, dataset, create_scratch_dir(spark))


def patient_features(
    spark: SparkSession, dataset: str, as_of: date = jobs.AS_OF
) -> DataFrame:
    """Return each patient's age, condition burden, drug count and visit count."""
    tables = read_tables(spark, dataset, *STAY_TABLES, "drug_exposure")
    return features.patient_features(*tables, as_of)


def mortality_risk(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each living patient's one-year mortality risk and observed outcome."""
    return jobs.mortality_scores(
        _train_models(spark, dataset, jobs.train_mortality_model)
    )


def mortality_benchmarks(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each hospital's observed deaths with its risk-adjusted expected deaths."""
    scores_df = mortality_risk(spark, dataset)
    visits_df = read_table(spark, dataset, "visit_occurrence")
    return mortality.benchmark_hospitals(scores_df, visits_df, jobs.MORTALITY_AS_OF)


def patient_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each patient to a segment by utilization, condition burden and polypharmacy."""
    return _score_segments(spark, dataset).drop("age")


def segment_profiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the size and mean feature values of each patient segment."""
    return segments.summarize_segments(_score_segments(spark, dataset))


def segment_readmission_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down each category's readmissions by patient segment."""
    flags_df = readmission_flags_by_condition(spark, dataset)
    return targeting.segment_readmission_rates(
        flags_df, _score_segments(spark, dataset)
    )


def risk_adjusted_err(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the risk-adjusted excess readmission ratio (ERR) by hospital and category."""
    return targeting.risk_adjusted_err(jobs.scored_admissions(spark, dataset))


def hierarchical_err(spark: SparkSession, dataset: str) -> DataFrame:
    """Return predicted-to-expected readmission ratios using risk factors and shrunken hospital effects."""
    person_df, visits_df, conditions_df = read_tables(spark, dataset, *STAY_TABLES)
    diagnoses_df = categorize_conditions(conditions_df)
    features_df = features.build_flagged_stay_features(
        person_df, visits_df, conditions_df, diagnoses_df
    )
    return hierarchical.hierarchical_err(stays.category_admissions(features_df))


def intervention_targets(
    spark: SparkSession, dataset: str, effectiveness: float = 0.5
) -> DataFrame:
    """Return the fewest high-risk admissions a hospital must target to eliminate excess readmissions."""
    return targeting.intervention_targets(
        jobs.scored_admissions(spark, dataset), effectiveness
    )


def care_worklist(spark: SparkSession, dataset: str, size: int = 25) -> DataFrame:
    """Return the living patients who contribute most to each hospital's penalty exposure."""
    return jobs.publish_worklists(spark, dataset, create_scratch_dir(spark), size)


def projected_err_alerts(
    spark: SparkSession, dataset: str, threshold: float = 1.0
) -> DataFrame:
    """Return each hospital's monthly ERRs and alerts, using predicted risk for open discharges."""
    models_uri = _train_models(spark, dataset, jobs.train_readmission_model).root.uri
    return jobs.publish_projected_alerts(
        spark, dataset, create_scratch_dir(spark), models_uri, threshold
    )


def fhir_to_risk_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score the living patients in the raw feed with models trained on the stored OMOP tables."""
    trainers = (
        jobs.train_readmission_model,
        jobs.train_mortality_model,
        jobs.train_segment_model,
    )
    models_uri = _train_models(spark, dataset, *trainers).root.uri
    return jobs.score_feed(spark, dataset, create_scratch_dir(spark), models_uri)


def _train_models(
    spark: SparkSession, dataset: str, *trainers: Callable[..., DataFrame]
) -> Store:
    store = Store(spark, create_scratch_dir(spark))
    map_concurrently(spark, lambda train: train(store, dataset), trainers)
    store.commit()
    return store


def _score_segments(spark: SparkSession, dataset: str) -> DataFrame:
    return jobs.segment_scores(_train_models(spark, dataset, jobs.train_segment_model))
