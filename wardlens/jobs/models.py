"""Jobs that train the clinical models, save them by name, and publish their scores.

Each ``train_*`` function writes a feature table and a model to a store; the caller must commit.
Each ``*_scores`` function depends only on that store, so it can be called in the same run or a
later one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models import forecast, mortality, readmission, segments
from wardlens.models.logistic import LogisticModel
from wardlens.models.segments import SegmentModel
from wardlens.operators import (
    associations,
    features,
    fhir,
    labs,
    omop,
    stays,
    targeting,
)
from wardlens.operators.categories import categorize_conditions
from wardlens.plans.frames import (
    latest_per_key,
    get_shuffle_partitions,
    run_concurrently,
    union_by_name,
)
from wardlens.plans.scratch import checkpoint, scratch_scope, checkpoint_to_parquet
from wardlens.sources.catalog import register_function, register_views
from wardlens.sources.datasets import (
    enforce_schema,
    read_messages,
    read_table,
    read_tables,
)
from wardlens.sources.flat_tables import QUARANTINE_TABLE
from wardlens.sources.store import Store, publish_table

STAY_TABLES = ("person", "visit_occurrence", "condition_occurrence")
READMISSION_FEATURES = "readmission_features"
PATIENT_FEATURES = "patient_features"
MORTALITY_FEATURES = "mortality_features"
DRUG_CONDITION_MATRIX = "drug_condition_matrix"
FEED_SCORES = "feed_patient_scores"
PROJECTED_RATIOS = "projected_err"
PROJECTED_ALERTS = "projected_err_alerts"

# Patient features are computed as of this date; the mortality model trains on the prior full year.
AS_OF = date(2025, 1, 1)
MORTALITY_AS_OF = date(2024, 1, 1)


@scratch_scope()
def train_readmission_model(store: Store, dataset: str) -> DataFrame:
    """Fit and save the readmission model, and return its coefficients."""
    stay_features = features.readmission_features(
        *read_tables(store.spark, dataset, *STAY_TABLES)
    )
    model = readmission.fit(store.replace(READMISSION_FEATURES, stay_features))
    return model.save(store, readmission.MODEL_NAME)


def readmission_scores(store: Store) -> DataFrame:
    """Score the stored stay features with the saved readmission model."""
    model = LogisticModel.load(store, readmission.MODEL_NAME)
    return readmission.score(model, store.read(READMISSION_FEATURES))


@scratch_scope()
def train_mortality_model(
    store: Store, dataset: str, as_of: date = MORTALITY_AS_OF
) -> DataFrame:
    """Fit and save the model of one-year mortality from ``as_of``, and return its coefficients."""
    *stay_tables, death = read_tables(store.spark, dataset, *STAY_TABLES, "death")
    cohort = mortality.build_cohort(
        features.patient_features(*stay_tables, None, as_of), death, as_of
    )
    model = mortality.fit(store.replace(MORTALITY_FEATURES, cohort))
    return model.save(store, mortality.MODEL_NAME)


def mortality_scores(store: Store) -> DataFrame:
    """Score the stored cohort with the saved mortality model."""
    model = LogisticModel.load(store, mortality.MODEL_NAME)
    return mortality.score(model, store.read(MORTALITY_FEATURES))


@scratch_scope()
def train_segment_model(store: Store, dataset: str, as_of: date = AS_OF) -> DataFrame:
    """Fit and save the patient segment model with its feature scaling, and return the centroids."""
    tables = read_tables(store.spark, dataset, *STAY_TABLES, "drug_exposure")
    patient_features = store.replace(
        PATIENT_FEATURES, features.patient_features(*tables, as_of)
    )
    return segments.fit(patient_features).save(store)


def segment_scores(store: Store) -> DataFrame:
    """Return the stored patient features with the segment assigned by the saved model."""
    return SegmentModel.load(store).assign(store.read(PATIENT_FEATURES))


def train_forecast_model(store: Store, dataset: str) -> DataFrame:
    """Fit and save a forecast model for each common lab test, and return the model table."""
    series = labs.lab_monthly_series(read_table(store.spark, dataset, "measurement"))
    return store.replace(forecast.MODEL_NAME, forecast.fit(series))


def forecast_scores(store: Store) -> DataFrame:
    """Forecast the next twelve months with each saved lab model."""
    return forecast.predict(store.read(forecast.MODEL_NAME))


@scratch_scope()
def deploy_models(
    spark: SparkSession,
    dataset: str,
    target: str,
    as_of: date = AS_OF,
    mortality_as_of: date = MORTALITY_AS_OF,
) -> DataFrame:
    """Train the clinical models concurrently and publish them with their scores in one commit.

    Each model's scores are written to ``<model>_scores``. Returns one row per model with its
    training and output row counts; both are 0 if it had no training data.
    """
    store = Store(spark, target)

    def write_scores(
        name: str, model_type: str, training_count: DataFrame, scores: DataFrame
    ) -> DataFrame:
        training_rows = F.zeroifnull(training_count.scalar())
        return _build_training_summary(
            name, model_type, training_rows, store.replace(f"{name}_scores", scores)
        )

    def deploy_readmission() -> DataFrame:
        training_count = train_readmission_model(store, dataset).agg(
            F.max("training_rows")
        )
        scores = readmission.assign_risk_tiers(readmission_scores(store))
        return write_scores(
            readmission.MODEL_NAME, "logistic_regression", training_count, scores
        )

    def deploy_mortality() -> DataFrame:
        training_count = train_mortality_model(store, dataset, mortality_as_of).agg(
            F.max("training_rows")
        )
        return write_scores(
            mortality.MODEL_NAME,
            "logistic_regression",
            training_count,
            mortality_scores(store),
        )

    def deploy_segments() -> DataFrame:
        training_count = train_segment_model(store, dataset, as_of).agg(
            F.max("training_rows")
        )
        return write_scores(
            segments.MODEL_NAME,
            "k_means",
            training_count,
            segment_scores(store).drop("age"),
        )

    def deploy_forecast() -> DataFrame:
        training_count = train_forecast_model(store, dataset).agg(
            F.sum("training_rows")
        )
        return write_scores(
            forecast.MODEL_NAME, "arima", training_count, forecast_scores(store)
        )

    def deploy_lift_matrix() -> DataFrame:
        tables = read_tables(
            spark, dataset, "drug_exposure", "condition_occurrence", "person"
        )
        lift = store.replace(
            DRUG_CONDITION_MATRIX, associations.drug_condition_lift(*tables)
        )
        return _build_training_summary(DRUG_CONDITION_MATRIX, "view", F.lit(None), lift)

    summaries = run_concurrently(
        spark,
        deploy_readmission,
        deploy_mortality,
        deploy_segments,
        deploy_forecast,
        deploy_lift_matrix,
    )
    store.commit()
    return union_by_name(summaries)


@scratch_scope()
def score_dataset(
    spark: SparkSession,
    dataset: str,
    target: str,
    model_store: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score a dataset's stays and living patients with deployed models, without retraining.

    Publishes ``stay_scores`` and ``patient_scores``, and returns the latter: each patient's
    segment and one-year mortality risk from ``as_of``. A score is null if its model wasn't fitted.
    """
    models = Store(spark, model_store)
    store = Store(spark, target)
    *stay_tables, drugs, death = read_tables(
        spark, dataset, *STAY_TABLES, "drug_exposure", "death"
    )
    readmission_model = LogisticModel.load(models, readmission.MODEL_NAME)
    stay_scores = readmission.score(
        readmission_model, features.readmission_features(*stay_tables)
    )
    patient_scores = mortality.filter_alive_on(
        features.patient_features(*stay_tables, drugs, as_of), death, as_of
    ).select(
        "person_id",
        "age",
        *segments.COUNT_FEATURES,
        F.expr(SegmentModel.load(models).formula()).alias("segment_id"),
        LogisticModel.load(models, mortality.MODEL_NAME).risk().alias("mortality_risk"),
    )
    written = store.replace_all(
        {
            "stay_scores": readmission.assign_risk_tiers(stay_scores),
            "patient_scores": patient_scores,
        }
    )
    store.commit()
    return written["patient_scores"]


@scratch_scope()
def score_feed(
    spark: SparkSession,
    dataset: str,
    target: str,
    model_store: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the living patients in raw FHIR messages with pretrained models.

    Publishes the quarantine table and one row per patient with their count features as of
    ``as_of``, mortality risk, segment, and the readmission risk of their most recently ended stay.
    A score is null if the patient's age is unknown or its model wasn't fitted.
    """
    models = Store(spark, model_store)
    store = Store(spark, target)
    parsed = fhir.parse_messages(read_messages(spark, dataset))
    parsed = checkpoint_to_parquet(fhir.nullify_valid_payloads(parsed))
    resources, readmission_model, mortality_model, segment_model, _ = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(fhir.select_current_versions(parsed)),
        lambda: LogisticModel.load(models, readmission.MODEL_NAME),
        lambda: LogisticModel.load(models, mortality.MODEL_NAME),
        lambda: SegmentModel.load(models),
        lambda: store.replace(QUARANTINE_TABLE, fhir.quarantine(parsed)),
    )
    living_patients = omop.person(resources.filter(F.col("end_time").isNull()))
    encounters = omop.visit_occurrence(resources)
    conditions = omop.condition_occurrence(resources)
    stay_tables = (
        living_patients,
        enforce_schema(encounters, "visit_occurrence"),
        conditions,
    )

    completed_stays = stays.filter_acute_visits(encounters).filter(
        F.col(stays.END).isNotNull()
    )
    last_stays = checkpoint(
        latest_per_key(completed_stays, stays.PATIENT_KEYS, [stays.END, "resource_id"])
    )
    stay_features = features.build_stay_features(
        enforce_schema(last_stays, "visit_occurrence"), *stay_tables
    )
    risks = readmission.with_readmission_risk(readmission_model, stay_features).select(
        "person_id", "readmission_risk"
    )
    scores = (
        features.patient_features(*stay_tables, omop.drug_exposure(resources), as_of)
        .join(living_patients, "person_id")
        .join(last_stays, "person_id", "left")
        .join(risks, "person_id", "left")
        .select(
            F.col("person_source_value").alias("patient_id"),
            "age",
            *segments.COUNT_FEATURES,
            mortality_model.risk().alias("mortality_risk"),
            F.when(F.col("age").isNotNull(), F.expr(segment_model.formula())).alias(
                "segment_id"
            ),
            F.col("resource_id").alias("last_stay_id"),
            "readmission_risk",
            readmission.risk_tier(F.col("readmission_risk")).alias("risk_tier"),
        )
    )
    written = store.replace(FEED_SCORES, scores)
    store.commit()
    return written


def open_models(spark: SparkSession, model_store: str) -> None:
    """Register a model store's tables as views and its models as SQL functions of their features.

    For example: ``SELECT mortality_risk(age, total_conditions, total_visits) FROM ...``.
    """
    store = Store(spark, model_store)
    register_views({name: store.read(name) for name in store.names()})
    for name, model_class, feature_names in (
        (readmission.MODEL_NAME, LogisticModel, readmission.TERMS),
        (mortality.MODEL_NAME, LogisticModel, mortality.TERMS),
        (segments.MODEL_NAME, SegmentModel, segments.COUNT_FEATURES),
    ):
        if name in store:
            register_function(
                spark, name, feature_names, model_class.load(store, name).formula()
            )


@scratch_scope()
def validate_readmission_model(
    spark: SparkSession, dataset: str, target: str
) -> DataFrame:
    """Cross-validate the readmission model by patient, and return each stay's held-out risk.

    Evaluation metrics are written to ``fold_metrics`` and ``tier_calibration``.
    """
    store = Store(spark, target)
    stay_features = checkpoint(
        features.readmission_features(*read_tables(spark, dataset, *STAY_TABLES))
    )
    held_out = store.replace(
        "held_out_risks", readmission.cross_validate(stay_features)
    )
    store.replace_all(
        {
            "fold_metrics": readmission.fold_metrics(held_out),
            "tier_calibration": readmission.tier_calibration(held_out),
        }
    )
    store.commit()
    return held_out


def scored_admissions(
    spark: SparkSession, dataset: str, model_store: str | None = None
) -> DataFrame:
    """Return the index admissions by category with their readmission risk.

    The model is loaded from ``model_store`` if given, otherwise fitted on all stays in the dataset.
    """
    person, visits, conditions = read_tables(spark, dataset, *STAY_TABLES)
    diagnoses = categorize_conditions(conditions)
    stay_features = checkpoint(
        features.build_flagged_stay_features(person, visits, conditions, diagnoses)
    )
    if model_store:
        model = LogisticModel.load(Store(spark, model_store), readmission.MODEL_NAME)
    else:
        model = readmission.fit(stay_features)
    return stays.category_admissions(
        readmission.with_readmission_risk(model, stay_features)
    )


@scratch_scope()
def publish_worklists(
    spark: SparkSession,
    dataset: str,
    target: str,
    size: int = 25,
    model_store: str | None = None,
) -> DataFrame:
    """Publish and return the care worklists, partitioned by hospital."""
    admissions = scored_admissions(spark, dataset, model_store)
    worklists = targeting.care_worklist(
        admissions, read_table(spark, dataset, "death"), size
    )
    # The worklists are so small that Spark would otherwise write thousands of partition
    # directories from a single task.
    repartitioned = worklists.repartition(
        get_shuffle_partitions(spark), F.xxhash64("hospital_id")
    )
    return publish_table(
        target, "care_worklists", repartitioned, partition_by=["hospital_id"]
    )


@scratch_scope()
def publish_projected_alerts(
    spark: SparkSession,
    dataset: str,
    target: str,
    model_store: str,
    threshold: float = 1.0,
) -> DataFrame:
    """Flag months in which a hospital's projected excess readmission ratio crosses a threshold.

    Discharges whose readmission window is still open contribute the risk predicted by the saved
    model. Publishes the alerts and the ratios for all months, and returns the ratios.
    """
    store = Store(spark, target)
    admissions = scored_admissions(spark, dataset, model_store)
    ratios = store.replace(
        PROJECTED_RATIOS, targeting.projected_err(admissions, threshold)
    )
    store.replace(PROJECTED_ALERTS, ratios.filter(F.col("direction").isNotNull()))
    store.commit()
    return ratios


def _build_training_summary(
    name: str, model_type: str, training_rows: Column, output_df: DataFrame
) -> DataFrame:
    return output_df.agg(F.count("*").alias("output_rows")).select(
        F.lit(name).alias("model_name"),
        F.lit(model_type).alias("model_type"),
        training_rows.cast("bigint").alias("training_rows"),
        "output_rows",
    )
