"""Predicting 30-day readmission from age, sex, length of stay, comorbidities and visit history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.concepts import MALE
from wardlens.functions.labels import first_match
from wardlens.models.logistic import LogisticModel, compress_to_weighted_rows
from wardlens.plans.frames import map_concurrently
from wardlens.plans.groups import RegularGroups, apply_per_group, sum_before

MODEL_NAME = "readmission_predictor"
TERMS = ["age", "male", "length_of_stay", "total_conditions", "prior_visits_1yr"]
LABEL = "readmitted_30d"

# Exclusive lower bounds of the High and Medium risk tiers.
HIGH_RISK = 0.7
MEDIUM_RISK = 0.3

_SMALLEST_PROBABILITY = 1e-15


def prepare_model_input(features: DataFrame) -> DataFrame:
    """Filter to stays with a known age and add the derived model terms."""
    return _with_model_terms(features.filter(F.col("age").isNotNull()))


def fit(features: DataFrame) -> LogisticModel:
    """Fit the model to all of ``readmission_features``."""
    return LogisticModel.fit(
        compress_to_weighted_rows(prepare_model_input(features), [*TERMS, LABEL]),
        TERMS,
        LABEL,
    )


def risk_tier(risk: Column) -> Column:
    """Bucket ``risk`` into High, Medium or Low; null if the risk is null."""
    return first_match(
        [
            (risk > HIGH_RISK, "High"),
            (risk > MEDIUM_RISK, "Medium"),
            (risk.isNotNull(), "Low"),
        ]
    )


def with_readmission_risk(model: LogisticModel, features: DataFrame) -> DataFrame:
    """Add ``readmission_risk``, which is null for stays that the model can't score."""
    return _with_model_terms(features).withColumn("readmission_risk", model.risk())


def score(model: LogisticModel, features: DataFrame) -> DataFrame:
    """Add ``readmission_risk`` and ``risk_tier``, keeping only stays with a known age.

    Returns no rows if the model is unfitted.
    """
    eligible = features.filter(F.col("age").isNotNull() & F.lit(model.is_fitted))
    return with_readmission_risk(model, eligible).withColumn(
        "risk_tier", risk_tier(F.col("readmission_risk"))
    )


def assign_risk_tiers(scored: DataFrame) -> DataFrame:
    """Select each scored stay's risk, tier and observed outcome."""
    return scored.select(
        "visit_occurrence_id", "person_id", "readmission_risk", "risk_tier", LABEL
    )


def sort_by_risk_desc(scored: DataFrame) -> DataFrame:
    """Sort by descending risk. The visit id breaks ties, which also avoids partition skew."""
    return scored.orderBy(F.desc("readmission_risk"), "visit_occurrence_id")


def select_high_risk_stays(
    scored: DataFrame, threshold: float = HIGH_RISK
) -> DataFrame:
    """Return the stays with risk above ``threshold`` and their risk factors, highest risk first."""
    return sort_by_risk_desc(
        scored.filter(F.col("readmission_risk") > threshold)
    ).select("visit_occurrence_id", "person_id", "readmission_risk", *TERMS[2:])


def cross_validate(features: DataFrame, num_folds: int = 5) -> DataFrame:
    """Compute each stay's ``held_out_risk`` with a model trained on the other folds.

    Folds are assigned by a hash of the patient id, so that one patient's stays can't leak between
    the training and test sets. The risk is null if the training folds don't contain both classes.
    """
    fold = F.col("fold")
    model_input = prepare_model_input(features).withColumn(
        "fold", F.pmod(F.xxhash64("person_id"), num_folds) + 1
    )
    weighted_df = compress_to_weighted_rows(model_input, ["fold", *TERMS, LABEL])
    fold_ids = range(1, num_folds + 1)
    models = map_concurrently(
        features.sparkSession,
        lambda fold_id: LogisticModel.fit(
            weighted_df.filter(fold != fold_id), TERMS, LABEL
        ),
        fold_ids,
    )
    risk = first_match(
        [(fold == fold_id, model.risk()) for fold_id, model in zip(fold_ids, models)]
    )
    return model_input.select(
        "visit_occurrence_id", "person_id", LABEL, fold, risk.alias("held_out_risk")
    )


def fold_metrics(held_out: DataFrame) -> DataFrame:
    """Compute each fold's log loss and exact ROC AUC, with ties counted as half."""
    risk = F.col("held_out_risk")
    positives = F.col("readmitted")
    negatives = F.col("others")
    counts_by_risk = (
        held_out.filter(risk.isNotNull())
        .groupBy("fold", risk)
        .agg(F.sum(LABEL).alias("readmitted"), F.sum(1 - F.col(LABEL)).alias("others"))
    )

    def add_cumulative_negatives(groups: RegularGroups) -> DataFrame:
        return groups.running(
            groups.rows_of(counts_by_risk), [risk], others_below=sum_before(negatives)
        )

    def neg_log(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(_SMALLEST_PROBABILITY)))

    num_stays = F.sum(positives + negatives)
    total_loss = F.sum(positives * neg_log(risk) + negatives * neg_log(1 - risk))
    concordant_pairs = F.sum(positives * (F.col("others_below") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        apply_per_group(counts_by_risk, ["fold"], add_cumulative_negatives)
        .groupBy("fold")
        .agg(
            num_stays.alias("stays"),
            F.sum(positives).alias("readmitted"),
            (total_loss / num_stays).alias("log_loss"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        )
    )


def tier_calibration(held_out: DataFrame) -> DataFrame:
    """Compare predicted and observed readmissions in each tier of held-out risk."""
    risk = F.col("held_out_risk")
    return (
        held_out.filter(risk.isNotNull())
        .groupBy(risk_tier(risk).alias("risk_tier"))
        .agg(
            F.count("*").alias("stays"),
            F.sum(risk).alias("predicted"),
            F.sum(LABEL).alias("observed"),
        )
    )


def _with_model_terms(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "male", F.col("gender_concept_id").eqNullSafe(MALE).cast("bigint")
    )
