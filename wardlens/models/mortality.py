"""Predicting one-year mortality from age, condition burden and utilization."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import date_literal
from wardlens.models.logistic import LogisticModel, compress_to_weighted_rows
from wardlens.plans.frames import latest_per_key

MODEL_NAME = "mortality_risk"
TERMS = ["age", "total_conditions", "total_visits"]
LABEL = "died"


def filter_alive_on(
    patient_features: DataFrame, death: DataFrame, as_of: date
) -> DataFrame:
    """Return the persons known to be alive on ``as_of``, with their ``death_date`` if any.

    ``patient_features`` must be computed as of the same date. Persons with an undated death record
    (possibly already deceased) or without a positive age (possibly not yet born) are excluded.
    """
    deaths = death.select("person_id", "death_date", F.lit(True).alias("deceased"))
    return (
        patient_features.filter(F.col("age") > 0)
        .join(deaths, "person_id", "left")
        .filter(
            F.col("deceased").isNull() | (F.col("death_date") >= date_literal(as_of))
        )
        .drop("deceased")
    )


def build_cohort(
    patient_features: DataFrame, death: DataFrame, as_of: date
) -> DataFrame:
    """Return the persons alive on ``as_of``, labeled by whether they died within a year."""
    within_a_year = F.col("death_date") < F.add_months(date_literal(as_of), 12)
    died = F.when(within_a_year, 1).otherwise(0).cast("bigint")
    return filter_alive_on(patient_features, death, as_of).select(
        "person_id", *TERMS, died.alias(LABEL)
    )


def fit(cohort: DataFrame) -> LogisticModel:
    """Fit the model on the full output of ``build_cohort``."""
    return LogisticModel.fit(
        compress_to_weighted_rows(cohort, [*TERMS, LABEL]), TERMS, LABEL
    )


def score(model: LogisticModel, persons: DataFrame) -> DataFrame:
    """Add ``mortality_risk`` to each person. Returns no rows if the model is unfitted."""
    return persons.filter(F.lit(model.is_fitted)).withColumn(
        "mortality_risk", model.risk()
    )


def benchmark_hospitals(scored: DataFrame, visits: DataFrame, as_of: date) -> DataFrame:
    """Compare observed and expected deaths for each hospital.

    Each person is attributed to the hospital of their latest visit before ``as_of`` with a non-null
    ``hospital_id``. Persons without such a visit are grouped under a null hospital.
    """
    order_cols = ["visit_start_date", "visit_occurrence_id"]
    prior_visits = visits.filter(
        F.col("hospital_id").isNotNull()
        & (F.col("visit_start_date") < date_literal(as_of))
    )
    latest_visits = latest_per_key(
        prior_visits.select("person_id", "hospital_id", *order_cols),
        ["person_id"],
        order_cols,
    )
    return (
        scored.join(latest_visits, "person_id", "left")
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("patient_count"),
            F.sum(LABEL).alias("observed_deaths"),
            F.sum("mortality_risk").alias("expected_deaths"),
        )
        .withColumn(
            "mortality_ratio", F.try_divide("observed_deaths", "expected_deaths")
        )
    )
