"""Queries for index admissions, readmission flags and readmission rates."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.penalties import read_baselines
from wardlens.operators import categories, rates, stays
from wardlens.operators.rates import HOSPITAL_KEYS, HOSPITAL_CATEGORY_KEYS
from wardlens.sources.datasets import read_table, read_tables


def get_condition_categories(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the diagnoses covered by the readmission program (HRRP), with their category."""
    return categories.categorize_conditions(
        read_table(spark, dataset, "condition_occurrence")
    )


def condition_categories_icd10(spark: SparkSession, dataset: str) -> DataFrame:
    """Map diagnoses to HRRP categories through the SNOMED to ICD-10 crosswalk."""
    tables = read_tables(spark, dataset, "condition_occurrence", "code_crosswalk")
    return categories.condition_categories_icd10(*tables)


def get_acute_visits(spark: SparkSession, dataset: str) -> DataFrame:
    """Return completed inpatient and emergency visits, with length of stay in hours."""
    return stays.stays(_visits(spark, dataset))


def get_condition_visits(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per stay and HRRP category that the patient was diagnosed in by admission."""
    return stays.condition_visits(*_read_visits_and_diagnoses(spark, dataset))


def get_index_admissions_all_cause(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the all-cause index admission cohort: stays that follow a washout period."""
    return stays.index_admissions(_visits(spark, dataset))


def index_admissions_by_condition(spark: SparkSession, dataset: str) -> DataFrame:
    """Return index admission cohorts by category, applying the washout period within each."""
    return stays.index_admissions(*_read_visits_and_diagnoses(spark, dataset))


def get_readmission_flags_all_cause(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all-cause index admissions with a 30-day readmission flag."""
    return stays.readmission_flags_all_cause(_visits(spark, dataset))


def readmission_flags_by_condition(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each category's index admissions with a 30-day readmission flag."""
    return stays.readmission_flags_by_condition(
        *_read_visits_and_diagnoses(spark, dataset)
    )


def get_readmission_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each hospital's all-cause readmission rate and mean length of stay."""
    return rates.readmission_summary(_visits(spark, dataset), HOSPITAL_KEYS)


def get_readmission_rates_by_condition(spark: SparkSession, dataset: str) -> DataFrame:
    """Return index admission counts and readmission rates by hospital and category."""
    return rates.explode_category_rates(
        read_baselines(spark, dataset, HOSPITAL_KEYS)
    ).select(
        *HOSPITAL_CATEGORY_KEYS, "index_admissions", "readmitted", "readmission_rate"
    )


def readmission_baseline(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row of all-cause and per-category metrics for the whole dataset."""
    return rates.pivot_baselines(read_baselines(spark, dataset))


def compare_rates_to_national(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each hospital's per-category readmission rates with the national rates."""
    return rates.rates_vs_national(
        read_baselines(spark, dataset, HOSPITAL_KEYS), HOSPITAL_KEYS
    )


def readmission_episodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Group each patient's admissions and subsequent readmissions into episodes."""
    return stays.readmission_episodes(_visits(spark, dataset))


def get_err_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the months in which a hospital's cumulative excess readmission ratio crosses 1."""
    return rates.err_alerts(readmission_flags_by_condition(spark, dataset))


def _visits(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "visit_occurrence")


def _read_visits_and_diagnoses(
    spark: SparkSession, dataset: str
) -> tuple[DataFrame, DataFrame]:
    visits, conditions = read_tables(
        spark, dataset, "visit_occurrence", "condition_occurrence"
    )
    return visits, categories.categorize_conditions(conditions)
