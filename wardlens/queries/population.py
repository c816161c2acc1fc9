"""Patient population queries covering demographics, visits, diagnoses and medications."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import associations, population
from wardlens.sources.datasets import read_table, read_tables

AS_OF_YEAR = 2025


def get_demographics(
    spark: SparkSession, dataset: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return patient counts and age statistics by gender."""
    return population.demographics(read_table(spark, dataset, "person"), as_of_year)


def age_distribution(
    spark: SparkSession, dataset: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Count patients in each of four age groups."""
    return population.age_distribution(read_table(spark, dataset, "person"), as_of_year)


def get_visit_type_distribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Return visit counts, distinct patient counts and mean length of stay by visit type."""
    return population.visit_type_distribution(
        read_table(spark, dataset, "visit_occurrence")
    )


def monthly_visit_volume(spark: SparkSession, dataset: str) -> DataFrame:
    """Count total, inpatient and emergency visits by month."""
    return population.monthly_visit_volume(
        read_table(spark, dataset, "visit_occurrence")
    )


def next_admission_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the simple 30-day readmission rate by comparing each inpatient visit to the next."""
    return population.next_admission_rate(
        read_table(spark, dataset, "visit_occurrence")
    )


def readmission_by_age(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the simple 30-day readmission rate by age at admission."""
    return population.readmission_by_age(
        *read_tables(spark, dataset, "visit_occurrence", "person")
    )


def get_condition_prevalence(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 diagnoses by distinct patient count."""
    tables = read_tables(spark, dataset, "condition_occurrence", "person")
    return population.condition_prevalence(*tables)


def get_condition_frequency(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 diagnoses by occurrence count."""
    return population.condition_frequency(_read_conditions(spark, dataset))


def get_approx_condition_prevalence(spark: SparkSession, dataset: str) -> DataFrame:
    """Return approximate distinct patient counts per diagnosis, by onset year and overall."""
    return population.approx_condition_prevalence(_read_conditions(spark, dataset))


def get_top_medications(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 drugs by prescription count."""
    return population.top_medications(read_table(spark, dataset, "drug_exposure"))


def get_polypharmacy_distribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Count patients by the number of distinct drugs they were ever prescribed."""
    return population.polypharmacy(read_table(spark, dataset, "drug_exposure"))


def comorbidity_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 pairs of co-occurring diagnoses by patient count."""
    return associations.comorbidity_pairs(_read_conditions(spark, dataset))


def comorbidity_sets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all frequent itemsets of co-occurring diagnoses."""
    return associations.comorbidity_sets(_read_conditions(spark, dataset))


def drug_condition_lift(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the drug-diagnosis co-occurrence matrix with lift scores for drug safety review."""
    tables = read_tables(
        spark, dataset, "drug_exposure", "condition_occurrence", "person"
    )
    return associations.drug_condition_lift(*tables)


def _read_conditions(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "condition_occurrence")
