"""Queries that build, refresh and validate OMOP tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import deployment
from wardlens.jobs import omop as jobs
from wardlens.operators import fhir, omop, vocabulary
from wardlens.operators.vocabulary import CODINGS, ConceptMap
from wardlens.plans.frames import run_concurrently
from wardlens.plans.scratch import create_scratch_dir
from wardlens.sources.datasets import read_messages, read_table, read_tables


def omop_person(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR patients to the OMOP ``person`` table."""
    return omop.person(_read_current_resources(spark, dataset, "Patient"))


def omop_observation_period(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each patient's observation period, from the earliest to the latest encounter."""
    return omop.observation_period(omop_visit_occurrence(spark, dataset))


def omop_visit_occurrence(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR encounters to the OMOP ``visit_occurrence`` table."""
    return omop.visit_occurrence(_read_current_resources(spark, dataset, "Encounter"))


def omop_condition_occurrence(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR conditions to the OMOP ``condition_occurrence`` table."""
    return omop.condition_occurrence(
        *_read_resources_and_concepts(spark, dataset, "Condition")
    )


def omop_procedure_occurrence(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR procedures to the OMOP ``procedure_occurrence`` table."""
    return omop.procedure_occurrence(
        *_read_resources_and_concepts(spark, dataset, "Procedure")
    )


def omop_drug_exposure(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR medication requests to the OMOP ``drug_exposure`` table."""
    return omop.drug_exposure(
        *_read_resources_and_concepts(spark, dataset, "MedicationRequest")
    )


def omop_measurement(spark: SparkSession, dataset: str) -> DataFrame:
    """Map numeric FHIR observations to the OMOP ``measurement`` table."""
    return omop.measurement(
        *_read_resources_and_concepts(spark, dataset, "Observation")
    )


def omop_observation(spark: SparkSession, dataset: str) -> DataFrame:
    """Map non-numeric FHIR observations to the OMOP ``observation`` table."""
    return omop.observation(
        *_read_resources_and_concepts(spark, dataset, "Observation")
    )


def omop_death(spark: SparkSession, dataset: str) -> DataFrame:
    """Map deceased FHIR patients to the OMOP ``death`` table."""
    return omop.death(_read_current_resources(spark, dataset, "Patient"))


def immunization_concepts(spark: SparkSession, dataset: str) -> DataFrame:
    """Map FHIR immunizations to standard vaccine concepts."""
    return omop.immunization_concepts(
        *_read_resources_and_concepts(spark, dataset, "Immunization")
    )


def omop_deploy(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish all nine OMOP tables from the raw feed and return summary statistics for each."""
    return deployment.deploy_omop(spark, dataset, create_scratch_dir(spark))


def omop_incremental_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the feed in three incremental loads and return all rows of the nine OMOP tables."""
    return deployment.refresh_omop(spark, dataset, create_scratch_dir(spark), loads=3)


def patient_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the feed's patients into the stored ``person`` records and return the merged table."""
    return jobs.upsert_patients(spark, dataset, create_scratch_dir(spark))


def omop_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Register the stored OMOP tables for SQL queries and summarize their contents."""
    return jobs.open_omop(spark, dataset, jobs.WAREHOUSE_TABLES)


def omop_integrity_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return records that violate OMOP primary key, person foreign key or date order constraints."""
    return jobs.audit_integrity(spark, dataset, create_scratch_dir(spark))


def concept_mapping(spark: SparkSession, dataset: str) -> DataFrame:
    """Map each stored diagnosis, prescription and lab value to its standard concept."""
    return jobs.map_concepts(spark, dataset, create_scratch_dir(spark))


def unmapped_codes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the source codes with no concept mapping, ranked by affected record count."""
    concept_map_df, *coded_dfs = read_tables(spark, dataset, "concept_map", *CODINGS)
    return vocabulary.unmapped_codes(
        dict(zip(CODINGS, coded_dfs)), ConceptMap(concept_map_df)
    )


def omop_eras(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return each patient's condition and drug eras."""
    return jobs.publish_eras(spark, dataset, create_scratch_dir(spark))


def omop_characterization(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each concept's annual prevalence among patients observed that year, by gender and age."""
    return jobs.characterize(spark, dataset, create_scratch_dir(spark))


def _read_current_resources(
    spark: SparkSession, dataset: str, resource_type: str
) -> DataFrame:
    return fhir.parse_current_resources(read_messages(spark, dataset), resource_type)


def _read_resources_and_concepts(
    spark: SparkSession, dataset: str, resource_type: str
) -> list:
    return run_concurrently(
        spark,
        lambda: _read_current_resources(spark, dataset, resource_type),
        lambda: ConceptMap(read_table(spark, dataset, "concept_map")),
    )
