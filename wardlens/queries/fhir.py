"""Queries on the raw FHIR feed."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import fhir as jobs
from wardlens.operators import fhir
from wardlens.plans.scratch import checkpoint, create_scratch_dir
from wardlens.sources import ndjson
from wardlens.sources.datasets import read_messages, read_table


def fhir_flatten(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten the messages into the eight resource tables and return all stored resources."""
    return jobs.flatten_messages(spark, dataset, create_scratch_dir(spark))


def fhir_ndjson_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the messages as NDJSON, load the files, and return line counts by outcome."""
    scratch_dir = create_scratch_dir(spark)
    ndjson.write_export(
        read_table(spark, dataset, "fhir_messages"), f"{scratch_dir}/export"
    )
    return jobs.load_export(spark, f"{scratch_dir}/export", f"{scratch_dir}/loaded")


def fhir_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the messages that fail validation, each with its rejection reason."""
    return jobs.quarantine_messages(spark, dataset, create_scratch_dir(spark))


def fhir_current_resources(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each resource's latest version, handling duplicate, corrected and late messages."""
    return fhir.summarize_resource_history(read_messages(spark, dataset))


def fhir_patient_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each patient's demographics, race and first address."""
    messages_df = read_messages(spark, dataset)
    return fhir.build_patient_table(
        fhir.parse_current_resources(messages_df, "Patient")
    )


def fhir_report_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Explode diagnostic report results and join each to the latest version of its observation."""
    messages_df = read_messages(spark, dataset)
    resources_df = fhir.parse_current_resources(
        messages_df, "DiagnosticReport", "Observation"
    )
    return fhir.explode_report_results(checkpoint(resources_df))


def surrogate_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign stable 64-bit surrogate keys to all resources and patients, checking for collisions."""
    return jobs.assign_keys(spark, dataset, create_scratch_dir(spark))
