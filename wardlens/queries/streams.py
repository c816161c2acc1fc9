"""Queries that replay a stored table through a streaming job and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import streams as jobs
from wardlens.jobs.models import train_readmission_model
from wardlens.plans.scratch import create_scratch_dir
from wardlens.sources.datasets import read_table
from wardlens.sources.store import Store
from wardlens.sources.streams import write_batches


def run_fhir_stream_ingest(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay all FHIR messages and return the resulting flat FHIR tables."""
    return _replay(spark, dataset, "fhir_messages", jobs.ingest_messages)


def stream_visit_volume(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay all FHIR messages and return the monthly visit counts."""
    return _replay(spark, dataset, "fhir_messages", jobs.track_visit_volume)


def stream_abnormal_labs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return alerts for streamed lab results that are outliers from the stored population mean."""
    return _replay(spark, dataset, "fhir_messages", jobs.flag_abnormal_labs, dataset)


def run_stream_readmission_flags(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay all visits and return the index admissions with their readmission flags."""
    return _replay(spark, dataset, "visit_occurrence", jobs.track_readmissions)


def stream_err_monitor(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay all visits and return each hospital's excess readmission ratios and open alerts."""
    return _replay(spark, dataset, "visit_occurrence", jobs.monitor_err, dataset)


def stream_discharge_risk(spark: SparkSession, dataset: str) -> DataFrame:
    """Train and save a readmission model, then return its scores for the streamed discharges."""
    model_store = Store(spark, create_scratch_dir(spark))
    train_readmission_model(model_store, dataset)
    model_store.commit()
    job = jobs.score_discharges
    return _replay(
        spark, dataset, "visit_occurrence", job, dataset, model_store.root.uri
    )


def _replay(
    spark: SparkSession,
    dataset: str,
    table: str,
    job: Callable[..., DataFrame],
    *job_args: str,
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    files_per_batch = write_batches(
        read_table(spark, dataset, table), f"{scratch_dir}/landing"
    )
    return job(
        spark,
        f"{scratch_dir}/landing",
        f"{scratch_dir}/tables",
        *job_args,
        files_per_batch=files_per_batch,
    )
