"""Run the streaming jobs on Parquet files that arrive in a landing directory.

Each function accepts two keyword arguments: ``files_per_batch`` limits the micro-batch size, and
``interval`` (e.g. ``"1 minute"``) keeps the job running until it is stopped. Without an interval,
the job processes all available files and returns its output table.
"""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.jobs.models import STAY_TABLES
from wardlens.operators.categories import categorize_conditions
from wardlens.plans.scratch import scratch_scope
from wardlens.sources import flat_tables
from wardlens.sources.datasets import read_table, read_tables
from wardlens.sources.store import Store
from wardlens.sources.streams import stream_table
from wardlens.streaming import fhir_feed, visit_feed


def ingest_messages(
    spark: SparkSession, landing: str, target: str, **pace: Any
) -> DataFrame:
    """Incrementally update the flattened FHIR tables from incoming messages."""
    store = _run_stream(
        spark, landing, "fhir_messages", target, fhir_feed.ingest_messages, **pace
    )
    return flat_tables.read_resources(store).select(*flat_tables.MAIN_COLUMNS)


def track_visit_volume(
    spark: SparkSession, landing: str, target: str, **pace: Any
) -> DataFrame:
    """Incrementally update monthly visit counts from incoming FHIR messages."""
    store = _run_stream(
        spark, landing, "fhir_messages", target, fhir_feed.track_visit_volume, **pace
    )
    return store.read(fhir_feed.VISIT_VOLUME_TABLE)


def flag_abnormal_labs(
    spark: SparkSession, landing: str, target: str, dataset: str, **pace: Any
) -> DataFrame:
    """Flag incoming FHIR lab results that are outliers from the dataset's population mean."""
    measurements = read_table(spark, dataset, "measurement")
    start = partial(fhir_feed.flag_abnormal_labs, measurements=measurements)
    return _run_stream(spark, landing, "fhir_messages", target, start, **pace).read(
        fhir_feed.LAB_ALERTS_TABLE
    )


def track_readmissions(
    spark: SparkSession, landing: str, target: str, **pace: Any
) -> DataFrame:
    """Incrementally update index admissions and their readmission flags from incoming visits."""
    store = _run_stream(
        spark,
        landing,
        "visit_occurrence",
        target,
        visit_feed.track_readmissions,
        **pace
    )
    return store.read(visit_feed.INDEX_ADMISSIONS_TABLE)


def monitor_err(
    spark: SparkSession, landing: str, target: str, dataset: str, **pace: Any
) -> DataFrame:
    """Monitor excess readmission ratios for incoming visits, using the dataset's diagnoses."""
    diagnoses = categorize_conditions(
        read_table(spark, dataset, "condition_occurrence")
    )
    start = partial(visit_feed.monitor_err, diagnoses=diagnoses)
    store = _run_stream(spark, landing, "visit_occurrence", target, start, **pace)
    return store.read(visit_feed.ERR_RATIOS_TABLE)


def score_discharges(
    spark: SparkSession,
    landing: str,
    target: str,
    dataset: str,
    model_store: str,
    **pace: Any
) -> DataFrame:
    """Score incoming discharges with a saved model, using the dataset's patient histories."""
    person, stored_visits, conditions = read_tables(spark, dataset, *STAY_TABLES)
    start = partial(
        visit_feed.score_discharges,
        person=person,
        stored_visits=stored_visits,
        conditions=conditions,
        model_store=model_store,
    )
    store = _run_stream(spark, landing, "visit_occurrence", target, start, **pace)
    return store.read(visit_feed.DISCHARGE_SCORES_TABLE)


@scratch_scope()
def _run_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    target: str,
    start: Callable[..., StreamingQuery],
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Store:
    stream_df = stream_table(spark, landing, table, files_per_batch)
    start(stream_df, target=target, interval=interval).awaitTermination()
    return Store(spark, target)
