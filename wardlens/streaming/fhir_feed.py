"""Streaming jobs that consume the FHIR message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators import fhir, labs, omop, population
from wardlens.operators.fhir import RESOURCE_KEY, VERSION_ORDER
from wardlens.plans.frames import latest_per_key, run_concurrently, union_by_name
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint
from wardlens.sources import flat_tables
from wardlens.sources.store import Store
from wardlens.streaming.batches import append_if_absent, start_foreach_batch_query

COUNTED_ENCOUNTERS_TABLE = "counted_encounters"
VISIT_VOLUME_TABLE = "monthly_visit_volume"
LAB_NORMS_TABLE = "lab_norms"
LAB_ALERTS_TABLE = "abnormal_lab_alerts"


def ingest_messages(
    messages: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert FHIR messages into the eight flat tables and update the quarantine table.

    A newer version replaces the entire row, and a late-arriving older version is ignored. The job
    can continue from tables built by the batch flattening job.
    """

    def apply_batch(batch: DataFrame, store: Store) -> None:
        flat_tables.upsert(store, batch)

    return start_foreach_batch_query(
        fhir.parse_messages(messages), target, "ingest_messages", apply_batch, interval
    )


def track_visit_volume(
    messages: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update monthly visit counts as encounters are created, moved or reclassified.

    The last counted version of each encounter is stored so that its contribution can be retracted
    when a newer version arrives, which avoids recomputing the monthly totals.
    """

    def compute_volume_deltas(encounters: DataFrame, weight: int) -> DataFrame:
        return omop.visit_occurrence(encounters).select(
            *population.visit_volume_terms(weight)
        )

    def apply_batch(batch: DataFrame, store: Store) -> None:
        incoming = checkpoint(latest_per_key(batch, RESOURCE_KEY, VERSION_ORDER))
        if COUNTED_ENCOUNTERS_TABLE in store:
            stored_versions = checkpoint(
                fhir.lookup_stored_versions(
                    incoming, store.history(COUNTED_ENCOUNTERS_TABLE)
                )
            )
            newer_versions = fhir.filter_newer_versions(incoming, stored_versions)
            superseded = stored_versions.join(newer_versions, RESOURCE_KEY, "semi")
            counts = union_by_name(
                [
                    store.read(VISIT_VOLUME_TABLE),
                    compute_volume_deltas(newer_versions, 1),
                    compute_volume_deltas(superseded, -1),
                ]
            )
        else:
            newer_versions, counts = incoming, compute_volume_deltas(incoming, 1)
        monthly_volume = population.sum_by_month(counts).filter(
            F.col("visit_count") > 0
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(VISIT_VOLUME_TABLE, monthly_volume),
            lambda: store.add(
                COUNTED_ENCOUNTERS_TABLE, newer_versions, RESOURCE_KEY, ["resource_id"]
            ),
        )

    encounters = fhir.parse_valid_messages(messages, "Encounter").select(
        *RESOURCE_KEY, *VERSION_ORDER, "patient_id", "code", "start_time", "end_time"
    )
    return start_foreach_batch_query(
        encounters, target, "track_visit_volume", apply_batch, interval
    )


def flag_abnormal_labs(
    messages: DataFrame,
    measurements: DataFrame,
    target: str,
    deviations: float = 2.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per Observation message whose absolute z-score exceeds ``deviations``.

    The norms for each lab test are computed from ``measurements`` on the first run and stored, so
    a restarted query uses the same baseline.
    """
    norms = Lookup(_get_or_create_lab_norms(measurements, target), ["lab"])

    def apply_batch(batch: DataFrame, store: Store) -> None:
        alerts = (
            norms.join(batch, "inner")
            .select(*batch.columns, labs.z_score("value").alias("z_score"))
            .filter(F.abs("z_score") > deviations)
            .distinct()
        )
        append_if_absent(store, LAB_ALERTS_TABLE, alerts, "message_id")

    lab_results = fhir.parse_valid_messages(messages, "Observation").select(
        "message_id",
        "resource_id",
        "patient_id",
        F.col("code").alias("lab"),
        "value",
        "unit",
    )
    return start_foreach_batch_query(
        lab_results, target, "flag_abnormal_labs", apply_batch, interval
    )


def _get_or_create_lab_norms(measurements: DataFrame, target: str) -> DataFrame:
    store = Store(measurements.sparkSession, target)
    if LAB_NORMS_TABLE not in store:
        store.replace(LAB_NORMS_TABLE, labs.lab_norms(measurements))
        store.commit()
    return store.read(LAB_NORMS_TABLE)
