"""Streaming jobs that consume the visit feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.times import MICROS_PER_DAY
from wardlens.models import readmission
from wardlens.models.logistic import LogisticModel
from wardlens.operators import features, rates, stays
from wardlens.operators.rates import HOSPITAL_CATEGORY_KEYS
from wardlens.operators.stays import START_COLUMN, VISIT_COLUMNS
from wardlens.plans.frames import run_concurrently, union_by_name
from wardlens.plans.scratch import checkpoint, checkpoint_to_parquet
from wardlens.program import HRRP, Program
from wardlens.sources.store import Store
from wardlens.streaming.batches import append_if_absent, start_foreach_batch_query
from wardlens.streaming.timelines import TimelineUpdate, get_affected_patients

INDEX_ADMISSIONS_TABLE = "index_admissions"
CATEGORY_ADMISSIONS_TABLE = "category_admissions"
ERR_RATIOS_TABLE = "err_ratios"
ERR_ALERTS_TABLE = "err_alert_log"
DISCHARGE_SCORES_TABLE = "discharge_scores"

SCORE_COLUMNS = [
    "visit_occurrence_id",
    "person_id",
    "hospital_id",
    "age",
    "length_of_stay",
    "total_conditions",
    "prior_visits_1yr",
    "readmission_risk",
    "risk_tier",
]


def track_readmissions(
    visits: DataFrame, target: str, program: Program = HRRP, interval: str | None = None
) -> StreamingQuery:
    """Maintain the all-cause index admissions and readmission flags, however late visits arrive.

    Changed rows are upserted, and stays that no longer qualify as index admissions are deleted.
    """

    def apply_batch(batch: DataFrame, store: Store) -> None:
        update = TimelineUpdate(
            batch, store, INDEX_ADMISSIONS_TABLE, ["visit_occurrence_id"], program
        )
        update.write(
            update.changes(stays.readmission_flags_all_cause(update.visits, program))
        )

    return start_foreach_batch_query(
        _select_acute_visits(visits),
        target,
        "track_readmissions",
        apply_batch,
        interval,
    )


def monitor_err(
    visits: DataFrame,
    diagnoses: DataFrame,
    target: str,
    threshold: float = 1.0,
    program: Program = HRRP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each hospital's excess readmission ratios (ERR) and log every threshold crossing.

    Counts are updated incrementally from the index admissions that each micro-batch inserts,
    updates or deletes. Ratios and alerts are committed atomically, so a restart never duplicates
    an alert.
    """
    count_columns = ["index_admissions", "readmitted"]
    key = ["visit_occurrence_id", "hrrp_category"]
    first_onset = F.min("condition_onset").alias("condition_onset")
    first_onsets = diagnoses.groupBy("person_id", "hrrp_category").agg(first_onset)
    onsets = checkpoint_to_parquet(first_onsets.sortWithinPartitions("person_id"))

    def apply_batch(batch: DataFrame, store: Store) -> None:
        update = TimelineUpdate(batch, store, CATEGORY_ADMISSIONS_TABLE, key, program)
        patient_onsets = update.patients.rows_in(onsets)
        flags = stays.readmission_flags_by_condition(
            update.visits, patient_onsets, program
        )
        changes = checkpoint(update.changes(flags))
        deltas = _compute_count_deltas(changes).withColumn("alert_open", F.lit(False))
        ratios = (
            union_by_name([deltas, store.read_or_empty(ERR_RATIOS_TABLE, deltas)])
            .groupBy(*HOSPITAL_CATEGORY_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in count_columns),
                F.max("alert_open").alias("was"),
            )
            .withColumn("err", rates.crude_err(program))
            .withColumn("alert_open", rates.err_exceeds(threshold, program))
        )
        alerts = ratios.filter(F.col("alert_open") != F.col("was")).select(
            *HOSPITAL_CATEGORY_KEYS,
            F.lit(store.next_commit).alias("sequence"),
            rates.alert_direction(F.col("alert_open")).alias("direction"),
            *count_columns,
            "err",
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(
                ERR_RATIOS_TABLE, ratios.filter("index_admissions > 0").drop("was")
            ),
            lambda: store.add(ERR_ALERTS_TABLE, alerts),
            lambda: update.write(changes),
        )

    return start_foreach_batch_query(
        _select_acute_visits(visits), target, "monitor_err", apply_batch, interval
    )


def score_discharges(
    visits: DataFrame,
    person: DataFrame,
    stored_visits: DataFrame,
    conditions: DataFrame,
    model_store: str,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming stay once with the stored readmission model.

    The model is loaded at query start and is not reloaded while the query runs. Ages, diagnoses
    and prior visits come from the stored tables, filtered to the patients in each micro-batch.
    """
    model = LogisticModel.load(
        Store(visits.sparkSession, model_store), readmission.MODEL_NAME
    )

    def apply_batch(batch: DataFrame, store: Store) -> None:
        discharges = checkpoint(batch.distinct())
        patients = get_affected_patients(discharges)
        earliest_start = F.lit(patients.table.agg(F.min("since")).first()[0]).cast(
            "bigint"
        )
        lookback_start = earliest_start - features.LOOKBACK_DAYS * MICROS_PER_DAY
        recent_visits = stored_visits.filter(
            F.col(START_COLUMN) >= F.timestamp_micros(lookback_start)
        )
        feature_inputs = map(patients.rows_in, (person, recent_visits, conditions))
        scored_df = readmission.score(
            model, features.build_stay_features(discharges, *feature_inputs)
        )
        append_if_absent(
            store,
            DISCHARGE_SCORES_TABLE,
            scored_df.select(*SCORE_COLUMNS),
            "visit_occurrence_id",
        )

    return start_foreach_batch_query(
        stays.filter_stays(visits), target, "score_discharges", apply_batch, interval
    )


def _select_acute_visits(visits: DataFrame) -> DataFrame:
    return stays.filter_acute_visits(visits).select(*VISIT_COLUMNS, "visit_concept_id")


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Return each changed admission's delta to its hospital's admission and readmission counts."""
    before, after = F.col("before"), F.col("after")
    admission_delta = after.isNotNull().cast("bigint") - before.isNotNull().cast(
        "bigint"
    )
    readmission_delta = F.zeroifnull(after["readmitted_30d"]) - F.zeroifnull(
        before["readmitted_30d"]
    )
    return changes.select(
        F.coalesce(after, before)["hospital_id"].alias("hospital_id"),
        "hrrp_category",
        admission_delta.alias("index_admissions"),
        readmission_delta.alias("readmitted"),
    ).filter(F.col("hospital_id").isNotNull())
