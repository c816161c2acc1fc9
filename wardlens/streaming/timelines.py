"""Incremental updates to stored index admissions as new visits arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import MICROS_PER_DAY
from wardlens.operators.stays import END, PATIENT_KEYS, START_COLUMN
from wardlens.plans.frames import run_concurrently, union_by_name
from wardlens.plans.lookups import KeySet
from wardlens.plans.scratch import checkpoint
from wardlens.program import Program
from wardlens.sources.store import TOMBSTONE_COLUMN, Store


def get_affected_patients(visits: DataFrame) -> KeySet:
    """Return each patient in ``visits`` with their earliest start in epoch microseconds as ``since``."""
    return KeySet(
        checkpoint(_get_earliest_time_by_patient(visits, START_COLUMN)), PATIENT_KEYS
    )


class TimelineUpdate:
    """An incremental update of the admissions in ``table`` from one micro-batch of acute visits.

    A visit can affect only the same patient's stays that start after it or whose readmission
    window is still open when it starts. ``visits`` holds those stays and all visits they depend
    on. The stored tables are sorted by patient and read once, filtered to the batch's patients.
    The lookback is computed per patient, so a late-arriving visit does not extend it for others.
    """

    def __init__(
        self,
        batch: DataFrame,
        store: Store,
        table: str,
        key: Sequence[str],
        program: Program,
    ) -> None:
        self._store = store
        self._table = table
        self._key = [*PATIENT_KEYS, *key]
        self._seen = f"{table}_visits"
        self._in_reach = _is_within_lookback(program.return_days)
        # Checkpoint the batch so that its source is read only once; it is reused several times below.
        batch = checkpoint(batch)
        self.patients = get_affected_patients(batch)
        visit_dfs = [batch.withColumn("is_new", F.lit(True))]
        if self._seen in store:
            stored_visits = self.patients.rows_in(store.read(self._seen))
            visit_dfs.append(stored_visits.withColumn("is_new", F.lit(False)))
        deduplicated = (
            union_by_name(visit_dfs)
            .groupBy(*batch.columns)
            .agg(F.min("is_new").alias("is_new"))
        )
        self.visits = checkpoint(deduplicated)
        if self._seen in store:
            self.visits = checkpoint(self._needed(self.visits, program))

    def changes(self, admissions: DataFrame) -> DataFrame:
        """Diff the ``admissions`` recomputed from ``visits`` against the stored table.

        Return the changed rows as ``before`` and ``after`` structs.
        """

        def select_affected(df: DataFrame, struct_name: str) -> DataFrame:
            affected_df = self.patients.rows_in(df, "inner").filter(self._in_reach)
            return affected_df.select(
                *self._key, F.struct(*admissions.columns).alias(struct_name)
            )

        before_df = select_affected(
            self._store.read_or_empty(self._table, admissions), "before"
        )
        joined_df = before_df.join(
            select_affected(admissions, "after"), self._key, "full"
        )
        return joined_df.filter("before IS DISTINCT FROM after")

    def write(self, changes: DataFrame) -> None:
        """Upsert or delete the changed admissions and append the new visits."""
        is_deleted = F.col("after").isNull().alias(TOMBSTONE_COLUMN)
        changed_admissions = changes.select(
            F.inline(F.array(F.coalesce("after", "before"))), is_deleted
        )
        new_visits = self.visits.filter("is_new").drop("is_new")
        run_concurrently(
            self._store.spark,
            lambda: self._store.add(
                self._table, changed_admissions, self._key, PATIENT_KEYS
            ),
            lambda: self._store.add(self._seen, new_visits, sorted_by=PATIENT_KEYS),
        )

    def _needed(self, history: DataFrame, program: Program) -> DataFrame:
        def join_cutoffs(cutoffs: DataFrame) -> DataFrame:
            return self.patients.refilled(cutoffs).join(history, "inner")

        affected_visits = join_cutoffs(self.patients.table).filter(self._in_reach)
        with_affected_cutoff = join_cutoffs(
            _get_earliest_time_by_patient(affected_visits, F.least(START_COLUMN, END))
        )
        # Stays before the washout window cannot disqualify an affected stay as an index admission.
        washout_candidates = with_affected_cutoff.filter(
            _is_within_lookback(program.washout_days + 1)
        )
        with_washout_cutoff = join_cutoffs(
            _get_earliest_time_by_patient(washout_candidates, START_COLUMN)
        )
        return with_washout_cutoff.filter(
            F.unix_micros(START_COLUMN) >= F.col("since")
        ).select(*history.columns)


def _get_earliest_time_by_patient(
    visits: DataFrame, time_column: Column | str
) -> DataFrame:
    return visits.groupBy(*PATIENT_KEYS).agg(
        F.unix_micros(F.min(time_column)).alias("since")
    )


def _is_within_lookback(lookback_days: int) -> Column:
    """Check whether a visit starts at or after ``since``, or ends at most ``lookback_days`` before it."""
    window_end = F.greatest(
        F.unix_micros(START_COLUMN), F.unix_micros(END) + lookback_days * MICROS_PER_DAY
    )
    return window_end >= F.col("since")
