"""Full and incremental loads of the flat tables and OMOP relations from raw FHIR messages.

The store tracks the id of every applied message, and an incremental load processes the remaining
ones regardless of their timestamps. It writes only changed rows and gives the same result as a
full rebuild. A deployment counts as the initial load, so incremental refreshes can follow it.

Surrogate keys are 63-bit hashes, so collisions are possible among billions of ids. They are
recorded in the ``key_collisions`` table, and the caller chooses whether they fail the job.
"""

import warnings
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.fhir import KEY_COLLISIONS
from wardlens.operators import fhir, omop, quality
from wardlens.operators.fhir import RESOURCE_KEY
from wardlens.operators.quality import DuplicateKeyError
from wardlens.operators.vocabulary import ConceptMap
from wardlens.plans.frames import map_concurrently, run_concurrently, union_by_name
from wardlens.plans.lookups import KeySet
from wardlens.plans.scratch import checkpoint, scratch_scope
from wardlens.sources import flat_tables
from wardlens.sources.catalog import register_table, register_views
from wardlens.sources.datasets import read_messages, read_table
from wardlens.sources.store import TOMBSTONE_COLUMN, Store

APPLIED_LOADS = "applied_loads"
APPLIED_MESSAGES = "applied_messages"
_DATABASE_KEY = "database"
_PERIOD_TABLE = "omop_observation_period"
_VISIT_TABLE = "omop_visit_occurrence"

# These relations hold a filtered subset of their resource type, so an update can remove a row.
_FILTERED_TABLES = ("omop_measurement", "omop_observation", "omop_death")


@scratch_scope()
def deploy_omop(
    spark: SparkSession,
    dataset: str,
    target: str,
    database: str | None = None,
    stop_on_collision: bool = False,
) -> DataFrame:
    """Build the flat tables and the nine OMOP relations from all raw FHIR messages.

    The relations are registered as session views, and as tables in ``database`` if this or an
    earlier run specified one. A key collision emits a warning or, with ``stop_on_collision``,
    raises before anything is published. Returns each relation's row count and linkage to
    ``omop_person``.
    """
    store = Store(spark, target)
    ingested, concepts = run_concurrently(
        spark,
        lambda: flat_tables.replace(
            store, fhir.parse_messages(read_messages(spark, dataset))
        ),
        lambda: ConceptMap(read_table(spark, dataset, "concept_map")),
    )
    relations, arrival_range = run_concurrently(
        spark,
        lambda: _rebuild_tables(store, ingested, concepts),
        lambda: _get_arrival_range(ingested),
    )
    store.progress[APPLIED_LOADS] = [end.isoformat() for end in arrival_range[-1:]]
    store.progress[_DATABASE_KEY] = database or store.progress.get(_DATABASE_KEY)
    linkage_summary, _ = run_concurrently(
        spark,
        # Only nine rows, so collecting to the driver is safe.
        lambda: spark.createDataFrame(quality.linkage(relations).toArrow()),
        lambda: _commit_load(store, quality.key_uses(relations), stop_on_collision),
    )
    _register_tables(store, relations)
    return linkage_summary


@scratch_scope()
def refresh_omop(
    spark: SparkSession,
    dataset: str,
    target: str,
    loads: int = 1,
    stop_on_collision: bool = False,
) -> DataFrame:
    """Incrementally merge pending FHIR messages into the stored OMOP relations.

    Messages are split by ``received_at`` into ``loads`` equal time windows. Each is committed
    separately, so a failure loses at most one load. Session views and the deployment's catalog
    tables are then refreshed. Returns every stored row by relation and FHIR id.
    """
    messages, store = read_messages(spark, dataset), Store(spark, target)
    pending, concepts = run_concurrently(
        spark,
        lambda: _get_pending_messages(messages, store),
        lambda: ConceptMap(read_table(spark, dataset, "concept_map")),
    )
    if arrival_range := _get_arrival_range(pending):
        start, end = arrival_range
        for through in sorted({end - (end - start) * n // loads for n in range(loads)}):
            in_window = F.col("received_at").between(
                _timestamp_literal(start), _timestamp_literal(through)
            )
            message_ids = KeySet(
                pending.filter(in_window).select("message_id"), ["message_id"]
            )
            _load_messages(
                store,
                message_ids.rows_in(messages.filter(in_window)),
                concepts,
                through,
                stop_on_collision,
            )
            start = through + timedelta(microseconds=1)
    elif APPLIED_LOADS not in store.progress:
        deploy_omop(spark, dataset, target)
        store = Store(spark, target)
    relations = dict(
        zip(omop.RELATIONS, map_concurrently(spark, store.read, omop.RELATIONS))
    )
    _register_tables(store, relations)
    return omop.union_relations(relations)


@scratch_scope()
def _load_messages(
    store: Store,
    messages: DataFrame,
    concepts: ConceptMap,
    through: datetime,
    stop: bool,
) -> None:
    if store.progress.get(APPLIED_LOADS):
        key_usages = _upsert_changes(store, fhir.parse_messages(messages), concepts)
    else:
        ingested = flat_tables.replace(store, fhir.parse_messages(messages))
        key_usages = quality.key_uses(_rebuild_tables(store, ingested, concepts))
    store.progress.setdefault(APPLIED_LOADS, []).append(through.isoformat())
    store.compact()
    _commit_load(store, key_usages, stop)


def _commit_load(store: Store, key_usages: DataFrame, stop_on_collision: bool) -> None:
    if collisions := store.replace(
        KEY_COLLISIONS, quality.shared_keys(key_usages)
    ).take(3):
        details = "; ".join(
            f"{row.relation} {row.first_id!r} and {row.last_id!r}" for row in collisions
        )
        if stop_on_collision:
            raise DuplicateKeyError(f"ids share a key: {details}")
        warnings.warn(f"ids share a key, see table {KEY_COLLISIONS}: {details}")
    store.commit()


def _register_tables(store: Store, relations: dict[str, DataFrame]) -> None:
    register_views(relations)
    if database := store.progress.get(_DATABASE_KEY):
        for name, relation in omop.RELATIONS.items():
            register_table(
                store, name, database, f"OMOP CDM 5.4, from {relation.resource_type}"
            )


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp")


def _get_pending_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return the id and arrival time of each unapplied message, without reading payloads."""
    pending = messages.select("message_id", "received_at")
    if APPLIED_MESSAGES in store:
        pending = pending.join(store.read(APPLIED_MESSAGES), "message_id", "anti")
    return checkpoint(pending)


def _get_arrival_range(messages: DataFrame) -> list[datetime]:
    """Return the earliest and latest ``received_at``, or an empty list if there are no messages."""
    received_micros = F.unix_micros("received_at")
    bounds = messages.agg(F.min(received_micros), F.max(received_micros)).first()
    epoch = datetime.fromtimestamp(0, UTC)
    return [
        epoch + timedelta(microseconds=bound) for bound in bounds if bound is not None
    ]


def _get_lookup_columns(name: str, df: DataFrame) -> list[str]:
    """Return the lookup column for incremental loads: ``patient_id`` for visits, else the key."""
    return ["patient_id"] if name == _VISIT_TABLE else df.columns[:1]


def _rebuild_tables(
    store: Store, ingested: DataFrame, concepts: ConceptMap
) -> dict[str, DataFrame]:
    """Overwrite the OMOP relations and the applied message ids from the flat table rows."""
    builders = omop.get_relation_builders(
        flat_tables.get_latest_versions(ingested), concepts
    )
    builders[APPLIED_MESSAGES] = lambda: ingested.select("message_id")

    def write_table(name: str) -> DataFrame:
        df = builders[name]()
        return store.replace(name, df, sorted_by=_get_lookup_columns(name, df))

    written = dict(zip(builders, map_concurrently(store.spark, write_table, builders)))
    return {name: written[name] for name in omop.RELATIONS}


def _upsert_changes(store: Store, parsed: DataFrame, concepts: ConceptMap) -> DataFrame:
    """Upsert a load's changes and return all usages of the written or previously colliding keys."""
    existing_versions = flat_tables.read_versions(store)
    written = flat_tables.upsert(store, parsed)
    incoming = checkpoint(flat_tables.get_latest_versions(written))
    stored = checkpoint(fhir.lookup_stored_versions(incoming, existing_versions))
    changed = checkpoint(fhir.filter_newer_versions(incoming, stored))
    superseded = stored.join(changed, RESOURCE_KEY, "semi")
    builders = omop.get_relation_builders(changed, concepts)
    stored_visits = store.read(_VISIT_TABLE)

    def write_table(name: str) -> None:
        if name == APPLIED_MESSAGES:
            return store.add(
                name, written.select("message_id"), sorted_by=["message_id"]
            )
        relation = omop.RELATIONS[name]
        if name == _PERIOD_TABLE:
            df = _recompute_observation_periods(
                stored_visits, builders[_VISIT_TABLE](), superseded
            )
        else:
            df = builders[name]()
        if name in _FILTERED_TABLES:
            superseded_ids = fhir.filter_by_type(
                superseded, relation.resource_type
            ).select("resource_id")
            df = _with_tombstones(df, superseded_ids.toDF(relation.source_id))
        store.add(name, df, [relation.source_id], _get_lookup_columns(name, df))

    def get_keys_to_check() -> KeySet:
        changed_keys = omop.surrogate_keys(changed).select(
            F.explode(F.array("resource_key", "person_id"))
        )
        keys = changed_keys.toDF("key")
        collision_keys = store.read_or_empty(KEY_COLLISIONS, keys).select("key")
        return KeySet(
            checkpoint(keys.union(collision_keys).dropna().distinct()), ["key"]
        )

    keys, _ = run_concurrently(
        store.spark,
        get_keys_to_check,
        lambda: map_concurrently(
            store.spark, write_table, [*omop.RELATIONS, APPLIED_MESSAGES]
        ),
    )
    return keys.rows_in(
        quality.key_uses({name: store.history(name) for name in omop.RELATIONS})
    )


def _recompute_observation_periods(
    stored_visits: DataFrame, new_visits: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Recompute periods from the full visit history of patients who gain or lose an encounter."""
    changed_visit_dfs = [new_visits, fhir.filter_by_type(superseded, "Encounter")]
    patient_ids = checkpoint(
        union_by_name(df.select("patient_id") for df in changed_visit_dfs)
        .dropna()
        .distinct()
    )
    existing_visits = KeySet(patient_ids, ["patient_id"]).rows_in(stored_visits)
    visits = existing_visits.join(new_visits, "resource_id", "anti").unionByName(
        new_visits
    )
    return _with_tombstones(omop.observation_period(visits), patient_ids)


def _with_tombstones(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``df`` plus a tombstone for each key in ``keys`` that has no matching row."""
    return union_by_name(
        [
            df,
            keys.join(df, keys.columns, "anti").withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            ),
        ]
    )
