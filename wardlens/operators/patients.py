"""Upsert Patient resources into existing person and death tables."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.keys import surrogate_key
from wardlens.operators import omop
from wardlens.plans.frames import union_by_name
from wardlens.plans.scratch import checkpoint

_FHIR_ID = "person_source_value"

# A Patient resource doesn't provide these columns, so updates preserve their stored values.
_UNSTATED_PERSON = ["race_concept_id", "ethnicity_concept_id"]
_UNSTATED_DEATH = "cause_source_value"


def merge_patients(
    resources: DataFrame, person: DataFrame, death: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the current Patients and return the resulting person and death tables.

    The merge key is the FHIR id. Each person gets an ``action``: ``inserted``, ``updated`` or
    ``kept``. The Patient is also the source of truth for deaths, so one without a time of death
    deletes the stored death record. The merge is idempotent for both tables.
    """
    incoming_df = omop.person(resources).drop("person_id")
    matched_df = incoming_df.drop(*_UNSTATED_PERSON).join(
        person.select(_FHIR_ID, "person_id", *_UNSTATED_PERSON), _FHIR_ID
    )
    unmatched_df = incoming_df.join(person, _FHIR_ID, "anti")
    used_ids = person.select("person_id").union(death.select("person_id"))
    upserted_df = checkpoint(
        _with_action(matched_df, "updated").unionByName(
            _with_action(assign_unique_person_ids(unmatched_df, used_ids), "inserted")
        )
    )
    unchanged_df = _with_action(person.join(upserted_df, "person_id", "anti"), "kept")

    incoming_deaths = (
        omop.death(resources)
        .drop("person_id", _UNSTATED_DEATH)
        .join(
            upserted_df.select("person_id", F.col(_FHIR_ID).alias("patient_id")),
            "patient_id",
        )
        .join(death.select("person_id", _UNSTATED_DEATH), "person_id", "left")
        .select(*death.columns)
    )
    return (
        unchanged_df.unionByName(upserted_df),
        death.join(upserted_df, "person_id", "anti").unionByName(incoming_deaths),
    )


def assign_unique_person_ids(new_persons: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign each new person a unique ``person_id`` that is not in ``used_ids``.

    The id is the surrogate key of the FHIR id, so it is consistent with the other relations. On a
    rare collision, the FHIR id is salted with the attempt number and rehashed.
    """
    assigned_dfs, pending_df = [], new_persons
    for attempt in count():
        hash_input = F.concat(_FHIR_ID, F.lit(f"#{attempt}" if attempt else ""))
        candidates = pending_df.withColumn("person_id", surrogate_key(hash_input))
        key_owners = (
            candidates.groupBy("person_id")
            .agg(F.min(_FHIR_ID).alias("winner"))
            .join(used_ids, "person_id", "anti")
        )
        joined_df = checkpoint(candidates.join(key_owners, "person_id", "left"))
        is_assigned = F.col("winner").eqNullSafe(F.col(_FHIR_ID))
        assigned_dfs.append(joined_df.filter(is_assigned).drop("winner"))
        pending_df = joined_df.filter(~is_assigned).drop("winner", "person_id")
        if pending_df.isEmpty():
            return union_by_name(assigned_dfs)
        used_ids = used_ids.union(assigned_dfs[-1].select("person_id"))


def _with_action(persons: DataFrame, action: str) -> DataFrame:
    return persons.withColumn("action", F.lit(action))
