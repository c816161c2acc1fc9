"""Map the current versions of FHIR resources to the nine OMOP CDM 5.4 relations.

Surrogate keys are hashes of the FHIR ids, so relations built separately or at different times
still join, and a record can be loaded before its patient. Each relation has its standard columns
followed by the FHIR ids that its keys were derived from.
"""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import concepts as ids
from wardlens.functions.keys import surrogate_key
from wardlens.functions.labels import map_values
from wardlens.functions.times import date_literal, to_utc_date, utc_midnight
from wardlens.operators.fhir import RESOURCE_KEY, filter_by_type
from wardlens.operators.vocabulary import ConceptMap
from wardlens.plans.frames import union_by_name
from wardlens.sources.schemas import required_schema

# Days per supply duration unit, keyed by UCUM code and by unit name.
DAYS_PER_SUPPLY_UNIT = {
    **dict.fromkeys(["d", "day", "days"], 1),
    **dict.fromkeys(["wk", "week", "weeks"], 7),
    **dict.fromkeys(["mo", "month", "months"], 30),
}


class RelationSpec(NamedTuple):
    """A relation's FHIR resource type and the names of its FHIR id, date and code columns."""

    resource_type: str
    source_id: str
    start: str
    end: str | None = None
    source_value: str | None = None


RELATIONS = {
    "omop_person": RelationSpec(
        "Patient", "person_source_value", "birth_datetime", None, "gender_source_value"
    ),
    "omop_observation_period": RelationSpec(
        "Encounter",
        "patient_id",
        "observation_period_start_date",
        "observation_period_end_date",
    ),
    "omop_visit_occurrence": RelationSpec(
        "Encounter",
        "resource_id",
        "visit_start_date",
        "visit_end_date",
        "visit_source_value",
    ),
    "omop_condition_occurrence": RelationSpec(
        "Condition",
        "resource_id",
        "condition_start_date",
        "condition_end_date",
        "condition_source_value",
    ),
    "omop_procedure_occurrence": RelationSpec(
        "Procedure", "resource_id", "procedure_date", None, "procedure_source_value"
    ),
    "omop_drug_exposure": RelationSpec(
        "MedicationRequest",
        "resource_id",
        "drug_exposure_start_date",
        None,
        "drug_source_value",
    ),
    "omop_measurement": RelationSpec(
        "Observation",
        "resource_id",
        "measurement_date",
        None,
        "measurement_source_value",
    ),
    "omop_observation": RelationSpec(
        "Observation",
        "resource_id",
        "observation_date",
        None,
        "observation_source_value",
    ),
    "omop_death": RelationSpec("Patient", "patient_id", "death_date"),
}


def person(resources: DataFrame) -> DataFrame:
    """Map Patients to ``person``. Missing parts of a partial birth date are left null."""
    birth_date = to_utc_date("start_time")
    precision = F.col("birth_precision")
    return _conform_to_schema(
        filter_by_type(resources, "Patient"),
        "person",
        [],
        gender_concept_id=map_values("code", ids.GENDERS, ids.UNMAPPED),
        year_of_birth=F.year(birth_date),
        month_of_birth=F.when(precision != "year", F.month(birth_date)),
        day_of_birth=F.when(precision == "day", F.dayofmonth(birth_date)),
        birth_datetime=F.when(precision == "day", utc_midnight(birth_date)),
        race_concept_id=ids.UNMAPPED,
        ethnicity_concept_id=ids.UNMAPPED,
        person_source_value=F.col("resource_id"),
        gender_source_value=F.col("code"),
    )


def death(resources: DataFrame) -> DataFrame:
    """Map Patients with a parseable time of death to ``death``. Patient has no cause of death."""
    return _conform_to_schema(
        filter_by_type(resources, "Patient").filter(F.col("end_time").isNotNull()),
        "death",
        ["patient_id"],
        death_date=to_utc_date("end_time"),
        death_datetime=F.col("end_time"),
        death_type_concept_id=ids.DEATH_TYPE,
        cause_source_value=None,
    )


def visit_occurrence(resources: DataFrame) -> DataFrame:
    """Map Encounters of any status to ``visit_occurrence``, keeping their source timestamps."""
    return _build_resource_relation(
        filter_by_type(resources, "Encounter"),
        "visit_occurrence",
        visit_concept_id=map_values("code", ids.VISIT_CLASSES, ids.UNMAPPED),
        visit_start_date=to_utc_date("start_time"),
        visit_start_datetime=F.col("start_time"),
        visit_end_date=to_utc_date("end_time"),
        visit_end_datetime=F.col("end_time"),
        visit_type_concept_id=ids.VISIT_TYPE,
        visit_source_value=F.col("code"),
    )


def observation_period(visits: DataFrame) -> DataFrame:
    """Build one period per patient, from the earliest start to latest end in ``visit_occurrence``.

    With one period per patient, the patient's surrogate key is reused and no global sequence is
    needed.
    """
    periods = (
        visits.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.min("visit_start_date").alias("first"),
            F.max("visit_end_date").alias("last"),
        )
    )
    return _conform_to_schema(
        periods,
        "observation_period",
        ["patient_id"],
        observation_period_id=surrogate_key("patient_id"),
        observation_period_start_date=F.col("first"),
        observation_period_end_date=F.col("last"),
        period_type_concept_id=ids.PERIOD_TYPE,
    )


def condition_occurrence(
    resources: DataFrame, concept_map: ConceptMap | None = None
) -> DataFrame:
    """Map Conditions to ``condition_occurrence``, with SNOMED concepts if a map is given."""
    return _build_resource_relation(
        _map_to_concepts(resources, "Condition", concept_map, "SNOMED"),
        "condition_occurrence",
        condition_concept_id=F.col("concept_id"),
        condition_start_date=to_utc_date("start_time"),
        condition_end_date=to_utc_date("end_time"),
        condition_type_concept_id=ids.CONDITION_TYPE,
        condition_source_value=F.col("code"),
        condition_source_concept_id=ids.UNMAPPED,
    )


def procedure_occurrence(resources: DataFrame, concept_map: ConceptMap) -> DataFrame:
    """Map Procedures of any status to ``procedure_occurrence``, with SNOMED concepts."""
    return _build_resource_relation(
        _map_to_concepts(resources, "Procedure", concept_map, "SNOMED"),
        "procedure_occurrence",
        procedure_concept_id=F.col("concept_id"),
        procedure_date=to_utc_date("start_time"),
        procedure_type_concept_id=ids.PROCEDURE_TYPE,
        procedure_source_value=F.col("code"),
    )


def drug_exposure(
    resources: DataFrame, concept_map: ConceptMap | None = None, default_days: int = 30
) -> DataFrame:
    """Map MedicationRequests to ``drug_exposure``, with RxNorm concepts if a map is given.

    The exposure length is the expected supply duration, uncapped. It falls back to ``default_days``
    if the duration is missing, is not in a time unit, is negative or would end after the year 9999.
    """
    supply_days = F.col("supply_duration.value") * map_values(
        "supply_duration.unit", DAYS_PER_SUPPLY_UNIT
    )
    max_days = F.datediff(date_literal(date.max), to_utc_date("start_time"))
    exposure_days = F.when(
        supply_days.between(0, max_days), F.ceil(supply_days)
    ).otherwise(default_days)
    return _build_resource_relation(
        _map_to_concepts(resources, "MedicationRequest", concept_map, "RxNorm"),
        "drug_exposure",
        drug_concept_id=F.col("concept_id"),
        drug_exposure_start_date=to_utc_date("start_time"),
        drug_exposure_end_date=F.date_add(
            to_utc_date("start_time"), exposure_days.cast("int")
        ),
        drug_type_concept_id=ids.DRUG_TYPE,
        drug_source_value=F.col("code"),
    )


def measurement(resources: DataFrame, concept_map: ConceptMap) -> DataFrame:
    """Map Observations with a numeric value to ``measurement``, with LOINC concepts."""
    return _build_resource_relation(
        _map_to_concepts(
            resources.filter(F.col("value").isNotNull()),
            "Observation",
            concept_map,
            "LOINC",
        ),
        "measurement",
        measurement_concept_id=F.col("concept_id"),
        measurement_date=to_utc_date("start_time"),
        value_as_number=F.col("value"),
        unit_source_value=F.col("unit"),
        measurement_source_value=F.col("code"),
    )


def observation(resources: DataFrame, concept_map: ConceptMap) -> DataFrame:
    """Map Observations without a numeric value to ``observation``, with LOINC concepts."""
    return _build_resource_relation(
        _map_to_concepts(
            resources.filter(F.col("value").isNull()),
            "Observation",
            concept_map,
            "LOINC",
        ),
        "observation",
        observation_concept_id=F.col("concept_id"),
        observation_date=to_utc_date("start_time"),
        observation_type_concept_id=ids.OBSERVATION_TYPE,
        observation_source_value=F.col("code"),
    )


def get_relation_builders(
    resources: DataFrame, concept_map: ConceptMap
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the nine relations, so they can be planned concurrently."""
    return {
        "omop_person": lambda: person(resources),
        "omop_observation_period": lambda: observation_period(
            visit_occurrence(resources)
        ),
        "omop_visit_occurrence": lambda: visit_occurrence(resources),
        "omop_condition_occurrence": lambda: condition_occurrence(
            resources, concept_map
        ),
        "omop_procedure_occurrence": lambda: procedure_occurrence(
            resources, concept_map
        ),
        "omop_drug_exposure": lambda: drug_exposure(resources, concept_map),
        "omop_measurement": lambda: measurement(resources, concept_map),
        "omop_observation": lambda: observation(resources, concept_map),
        "omop_death": lambda: death(resources),
    }


def immunization_concepts(resources: DataFrame, concept_map: ConceptMap) -> DataFrame:
    """Return Immunizations of any status with the CVX concept of their vaccine."""
    return _map_to_concepts(resources, "Immunization", concept_map, "CVX").select(
        "resource_id",
        "patient_id",
        F.col("code").alias("vaccine_code"),
        to_utc_date("start_time").alias("occurrence_date"),
        "concept_id",
    )


def surrogate_keys(resources: DataFrame) -> DataFrame:
    """Return the surrogate keys of each resource and its patient."""
    return resources.select(
        *RESOURCE_KEY,
        "patient_id",
        surrogate_key("resource_id").alias("resource_key"),
        surrogate_key("patient_id").alias("person_id"),
    )


def key_collisions(keys: DataFrame) -> DataFrame:
    """Find hash collisions in the output of ``surrogate_keys``, with two colliding ids per key."""
    key_id_pairs = F.array(
        F.struct(F.col("resource_key").alias("key"), F.col("resource_id").alias("id")),
        F.struct(F.col("person_id").alias("key"), F.col("patient_id").alias("id")),
    )
    return (
        keys.select(F.inline(key_id_pairs))
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(F.col("first_id") != F.col("last_id"))
    )


def start_day(relation_name: str) -> Column:
    """Return the start date expression for the given relation."""
    start_col = RELATIONS[relation_name].start
    return (
        to_utc_date(start_col) if start_col.endswith("datetime") else F.col(start_col)
    )


def union_relations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given relations into a common schema of FHIR ids, dates and source code."""

    def select_common_columns(name: str, df: DataFrame) -> DataFrame:
        spec = RELATIONS[name]
        patient_col = "patient_id" if "patient_id" in df.columns else spec.source_id
        end_date = F.col(spec.end) if spec.end else F.lit(None)
        source_value = F.col(spec.source_value) if spec.source_value else F.lit(None)
        return df.select(
            F.lit(name).alias("relation"),
            F.col(spec.source_id).alias("resource_id"),
            F.col(patient_col).alias("patient_id"),
            start_day(name).alias("start_date"),
            end_date.cast("date").alias("end_date"),
            source_value.cast("string").alias("source_value"),
        )

    return union_by_name(select_common_columns(name, df) for name, df in tables.items())


def _map_to_concepts(
    resources: DataFrame,
    resource_type: str,
    concept_map: ConceptMap | None,
    vocabulary: str,
) -> DataFrame:
    df = filter_by_type(resources, resource_type)
    if concept_map is None:
        return df.withColumn("concept_id", F.lit(ids.UNMAPPED))
    return concept_map.apply(df, vocabulary, "code", "concept_id")


def _build_resource_relation(
    df: DataFrame, table: str, **values: Column | int | None
) -> DataFrame:
    """Build a relation with one row per resource, keyed by the surrogate key of its id."""
    values[f"{table}_id"] = surrogate_key("resource_id")
    return _conform_to_schema(df, table, ["resource_id", "patient_id"], **values)


def _conform_to_schema(
    df: DataFrame, table: str, fhir_id_cols: list[str], **values: Column | int | None
) -> DataFrame:
    """Order and cast ``values`` to match the table's schema, then append ``fhir_id_cols``."""
    values["person_id"] = surrogate_key("patient_id")
    schema_cols = [
        F.lit(values[field.name]).cast(field.dataType.simpleString()).alias(field.name)
        for field in required_schema(table)
    ]
    return df.select(*schema_cols, *fhir_id_cols)
