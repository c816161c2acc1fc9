"""Schema definitions for the input tables and the OMOP CDM 5.4 tables."""

from functools import cache

from pyspark.sql.types import StructType

_TABLE_SCHEMAS = {
    "fhir_messages": """
        message_id bigint, received_at timestamp, source_system string, payload string""",
    "person": """
        person_id bigint, gender_concept_id bigint, year_of_birth bigint, month_of_birth bigint,
        day_of_birth bigint, birth_datetime timestamp, race_concept_id bigint,
        ethnicity_concept_id bigint, person_source_value string, gender_source_value string""",
    "observation_period": """
        observation_period_id bigint, person_id bigint, observation_period_start_date date,
        observation_period_end_date date, period_type_concept_id bigint""",
    "visit_occurrence": """
        visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint,
        visit_start_date date, visit_start_datetime timestamp, visit_end_date date,
        visit_end_datetime timestamp, visit_type_concept_id bigint, visit_source_value string""",
    "condition_occurrence": """
        condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint,
        condition_start_date date, condition_end_date date, condition_type_concept_id bigint,
        condition_source_value string, condition_source_concept_id bigint""",
    "procedure_occurrence": """
        procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint,
        procedure_date date, procedure_type_concept_id bigint, procedure_source_value string""",
    "drug_exposure": """
        drug_exposure_id bigint, person_id bigint, drug_concept_id bigint,
        drug_exposure_start_date date, drug_exposure_end_date date, drug_type_concept_id bigint,
        drug_source_value string""",
    "measurement": """
        measurement_id bigint, person_id bigint, measurement_concept_id bigint,
        measurement_date date, value_as_number double, unit_source_value string,
        measurement_source_value string""",
    "observation": """
        observation_id bigint, person_id bigint, observation_concept_id bigint,
        observation_date date, observation_type_concept_id bigint,
        observation_source_value string""",
    "death": """
        person_id bigint, death_date date, death_datetime timestamp,
        death_type_concept_id bigint, cause_source_value string""",
    "hospitals": """
        hospital_id bigint, hospital_name string, total_discharges bigint,
        base_drg_revenue double, dual_eligible_pct double""",
    "condition_mix": """
        hospital_id bigint, hrrp_category string, discharges bigint, readmission_rate double""",
    "interventions": """
        scenario_id bigint, hrrp_category string, relative_reduction double, target_rate double""",
    "concept_map": """
        vocabulary string, code string, concept_id bigint""",
    "code_crosswalk": """
        source_vocabulary string, source_code string, target_vocabulary string,
        target_code string""",
}

TABLES = tuple(_TABLE_SCHEMAS)

# Extension columns outside the standard OMOP CDM. They are read as null when missing.
_OPTIONAL_COLUMNS = {"visit_occurrence": "hospital_id bigint"}


@cache
def required_schema(table: str) -> StructType:
    """Return the schema of a table's required columns."""
    if table not in _TABLE_SCHEMAS:
        raise LookupError(f"no schema is declared for table {table}")
    return StructType.fromDDL(_TABLE_SCHEMAS[table])


@cache
def full_schema(table: str) -> StructType:
    """Return a table's full schema: the required columns followed by the optional ones."""
    optional_fields = (
        StructType.fromDDL(_OPTIONAL_COLUMNS[table])
        if table in _OPTIONAL_COLUMNS
        else []
    )
    return StructType([*required_schema(table), *optional_fields])
