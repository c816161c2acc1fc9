"""DuckDB SQL reference implementations of the FHIR queries."""


def text(path: str) -> str:
    """Return SQL that extracts the string at a JSON path of the ``doc`` column."""
    return f"json_extract_string(doc, '$.{path}')"


def instant(expr: str) -> str:
    """Return SQL that parses a FHIR date or dateTime string into a UTC timestamp."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN starts_with({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}(-\d\d){{0,2}}')
            THEN try_cast(left({expr} || '-01-01', 10) AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))
        END"""


def key(expr: str) -> str:
    """Return SQL that hashes a FHIR id into its surrogate key."""
    return f"(('0x' || left(md5({expr}), 16))::UBIGINT & 9223372036854775807)::BIGINT"


# CTEs that deduplicate, validate and parse the messages, then keep each resource's latest version.
RESOURCE_CTES = f"""
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM (SELECT DISTINCT * FROM fhir_messages)
),
judged AS (
    SELECT *, {text("resourceType")} AS resource_type, {text("id")} AS resource_id,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(resource_type, '') NOT IN (
                'Patient', 'Encounter', 'Condition', 'Procedure', 'MedicationRequest',
                'Observation', 'DiagnosticReport', 'Immunization') THEN 'unsupported_type'
            WHEN coalesce(resource_id, '') = '' THEN 'missing_id'
        END AS reason
    FROM documents
),
texts AS MATERIALIZED (
    SELECT *, {text("meta.lastUpdated")} AS updated_text,
        CASE resource_type
            WHEN 'Immunization' THEN {text("patient.reference")}
            ELSE {text("subject.reference")}
        END AS patient_link,
        CASE resource_type
            WHEN 'Patient' THEN {text("gender")}
            WHEN 'Encounter' THEN {text("class.code")}
            WHEN 'MedicationRequest' THEN {text("medicationCodeableConcept.coding[0].code")}
            WHEN 'Immunization' THEN {text("vaccineCode.coding[0].code")}
            ELSE {text("code.coding[0].code")}
        END AS code,
        CASE resource_type
            WHEN 'Patient' THEN {text("birthDate")}
            WHEN 'Encounter' THEN {text("period.start")}
            WHEN 'Condition' THEN {text("onsetDateTime")}
            WHEN 'Procedure' THEN {text("performedDateTime")}
            WHEN 'MedicationRequest' THEN {text("authoredOn")}
            WHEN 'Observation' THEN {text("effectiveDateTime")}
            WHEN 'DiagnosticReport' THEN {text("issued")}
            WHEN 'Immunization' THEN {text("occurrenceDateTime")}
        END AS start_text,
        CASE resource_type
            WHEN 'Patient' THEN {text("deceasedDateTime")}
            WHEN 'Encounter' THEN {text("period.end")}
            WHEN 'Condition' THEN {text("abatementDateTime")}
        END AS end_text
    FROM judged WHERE reason IS NULL
),
versions AS (
    SELECT *,
        CASE resource_type
            WHEN 'Patient' THEN resource_id
            ELSE nullif(regexp_replace(patient_link, '^(Patient/|urn:uuid:)', ''), '')
        END AS patient_id,
        {instant("updated_text")} AS last_updated,
        {instant("start_text")} AS start_time,
        {instant("end_text")} AS end_time,
        {text("status")} AS status,
        CASE WHEN json_type(doc, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast({text("valueQuantity.value")} AS DOUBLE) END AS value,
        {text("valueQuantity.unit")} AS unit
    FROM texts
),
resources AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY resource_type, resource_id) AS message_count
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY resource_type, resource_id
        ORDER BY last_updated DESC NULLS LAST, message_id DESC) = 1
)"""

_MAIN_FIELDS = """
    resource_type, resource_id, patient_id, message_id, code, status, start_time, end_time,
    value, unit"""

FHIR_FLATTEN = (
    f"WITH {RESOURCE_CTES} SELECT {_MAIN_FIELDS}, payload AS raw_json FROM resources"
)

FLAT_RESOURCES = f"WITH {RESOURCE_CTES} SELECT {_MAIN_FIELDS} FROM resources"

FHIR_NDJSON_LOAD = f"""
WITH {RESOURCE_CTES}
SELECT source_system, coalesce(reason, resource_type) AS outcome, count(*) AS line_count,
    count(DISTINCT resource_id) FILTER (reason IS NULL) AS resource_count
FROM judged
WHERE replace(payload, ' ', '') <> ''
    AND NOT contains(payload, chr(10)) AND NOT contains(payload, chr(13))
GROUP BY ALL"""

FHIR_QUARANTINE = f"""
WITH {RESOURCE_CTES}
SELECT message_id, source_system, make_timestamp(epoch_us(received_at)) AS received_at, reason,
    payload
FROM judged WHERE reason IS NOT NULL"""

FHIR_CURRENT_RESOURCES = f"""
WITH {RESOURCE_CTES}
SELECT resource_type, resource_id, patient_id, message_id, last_updated, message_count
FROM resources"""

FHIR_PATIENT_TABLE = f"""
WITH {RESOURCE_CTES},
patients AS (
    SELECT *, json_extract(doc, '$.extension[*]') AS extensions
    FROM resources WHERE resource_type = 'Patient'
)
SELECT resource_id, code AS gender, start_time::DATE AS birth_date,
    [e ->> 'valueString' FOR e IN extensions IF ends_with(e ->> 'url', '/race')][1] AS race,
    [e ->> 'valueString' FOR e IN extensions IF ends_with(e ->> 'url', '/ethnicity')][1]
        AS ethnicity,
    {text("address[0].city")} AS city,
    {text("address[0].state")} AS state,
    {text("address[0].postalCode")} AS postal_code,
    coalesce(json_array_length(doc, '$.address'), 0)::BIGINT AS address_count
FROM patients"""

FHIR_REPORT_RESULTS = f"""
WITH {RESOURCE_CTES},
reports AS (
    SELECT *, json_extract(doc, '$.result[*]') AS results
    FROM resources WHERE resource_type = 'DiagnosticReport'
),
entries AS (
    SELECT resource_id, generate_subscripts(results, 1) AS position,
        regexp_replace(unnest(results) ->> 'reference', '^(Observation/|urn:uuid:)', '')
            AS observation_id
    FROM reports
)
SELECT r.resource_id AS report_id, coalesce(e.position, 0)::BIGINT AS result_position,
    r.patient_id, r.code AS report_code, r.start_time AS issued, e.observation_id,
    o.resource_id IS NOT NULL AS resolved, o.code AS observation_code, o.value, o.unit
FROM reports r
LEFT JOIN entries e ON e.resource_id = r.resource_id
LEFT JOIN resources o ON o.resource_type = 'Observation' AND o.resource_id = e.observation_id"""

SURROGATE_KEYS = f"""
WITH {RESOURCE_CTES}
SELECT resource_type, resource_id, patient_id, {key("resource_id")} AS resource_key,
    {key("patient_id")} AS person_id
FROM resources"""
