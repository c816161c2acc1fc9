"""DuckDB SQL equivalents of the OMOP queries."""

from wardlens.queries.fhir_sql import RESOURCE_CTES, key, text

_SUPPLY_DURATION_PATH = "dispenseRequest.expectedSupplyDuration"

_CONCEPT_CTE = """
concepts AS (SELECT vocabulary, code, min(concept_id) AS concept FROM concept_map GROUP BY ALL)"""

# CTEs that define the nine OMOP relations, each named after its relation.
RELATION_CTES = f"""{RESOURCE_CTES}, {_CONCEPT_CTE},
keyed AS MATERIALIZED (
    SELECT r.*, {key("resource_id")} AS id, {key("patient_id")} AS person_id,
        start_time::DATE AS start_day, end_time::DATE AS end_day,
        coalesce(c.concept, 0) AS concept_id
    FROM resources r
    LEFT JOIN concepts c ON c.code = r.code AND c.vocabulary = CASE resource_type
        WHEN 'MedicationRequest' THEN 'RxNorm' WHEN 'Observation' THEN 'LOINC'
        WHEN 'Immunization' THEN 'CVX' ELSE 'SNOMED' END
),
omop_person AS (
    SELECT person_id,
        CASE code WHEN 'male' THEN 8507 WHEN 'female' THEN 8532 ELSE 0 END::BIGINT
            AS gender_concept_id,
        year(start_day) AS year_of_birth,
        CASE WHEN length(start_text) >= 7 THEN month(start_day) END AS month_of_birth,
        CASE WHEN length(start_text) >= 10 THEN day(start_day) END AS day_of_birth,
        CASE WHEN length(start_text) >= 10 THEN start_day::TIMESTAMP END AS birth_datetime,
        0::BIGINT AS race_concept_id, 0::BIGINT AS ethnicity_concept_id,
        resource_id AS person_source_value, code AS gender_source_value
    FROM keyed WHERE resource_type = 'Patient'
),
omop_observation_period AS (
    SELECT person_id AS observation_period_id, person_id,
        min(start_day) AS observation_period_start_date,
        max(end_day) AS observation_period_end_date,
        44814724::BIGINT AS period_type_concept_id, patient_id
    FROM keyed WHERE resource_type = 'Encounter' AND patient_id IS NOT NULL
    GROUP BY person_id, patient_id
),
omop_visit_occurrence AS (
    SELECT id AS visit_occurrence_id, person_id,
        CASE code WHEN 'IMP' THEN 9201 WHEN 'AMB' THEN 9202 WHEN 'EMER' THEN 9203 ELSE 0
            END::BIGINT AS visit_concept_id,
        start_day AS visit_start_date, start_time AS visit_start_datetime,
        end_day AS visit_end_date, end_time AS visit_end_datetime,
        44818518::BIGINT AS visit_type_concept_id, code AS visit_source_value,
        resource_id, patient_id
    FROM keyed WHERE resource_type = 'Encounter'
),
omop_condition_occurrence AS (
    SELECT id AS condition_occurrence_id, person_id, concept_id AS condition_concept_id,
        start_day AS condition_start_date, end_day AS condition_end_date,
        32020::BIGINT AS condition_type_concept_id, code AS condition_source_value,
        0::BIGINT AS condition_source_concept_id, resource_id, patient_id
    FROM keyed WHERE resource_type = 'Condition'
),
omop_procedure_occurrence AS (
    SELECT id AS procedure_occurrence_id, person_id, concept_id AS procedure_concept_id,
        start_day AS procedure_date, 38000275::BIGINT AS procedure_type_concept_id,
        code AS procedure_source_value, resource_id, patient_id
    FROM keyed WHERE resource_type = 'Procedure'
),
supplies AS (
    SELECT *, try_cast({text(f"{_SUPPLY_DURATION_PATH}.value")} AS DOUBLE) * CASE
        WHEN {text(f"{_SUPPLY_DURATION_PATH}.unit")} IN ('d', 'day', 'days') THEN 1
        WHEN {text(f"{_SUPPLY_DURATION_PATH}.unit")} IN ('wk', 'week', 'weeks') THEN 7
        WHEN {text(f"{_SUPPLY_DURATION_PATH}.unit")} IN ('mo', 'month', 'months') THEN 30 END AS supply
    FROM keyed WHERE resource_type = 'MedicationRequest'
),
omop_drug_exposure AS (
    SELECT id AS drug_exposure_id, person_id, concept_id AS drug_concept_id,
        start_day AS drug_exposure_start_date,
        start_day + CASE WHEN supply BETWEEN 0 AND DATE '9999-12-31' - start_day
            THEN ceil(supply) ELSE 30 END::INTEGER AS drug_exposure_end_date,
        38000177::BIGINT AS drug_type_concept_id, code AS drug_source_value,
        resource_id, patient_id
    FROM supplies
),
omop_measurement AS (
    SELECT id AS measurement_id, person_id, concept_id AS measurement_concept_id,
        start_day AS measurement_date, value AS value_as_number, unit AS unit_source_value,
        code AS measurement_source_value, resource_id, patient_id
    FROM keyed WHERE resource_type = 'Observation' AND value IS NOT NULL
),
omop_observation AS (
    SELECT id AS observation_id, person_id, concept_id AS observation_concept_id,
        start_day AS observation_date, 38000280::BIGINT AS observation_type_concept_id,
        code AS observation_source_value, resource_id, patient_id
    FROM keyed WHERE resource_type = 'Observation' AND value IS NULL
),
omop_death AS (
    SELECT person_id, end_day AS death_date, end_time AS death_datetime,
        32510::BIGINT AS death_type_concept_id, NULL::VARCHAR AS cause_source_value, patient_id
    FROM keyed WHERE resource_type = 'Patient' AND end_time IS NOT NULL
)"""

OMOP_PERSON = f"WITH {RELATION_CTES} SELECT * FROM omop_person"
OMOP_OBSERVATION_PERIOD = f"WITH {RELATION_CTES} SELECT * FROM omop_observation_period"
OMOP_VISIT_OCCURRENCE = f"WITH {RELATION_CTES} SELECT * FROM omop_visit_occurrence"
OMOP_CONDITION_OCCURRENCE = (
    f"WITH {RELATION_CTES} SELECT * FROM omop_condition_occurrence"
)
OMOP_PROCEDURE_OCCURRENCE = (
    f"WITH {RELATION_CTES} SELECT * FROM omop_procedure_occurrence"
)
OMOP_DRUG_EXPOSURE = f"WITH {RELATION_CTES} SELECT * FROM omop_drug_exposure"
OMOP_MEASUREMENT = f"WITH {RELATION_CTES} SELECT * FROM omop_measurement"
OMOP_OBSERVATION = f"WITH {RELATION_CTES} SELECT * FROM omop_observation"
OMOP_DEATH = f"WITH {RELATION_CTES} SELECT * FROM omop_death"

IMMUNIZATION_CONCEPTS = f"""
WITH {RELATION_CTES}
SELECT resource_id, patient_id, code AS vaccine_code, start_day AS occurrence_date, concept_id
FROM keyed WHERE resource_type = 'Immunization'"""

_RECORD_CTES = f"""{RELATION_CTES},
records (relation, resource_id, patient_id, start_date, end_date, source_value) AS (
    SELECT 'omop_person', person_source_value, person_source_value, birth_datetime::DATE,
        NULL::DATE, gender_source_value FROM omop_person
    UNION ALL SELECT 'omop_observation_period', patient_id, patient_id,
        observation_period_start_date, observation_period_end_date, NULL
        FROM omop_observation_period
    UNION ALL SELECT 'omop_visit_occurrence', resource_id, patient_id, visit_start_date,
        visit_end_date, visit_source_value FROM omop_visit_occurrence
    UNION ALL SELECT 'omop_condition_occurrence', resource_id, patient_id, condition_start_date,
        condition_end_date, condition_source_value FROM omop_condition_occurrence
    UNION ALL SELECT 'omop_procedure_occurrence', resource_id, patient_id, procedure_date, NULL,
        procedure_source_value FROM omop_procedure_occurrence
    UNION ALL SELECT 'omop_drug_exposure', resource_id, patient_id, drug_exposure_start_date,
        NULL, drug_source_value FROM omop_drug_exposure
    UNION ALL SELECT 'omop_measurement', resource_id, patient_id, measurement_date, NULL,
        measurement_source_value FROM omop_measurement
    UNION ALL SELECT 'omop_observation', resource_id, patient_id, observation_date, NULL,
        observation_source_value FROM omop_observation
    UNION ALL SELECT 'omop_death', patient_id, patient_id, death_date, NULL, NULL FROM omop_death
)"""

OMOP_INCREMENTAL_REFRESH = f"WITH {_RECORD_CTES} SELECT * FROM records"

OMOP_DEPLOY = f"""
WITH {_RECORD_CTES},
relations AS (
    SELECT 'omop_' || unnest(['person', 'observation_period', 'visit_occurrence',
        'condition_occurrence', 'procedure_occurrence', 'drug_exposure', 'measurement',
        'observation', 'death']) AS relation
)
SELECT relation, count(resource_id) AS row_count, count(DISTINCT patient_id) AS person_count,
    count(resource_id) FILTER (p.person_id IS NULL) AS unlinked_rows,
    min(start_date) AS first_date, max(start_date) AS last_date
FROM relations
LEFT JOIN records USING (relation)
LEFT JOIN omop_person p ON p.person_source_value = patient_id
GROUP BY relation"""

# Inserted rows use the surrogate key as person_id, which assumes it is not already in use.
PATIENT_UPSERT = f"""
WITH {RELATION_CTES}
SELECT n.person_source_value, coalesce(p.person_id, n.person_id) AS person_id,
    CASE WHEN p.person_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    n.gender_concept_id, n.gender_source_value, n.year_of_birth, n.month_of_birth,
    n.day_of_birth, d.death_date
FROM omop_person n
LEFT JOIN person p ON p.person_source_value = n.person_source_value
LEFT JOIN omop_death d ON d.person_id = n.person_id
UNION ALL
SELECT person_source_value, person_id, 'kept', gender_concept_id, gender_source_value,
    year_of_birth, month_of_birth, day_of_birth, death_date
FROM person LEFT JOIN death USING (person_id)
WHERE person_source_value NOT IN (SELECT person_source_value FROM omop_person)"""

_FACT_CTE = """
facts (relation, record_id, person_id, start_date, end_date, vocabulary, source_value) AS (
    SELECT 'visit_occurrence', visit_occurrence_id, person_id, visit_start_date, visit_end_date,
        NULL, NULL FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', condition_occurrence_id, person_id,
        condition_start_date, condition_end_date, 'SNOMED', condition_source_value
        FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure', drug_exposure_id, person_id, drug_exposure_start_date,
        drug_exposure_end_date, 'RxNorm', drug_source_value FROM drug_exposure
    UNION ALL SELECT 'measurement', measurement_id, person_id, measurement_date, NULL, 'LOINC',
        measurement_source_value FROM measurement
)"""

OMOP_SCAN = f"""
WITH {_FACT_CTE},
stored AS (
    SELECT relation, record_id, person_id, start_date FROM facts
    UNION ALL SELECT 'person', person_id, person_id,
        make_timestamp(epoch_us(birth_datetime))::DATE FROM person
    UNION ALL SELECT 'death', person_id, person_id, death_date FROM death
),
relations AS (
    SELECT unnest(['person', 'death', 'visit_occurrence', 'condition_occurrence', 'drug_exposure',
        'measurement']) AS name
)
SELECT 'omop_' || name AS relation, count(record_id) AS row_count,
    count(DISTINCT record_id) AS id_count, count(DISTINCT person_id) AS person_count,
    min(start_date) AS first_date, max(start_date) AS last_date
FROM relations LEFT JOIN stored ON stored.relation = name
GROUP BY name"""

OMOP_INTEGRITY_AUDIT = f"""
WITH {_FACT_CTE},
counted AS (SELECT *, count(*) AS copies FROM facts GROUP BY ALL),
checked AS (
    SELECT relation, record_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated_id' END,
        CASE WHEN c.person_id IS NULL THEN 'missing_person' END,
        CASE WHEN c.person_id IS NOT NULL AND p.person_id IS NULL THEN 'unknown_person' END,
        CASE WHEN start_date IS NULL THEN 'missing_date' END,
        CASE WHEN end_date < start_date THEN 'ends_before_start' END,
        CASE WHEN start_date > death_date THEN 'after_death' END
    ]) AS problem, c.person_id, copies
    FROM counted c
    LEFT JOIN person p ON p.person_id = c.person_id
    LEFT JOIN death d ON d.person_id = c.person_id
)
SELECT * FROM checked WHERE problem IS NOT NULL"""

_MAPPING_CTES = f"""{_FACT_CTE}, {_CONCEPT_CTE},
mapped AS (
    SELECT f.*, coalesce(concept, 0) AS concept_id
    FROM (SELECT DISTINCT * FROM facts WHERE vocabulary IS NOT NULL) f
    LEFT JOIN concepts c ON c.vocabulary = f.vocabulary AND c.code = f.source_value
)"""

CONCEPT_MAPPING = f"""
WITH {_MAPPING_CTES} SELECT relation, record_id, person_id, source_value, concept_id FROM mapped"""

UNMAPPED_CODES = f"""
WITH {_MAPPING_CTES}
SELECT vocabulary, source_value, count(*) AS record_count,
    count(DISTINCT person_id) AS patient_count,
    count(*) / (SELECT count(*) FROM mapped a WHERE a.vocabulary = m.vocabulary) AS record_share,
    row_number() OVER (PARTITION BY vocabulary ORDER BY count(*) DESC, source_value NULLS FIRST)
        AS code_rank
FROM mapped m WHERE concept_id = 0
GROUP BY vocabulary, source_value"""

_DATED_RECORD_CTES = f"""{_MAPPING_CTES},
dates (relation, record_id, first_day, last_day) AS (
    SELECT 'condition_occurrence', condition_occurrence_id, condition_start_date, condition_end_date
    FROM condition_occurrence
    UNION SELECT 'drug_exposure', drug_exposure_id, drug_exposure_start_date, drug_exposure_end_date
    FROM drug_exposure
    UNION SELECT 'measurement', measurement_id, measurement_date, NULL FROM measurement
),
dated AS (SELECT * FROM mapped JOIN dates USING (relation, record_id))"""

OMOP_ERAS = f"""
WITH {_DATED_RECORD_CTES},
used AS (
    SELECT *, if(last_day >= first_day, last_day, first_day + 1) AS ends FROM dated
    WHERE relation <> 'measurement' AND concept_id <> 0
        AND person_id IS NOT NULL AND first_day IS NOT NULL
),
openings AS (
    SELECT DISTINCT relation, person_id, concept_id, first_day FROM used a
    WHERE NOT EXISTS (
        SELECT 1 FROM used b
        WHERE b.relation = a.relation AND b.person_id = a.person_id AND b.concept_id = a.concept_id
            AND b.first_day < a.first_day AND a.first_day - b.ends <= 30)
)
SELECT split_part(relation, '_', 1) || '_era' AS relation, person_id, concept_id,
    openings.first_day AS era_start_date, max(ends) AS era_end_date, count(*) AS record_count
FROM used ASOF JOIN openings USING (relation, person_id, concept_id, first_day)
GROUP BY ALL"""

OMOP_CHARACTERIZATION = f"""
WITH {_DATED_RECORD_CTES},
observed AS (
    SELECT person_id, min(visit_start_date) AS since, max(visit_end_date) AS until
    FROM visit_occurrence GROUP BY person_id HAVING since <= until
),
person_years AS (
    SELECT *, floor((calendar_year - year_of_birth) / 10)::BIGINT AS age_decade
    FROM (SELECT *, unnest(range(year(since), year(until) + 1)) AS calendar_year FROM observed)
    JOIN person USING (person_id)
),
strata AS (
    SELECT *, count(*) OVER (PARTITION BY calendar_year, gender_concept_id, age_decade) AS persons
    FROM person_years
)
SELECT relation, concept_id, calendar_year, gender_concept_id, age_decade, count(*) AS record_count,
    count(DISTINCT person_id) AS person_count, max(persons) AS observed_persons,
    count(DISTINCT person_id) / max(persons) AS prevalence
FROM dated JOIN strata USING (person_id)
WHERE first_day BETWEEN since AND until AND year(first_day) = calendar_year
GROUP BY ALL"""
