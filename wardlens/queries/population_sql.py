"""DuckDB SQL equivalents of the population queries."""

from wardlens.queries.readmissions_sql import rounded_ratio_sql

_AGES = "SELECT gender_source_value AS gender, 2025 - year_of_birth AS age FROM person"

DEMOGRAPHICS = f"""
SELECT gender, count(*) AS patient_count, {rounded_ratio_sql("sum(age)", "count(age)", 1)} AS avg_age,
    min(age) AS min_age, max(age) AS max_age
FROM ({_AGES}) GROUP BY gender"""

AGE_DISTRIBUTION = f"""
SELECT
    CASE
        WHEN age < 18 THEN 'Pediatric (<18)'
        WHEN age < 40 THEN 'Young Adult (18-39)'
        WHEN age < 65 THEN 'Middle Age (40-64)'
        ELSE 'Senior (65+)'
    END AS age_group,
    count(*) AS patient_count
FROM ({_AGES}) GROUP BY ALL"""

VISIT_TYPE_DISTRIBUTION = f"""
WITH labels (visit_concept_id, label) AS (
    VALUES (9201, 'Inpatient'), (9202, 'Outpatient'), (9203, 'Emergency')
),
spans AS (SELECT *, visit_end_date - visit_start_date AS days FROM visit_occurrence)
SELECT visit_concept_id, coalesce(label, 'Other') AS visit_type, count(*) AS visit_count,
    count(DISTINCT person_id) AS unique_patients,
    {rounded_ratio_sql("sum(days)", "count(days)", 1)} AS avg_los_days
FROM spans LEFT JOIN labels USING (visit_concept_id) GROUP BY 1, 2"""

MONTHLY_VISIT_VOLUME = """
SELECT strftime(visit_start_date, '%Y-%m') AS month, count(*) AS visit_count,
    count(*) FILTER (visit_concept_id = 9201) AS inpatient,
    count(*) FILTER (visit_concept_id = 9203) AS emergency
FROM visit_occurrence GROUP BY ALL"""

_NEXT_ADMISSION_FLAGS = """
SELECT *, lead(visit_start_date) OVER (
    PARTITION BY person_id
    ORDER BY visit_start_date, visit_start_datetime NULLS FIRST, visit_occurrence_id
) <= visit_end_date + 30 AS returned
FROM (SELECT DISTINCT * FROM visit_occurrence)
WHERE visit_concept_id = 9201 AND person_id IS NOT NULL AND visit_start_date IS NOT NULL"""

_READMISSION_RATE_PCT = rounded_ratio_sql(
    "100 * count(*) FILTER (returned)", "count(*)", 1
)

NEXT_ADMISSION_RATE = f"""
SELECT count(*) AS total_discharges, count(*) FILTER (returned) AS readmissions_30d,
    {_READMISSION_RATE_PCT} AS readmission_rate_pct
FROM ({_NEXT_ADMISSION_FLAGS})"""

READMISSION_BY_AGE = f"""
WITH aged AS (
    SELECT returned, year(visit_start_date) - year_of_birth AS age
    FROM ({_NEXT_ADMISSION_FLAGS}) JOIN person USING (person_id)
)
SELECT CASE WHEN age < 50 THEN '<50' WHEN age < 65 THEN '50-64' WHEN age < 80 THEN '65-79'
    ELSE '80+' END AS age_group, count(*) AS discharges, {_READMISSION_RATE_PCT} AS readmit_rate_pct
FROM aged GROUP BY 1"""


def _build_top_codes_query(
    table: str, source_col: str, code_alias: str, count_alias: str, sort_col: str
) -> str:
    return f"""
SELECT {source_col} AS {code_alias}, count(*) AS {count_alias}, count(DISTINCT person_id) AS unique_patients
FROM {table} GROUP BY 1 ORDER BY {sort_col} DESC, {code_alias} NULLS FIRST LIMIT 20"""


_CONDITION_CODE_ARGS = ("condition_occurrence", "condition_source_value", "snomed_code")

CONDITION_PREVALENCE = f"""
SELECT *, {rounded_ratio_sql("100 * unique_patients", "(SELECT count(*) FROM person)", 1)} AS prevalence_pct
FROM ({_build_top_codes_query(*_CONDITION_CODE_ARGS, "occurrences", "unique_patients")})"""

CONDITION_FREQUENCY = _build_top_codes_query(
    *_CONDITION_CODE_ARGS, "occurrence_count", "occurrence_count"
)

TOP_MEDICATIONS = _build_top_codes_query(
    "drug_exposure",
    "drug_source_value",
    "rxnorm_code",
    "prescription_count",
    "prescription_count",
)

POLYPHARMACY = """
WITH taken AS (
    SELECT DISTINCT person_id, drug_source_value AS drug FROM drug_exposure
    WHERE person_id IS NOT NULL
),
counted AS (SELECT count(drug) AS medication_count FROM taken GROUP BY person_id)
SELECT medication_count, count(*) AS patient_count FROM counted GROUP BY ALL"""

# Exact reference counts for the approximate prevalence query.
EXACT_CONDITION_PREVALENCE = """
WITH dated AS (
    SELECT condition_source_value AS snomed_code, person_id,
        unnest([coalesce(year(condition_start_date)::VARCHAR, 'unknown'), 'all']) AS period
    FROM condition_occurrence WHERE person_id IS NOT NULL AND condition_source_value IS NOT NULL
)
SELECT snomed_code, period, count(*) AS occurrences, count(DISTINCT person_id) AS approx_patients
FROM dated GROUP BY ALL"""

_PATIENT_CONDITIONS_CTE = """
held AS (
    SELECT DISTINCT person_id, condition_source_value AS code FROM condition_occurrence
    WHERE person_id IS NOT NULL AND condition_source_value IS NOT NULL
)"""

COMORBIDITY_PAIRS = f"""
WITH {_PATIENT_CONDITIONS_CTE}
SELECT held.code AS condition_a, other.code AS condition_b, count(*) AS co_occurrence_count
FROM held JOIN held other USING (person_id) WHERE held.code < other.code
GROUP BY ALL HAVING count(*) > 10 ORDER BY 3 DESC, 1, 2 LIMIT 20"""

COMORBIDITY_SETS = f"""
WITH RECURSIVE {_PATIENT_CONDITIONS_CTE},
population AS (SELECT count(DISTINCT person_id) AS size FROM held),
holders (codes, person_id) AS (
    SELECT [code], person_id FROM held
    UNION ALL
    SELECT list_append(codes, code), unnest(list(person_id))
    FROM holders JOIN held USING (person_id) WHERE code > codes[-1]
    GROUP BY codes, code
    HAVING count(*) > 10 AND 100 * count(*) >= (SELECT size FROM population)
)
SELECT codes, len(codes) AS set_size, count(*) AS patient_count,
    count(*) / (SELECT size FROM population) AS support
FROM holders WHERE len(codes) > 1 GROUP BY codes"""

DRUG_CONDITION_LIFT = f"""
WITH {_PATIENT_CONDITIONS_CTE},
diagnosed AS (
    SELECT person_id, code AS snomed_code, count(*) OVER (PARTITION BY code) AS patients_condition
    FROM held JOIN person USING (person_id)
),
prescribed AS (
    SELECT *, count(*) OVER (PARTITION BY rxnorm_code) AS patients_drug
    FROM (
        SELECT DISTINCT person_id, drug_source_value AS rxnorm_code
        FROM drug_exposure JOIN person USING (person_id) WHERE drug_source_value IS NOT NULL)
)
SELECT rxnorm_code, snomed_code, count(*) AS patients_both, patients_drug, patients_condition,
    count(*) * (SELECT count(*) FROM person) / (patients_drug * patients_condition) AS lift
FROM prescribed JOIN diagnosed USING (person_id)
GROUP BY rxnorm_code, snomed_code, patients_drug, patients_condition"""
