"""DuckDB SQL reference implementations of the feature tables, using correlated subqueries."""

from wardlens.queries.readmissions_sql import STAY_CTES

READMISSION_FEATURES = f"""
WITH {STAY_CTES}
SELECT visit_occurrence_id, s.person_id, hospital_id,
    year(visit_start_datetime) - year_of_birth AS age, gender_concept_id,
    visit_end_datetime::DATE - visit_start_datetime::DATE AS length_of_stay,
    (
        SELECT count(DISTINCT condition_source_value) FROM condition_occurrence c
        WHERE c.person_id = s.person_id AND condition_start_date <= s.visit_start_datetime::DATE
    ) AS total_conditions,
    (
        SELECT count(DISTINCT v.visit_occurrence_id) FROM visit_occurrence v
        WHERE v.person_id = s.person_id
            AND epoch_us(s.visit_start_datetime) - epoch_us(v.visit_start_datetime)
                BETWEEN 1 AND 365 * 86400000000
    ) AS prior_visits_1yr,
    readmitted_30d
FROM stays s LEFT JOIN person p ON p.person_id = s.person_id"""

PATIENT_FEATURES = """
SELECT person_id, 2025 - year_of_birth AS age,
    (
        SELECT count(DISTINCT condition_source_value) FROM condition_occurrence c
        WHERE c.person_id = p.person_id AND condition_start_date < DATE '2025-01-01'
    ) AS total_conditions,
    (
        SELECT count(DISTINCT drug_source_value) FROM drug_exposure d
        WHERE d.person_id = p.person_id AND drug_exposure_start_date < DATE '2025-01-01'
    ) AS total_medications,
    (
        SELECT count(DISTINCT visit_occurrence_id) FROM visit_occurrence v
        WHERE v.person_id = p.person_id AND visit_start_date < DATE '2025-01-01'
    ) AS total_visits
FROM person p"""
