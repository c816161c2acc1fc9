"""Expected final output of the streaming jobs, as DuckDB batch queries over the full input."""

from wardlens.queries.fhir_sql import FLAT_RESOURCES, RESOURCE_CTES
from wardlens.queries.labs_sql import LAB_STATS_CTES
from wardlens.queries.omop_sql import OMOP_VISIT_OCCURRENCE
from wardlens.queries.population_sql import MONTHLY_VISIT_VOLUME
from wardlens.queries.readmissions_sql import COHORT_CTES, READMISSION_FLAGS_ALL_CAUSE

FHIR_STREAM_INGEST = FLAT_RESOURCES

STREAM_VISIT_VOLUME = (
    f"WITH visit_occurrence AS ({OMOP_VISIT_OCCURRENCE}) {MONTHLY_VISIT_VOLUME}"
)

STREAM_ABNORMAL_LABS = f"""
WITH {RESOURCE_CTES}, {LAB_STATS_CTES}
SELECT message_id, resource_id, patient_id, lab, value, unit, (value - mean) / deviation AS z_score
FROM versions JOIN norms ON lab = code
WHERE resource_type = 'Observation' AND abs(z_score) > 2"""

STREAM_READMISSION_FLAGS = READMISSION_FLAGS_ALL_CAUSE

STREAM_ERR_MONITOR = f"""
WITH {COHORT_CTES}
SELECT hospital_id, hrrp_category, count(*) AS index_admissions,
    count(*) FILTER (readmitted_30d = 1) AS readmitted,
    readmitted * 1000 / (index_admissions * national) AS err,
    readmitted * 1000 > index_admissions * national AS alert_open
FROM by_category JOIN program USING (hrrp_category) WHERE hospital_id IS NOT NULL
GROUP BY hospital_id, hrrp_category, national"""
