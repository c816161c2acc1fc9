"""DuckDB SQL equivalents of the readmission queries, using plain joins and window functions."""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that divides two integers, rounding half away from zero to ``digits`` places."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**digits
    return (
        f"(sign({n}) * ((2 * {scale} * abs({n}) + {d}) // (2 * {d})))::DOUBLE / {scale}"
    )


# Lookup CTE with each HRRP category's national rate (per 1,000), cost and diagnosis codes.
CATEGORY_CTE = """
program (hrrp_category, national, cost, codes) AS (VALUES
    ('AMI', 155, 14800, ['22298006', '401303003', '401314000', '399211009']),
    ('HF', 215, 13500, ['88805009', '84114007']),
    ('Pneumonia', 160, 12200, ['233604007', '10509002']),
    ('COPD', 195, 11800, ['185086009', '13645005']),
    ('CABG', 125, 25000, ['399261000']),
    ('THA_TKA', 45, 16500, ['239873007', '239872002'])
)"""

_DIAGNOSIS_CTES = f"""{CATEGORY_CTE},
diagnoses AS (
    SELECT DISTINCT condition_occurrence_id, person_id, hrrp_category,
        condition_start_date::TIMESTAMP AS condition_onset
    FROM condition_occurrence JOIN program ON list_contains(codes, condition_source_value)
)"""

_VISIT_ORDER_BY = (
    "ORDER BY visit_start_datetime, visit_end_datetime, visit_occurrence_id"
)

# CTEs for acute visits, stays with readmission flags, and all-cause index admissions.
STAY_CTES = f"""
acute AS (
    SELECT DISTINCT visit_occurrence_id, person_id, hospital_id,
        make_timestamp(epoch_us(visit_start_datetime)) AS visit_start_datetime,
        make_timestamp(epoch_us(visit_end_datetime)) AS visit_end_datetime
    FROM visit_occurrence
    WHERE visit_concept_id IN (9201, 9203)
        AND person_id IS NOT NULL AND visit_start_datetime IS NOT NULL
),
stays AS (
    SELECT *,
        (epoch_us(visit_end_datetime) - epoch_us(visit_start_datetime)) // 3600000000 AS los_hours,
        EXISTS (
            SELECT 1 FROM acute other
            WHERE other.person_id = s.person_id
                AND other.visit_occurrence_id <> s.visit_occurrence_id
                AND other.visit_start_datetime >= s.visit_end_datetime
                AND other.visit_start_datetime <= s.visit_end_datetime + INTERVAL 720 HOURS
        )::BIGINT AS readmitted_30d
    FROM acute s WHERE visit_end_datetime IS NOT NULL
),
all_cause AS (
    SELECT * FROM stays
    QUALIFY coalesce(
        visit_start_datetime - INTERVAL 91 DAYS
            >= lag(visit_end_datetime) OVER (PARTITION BY person_id {_VISIT_ORDER_BY}),
        true)
)"""

# All of the CTEs above, plus per-category stays and index admissions.
COHORT_CTES = f"""{_DIAGNOSIS_CTES}, {STAY_CTES},
category_stays AS (
    SELECT DISTINCT s.visit_occurrence_id, d.hrrp_category, s.* EXCLUDE (visit_occurrence_id)
    FROM stays s
    JOIN diagnoses d ON d.person_id = s.person_id AND d.condition_onset <= s.visit_start_datetime
),
by_category AS (
    SELECT * FROM category_stays
    QUALIFY coalesce(
        visit_start_datetime - INTERVAL 91 DAYS
            >= lag(visit_end_datetime) OVER (PARTITION BY person_id, hrrp_category {_VISIT_ORDER_BY}),
        true)
)"""

_READMISSION_AGGREGATES = f"""
    count(a.person_id) AS total_index_admissions,
    count(DISTINCT a.person_id) AS total_patients,
    count(*) FILTER (readmitted_30d = 1) AS total_readmitted,
    coalesce({rounded_ratio_sql("sum(readmitted_30d)", "count(a.person_id)", 4)}, 0)
        AS overall_readmission_rate,
    coalesce({rounded_ratio_sql("sum(los_hours)", "count(a.person_id)", 1)}, 0) AS avg_los_hours"""


def _build_rate_ctes(groups_query: str, join_condition: str) -> str:
    return f"""{COHORT_CTES},
units AS ({groups_query}),
summary AS (
    SELECT u.hospital_id, {_READMISSION_AGGREGATES} FROM units u LEFT JOIN all_cause a ON {join_condition}
    GROUP BY u.hospital_id
),
unit_categories AS (
    SELECT hospital_id, unnest((SELECT list(hrrp_category) FROM program)) AS hrrp_category
    FROM units
),
rates AS (
    SELECT u.hospital_id, u.hrrp_category, count(a.person_id) AS index_admissions,
        count(*) FILTER (readmitted_30d = 1) AS readmitted,
        {rounded_ratio_sql("sum(readmitted_30d)", "count(a.person_id)", 4)} AS readmission_rate
    FROM unit_categories u
    LEFT JOIN by_category a ON {join_condition} AND a.hrrp_category = u.hrrp_category
    GROUP BY u.hospital_id, u.hrrp_category
)"""


# The ``summary`` and ``rates`` CTEs, aggregated per hospital and over the whole dataset.
HOSPITAL_RATE_CTES = _build_rate_ctes(
    "SELECT DISTINCT hospital_id FROM stays",
    "a.hospital_id IS NOT DISTINCT FROM u.hospital_id",
)
DATASET_RATE_CTES = _build_rate_ctes("SELECT 0 AS hospital_id", "true")

CONDITION_CATEGORIES = f"WITH {_DIAGNOSIS_CTES} SELECT * FROM diagnoses"

CONDITION_CATEGORIES_ICD10 = """
SELECT condition_occurrence_id, onward.target_code AS hrrp_category, person_id,
    condition_start_date::TIMESTAMP AS condition_onset,
    list_sort(list(DISTINCT onward.source_code)) AS icd10_codes
FROM condition_occurrence
JOIN code_crosswalk icd ON icd.source_code = condition_source_value
    AND icd.source_vocabulary = 'SNOMED' AND icd.target_vocabulary = 'ICD10'
JOIN code_crosswalk onward ON onward.source_code = icd.target_code
    AND onward.source_vocabulary = 'ICD10' AND onward.target_vocabulary = 'HRRP'
WHERE onward.target_code IS NOT NULL
GROUP BY ALL"""

ACUTE_VISITS = f"WITH {STAY_CTES} SELECT * EXCLUDE (readmitted_30d) FROM stays"

CONDITION_VISITS = (
    f"WITH {COHORT_CTES} SELECT * EXCLUDE (readmitted_30d) FROM category_stays"
)

INDEX_ADMISSIONS_ALL_CAUSE = (
    f"WITH {STAY_CTES} SELECT * EXCLUDE (readmitted_30d) FROM all_cause"
)

INDEX_ADMISSIONS_BY_CONDITION = f"""
WITH {COHORT_CTES} SELECT * EXCLUDE (readmitted_30d) FROM by_category"""

READMISSION_FLAGS_ALL_CAUSE = f"WITH {STAY_CTES} SELECT * FROM all_cause"

READMISSION_FLAGS_BY_CONDITION = f"WITH {COHORT_CTES} SELECT * FROM by_category"

READMISSION_SUMMARY = f"WITH {HOSPITAL_RATE_CTES} SELECT * FROM summary"

READMISSION_RATES_BY_CONDITION = f"WITH {HOSPITAL_RATE_CTES} SELECT * FROM rates"

CATEGORY_NAMES = ("AMI", "HF", "Pneumonia", "COPD", "CABG", "THA_TKA")
_CATEGORY_COLUMNS = ", ".join(
    f"(SELECT {metric} FROM rates WHERE hrrp_category = '{name}') AS {name.lower()}_{suffix}"
    for name in CATEGORY_NAMES
    for metric, suffix in (("index_admissions", "index"), ("readmission_rate", "rate"))
)

READMISSION_BASELINE = f"""
WITH {DATASET_RATE_CTES} SELECT * EXCLUDE (hospital_id), {_CATEGORY_COLUMNS} FROM summary"""

RATES_VS_NATIONAL = f"""
WITH {HOSPITAL_RATE_CTES},
compared AS (
    SELECT *, nullif(round(readmission_rate * 10000), 0) AS basis_points
    FROM rates JOIN program USING (hrrp_category)
)
SELECT hospital_id, hrrp_category, index_admissions AS visits,
    {rounded_ratio_sql("basis_points", "100", 1)} AS rate_pct, national / 10 AS national_rate_pct,
    {rounded_ratio_sql("basis_points", "national * 10", 2)} AS err
FROM compared"""

READMISSION_EPISODES = f"""
WITH {STAY_CTES},
marked AS (
    SELECT *, coalesce(
        visit_start_datetime - INTERVAL 720 HOURS > max(visit_end_datetime) OVER (
            PARTITION BY person_id {_VISIT_ORDER_BY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true) AS opens
    FROM stays
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY person_id {_VISIT_ORDER_BY}) AS episode FROM marked
)
SELECT min(visit_occurrence_id) FILTER (opens) AS first_visit_id, person_id,
    min(visit_start_datetime) FILTER (opens) AS episode_start,
    max(visit_end_datetime) AS episode_end, count(*) AS stay_count,
    count(DISTINCT hospital_id) AS hospital_count
FROM numbered GROUP BY person_id, episode"""

ERR_ALERTS = f"""
WITH {COHORT_CTES},
dated AS (SELECT *, date_trunc('month', visit_end_datetime)::DATE AS month FROM by_category),
cumulative AS (
    SELECT m.hospital_id, m.hrrp_category, m.month, count(*) AS index_admissions,
        count(*) FILTER (a.readmitted_30d = 1) AS readmitted
    FROM (SELECT DISTINCT hospital_id, hrrp_category, month FROM dated) m
    JOIN dated a ON a.hospital_id = m.hospital_id AND a.hrrp_category = m.hrrp_category
        AND a.month <= m.month
    GROUP BY ALL
),
states AS (
    SELECT *, readmitted * 1000 > index_admissions * national AS above
    FROM cumulative JOIN program USING (hrrp_category)
)
SELECT hospital_id, hrrp_category, month,
    CASE WHEN above THEN 'raised' ELSE 'cleared' END AS direction, index_admissions, readmitted,
    readmitted * 1000 / (index_admissions * national) AS err
FROM states
QUALIFY above <> lag(above, 1, false) OVER (
    PARTITION BY hospital_id, hrrp_category ORDER BY month)"""
