"""DuckDB SQL reference implementations of the lab queries."""

_READING_CTE = """
readings AS (
    SELECT measurement_source_value AS loinc_code, unit_source_value AS unit,
        measurement_date AS day, value_as_number AS reading
    FROM measurement WHERE isfinite(value_as_number)
)"""

# CTEs ending in ``norms``, which holds the mean and standard deviation of each common lab test.
LAB_STATS_CTES = f"""{_READING_CTE},
norms AS (
    SELECT loinc_code AS lab, avg(reading) AS mean, stddev_samp(reading) AS deviation
    FROM readings GROUP BY 1 HAVING count(*) > 100 AND count(DISTINCT reading) > 1
)"""

LAB_SUMMARY = f"""
WITH {_READING_CTE}
SELECT loinc_code, unit, count(*) AS measurement_count, round(avg(reading), 2) AS avg_value,
    round(stddev_samp(reading), 2) AS std_dev
FROM readings GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 20"""

ABNORMAL_LABS = f"""
WITH {LAB_STATS_CTES},
scored AS (
    SELECT *, (value_as_number - mean) / deviation AS z
    FROM measurement JOIN norms ON lab = measurement_source_value WHERE isfinite(value_as_number)
)
SELECT measurement_id, person_id, lab, value_as_number, unit_source_value, measurement_date,
    round(z, 2) AS z_score
FROM scored WHERE abs(z) > 2 ORDER BY abs(z) DESC, measurement_id LIMIT 50"""

LAB_MONTHLY_SERIES = f"""
WITH {_READING_CTE},
monthly AS (
    SELECT loinc_code, unit, date_trunc('month', day)::DATE AS month, count(*) AS size,
        avg(reading) AS mean_value
    FROM readings WHERE loinc_code IS NOT NULL AND unit IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
largest AS (
    SELECT loinc_code, unit, generate_series(min(month), max(month), INTERVAL 1 MONTH) AS months
    FROM monthly GROUP BY 1, 2 ORDER BY sum(size) DESC, 1, 2 LIMIT 10
),
calendar AS (SELECT loinc_code, unit, unnest(months)::DATE AS month FROM largest)
SELECT c.*, if(m.month = c.month, size, 0) AS measurement_count, mean_value
FROM calendar c
ASOF JOIN monthly m ON m.loinc_code = c.loinc_code AND m.unit = c.unit AND m.month <= c.month"""
