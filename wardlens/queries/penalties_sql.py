"""DuckDB SQL equivalents of the penalty queries.

The calculator uses fixed-point arithmetic to keep results exact: multipliers are scaled by 100,
and adjusted rates and monetary amounts by 1,000,000.
"""

from wardlens.queries.omop_sql import OMOP_CONDITION_OCCURRENCE, OMOP_VISIT_OCCURRENCE
from wardlens.queries.readmissions_sql import (
    CATEGORY_NAMES,
    CATEGORY_CTE,
    COHORT_CTES,
    CONDITION_CATEGORIES_ICD10,
    DATASET_RATE_CTES,
    HOSPITAL_RATE_CTES,
    rounded_ratio_sql,
)

_GRID_SCENARIOS = """
    SELECT *, unnest(range(1, 51)) * 1e7 AS revenue
    FROM (SELECT *, unnest(range(30, 251, 5)) AS hundredths FROM summary)
    WHERE hospital_id IS NOT NULL"""

_ACTUAL_REVENUE_SCENARIO = """
    SELECT summary.*, 100 AS hundredths, base_drg_revenue AS revenue
    FROM summary JOIN hospitals USING (hospital_id)
    WHERE isfinite(base_drg_revenue) AND base_drg_revenue > 0"""

_MID_SIZE_SCENARIO = "SELECT *, 100 AS hundredths, 85e6 AS revenue FROM summary"

_RATIO_COLUMNS = ", ".join(
    f"max(err) FILTER (hrrp_category = '{category}') AS err_{category.lower()}"
    for category in CATEGORY_NAMES
)


def _build_calculator_ctes(rate_ctes: str, scenarios_sql: str) -> str:
    return f"""{rate_ctes},
scenarios AS ({scenarios_sql}),
worked AS (
    SELECT *, trunc(total_index_admissions * (revenue / 85e6))::BIGINT AS total_discharges,
        greatest(1, trunc(
            total_discharges * (index_admissions / nullif(total_index_admissions, 0))))::BIGINT
            AS discharges,
        coalesce(nullif(round(readmission_rate * 10000), 0), national * 10)::BIGINT AS basis_points,
        least(basis_points * hundredths, 500000) AS adjusted,
        discharges::HUGEINT * greatest(adjusted - national * 1000, 0) AS excess
    FROM scenarios JOIN rates USING (hospital_id) JOIN program USING (hrrp_category)
),
detail AS (
    SELECT *, hundredths / 100 AS rate_multiplier, revenue AS base_drg_revenue,
        {rounded_ratio_sql("adjusted", "national * 1000", 4)} AS err,
        {rounded_ratio_sql("excess", "1000000", 1)} AS excess_readmissions
    FROM worked
),
totals AS (
    SELECT hospital_id, rate_multiplier, base_drg_revenue, total_discharges,
        round(overall_readmission_rate * 10000) * hundredths AS overall,
        least(sum(excess * cost), round(base_drg_revenue * 10000)::HUGEINT * 3) AS withheld,
        sum(round(excess_readmissions * 10)) AS tenths, sum(round(err * 10000)) AS ratio_sum,
        {_RATIO_COLUMNS}
    FROM detail GROUP BY 1, 2, 3, 4, 5
),
surface AS (
    SELECT hospital_id, {rounded_ratio_sql("overall", "10000", 2)} AS readmission_rate_pct,
        rate_multiplier, base_drg_revenue, total_discharges,
        {rounded_ratio_sql("withheld", "round(base_drg_revenue * 10000)", 4)} AS penalty_pct,
        {rounded_ratio_sql("withheld", "1000000", 2)} AS penalty_amount,
        penalty_amount AS savings_if_at_national_avg,
        {rounded_ratio_sql("round(penalty_amount * 100)", "10 * greatest(tenths, 10)", 2)}
            AS savings_per_prevented_readmission,
        tenths / 10 AS total_excess_readmissions,
        {rounded_ratio_sql("ratio_sum", "60000", 4)} AS weighted_err, COLUMNS('^err_')
    FROM totals
)"""


_DATASET_GRID_CTES = _build_calculator_ctes(DATASET_RATE_CTES, _GRID_SCENARIOS)
_HOSPITAL_GRID_CTES = _build_calculator_ctes(HOSPITAL_RATE_CTES, _GRID_SCENARIOS)

HRRP_SAVINGS_RUN = (
    f"WITH {_DATASET_GRID_CTES} SELECT * EXCLUDE (hospital_id) FROM surface"
)

SAVINGS_SURFACE = f"WITH {_HOSPITAL_GRID_CTES} SELECT * FROM surface"

SURFACE_TABLE_SINK = SAVINGS_SURFACE

SURFACE_MATRIX = f"""
WITH {_HOSPITAL_GRID_CTES},
shown AS (
    SELECT * FROM surface
    QUALIFY rate_multiplier = max(rate_multiplier) OVER (
        PARTITION BY hospital_id, readmission_rate_pct)
),
lines AS (
    SELECT hospital_id, readmission_rate_pct AS rate,
        list(base_drg_revenue ORDER BY base_drg_revenue) AS revenues,
        list(round(penalty_amount) ORDER BY base_drg_revenue) AS amounts,
        list({rounded_ratio_sql("round(penalty_pct * 10000)", "10000", 3)} ORDER BY base_drg_revenue)
            AS shares,
        list(round(total_excess_readmissions) ORDER BY base_drg_revenue) AS excesses,
        list(round(savings_per_prevented_readmission) ORDER BY base_drg_revenue) AS savings
    FROM shown GROUP BY 1, 2
)
SELECT hospital_id, list(rate ORDER BY rate) AS rates, any_value(revenues) AS revenues,
    list(amounts ORDER BY rate) AS penalty_amount, list(shares ORDER BY rate) AS penalty_pct,
    list(excesses ORDER BY rate) AS total_excess_readmissions,
    list(savings ORDER BY rate) AS savings_per_prevented_readmission
FROM lines GROUP BY hospital_id"""

SCALED_DISCHARGES = f"""
WITH {_HOSPITAL_GRID_CTES}
SELECT DISTINCT hospital_id, base_drg_revenue, hrrp_category, total_discharges, discharges
FROM detail"""

CONDITION_EXCESS = f"""
WITH {_DATASET_GRID_CTES}
SELECT rate_multiplier, base_drg_revenue, hrrp_category, total_discharges, discharges,
    national / 1000 AS national_rate, basis_points / 10000 AS omop_rate,
    {rounded_ratio_sql("adjusted", "1000000", 4)} AS adjusted_rate, err, excess_readmissions,
    {rounded_ratio_sql("excess * cost", "1000000", 2)} AS excess_cost
FROM detail"""

HRRP_PENALTY = f"""
WITH {_build_calculator_ctes(HOSPITAL_RATE_CTES, _ACTUAL_REVENUE_SCENARIO)}
SELECT hospital_id, base_drg_revenue, readmission_rate_pct, total_discharges, penalty_pct,
    penalty_amount, total_excess_readmissions, weighted_err
FROM surface"""

BASELINE_SCENARIO = f"""
WITH {_HOSPITAL_GRID_CTES}
SELECT hospital_id, rate_multiplier, base_drg_revenue, readmission_rate_pct, penalty_pct,
    penalty_amount, total_excess_readmissions
FROM surface
WHERE abs(rate_multiplier::DECIMAL(6, 3) - 1) < 0.05 AND abs(base_drg_revenue - 85e6) < 10e6
QUALIFY row_number() OVER (
    PARTITION BY hospital_id ORDER BY rate_multiplier, base_drg_revenue) = 1"""

TOP_PENALTY_SCENARIOS = f"""
WITH {_DATASET_GRID_CTES}
SELECT row_number() OVER (ORDER BY penalty_amount DESC, rate_multiplier, base_drg_revenue)
    AS penalty_rank, * EXCLUDE (hospital_id)
FROM surface QUALIFY penalty_rank <= 10"""

FHIR_TO_PENALTY = f"""
WITH visit_occurrence AS (SELECT *, 0 AS hospital_id FROM ({OMOP_VISIT_OCCURRENCE})),
condition_occurrence AS ({OMOP_CONDITION_OCCURRENCE}),
{_build_calculator_ctes(DATASET_RATE_CTES, _MID_SIZE_SCENARIO)}
SELECT hrrp_category, index_admissions, readmission_rate, discharges, err, excess_readmissions,
    total_index_admissions, overall_readmission_rate, penalty_pct, penalty_amount
FROM detail JOIN surface USING (hospital_id)"""

# Recode each diagnosis to a representative code for every category the crosswalk maps it to.
ICD10_PENALTY_RUN = f"""
WITH recoded AS (
    WITH {CATEGORY_CTE}
    SELECT *, condition_onset::DATE AS condition_start_date, codes[1] AS condition_source_value
    FROM ({CONDITION_CATEGORIES_ICD10}) JOIN program USING (hrrp_category)
)
SELECT * FROM (
    WITH condition_occurrence AS (SELECT * EXCLUDE (hrrp_category, codes) FROM recoded),
    {_build_calculator_ctes(HOSPITAL_RATE_CTES, _ACTUAL_REVENUE_SCENARIO)}
    SELECT hospital_id, hrrp_category, index_admissions, readmitted, readmission_rate, discharges,
        err, excess_readmissions, penalty_pct, penalty_amount
    FROM detail JOIN surface USING (hospital_id)
)"""

ANNUAL_PENALTY_RUN = f"""
WITH {COHORT_CTES},
counted AS (
    SELECT hospital_id, year(visit_end_datetime) AS discharge_year, hrrp_category,
        count(*) AS discharges, sum(readmitted_30d)::BIGINT AS readmitted
    FROM by_category GROUP BY ALL
),
priced AS (
    SELECT counted.*,
        if(readmitted > 0, least(readmitted / discharges, 0.5), national / 1000) AS hospital_rate,
        national / 1000 AS national_rate, hospital_rate / national_rate AS err,
        greatest(0, discharges * (hospital_rate - national_rate)) AS excess_readmissions,
        excess_readmissions * cost AS excess_cost,
        CASE WHEN isfinite(base_drg_revenue) THEN greatest(base_drg_revenue, 0) END AS revenue
    FROM counted JOIN program USING (hrrp_category) JOIN hospitals USING (hospital_id)
)
SELECT * EXCLUDE (revenue),
    CASE WHEN revenue IS NOT NULL THEN least(
        sum(excess_cost) OVER (PARTITION BY hospital_id, discharge_year), 0.03 * revenue)
    END AS penalty_amount,
    CASE WHEN revenue = 0 THEN 0 ELSE 100 * penalty_amount / revenue END AS penalty_pct
FROM priced"""

_PROFILE_CTES = f"""{CATEGORY_CTE},
funded AS (
    SELECT hospital_id, CASE WHEN isfinite(base_drg_revenue) THEN greatest(base_drg_revenue, 0) END
        AS revenue
    FROM hospitals
),
reported AS (
    SELECT DISTINCT hospital_id, hrrp_category, greatest(discharges, 0) AS discharges,
        CASE WHEN isfinite(readmission_rate) AND readmission_rate > 0
            THEN least(readmission_rate, 0.5) ELSE national / 1000 END AS hospital_rate,
        national / 1000 AS national_rate, cost
    FROM condition_mix JOIN program USING (hrrp_category) JOIN funded USING (hospital_id)
),
priced AS (
    SELECT *, hospital_rate / national_rate AS err,
        greatest(0, discharges * (hospital_rate - national_rate)) AS excess_readmissions,
        excess_readmissions * cost AS excess_cost,
        ceil(round(excess_readmissions, 6))::BIGINT AS to_prevent
    FROM reported
),
penalized AS (
    SELECT hospital_id, revenue, count(hrrp_category) AS category_count,
        coalesce(sum(excess_readmissions), 0) AS total_excess,
        coalesce(sum(to_prevent), 0)::BIGINT AS hospital_total,
        CASE WHEN revenue IS NOT NULL THEN
            least(coalesce(sum(excess_cost ORDER BY hrrp_category), 0), 0.03 * revenue)
        END AS penalty_amount,
        CASE WHEN revenue = 0 THEN 0 ELSE 100 * penalty_amount / revenue END AS penalty_pct
    FROM funded LEFT JOIN priced USING (hospital_id) GROUP BY hospital_id, revenue
),
profile AS (SELECT * FROM priced JOIN penalized USING (hospital_id))"""


def _build_what_if_ctes(rate_changes_sql: str) -> str:
    return f"""{_PROFILE_CTES},
changes AS ({rate_changes_sql}),
repriced AS (
    SELECT c.hospital_id, c.scenario_id, c.hrrp_category, c.new_rate,
        c.new_rate / c.national_rate AS new_err,
        c.discharges * (c.hospital_rate - c.new_rate) AS prevented_readmissions,
        c.penalty_amount AS current_penalty,
        CASE WHEN c.revenue IS NOT NULL THEN least(0.03 * c.revenue, (
            SELECT sum(p.cost * greatest(0, p.discharges * (
                if(p.hrrp_category = c.hrrp_category, c.new_rate, p.hospital_rate)
                - p.national_rate)) ORDER BY p.hrrp_category)
            FROM priced p WHERE p.hospital_id = c.hospital_id
        )) END AS new_penalty
    FROM changes c
),
savings AS (
    SELECT *, current_penalty - new_penalty AS saving,
        saving / nullif(prevented_readmissions, 0) AS saving_per_prevented
    FROM repriced
)"""


_INTERVENTION_CHANGES = """
    SELECT *, greatest(0, least(hospital_rate, CASE
        WHEN isfinite(target_rate) THEN target_rate
        WHEN isfinite(relative_reduction) THEN hospital_rate * (1 - relative_reduction)
        ELSE hospital_rate END)) AS new_rate
    FROM profile JOIN interventions USING (hrrp_category)"""

_UNIFORM_REDUCTION_CHANGES = """
    SELECT *, 0 AS scenario_id, hospital_rate * 0.85 AS new_rate
    FROM profile WHERE discharges > 0 AND penalty_amount IS NOT NULL"""

PENALTY_FROM_PROFILE = f"""
WITH {_PROFILE_CTES}
SELECT hospital_id, hrrp_category, discharges, hospital_rate, national_rate, err,
    excess_readmissions, excess_cost, penalty_amount, penalty_pct
FROM profile"""

PROJECTED_SAVINGS = (
    f"WITH {_build_what_if_ctes(_INTERVENTION_CHANGES)} SELECT * FROM savings"
)

BREAKEVEN = f"""
WITH {_PROFILE_CTES}
SELECT hospital_id, hrrp_category, hospital_rate, national_rate AS breakeven_rate,
    greatest(0, hospital_rate - national_rate) AS rate_reduction,
    to_prevent AS readmissions_to_prevent, hospital_total
FROM profile"""

CONDITION_PRIORITY = f"""
WITH {_build_what_if_ctes(_UNIFORM_REDUCTION_CHANGES)}
SELECT hospital_id, hrrp_category, prevented_readmissions, saving, saving_per_prevented,
    row_number() OVER (
        PARTITION BY hospital_id ORDER BY round(saving_per_prevented, 2) DESC, hrrp_category)
        AS priority_rank
FROM savings"""

PEER_GROUP_ERR = f"""
WITH {_PROFILE_CTES},
placed AS (
    SELECT hospital_id,
        1 + 5 * (rank() OVER (ORDER BY dual_eligible_pct) - 1) // count(*) OVER () AS peer_group
    FROM hospitals WHERE isfinite(dual_eligible_pct)
)
SELECT hospital_id, hrrp_category, peer_group, err, count(*) OVER peers AS peer_count,
    median(err) OVER peers AS peer_median_err, err / median(err) OVER peers AS peer_err
FROM profile JOIN placed USING (hospital_id)
WINDOW peers AS (PARTITION BY peer_group, hrrp_category)"""

PEER_GROUP_PENALTY = f"""
WITH {_PROFILE_CTES},
placed AS (
    SELECT hospital_id,
        1 + greatest(least(floor(dual_eligible_pct / 10), 4), 0)::BIGINT AS peer_group
    FROM hospitals WHERE isfinite(dual_eligible_pct)
),
compared AS (
    SELECT *, median(err) OVER (PARTITION BY peer_group, hrrp_category) AS peer_median_err,
        discharges * national_rate * greatest(err - peer_median_err, 0) AS above
    FROM profile JOIN placed USING (hospital_id)
),
summed AS (
    SELECT *, CASE WHEN revenue IS NOT NULL THEN
        least(sum(above * cost) OVER (PARTITION BY hospital_id), 0.03 * revenue) END AS amount
    FROM compared
)
SELECT hospital_id, hrrp_category, peer_group, err, peer_median_err, above AS excess_readmissions,
    above * cost AS excess_cost, amount AS penalty_amount,
    CASE WHEN revenue = 0 THEN 0 ELSE 100 * amount / revenue END AS penalty_pct,
    summed.penalty_amount AS national_penalty_amount
FROM summed"""

COMBINED_SAVINGS = f"""
WITH {_PROFILE_CTES},
changes AS ({_INTERVENTION_CHANGES}),
planned AS (
    SELECT *, unnest((SELECT list(scenario_id) FROM interventions)) AS plan_id FROM profile
),
lowered AS (
    SELECT *, least(hospital_rate, (
        SELECT min(new_rate) FROM changes c
        WHERE c.hospital_id = p.hospital_id AND c.hrrp_category = p.hrrp_category
            AND c.scenario_id <= p.plan_id)) AS lowest
    FROM planned p
)
SELECT hospital_id, plan_id, count(*) FILTER (lowest < hospital_rate) AS categories_lowered,
    sum(discharges * (hospital_rate - lowest)) AS prevented_readmissions,
    penalty_amount AS current_penalty,
    CASE WHEN revenue IS NOT NULL THEN least(0.03 * revenue, sum(
        cost * greatest(0, discharges * (lowest - national_rate)) ORDER BY hrrp_category))
    END AS new_penalty,
    current_penalty - new_penalty AS saving
FROM lowered GROUP BY hospital_id, plan_id, penalty_amount, revenue"""

HOSPITAL_PENALTY_REPORT = f"""
WITH {_build_what_if_ctes(_INTERVENTION_CHANGES)},
best AS (
    SELECT * FROM savings WHERE round(saving, 2) > 0
    QUALIFY row_number() OVER (
        PARTITION BY hospital_id ORDER BY round(saving, 2) DESC, scenario_id) = 1
)
SELECT hospital_id, category_count, total_excess AS total_excess_readmissions, penalty_amount,
    penalty_pct, 1 - penalty_pct / 100 AS payment_adjustment_factor,
    hospital_total AS readmissions_to_prevent, scenario_id AS best_scenario_id,
    saving AS best_saving
FROM penalized LEFT JOIN best USING (hospital_id)"""
