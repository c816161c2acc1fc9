"""Compute penalties and what-if savings from hospital-reported discharges and rates.

Unlike the calculator, these functions use discharges as reported and apply no rounding. After
deduplication a hospital has at most one row per category, which bounds every window partition here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.labels import map_values
from wardlens.functions.numbers import finite_or_null
from wardlens.functions.times import to_utc_date
from wardlens.operators.rates import (
    HOSPITAL_KEYS,
    HOSPITAL_CATEGORY_KEYS,
    admission_counts,
)
from wardlens.plans.lookups import Lookup
from wardlens.program import HRRP, Program

YEAR_COLUMN = "discharge_year"
PROFILE_COLUMNS = [
    *HOSPITAL_CATEGORY_KEYS,
    "discharges",
    "hospital_rate",
    "national_rate",
    "err",
    "excess_readmissions",
    "excess_cost",
    "penalty_amount",
    "penalty_pct",
]


def assess_penalties(
    hospitals: DataFrame,
    condition_mix: DataFrame,
    program: Program = HRRP,
    group_cols: Sequence[str] = (),
    national_rate: Column | None = None,
) -> DataFrame:
    """Compute excess readmissions and the penalty for each known hospital and reported category.

    Besides ``PROFILE_COLUMNS``, the result has the columns that this module's what-if functions
    need. A missing or non-positive rate defaults to the national rate. With ``group_cols``, such as
    a year, each hospital has one profile per group, and ``national_rate`` can supply a per-row rate.
    """
    reported_rate = finite_or_null("readmission_rate")
    national_rate = program.national_rate() if national_rate is None else national_rate
    hospital_rate = F.when(
        reported_rate > 0, F.least(reported_rate, F.lit(program.rate_cap))
    ).otherwise(national_rate)
    ratios = (
        condition_mix.filter(F.col("hrrp_category").isin(program.names))
        .distinct()
        .join(_select_revenues(hospitals), HOSPITAL_KEYS)
        .withColumns(
            {
                "discharges": F.greatest("discharges", F.lit(0)),
                "hospital_rate": hospital_rate,
                "national_rate": national_rate,
                "readmission_cost": program.readmission_cost(),
            }
        )
        .withColumn("err", F.col("hospital_rate") / F.col("national_rate"))
    )
    return with_penalty(
        ratios, excess_at_rate(F.col("hospital_rate")), program, group_cols
    )


def with_penalty(
    assessed_df: DataFrame,
    excess: Column,
    program: Program = HRRP,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add columns for excess readmissions, their cost and the hospital's capped penalty."""
    # Order the window so that the floating-point sum is deterministic.
    hospital_window = (
        Window.partitionBy(*HOSPITAL_KEYS, *group_cols)
        .orderBy("hrrp_category")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        assessed_df.withColumn("excess_readmissions", excess)
        .withColumn(
            "excess_cost", F.col("excess_readmissions") * F.col("readmission_cost")
        )
        .withColumn("hospital_cost", F.sum("excess_cost").over(hospital_window))
        .withColumn("penalty_amount", capped_penalty(F.col("hospital_cost"), program))
        .withColumn("penalty_pct", _penalty_pct(program))
    )


def annual_penalties(
    hospitals: DataFrame,
    flagged_admissions: DataFrame,
    national_rates: Mapping[int, Mapping[str, float]] | None = None,
    program: Program = HRRP,
) -> DataFrame:
    """Compute each hospital's penalty by UTC discharge year, applying the cap per year.

    ``flagged_admissions`` holds index admissions by category, so a January readmission counts toward
    the year of its December index discharge. ``national_rates`` overrides the program's rates for
    the given years and categories.
    """
    discharge_year = (
        F.year(to_utc_date("visit_end_datetime")).cast("bigint").alias(YEAR_COLUMN)
    )
    observed_rates = (
        flagged_admissions.groupBy(*HOSPITAL_CATEGORY_KEYS, discharge_year)
        .agg(*admission_counts())
        .withColumnRenamed("index_admissions", "discharges")
        .withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))
    )
    rate_by_year = {
        int(year): program.with_benchmarks(rates).national_rate()
        for year, rates in (national_rates or {}).items()
    }
    national_rate = map_values(YEAR_COLUMN, rate_by_year, program.national_rate())
    return assess_penalties(
        hospitals, observed_rates, program, [YEAR_COLUMN], national_rate
    ).select(
        *HOSPITAL_KEYS,
        YEAR_COLUMN,
        "hrrp_category",
        "discharges",
        "readmitted",
        *PROFILE_COLUMNS[3:],
    )


def unusable_reports(
    hospitals: DataFrame, condition_mix: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return the distinct reported rows that ``assess_penalties`` rejects, with the reason."""
    known_hospitals = hospitals.select(*HOSPITAL_KEYS, F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "unknown_hospital").when(
        ~F.col("hrrp_category").isin(program.names), "unknown_category"
    )
    return (
        condition_mix.distinct()
        .join(known_hospitals, HOSPITAL_KEYS, "left")
        .select(*condition_mix.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def projected_savings(
    assessed_df: DataFrame, interventions: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Project each hospital's savings under each scenario that targets a category it reports.

    A target rate takes precedence over a relative reduction, and neither can raise the rate. Both
    the current and the new penalty are capped, so a hospital far above the cap may save nothing.
    """
    current_rate = F.col("hospital_rate")
    target_rate = F.coalesce(
        finite_or_null("target_rate"),
        current_rate * (1 - finite_or_null("relative_reduction")),
        current_rate,
    )
    scenarios = Lookup(interventions, ["hrrp_category"]).join(assessed_df, "inner")
    return _reprice_at_rate(
        scenarios, F.greatest(F.least(target_rate, current_rate), F.lit(0.0)), program
    ).select(
        "hospital_id",
        "scenario_id",
        "hrrp_category",
        "new_rate",
        (F.col("new_rate") / F.col("national_rate")).alias("new_err"),
        "prevented_readmissions",
        F.col("penalty_amount").alias("current_penalty"),
        "new_penalty",
        "saving",
        "saving_per_prevented",
    )


def breakeven(assessed_df: DataFrame) -> DataFrame:
    """Return the rate and the number of prevented readmissions that eliminate the penalty."""
    rate_reduction = F.greatest(
        F.col("hospital_rate") - F.col("national_rate"), F.lit(0.0)
    )
    return assessed_df.select(
        *HOSPITAL_CATEGORY_KEYS,
        "hospital_rate",
        F.col("national_rate").alias("breakeven_rate"),
        rate_reduction.alias("rate_reduction"),
        _readmissions_to_prevent().alias("readmissions_to_prevent"),
        F.sum(_readmissions_to_prevent())
        .over(Window.partitionBy(*HOSPITAL_KEYS))
        .alias("hospital_total"),
    )


def condition_priority(
    assessed_df: DataFrame, reduction: float = 0.15, program: Program = HRRP
) -> DataFrame:
    """Rank each hospital's categories by saving per prevented readmission at ``reduction``."""
    eligible_df = assessed_df.filter(
        (F.col("discharges") > 0) & F.col("penalty_amount").isNotNull()
    )
    priority_window = Window.partitionBy(*HOSPITAL_KEYS).orderBy(
        F.round("saving_per_prevented", 2).desc(), "hrrp_category"
    )
    return _reprice_at_rate(
        eligible_df, F.col("hospital_rate") * (1 - reduction), program
    ).select(
        *HOSPITAL_CATEGORY_KEYS,
        "prevented_readmissions",
        "saving",
        "saving_per_prevented",
        F.row_number().over(priority_window).cast("bigint").alias("priority_rank"),
    )


def hospital_reports(
    hospitals: DataFrame,
    assessed_df: DataFrame,
    savings: DataFrame,
    program: Program = HRRP,
) -> DataFrame:
    """Build a nested record per hospital with its penalty, category ratios and projected savings.

    The arrays are bounded: at most one element per category and one per scenario.
    """
    category_struct = F.struct(
        *PROFILE_COLUMNS[1:-2],
        _readmissions_to_prevent().alias("readmissions_to_prevent"),
    )
    categories = assessed_df.groupBy(*HOSPITAL_KEYS).agg(
        F.count("*").alias("category_count"),
        F.sum("excess_readmissions").alias("total_excess_readmissions"),
        F.max("hospital_cost").alias("hospital_cost"),
        F.sum(_readmissions_to_prevent()).alias("readmissions_to_prevent"),
        F.sort_array(F.collect_list(category_struct)).alias("categories"),
    )
    rounded_saving = F.round("saving", 2)
    projections = savings.groupBy(*HOSPITAL_KEYS).agg(
        F.min(
            F.when(
                rounded_saving > 0, F.struct(-rounded_saving, "scenario_id", "saving")
            )
        ).alias("best"),
        F.sort_array(F.collect_list(F.struct(*savings.columns[1:]))).alias(
            "projections"
        ),
    )
    return (
        _select_revenues(hospitals, "hospital_name")
        .join(categories, HOSPITAL_KEYS, "left")
        .join(projections, HOSPITAL_KEYS, "left")
        .withColumn(
            "penalty_amount", capped_penalty(F.zeroifnull("hospital_cost"), program)
        )
        .select(
            "hospital_id",
            "hospital_name",
            F.zeroifnull("category_count").alias("category_count"),
            F.zeroifnull("total_excess_readmissions").alias(
                "total_excess_readmissions"
            ),
            "penalty_amount",
            _penalty_pct(program).alias("penalty_pct"),
            (1 - _penalty_pct(program) / 100).alias("payment_adjustment_factor"),
            F.zeroifnull("readmissions_to_prevent").alias("readmissions_to_prevent"),
            F.col("best.scenario_id").alias("best_scenario_id"),
            F.col("best.saving").alias("best_saving"),
            F.coalesce("categories", F.array()).alias("categories"),
            F.coalesce("projections", F.array()).alias("projections"),
        )
    )


def excess_at_rate(rate: Column) -> Column:
    """Return the number of readmissions in excess of the national rate at the given ``rate``."""
    return F.col("discharges") * F.greatest(rate - F.col("national_rate"), F.lit(0.0))


def capped_penalty(cost: Column, program: Program) -> Column:
    """Return the capped penalty for ``cost``: null for null revenue, 0 for non-positive revenue."""
    revenue = F.col("revenue")
    return F.when(revenue > 0, F.least(cost, revenue * program.penalty_cap)).when(
        revenue <= 0, 0.0
    )


def _select_revenues(hospitals: DataFrame, *extra_cols: str) -> DataFrame:
    return hospitals.select(
        *HOSPITAL_KEYS, *extra_cols, finite_or_null("base_drg_revenue").alias("revenue")
    )


def _penalty_pct(program: Program) -> Column:
    revenue = F.col("revenue")
    penalty_fraction = F.least(
        F.col("penalty_amount") / revenue, F.lit(program.penalty_cap)
    )
    return F.when(revenue > 0, penalty_fraction * 100).when(revenue <= 0, 0.0)


def _readmissions_to_prevent() -> Column:
    """Return the ceiling of excess readmissions; rounding first keeps 16.000000000000004 at 16."""
    return F.ceil(F.round("excess_readmissions", 6))


def _reprice_at_rate(
    assessed_df: DataFrame, new_rate: Column, program: Program
) -> DataFrame:
    """Recompute the penalty with each row's category at ``new_rate`` and the others held fixed."""
    cost_reduction = F.col("excess_cost") - excess_at_rate(F.col("new_rate")) * F.col(
        "readmission_cost"
    )
    prevented_readmissions = F.col("discharges") * (
        F.col("hospital_rate") - F.col("new_rate")
    )
    return (
        assessed_df.withColumn("new_rate", new_rate)
        .withColumn("prevented_readmissions", prevented_readmissions)
        .withColumn(
            "new_penalty",
            capped_penalty(F.col("hospital_cost") - cost_reduction, program),
        )
        .withColumn("saving", F.col("penalty_amount") - F.col("new_penalty"))
        .withColumn(
            "saving_per_prevented", F.try_divide("saving", "prevented_readmissions")
        )
    )
