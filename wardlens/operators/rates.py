"""Compute readmission rates for a whole dataset or per hospital."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import round_half_up, rounded_ratio
from wardlens.functions.times import to_utc_date
from wardlens.operators.stays import (
    PATIENT_KEYS,
    build_flagged_stays,
    is_index_in_category,
)
from wardlens.program import HRRP, Category, Program

HOSPITAL_KEYS = ["hospital_id"]
HOSPITAL_CATEGORY_KEYS = ["hospital_id", "hrrp_category"]
_ALL_CAUSE = "all_cause"


def readmission_summary(
    visits: DataFrame, group_cols: Sequence[str] = (), program: Program = HRRP
) -> DataFrame:
    """Return all-cause metrics for each group with a stay; zeros if it has no index admissions."""
    patient_counts = _count_by_patient(
        build_flagged_stays(visits, program=program), group_cols, {}
    )
    return patient_counts.groupBy(*group_cols).agg(*_all_cause_metrics())


def baseline(
    visits: DataFrame,
    diagnoses: DataFrame,
    group_cols: Sequence[str] = (),
    program: Program = HRRP,
) -> DataFrame:
    """Compute the penalty calculator's input, one row per group, in a single pass over the stays.

    The result has the ``readmission_summary`` columns plus a ``categories`` array with the index
    admissions, readmissions and rate of every category. An empty category's rate is null.
    """
    cohorts = {
        category.slug: is_index_in_category(category) for category in program.categories
    }
    patient_counts = _count_by_patient(
        build_flagged_stays(visits, diagnoses, program), group_cols, cohorts
    )

    def build_category_metrics(category: Category) -> Column:
        admitted, readmitted = _cohort_totals(category.slug)
        return F.struct(
            F.lit(category.name).alias("hrrp_category"),
            admitted.alias("index_admissions"),
            readmitted.alias("readmitted"),
            rounded_ratio(readmitted, admitted, 4).alias("readmission_rate"),
        )

    categories = F.array(*map(build_category_metrics, program.categories)).alias(
        "categories"
    )
    return patient_counts.groupBy(*group_cols).agg(*_all_cause_metrics(), categories)


def explode_category_rates(baselines: DataFrame) -> DataFrame:
    """Explode baselines to one row per category, repeating the all-cause metrics."""
    return baselines.select("*", F.inline("categories")).drop("categories")


def pivot_baselines(baselines: DataFrame, program: Program = HRRP) -> DataFrame:
    """Pivot the ``categories`` array into ``<category>_index`` and ``<category>_rate`` columns."""
    columns = {}
    for position, category in enumerate(program.categories):
        metrics = F.col("categories")[position]
        columns[f"{category.slug}_index"] = metrics["index_admissions"]
        columns[f"{category.slug}_rate"] = metrics["readmission_rate"]
    return baselines.withColumns(columns).drop("categories")


def observed_rate() -> Column:
    """Return a category's readmission rate, treating 0 as missing data (null)."""
    return F.nullifzero("readmission_rate")


def rates_vs_national(
    baselines: DataFrame, group_cols: Sequence[str] = (), program: Program = HRRP
) -> DataFrame:
    """Return each category's rate, the national rate and their uncapped ratio."""
    rate = observed_rate()
    national_rate = program.national_rate()
    return explode_category_rates(baselines).select(
        *group_cols,
        "hrrp_category",
        F.col("index_admissions").alias("visits"),
        round_half_up(rate * 100, 1).alias("rate_pct"),
        round_half_up(national_rate * 100, 1).alias("national_rate_pct"),
        round_half_up(rate / national_rate, 2).alias("err"),
    )


def admission_counts() -> list[Column]:
    """Return the ``index_admissions`` and ``readmitted`` aggregates for flagged admissions."""
    return [
        F.count("*").alias("index_admissions"),
        F.sum("readmitted_30d").alias("readmitted"),
    ]


def crude_err(program: Program = HRRP) -> Column:
    """Return the unrounded, uncapped excess readmission ratio (ERR) from admission counts."""
    return F.try_divide("readmitted", program.expected_readmissions().cast("double"))


def err_exceeds(threshold: float = 1.0, program: Program = HRRP) -> Column:
    """Check whether the ERR is strictly above ``threshold``, using exact decimal arithmetic."""
    max_readmissions = program.expected_readmissions() * F.lit(threshold).cast(
        "decimal(8,4)"
    )
    return F.col("readmitted") > max_readmissions


def err_alerts(
    flagged_admissions: DataFrame, threshold: float = 1.0, program: Program = HRRP
) -> DataFrame:
    """Return the discharge months in which a hospital's cumulative ERR crosses ``threshold``.

    ``flagged_admissions`` holds index admissions by category. They are pre-aggregated by month, so
    each window partition has at most one row per calendar month regardless of hospital size.
    """
    monthly_window = Window.partitionBy(*HOSPITAL_CATEGORY_KEYS).orderBy("month")
    month = F.trunc(to_utc_date("visit_end_datetime"), "month").alias("month")
    count_cols = ["index_admissions", "readmitted"]
    return (
        flagged_admissions.filter(F.col("hospital_id").isNotNull())
        .groupBy(*HOSPITAL_CATEGORY_KEYS, month)
        .agg(*admission_counts())
        .withColumns({name: F.sum(name).over(monthly_window) for name in count_cols})
        .withColumn("above", err_exceeds(threshold, program))
        .withColumn("was_above", F.lag("above", default=False).over(monthly_window))
        .filter(F.col("above") != F.col("was_above"))
        .select(
            *HOSPITAL_CATEGORY_KEYS,
            "month",
            alert_direction(F.col("above")).alias("direction"),
            *count_cols,
            crude_err(program).alias("err"),
        )
    )


def alert_direction(is_above: Column) -> Column:
    """Label a threshold crossing as ``raised`` or ``cleared``."""
    return F.when(is_above, "raised").otherwise("cleared")


def _count_by_patient(
    flagged_stays: DataFrame, group_cols: Sequence[str], cohorts: Mapping[str, Column]
) -> DataFrame:
    """Count each patient's index admissions and readmissions, both all-cause and per cohort.

    The stays are already partitioned by patient, so counting patients this way avoids a shuffle.
    """
    agg_exprs = [
        F.sum(F.when(F.col("is_index"), F.col("los_hours"))).alias("los_hours")
    ]
    for name, in_cohort in {_ALL_CAUSE: F.col("is_index"), **cohorts}.items():
        flag = F.when(in_cohort, F.col("readmitted_30d"))
        agg_exprs += [
            F.count(flag).alias(f"{name}_admitted"),
            F.sum(flag).alias(f"{name}_readmitted"),
        ]
    return flagged_stays.groupBy(*group_cols, *PATIENT_KEYS).agg(*agg_exprs)


def _cohort_totals(cohort: str) -> tuple[Column, Column]:
    return F.zeroifnull(F.sum(f"{cohort}_admitted")), F.zeroifnull(
        F.sum(f"{cohort}_readmitted")
    )


def _all_cause_metrics() -> list[Column]:
    admitted, readmitted = _cohort_totals(_ALL_CAUSE)
    return [
        admitted.alias("total_index_admissions"),
        F.count_if(F.col(f"{_ALL_CAUSE}_admitted") > 0).alias("total_patients"),
        readmitted.alias("total_readmitted"),
        F.zeroifnull(rounded_ratio(readmitted, admitted, 4)).alias(
            "overall_readmission_rate"
        ),
        F.zeroifnull(rounded_ratio(F.sum("los_hours"), admitted, 1)).alias(
            "avg_los_hours"
        ),
    ]
