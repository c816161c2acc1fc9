"""Link risk scores to penalties: risk-adjusted ratios, intervention targets and worklists.

The functions take *scored admissions*: one row per index admission and category, with its hospital,
patient, readmission flag and ``readmission_risk``. The risk is null if the model gave no score.
ERR is the excess readmission ratio.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import to_utc_date
from wardlens.operators.rates import (
    HOSPITAL_KEYS,
    HOSPITAL_CATEGORY_KEYS,
    admission_counts,
    alert_direction,
    err_exceeds,
)
from wardlens.plans.groups import RegularGroups, apply_per_group, sum_before
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint
from wardlens.program import HRRP, Program

_RISK_COLUMN = "readmission_risk"
# Tolerance that keeps floating-point summation error from counting as a threshold crossing.
_MIN_CROSSING = 1e-9


def risk_adjusted_err(admissions: DataFrame) -> DataFrame:
    """Divide observed readmissions by the sum of predicted risks, per hospital and category."""
    return (
        _filter_known_hospital(admissions)
        .filter(F.col(_RISK_COLUMN).isNotNull())
        .groupBy(*HOSPITAL_CATEGORY_KEYS)
        .agg(*admission_counts(), F.sum(_RISK_COLUMN).alias("expected"))
        .withColumnRenamed("readmitted", "observed")
        .withColumn("adjusted_err", F.try_divide("observed", "expected"))
    )


def projected_err(
    admissions: DataFrame, threshold: float = 1.0, program: Program = HRRP
) -> DataFrame:
    """Project month-end ERR per hospital and category, for months with new or settled admissions.

    An admission is settled once its readmission window closes. While pending it contributes its
    predicted risk, or the national rate if unscored; afterwards it contributes its actual outcome.
    ``direction`` marks the months in which the ratio crosses ``threshold``. Window partitions have
    at most one row per calendar month.
    """
    end = F.col("visit_end_datetime")
    month = F.col("month")
    settled_date = F.date_add(to_utc_date(end), program.return_days)
    discharge_month, settled_month = (
        F.trunc(day, "month") for day in (to_utc_date(end), settled_date)
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between(settled_month, discharge_month).cast("int")
    )
    expected_risk = F.coalesce(_RISK_COLUMN, program.national_rate())
    month_window = Window.partitionBy(*HOSPITAL_CATEGORY_KEYS).orderBy("month")
    running_totals = {
        name: F.sum(name).over(month_window)
        for name in ("index_admissions", "readmitted")
    }
    projected = F.col("readmitted") + F.col("pending_risk")
    ratio = projected / (F.col("index_admissions") * program.national_rate())
    is_above = F.col("projected_err") - threshold > _MIN_CROSSING
    has_crossed = is_above != F.lag(is_above, default=False).over(month_window)
    return (
        _filter_known_hospital(admissions)
        .withColumn("step", F.explode(month_offsets))
        .withColumn("month", F.add_months(discharge_month, "step"))
        .groupBy(*HOSPITAL_CATEGORY_KEYS, month)
        .agg(
            F.count_if(month == discharge_month).alias("index_admissions"),
            F.count_if(month < settled_month).alias("pending"),
            F.count_if((month == settled_month) & (F.col("readmitted_30d") == 1)).alias(
                "readmitted"
            ),
            F.count_if(month == settled_month).alias("settled"),
            F.sum(F.when(month < settled_month, expected_risk).otherwise(0.0)).alias(
                "pending_risk"
            ),
        )
        .filter("index_admissions + settled > 0")
        .withColumns(running_totals)
        .withColumns({"projected_readmissions": projected, "projected_err": ratio})
        .withColumn("direction", F.when(has_crossed, alert_direction(is_above)))
        .drop("settled", "pending_risk")
    )


def intervention_targets(
    admissions: DataFrame, effectiveness: float = 0.5, program: Program = HRRP
) -> DataFrame:
    """Select the fewest highest-risk admissions needed to eliminate a penalized category's excess.

    Each intervention prevents the admission's risk times ``effectiveness`` readmissions. If the
    total never reaches the excess, all scored admissions are returned with ``excess_removed`` false.
    """
    candidates_df = _filter_penalized_admissions(admissions, program)
    risk_reduction = F.col(_RISK_COLUMN) * effectiveness

    def add_running_totals(groups: RegularGroups) -> DataFrame:
        return groups.running(
            groups.rows_of(candidates_df),
            [F.desc(_RISK_COLUMN), "visit_occurrence_id"],
            ahead=sum_before(F.lit(1)),
            prevented_ahead=sum_before(risk_reduction),
        )

    expected = program.expected_readmissions()
    excess = (F.col("readmitted") - expected).cast("double")
    prevented = F.col("prevented_ahead") + risk_reduction
    remaining = F.greatest(F.col("readmitted") - prevented, F.lit(0.0))
    return (
        apply_per_group(candidates_df, HOSPITAL_CATEGORY_KEYS, add_running_totals)
        .filter(F.col("prevented_ahead") < excess)
        .select(
            *HOSPITAL_CATEGORY_KEYS,
            (F.col("ahead") + 1).alias("target_rank"),
            "visit_occurrence_id",
            "index_admissions",
            "readmitted",
            excess.alias("excess"),
            _RISK_COLUMN,
            prevented.alias("prevented"),
            (remaining / expected.cast("double")).alias("target_err"),
            (prevented >= excess).alias("excess_removed"),
        )
    )


def care_worklist(
    admissions: DataFrame, death: DataFrame, size: int = 25, program: Program = HRRP
) -> DataFrame:
    """Return each hospital's top ``size`` living patients by cost at risk in penalized categories.

    Spark applies the rank limit within each task before the shuffle, so a large hospital does not
    cause a skewed partition.
    """
    cost_at_risk = F.col(_RISK_COLUMN) * program.readmission_cost()
    rank_window = Window.partitionBy(*HOSPITAL_KEYS).orderBy(
        F.desc("financial_impact"), "person_id"
    )
    return (
        _filter_penalized_admissions(admissions, program)
        .groupBy(*HOSPITAL_KEYS, "person_id")
        .agg(
            F.count("*").alias("exposure_rows"),
            F.max(_RISK_COLUMN).alias("max_risk"),
            # Decimal sums are order-independent, so equal exposures tie deterministically.
            F.sum(cost_at_risk.cast("decimal(25,15)"))
            .cast("double")
            .alias("financial_impact"),
        )
        .join(death, "person_id", "anti")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= size)
        .select(
            *HOSPITAL_KEYS,
            "person_id",
            F.col("rank").cast("bigint").alias("worklist_rank"),
            "exposure_rows",
            "max_risk",
            "financial_impact",
        )
    )


def segment_readmission_rates(
    flags: DataFrame, patient_segments: DataFrame
) -> DataFrame:
    """Compute readmission rates per patient segment and category, alongside the category totals.

    ``flags`` holds index admissions by category and is pre-aggregated per patient before the join.
    Patients without a segment are assigned to segment 0.
    """
    category_window = Window.partitionBy("hrrp_category")
    return (
        flags.groupBy("person_id", "hrrp_category")
        .agg(*admission_counts())
        .join(patient_segments.select("person_id", "segment_id"), "person_id", "left")
        .groupBy(F.zeroifnull("segment_id").alias("segment_id"), "hrrp_category")
        .agg(*(F.sum(name).alias(name) for name in ("index_admissions", "readmitted")))
        .withColumns(
            {
                "readmission_rate": F.col("readmitted") / F.col("index_admissions"),
                "category_admissions": F.sum("index_admissions").over(category_window),
                "category_readmitted": F.sum("readmitted").over(category_window),
            }
        )
    )


def _filter_known_hospital(admissions: DataFrame) -> DataFrame:
    return admissions.filter(F.col("hospital_id").isNotNull())


def _filter_penalized_admissions(admissions: DataFrame, program: Program) -> DataFrame:
    """Return scored admissions in hospital categories above the national rate, with group counts."""
    counts_df = (
        _filter_known_hospital(admissions)
        .groupBy(*HOSPITAL_CATEGORY_KEYS)
        .agg(*admission_counts())
    )
    penalized_lookup = Lookup(
        checkpoint(counts_df.filter(err_exceeds(program=program))),
        HOSPITAL_CATEGORY_KEYS,
    )
    return penalized_lookup.join(
        admissions.filter(F.col(_RISK_COLUMN).isNotNull()), "inner"
    )
