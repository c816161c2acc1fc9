"""HRRP penalty queries based on visit data or hospital-reported metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs import penalties as jobs
from wardlens.jobs.penalties import read_baselines, read_hospital_baselines
from wardlens.operators import calculator, charts, peers, profiles
from wardlens.operators.calculator import SCENARIO_KEYS
from wardlens.operators.rates import HOSPITAL_KEYS
from wardlens.plans.scratch import create_scratch_dir
from wardlens.sources.datasets import read_table, read_tables
from wardlens.sources.store import Store

# Catalog database where the calculator's scratch table and its comments are registered.
SCRATCH_DATABASE = "wardlens_scratch"
_OUTCOME_COLUMNS = ["penalty_pct", "penalty_amount", "total_excess_readmissions"]


def hrrp_savings_run(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return the savings surface, treating the dataset as a single hospital."""
    output_dir = create_scratch_dir(spark)
    return jobs.run_savings_calculator(
        spark, dataset, output_dir, database=SCRATCH_DATABASE
    )


def surface_table_sink(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each hospital's savings surface to a catalog table with comments and read it back."""
    return jobs.publish_hospital_surfaces(
        spark, dataset, create_scratch_dir(spark), SCRATCH_DATABASE
    )


def surface_matrix(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each hospital's savings surface as two axes and four matrices."""
    return charts.surface_matrix(savings_surface(spark, dataset), HOSPITAL_KEYS)


def surface_json_export(spark: SparkSession, dataset: str) -> DataFrame:
    """Export each hospital's chart document and read it back as raw JSON text."""
    output_dir = create_scratch_dir(spark)
    jobs.run_savings_calculator(spark, dataset, output_dir, per_hospital=True)
    json_lines_df = spark.read.text(Store(spark, output_dir).folders(jobs.CHART))
    hospital_id = F.get_json_object("value", "$.hospital_id").cast("bigint")
    return json_lines_df.select(
        hospital_id.alias("hospital_id"), F.col("value").alias("document")
    )


def scaled_discharges(spark: SparkSession, dataset: str) -> DataFrame:
    """Return discharges by hospital and category, scaled to each revenue level in the grid."""
    revenue_grid = calculator.Grid((1.0,), calculator.DEFAULT_GRID.revenues)
    excess_df = calculator.compute_grid_excess(
        read_hospital_baselines(spark, dataset), HOSPITAL_KEYS, revenue_grid
    )
    return excess_df.select(
        *HOSPITAL_KEYS,
        "base_drg_revenue",
        "hrrp_category",
        "total_discharges",
        "discharges",
    )


def condition_excess(spark: SparkSession, dataset: str) -> DataFrame:
    """Return excess readmissions and cost by scenario and category for the whole dataset."""
    return calculator.format_category_detail(
        calculator.compute_grid_excess(read_baselines(spark, dataset))
    )


def savings_surface(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the full grid of rate and revenue scenarios for each hospital."""
    return calculator.savings_surface(
        read_hospital_baselines(spark, dataset), HOSPITAL_KEYS
    )


def hrrp_penalty(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each hospital's current penalty from its visits and actual revenue."""
    hospitals_df = read_table(spark, dataset, "hospitals")
    excess_df = calculator.compute_actual_excess(
        read_hospital_baselines(spark, dataset), hospitals_df
    )
    return calculator.penalties(excess_df, HOSPITAL_KEYS).select(
        *HOSPITAL_KEYS,
        "base_drg_revenue",
        "readmission_rate_pct",
        "total_discharges",
        *_OUTCOME_COLUMNS,
        "weighted_err",
    )


def baseline_scenario(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each hospital's grid scenario closest to its actual rates at mid-size revenue."""
    baseline_df = calculator.baseline_scenario(
        read_hospital_baselines(spark, dataset), HOSPITAL_KEYS
    )
    return baseline_df.select(
        *HOSPITAL_KEYS, *SCENARIO_KEYS, "readmission_rate_pct", *_OUTCOME_COLUMNS
    )


def top_penalty_scenarios(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 10 scenarios by penalty amount for the whole dataset."""
    surface_df = calculator.savings_surface(read_baselines(spark, dataset))
    return calculator.top_penalty_scenarios(surface_df)


def fhir_to_penalty(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the penalty by category, treating the raw FHIR feed as one mid-size hospital."""
    return jobs.estimate_feed_penalty(spark, dataset, create_scratch_dir(spark))


def annual_penalty_run(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return penalties by hospital, discharge year and category."""
    return jobs.publish_annual_penalties(spark, dataset, create_scratch_dir(spark))


def icd10_penalty_run(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return each hospital's rates and penalty using ICD-10 crosswalk categories."""
    return jobs.publish_crosswalk_penalties(spark, dataset, create_scratch_dir(spark))


def penalty_from_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute excess readmission ratios and penalties from hospital-reported metrics."""
    return _assess_dataset(spark, dataset).select(*profiles.PROFILE_COLUMNS)


def projected_savings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each hospital's projected savings under each what-if scenario."""
    interventions_df = read_table(spark, dataset, "interventions")
    return profiles.projected_savings(_assess_dataset(spark, dataset), interventions_df)


def combined_savings(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return each hospital's cumulative savings as each what-if scenario is added."""
    return jobs.publish_plan_savings(spark, dataset, create_scratch_dir(spark))


def breakeven(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the rates and prevented readmissions needed to eliminate each hospital's penalty."""
    return profiles.breakeven(_assess_dataset(spark, dataset))


def condition_priority(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank each hospital's categories by penalty savings per prevented readmission."""
    return profiles.condition_priority(_assess_dataset(spark, dataset))


def peer_group_err(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each hospital's excess readmission ratios to peers with a similar dual-eligible share."""
    hospitals_df, condition_mix_df = read_tables(
        spark, dataset, "hospitals", "condition_mix"
    )
    return peers.peer_group_err(
        hospitals_df, profiles.assess_penalties(hospitals_df, condition_mix_df)
    )


def peer_group_penalty(
    spark: SparkSession,
    dataset: str,
    cutoffs: Sequence[float] | None = (10, 20, 30, 40),
) -> DataFrame:
    """Compute each hospital's penalty against peers grouped by published dual-eligible cutoffs."""
    return jobs.publish_peer_penalties(
        spark, dataset, create_scratch_dir(spark), cutoffs
    )


def hospital_penalty_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each hospital's penalty report and return its summary metrics."""
    reports_df = jobs.report_hospitals(spark, dataset, create_scratch_dir(spark))
    return reports_df.drop("hospital_name", "categories", "projections")


def _assess_dataset(spark: SparkSession, dataset: str) -> DataFrame:
    return profiles.assess_penalties(
        *read_tables(spark, dataset, "hospitals", "condition_mix")
    )
