"""Jobs that publish savings surfaces, penalty estimates by year or peer group, and reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import (
    action_plans,
    calculator,
    charts,
    fhir,
    omop,
    peers,
    profiles,
    rates,
)
from wardlens.operators.calculator import Grid
from wardlens.operators.categories import (
    categorize_conditions,
    condition_categories_icd10,
)
from wardlens.operators.stays import readmission_flags_by_condition
from wardlens.plans.frames import run_concurrently
from wardlens.plans.scratch import checkpoint, scratch_scope
from wardlens.program import HRRP
from wardlens.sources.catalog import register_table
from wardlens.sources.datasets import (
    enforce_schema,
    read_messages,
    read_table,
    read_tables,
)
from wardlens.sources.flat_tables import QUARANTINE_TABLE
from wardlens.sources.store import TableLayout, Store, publish_table

SURFACE = "hrrp_savings_surface"
CHART = "hrrp_savings_chart"
FEED_PENALTY = "hrrp_penalty"
REPORTS = "hospital_reports"
UNUSABLE_REPORTS = "unusable_reports"
HOSPITAL_SURFACES = "hrrp_hospital_surfaces"
CROSSWALK_PENALTIES = "icd10_penalties"
PEER_PENALTIES = "peer_group_penalties"
PLAN_SAVINGS = "plan_savings"
# The year is appended to form the table name.
ANNUAL_PENALTIES_PREFIX = "annual_penalties_"

_VISIT_TABLES = ("visit_occurrence", "condition_occurrence")

SURFACE_DESCRIPTION = (
    "Estimated readmission penalties, one row per what-if scenario. Rates and case mix are "
    "observed in the OMOP visits and diagnoses; the multiplier and the revenue are assumed."
)
COLUMN_DESCRIPTIONS = {
    "hospital_id": "Hospital whose index admissions the scenario starts from",
    "readmission_rate_pct": "All-cause 30-day readmission rate in this scenario, in percent",
    "rate_multiplier": "Factor on the observed rates; 1 leaves them as they are",
    "base_drg_revenue": "Assumed yearly base DRG payments, in dollars",
    "total_discharges": "Index admissions, scaled to a hospital of this revenue",
    "penalty_pct": "Share of revenue withheld after the cap, in percent",
    "penalty_amount": "Revenue withheld per year, in dollars",
    "savings_if_at_national_avg": "Dollars kept if no category exceeded its national rate",
    "savings_per_prevented_readmission": "Penalty per excess readmission, in dollars",
    "total_excess_readmissions": "Readmissions above the national rates, over all categories",
    "weighted_err": "Unweighted mean of the categories' excess readmission ratios",
    **{
        f"err_{category.slug}": f"Excess readmission ratio of {category.name}"
        for category in HRRP.categories
    },
}


def read_baselines(
    spark: SparkSession, dataset: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return a dataset's readmission baseline, optionally grouped by the ``by`` columns."""
    visits, conditions = read_tables(spark, dataset, *_VISIT_TABLES)
    return rates.baseline(visits, categorize_conditions(conditions), by)


def read_hospital_baselines(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the readmission baseline of each hospital.

    Stays without a hospital still count as readmissions but have no baseline of their own.
    """
    return read_baselines(spark, dataset, rates.HOSPITAL_KEYS).dropna(
        subset=rates.HOSPITAL_KEYS
    )


def run_savings_calculator(
    spark: SparkSession,
    dataset: str,
    target: str,
    chart_target: str | None = None,
    database: str | None = None,
    rate_steps: int = 45,
    revenue_steps: int = 50,
    per_hospital: bool = False,
    dry_run: bool = False,
    national_rates: Mapping[str, float] | None = None,
    costs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Publish the savings surface as a table with column comments and as a JSON chart document.

    Args:
        dataset: Dataset containing the OMOP visits and diagnoses.
        target: Output store for the table, and for the chart unless ``chart_target`` is set.
            When they share a store, both are replaced in one atomic commit.
        database: If given, the catalog database in which to register the table.
        rate_steps: Number of grid points on the rate multiplier axis.
        revenue_steps: Number of grid points on the revenue axis.
        per_hospital: Compute one surface per hospital instead of one for the whole dataset.
        dry_run: Return the rows without writing anything.
        national_rates: Per-category overrides for the default national rates.
        costs: Per-category overrides for the default cost per readmission.
    """
    program = HRRP.with_benchmarks(national_rates, costs)
    grid = Grid.evenly(rate_steps, revenue_steps)
    by = rates.HOSPITAL_KEYS if per_hospital else []
    baseline_reader = read_hospital_baselines if per_hospital else read_baselines
    if dry_run:
        return calculator.savings_surface(
            baseline_reader(spark, dataset), by, grid, program
        )

    store = Store(spark, target)
    chart_store = (
        store if chart_target in (None, target) else Store(spark, chart_target)
    )
    with scratch_scope():
        baselines = checkpoint(baseline_reader(spark, dataset))
        df = calculator.savings_surface(baselines, by, grid, program)
        surface = store.replace(SURFACE, _with_column_comments(df))
        chart_store.replace(
            CHART, charts.build_chart_documents(surface, baselines, by, program), "json"
        )
    store.commit()
    if chart_store is not store:
        chart_store.commit()
    if database:
        register_table(store, SURFACE, database, SURFACE_DESCRIPTION)
    return surface


@scratch_scope()
def publish_hospital_surfaces(
    spark: SparkSession, dataset: str, target: str, database: str
) -> DataFrame:
    """Overwrite the per-hospital savings surface table and register it with catalog comments."""
    df = calculator.savings_surface(
        read_hospital_baselines(spark, dataset), rates.HOSPITAL_KEYS
    )
    store = Store(spark, target)
    surfaces = store.replace(HOSPITAL_SURFACES, _with_column_comments(df))
    store.commit()
    register_table(store, HOSPITAL_SURFACES, database, SURFACE_DESCRIPTION)
    return surfaces


@scratch_scope()
def publish_annual_penalties(
    spark: SparkSession,
    dataset: str,
    target: str,
    year: int | None = None,
    national_rates: Mapping[int, Mapping[str, float]] | None = None,
) -> DataFrame:
    """Publish each hospital's penalty and category breakdown, in one table per discharge year.

    If ``year`` is given, only that year's table is overwritten. ``national_rates`` maps years to
    overrides for the default national rates. Returns the rows for all stored years.
    """
    visits, conditions, hospitals = read_tables(
        spark, dataset, *_VISIT_TABLES, "hospitals"
    )
    flags = readmission_flags_by_condition(visits, categorize_conditions(conditions))
    penalties = profiles.annual_penalties(hospitals, flags, national_rates)
    store = Store(spark, target)

    def list_annual_tables() -> list[str]:
        return [
            name for name in store.names() if name.startswith(ANNUAL_PENALTIES_PREFIX)
        ]

    if year is None:
        store.forget(*list_annual_tables())
    else:
        store.forget(f"{ANNUAL_PENALTIES_PREFIX}{year}")
        penalties = penalties.filter(F.col(profiles.YEAR_COLUMN) == year)
    routed = checkpoint(
        penalties.withColumn(
            "table", F.concat(F.lit(ANNUAL_PENALTIES_PREFIX), profiles.YEAR_COLUMN)
        )
    )
    table_names = [name for (name,) in routed.select("table").distinct().collect()]
    store.add_each(
        routed, "table", dict.fromkeys(table_names, TableLayout(penalties.columns))
    )
    store.commit()
    paths = [path for name in list_annual_tables() for path in store.folders(name)]
    return spark.read.load(paths, "parquet", penalties.schema)


@scratch_scope()
def publish_crosswalk_penalties(
    spark: SparkSession, dataset: str, target: str, crosswalk: str | None = None
) -> DataFrame:
    """Write each hospital's penalty as a JSON document, mapping categories via an ICD-10 crosswalk.

    ``crosswalk`` is the dataset containing ``code_crosswalk`` and defaults to ``dataset``. Returns
    the documents read back from the store, flattened to one row per hospital and category.
    """
    visits, conditions, hospitals = read_tables(
        spark, dataset, *_VISIT_TABLES, "hospitals"
    )
    code_crosswalk = read_table(spark, crosswalk or dataset, "code_crosswalk")
    diagnoses = condition_categories_icd10(conditions, code_crosswalk)
    baselines = checkpoint(rates.baseline(visits, diagnoses, rates.HOSPITAL_KEYS))
    excess = calculator.compute_actual_excess(baselines, hospitals)
    documents = calculator.build_penalty_documents(excess, rates.HOSPITAL_KEYS)
    written = publish_table(target, CROSSWALK_PENALTIES, documents, file_format="json")
    return written.select("*", F.inline("categories")).select(
        *rates.HOSPITAL_CATEGORY_KEYS,
        "index_admissions",
        "readmitted",
        "readmission_rate",
        "discharges",
        "err",
        "excess_readmissions",
        "penalty_pct",
        "penalty_amount",
    )


@scratch_scope()
def publish_peer_penalties(
    spark: SparkSession,
    dataset: str,
    target: str,
    borders: Sequence[float] | None = None,
) -> DataFrame:
    """Publish and return each hospital's penalty when benchmarked against its peer group.

    ``borders`` are the published dual-eligible share cutoffs: the lower bound of each group after
    the first. If omitted, hospitals are grouped into quintiles computed from the dataset.
    """
    hospitals, condition_mix = read_tables(spark, dataset, "hospitals", "condition_mix")
    penalties = profiles.assess_penalties(hospitals, condition_mix)
    return publish_table(
        target, PEER_PENALTIES, peers.peer_group_penalty(hospitals, penalties, borders)
    )


@scratch_scope()
def publish_plan_savings(
    spark: SparkSession,
    dataset: str,
    target: str,
    plans: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Publish and return each hospital's savings under plans that combine interventions.

    ``plans`` maps each plan id to its scenario ids. By default the scenarios are rolled out
    sequentially, and each step is treated as a plan.
    """
    *profile_tables, scenarios = read_tables(
        spark, dataset, "hospitals", "condition_mix", "interventions"
    )
    if plans is None:
        effects = action_plans.compute_rollout_effects(scenarios)
    else:
        effects = action_plans.compute_plan_effects(scenarios, plans)
    savings = action_plans.combined_savings(
        profiles.assess_penalties(*profile_tables), effects
    )
    return publish_table(target, PLAN_SAVINGS, savings)


@scratch_scope()
def estimate_feed_penalty(
    spark: SparkSession,
    dataset: str,
    target: str,
    revenue: float = HRRP.mid_size_revenue,
) -> DataFrame:
    """Estimate one hospital's penalty from raw FHIR messages and write it as a JSON document.

    Returns the document read back from the store, flattened to one row per category.
    """
    resource_types = ("Encounter", "Condition")
    parsed = fhir.parse_messages(read_messages(spark, dataset), *resource_types)
    filtered = parsed.filter(
        F.col("reason").isNotNull() | F.col("resource_type").isin(*resource_types)
    )
    filtered = checkpoint(fhir.nullify_valid_payloads(filtered))
    store = Store(spark, target)
    resources, _ = run_concurrently(
        spark,
        lambda: checkpoint(fhir.select_current_versions(filtered)),
        lambda: store.replace(QUARANTINE_TABLE, fhir.quarantine(filtered)),
    )
    visits = enforce_schema(omop.visit_occurrence(resources), "visit_occurrence")
    diagnoses = categorize_conditions(omop.condition_occurrence(resources))
    baseline = checkpoint(rates.baseline(visits, diagnoses))
    excess = calculator.compute_grid_excess(baseline, grid=Grid((1.0,), (revenue,)))
    written = store.replace(
        FEED_PENALTY, calculator.build_penalty_documents(excess), "json"
    )
    store.commit()
    return written.withColumn("category", F.explode("categories")).select(
        "category.hrrp_category",
        "category.index_admissions",
        "category.readmission_rate",
        "category.discharges",
        "category.err",
        "category.excess_readmissions",
        "total_index_admissions",
        "overall_readmission_rate",
        "penalty_pct",
        "penalty_amount",
    )


@scratch_scope()
def report_hospitals(
    spark: SparkSession,
    dataset: str,
    target: str,
    national_rates: Mapping[str, float] | None = None,
    costs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Write one JSON report per hospital from its profile and the dataset's what-if scenarios.

    ``national_rates`` and ``costs`` override the default benchmarks per category.
    ``condition_mix`` rows with an unknown hospital or category are quarantined in
    ``unusable_reports``. Returns the reports read back from the store.
    """
    program = HRRP.with_benchmarks(national_rates, costs)
    hospitals, condition_mix, scenarios = read_tables(
        spark, dataset, "hospitals", "condition_mix", "interventions"
    )
    penalties = profiles.assess_penalties(hospitals, condition_mix, program)
    savings = profiles.projected_savings(penalties, scenarios, program)
    reports = profiles.hospital_reports(hospitals, penalties, savings, program)
    store = Store(spark, target)
    written, _ = run_concurrently(
        spark,
        lambda: store.replace(REPORTS, reports, "json"),
        lambda: store.replace(
            UNUSABLE_REPORTS,
            profiles.unusable_reports(hospitals, condition_mix, program),
        ),
    )
    store.commit()
    return written


def _with_column_comments(surface: DataFrame) -> DataFrame:
    commented_columns = [
        F.col(name).alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
        for name in surface.columns
    ]
    return surface.select(*commented_columns)
