"""Penalty calculator: estimate penalties from readmission baselines across a scenario grid.

A scenario applies a multiplier to the observed rates and assumes a base DRG revenue. Discharges
are scaled to that revenue, the cost of readmissions above the national rate is computed per
category, and the total is capped. This is a planning estimate, not the official payment formula.

Grid values are exploded from literals onto the small baselines table, so visits are read once
regardless of the number of scenarios.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.labels import constant
from wardlens.functions.numbers import is_finite, round_half_up
from wardlens.operators.rates import (
    HOSPITAL_KEYS,
    explode_category_rates,
    observed_rate,
)
from wardlens.plans.frames import get_shuffle_partitions
from wardlens.program import HRRP, Program

SCENARIO_KEYS = ["rate_multiplier", "base_drg_revenue"]

# Lower and upper bounds of the default grid's axes.
MULTIPLIER_RANGE = (0.3, 2.5)
REVENUE_RANGE = (10_000_000, 500_000_000)

# Tolerances for matching a grid point to the baseline (actual rates at mid-size revenue).
_BASELINE_MULTIPLIER_RANGE = (0.95, 1.05)
_BASELINE_REVENUE_TOLERANCE = 10_000_000


@dataclass(frozen=True)
class Grid:
    """Scenario grid: the Cartesian product of rate multipliers and base DRG revenues."""

    multipliers: tuple[float, ...]
    revenues: tuple[float, ...]

    def __post_init__(self) -> None:
        for axis in (self.multipliers, self.revenues):
            if not axis or len(set(axis)) < len(axis):
                raise ValueError(
                    "each axis of a grid needs one or more different values"
                )

    @classmethod
    def evenly(cls, rate_steps: int = 45, revenue_steps: int = 50) -> "Grid":
        """Build an evenly spaced grid over ``MULTIPLIER_RANGE`` and ``REVENUE_RANGE``."""
        return cls(
            _linspace(*MULTIPLIER_RANGE, rate_steps),
            _linspace(*REVENUE_RANGE, revenue_steps),
        )


def _linspace(low: float, high: float, count: int) -> tuple[float, ...]:
    return tuple(
        round(low + (high - low) * i / max(1, count - 1), 12) for i in range(count)
    )


DEFAULT_GRID = Grid.evenly()


def compute_grid_excess(
    baselines: DataFrame,
    by: Sequence[str] = (),
    grid: Grid = DEFAULT_GRID,
    program: Program = HRRP,
) -> DataFrame:
    """Compute excess readmissions and their cost per baseline, category and ``grid`` scenario."""
    scenarios = baselines.withColumn(
        "rate_multiplier", _explode_values(grid.multipliers)
    )
    if by:
        # Repartition explicitly: the input looks small, but each row explodes across all revenues.
        scenarios = scenarios.repartition(
            get_shuffle_partitions(scenarios.sparkSession), *by, "rate_multiplier"
        )
    adjusted = _adjust_rates(explode_category_rates(scenarios), program)
    adjusted = adjusted.withColumn("base_drg_revenue", _explode_values(grid.revenues))
    return _compute_excess_cost(_scale_discharges(adjusted, program))


def compute_actual_excess(
    baselines: DataFrame, hospitals: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Compute excess metrics at actual rates and revenue for hospitals with positive revenue."""
    valid_hospitals = hospitals.filter(
        is_finite("base_drg_revenue") & (F.col("base_drg_revenue") > 0)
    )
    with_revenue = baselines.join(
        valid_hospitals.select(*HOSPITAL_KEYS, "base_drg_revenue"), HOSPITAL_KEYS
    )
    rates = explode_category_rates(with_revenue).withColumn(
        "rate_multiplier", F.lit(1.0)
    )
    return _compute_excess_cost(
        _scale_discharges(_adjust_rates(rates, program), program)
    )


def format_category_detail(
    excess: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``extra_columns`` followed by the per-category metrics, rounded for display."""
    return excess.select(
        *extra_columns,
        *SCENARIO_KEYS,
        "hrrp_category",
        "total_discharges",
        "discharges",
        "national_rate",
        _round_for_display("omop_rate", 4),
        _round_for_display("adjusted_rate", 4),
        "err",
        "excess_readmissions",
        _round_for_display("excess_cost", 2),
    )


def penalties(
    excess: DataFrame, by: Sequence[str] = (), program: Program = HRRP
) -> DataFrame:
    """Aggregate excess metrics into the savings surface, with one row per group and scenario.

    Categories below the national rate don't offset those above it. The penalty uses the unrounded
    excess, while the total excess and the mean ratio aggregate the rounded display values.
    """
    err_columns = {
        f"err_{category.slug}": category.name for category in program.categories
    }
    totals = excess.groupBy(*by, *SCENARIO_KEYS).agg(
        F.max("overall_readmission_rate").alias("overall_rate"),
        F.max("total_discharges").alias("total_discharges"),
        F.sum("excess_cost").alias("excess_cost"),
        round_half_up(F.sum("excess_readmissions"), 1).alias(
            "total_excess_readmissions"
        ),
        round_half_up(F.avg("err"), 4).alias("weighted_err"),
        *(
            F.max(F.when(F.col("hrrp_category") == name, F.col("err"))).alias(column)
            for column, name in err_columns.items()
        ),
    )
    revenue = F.greatest("base_drg_revenue", F.lit(0.0))
    penalty = F.least("excess_cost", revenue * program.penalty_cap)
    amount = round_half_up(penalty, 2)
    per_readmission = amount / F.greatest("total_excess_readmissions", F.lit(1.0))
    scenario_rate = F.col("overall_rate") * F.col("rate_multiplier")
    return totals.select(
        *by,
        round_half_up(scenario_rate * 100, 2).alias("readmission_rate_pct"),
        _round_for_display("rate_multiplier", 3),
        "base_drg_revenue",
        "total_discharges",
        round_half_up(F.zeroifnull(F.try_divide(penalty * 100, revenue)), 4).alias(
            "penalty_pct"
        ),
        amount.alias("penalty_amount"),
        amount.alias("savings_if_at_national_avg"),
        round_half_up(per_readmission, 2).alias("savings_per_prevented_readmission"),
        "total_excess_readmissions",
        "weighted_err",
        *err_columns,
    )


def build_penalty_documents(
    excess: DataFrame, by: Sequence[str] = (), program: Program = HRRP
) -> DataFrame:
    """Return the ``penalties`` rows with baseline metrics and a nested ``categories`` array."""
    overall_columns = ["total_index_admissions", "overall_readmission_rate"]
    observed_columns = ["index_admissions", "readmitted", "readmission_rate"]
    detail = format_category_detail(excess, [*by, *overall_columns, *observed_columns])
    group_keys = [*by, *SCENARIO_KEYS, *overall_columns]
    metric_columns = [
        name for name in detail.columns if name not in (*group_keys, "hrrp_category")
    ]
    categories = F.sort_array(
        F.collect_list(F.struct("hrrp_category", *metric_columns))
    )
    nested = detail.groupBy(*group_keys).agg(categories.alias("categories"))
    return penalties(excess, by, program).join(nested, [*by, *SCENARIO_KEYS])


def savings_surface(
    baselines: DataFrame,
    by: Sequence[str] = (),
    grid: Grid = DEFAULT_GRID,
    program: Program = HRRP,
) -> DataFrame:
    """Compute the penalty for each baseline under every scenario in ``grid``."""
    return penalties(compute_grid_excess(baselines, by, grid, program), by, program)


def find_baseline_point(
    grid: Grid = DEFAULT_GRID, program: Program = HRRP
) -> Grid | None:
    """Return the lowest grid point near actual rates and mid-size revenue, or None."""
    low, high = _BASELINE_MULTIPLIER_RANGE
    multipliers = [m for m in grid.multipliers if low < round(m, 3) < high]
    revenues = [
        v
        for v in grid.revenues
        if abs(v - program.mid_size_revenue) < _BASELINE_REVENUE_TOLERANCE
    ]
    return (
        Grid((min(multipliers),), (min(revenues),))
        if multipliers and revenues
        else None
    )


def baseline_scenario(
    baselines: DataFrame,
    by: Sequence[str] = (),
    grid: Grid = DEFAULT_GRID,
    program: Program = HRRP,
) -> DataFrame:
    """Compute each group's surface row at ``find_baseline_point``, skipping the other scenarios."""
    point = find_baseline_point(grid, program)
    surface = savings_surface(baselines, by, point or grid, program)
    return surface if point else surface.limit(0)


def top_penalty_scenarios(surface: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top ``count`` scenarios by penalty; ties go to the lower multiplier, then revenue."""
    top_scenarios = surface.orderBy(F.desc("penalty_amount"), *SCENARIO_KEYS).limit(
        count
    )
    sort_struct = F.struct(
        -F.col("penalty_amount"), *SCENARIO_KEYS, F.struct("*").alias("scenario")
    )
    return (
        top_scenarios.agg(F.sort_array(F.collect_list(sort_struct)).alias("ranked"))
        .select(F.posexplode("ranked"))
        .select(
            (F.col("pos") + 1).cast("bigint").alias("penalty_rank"), "col.scenario.*"
        )
    )


def _explode_values(values: Sequence[float]) -> Column:
    return F.explode(constant(list(values), "array<double>"))


def _round_for_display(column: str, digits: int) -> Column:
    return round_half_up(column, digits).alias(column)


def _adjust_rates(df: DataFrame, program: Program) -> DataFrame:
    """Apply the rate multiplier, using the national rate for categories with no observed rate."""
    national_rate = F.col("national_rate")
    adjusted_rate = F.col("adjusted_rate")
    scaled_rate = F.col("omop_rate") * F.col("rate_multiplier")
    # Subtracting nearly equal rates amplifies floating-point error; rounding to 12 places removes it.
    excess_rate = round_half_up(
        F.greatest(adjusted_rate - national_rate, F.lit(0.0)), 12
    )
    return (
        df.withColumn("national_rate", program.national_rate())
        .withColumn("omop_rate", F.coalesce(observed_rate(), national_rate))
        .withColumn("adjusted_rate", F.least(scaled_rate, F.lit(program.rate_cap)))
        .withColumns(
            {
                "err": round_half_up(adjusted_rate / national_rate, 4),
                "excess_rate": excess_rate,
                "readmission_cost": program.readmission_cost(),
            }
        )
    )


def _scale_discharges(df: DataFrame, program: Program) -> DataFrame:
    """Scale discharges by revenue, preserving case mix, with a minimum of one per category."""
    scale_factor = F.col("base_drg_revenue") / program.mid_size_revenue
    category_share = F.try_divide("index_admissions", "total_index_admissions")
    return df.withColumn(
        "total_discharges",
        (F.col("total_index_admissions") * scale_factor).try_cast("bigint"),
    ).withColumn(
        "discharges",
        F.greatest(
            (F.col("total_discharges") * category_share).try_cast("bigint"), F.lit(1)
        ),
    )


def _compute_excess_cost(df: DataFrame) -> DataFrame:
    """Add excess readmissions, rounded for display, and their cost from the unrounded value."""
    excess = F.col("discharges") * F.col("excess_rate")
    cost = excess * F.col("readmission_cost")
    return df.withColumns(
        {"excess_readmissions": round_half_up(excess, 1), "excess_cost": cost}
    )
