"""Reshape savings surfaces for a 3D chart.

Every array collected here has one element per grid axis value or per category, so row size is
bounded by the grid and doesn't grow with data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import round_half_up
from wardlens.plans.frames import latest_per_key, union_by_name
from wardlens.program import HRRP, Program

# One (document field, surface column, decimal places) tuple per chart matrix.
MATRIX_SPECS = (
    ("penaltyAmount", "penalty_amount", 0),
    ("penaltyPct", "penalty_pct", 3),
    ("excessReadmissions", "total_excess_readmissions", 0),
    ("savingsPerPrevented", "savings_per_prevented_readmission", 0),
)


def surface_matrix(surface: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with sorted ``rates`` and ``revenues`` axes and four matrices.

    Matrices are indexed ``[rate][revenue]``. If several multipliers give the same rounded rate,
    the largest multiplier is used. Scenarios missing from the surface are filled with 0.
    """
    metrics = F.struct(
        *(
            round_half_up(column, digits).alias(column)
            for _, column, digits in MATRIX_SPECS
        )
    )
    points = surface.select(
        *by,
        F.col("readmission_rate_pct").alias("rate"),
        F.col("base_drg_revenue").alias("revenue"),
        "rate_multiplier",
        metrics.alias("cell"),
    )
    matrix_rows = (
        latest_per_key(points, [*by, "rate", "revenue"], ["rate_multiplier"])
        .groupBy(*by, "rate")
        .agg(F.collect_list(F.struct("revenue", "cell")).alias("points"))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct("rate", "points"))).alias("lines"))
    )
    revenues = F.sort_array(F.array_distinct(F.flatten("lines.points")["revenue"]))

    def fill_missing_cells(row: Column) -> Column:
        missing_points = F.transform(
            F.array_except("revenues", row["points"]["revenue"]),
            lambda revenue: F.struct(
                revenue.alias("revenue"), F.lit(None).alias("cell")
            ),
        )
        return F.sort_array(F.concat(row["points"], missing_points))["cell"]

    def build_matrix(column: str) -> Column:
        return F.transform(
            "cells",
            lambda row: F.transform(
                row, lambda cell: F.coalesce(cell[column], F.lit(0.0))
            ),
        )

    return (
        matrix_rows.withColumn("revenues", revenues)
        .withColumn("cells", F.transform("lines", fill_missing_cells))
        .select(
            *by,
            F.col("lines.rate").alias("rates"),
            F.transform("revenues", lambda revenue: round_half_up(revenue, 0)).alias(
                "revenues"
            ),
            *(build_matrix(column).alias(column) for _, column, _ in MATRIX_SPECS),
        )
    )


def build_chart_documents(
    surface: DataFrame,
    baselines: DataFrame,
    by: Sequence[str] = (),
    program: Program = HRRP,
) -> DataFrame:
    """Build one nested record per group with the axes, matrices and baseline, for JSON output."""
    matrices = surface_matrix(surface, by).withColumnsRenamed(
        {column: name for name, column, _ in MATRIX_SPECS}
    )
    conditions = []
    for position, category in enumerate(program.categories):
        metrics = F.col("categories")[position]
        category_summary = F.struct(
            metrics["index_admissions"].alias("visits"),
            _to_percent(F.nullifzero(metrics["readmission_rate"])).alias("rate"),
            _to_percent(F.lit(category.national_rate)).alias("nationalRate"),
        )
        conditions.append(category_summary.alias(category.name))
    baseline_summary = F.struct(
        _to_percent(F.col("overall_readmission_rate")).alias("overallRate"),
        F.col("total_index_admissions").alias("totalVisits"),
        F.col("total_patients").alias("totalPatients"),
        round_half_up("avg_los_hours", 0).alias("avgLosHours"),
        F.struct(*conditions).alias("conditions"),
    )
    # Union and aggregate to merge each group's two rows; this works even without a join key.
    unioned = union_by_name(
        [matrices, baselines.select(*by, baseline_summary.alias("baseline"))]
    )
    aggregations = [
        F.first(name, True).alias(name) for name in unioned.columns if name not in by
    ]
    return unioned.groupBy(*by).agg(*aggregations)


def _to_percent(rate: Column) -> Column:
    return round_half_up(rate * 100, 1)
