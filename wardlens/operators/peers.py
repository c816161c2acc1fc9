"""Compare hospitals with peers that have a similar share of dual-eligible patients.

Quantile boundaries and medians are exact. They are computed from cumulative counts over distinct
values, which avoids collecting all hospitals in one task as ``ntile`` and ``median`` would.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import is_finite
from wardlens.operators import profiles
from wardlens.operators.rates import HOSPITAL_KEYS, HOSPITAL_CATEGORY_KEYS
from wardlens.plans.groups import RegularGroups, apply_per_group, sum_before
from wardlens.plans.scratch import checkpoint
from wardlens.program import HRRP, Program

_DUAL_SHARE_COLUMN = "dual_eligible_pct"
_PEER_KEYS = ["peer_group", "hrrp_category"]


def compute_peer_boundaries(hospitals: DataFrame, num_groups: int = 5) -> list[float]:
    """Return the dual-eligible shares that split hospitals into ``num_groups`` near-equal groups.

    Each boundary is the inclusive upper bound of a group, so ties fall in the same group.
    """
    valid_df = hospitals.select(
        is_finite(_DUAL_SHARE_COLUMN).alias("rated"), _DUAL_SHARE_COLUMN
    ).filter("rated")
    below, total = F.col("below"), F.col("total")
    quantile_exprs = [
        F.max(F.when(below * num_groups < total * k, F.col(_DUAL_SHARE_COLUMN)))
        for k in range(1, num_groups)
    ]
    boundaries = (
        _rank_distinct_values(valid_df, ["rated"], _DUAL_SHARE_COLUMN)
        .agg(F.array(*quantile_exprs))
        .first()[0]
    )
    return [boundary for boundary in boundaries if boundary is not None]


def peer_group_err(
    hospitals: DataFrame,
    assessed_df: DataFrame,
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Compare each excess readmission ratio with the median for its peer group and category.

    ``boundaries`` are published upper bounds of the groups and default to the hospitals' own
    quintiles. Hospitals with an unknown dual-eligible share have no peer group and are excluded.
    """
    ratios = assessed_df.select(*HOSPITAL_CATEGORY_KEYS, "err")
    return _with_peer_medians(hospitals, ratios, boundaries).select(
        *HOSPITAL_CATEGORY_KEYS,
        "peer_group",
        "err",
        "peer_count",
        "peer_median_err",
        (F.col("err") / F.col("peer_median_err")).alias("peer_err"),
    )


def peer_group_penalty(
    hospitals: DataFrame,
    assessed_df: DataFrame,
    lower_bounds: Sequence[float] | None = None,
    program: Program = HRRP,
) -> DataFrame:
    """Compute the penalty on the excess over the peer median, alongside the national penalty.

    Each of the published ``lower_bounds`` is the minimum dual-eligible share of the group above
    it. By default the groups are the same quintiles as in ``peer_group_err``.
    """
    upper_bounds = lower_bounds and [
        math.nextafter(bound, -math.inf) for bound in lower_bounds
    ]
    national_df = assessed_df.withColumnRenamed(
        "penalty_amount", "national_penalty_amount"
    )
    err_above_median = F.greatest(F.col("err") - F.col("peer_median_err"), F.lit(0.0))
    excess = F.col("discharges") * F.col("national_rate") * err_above_median
    with_medians_df = _with_peer_medians(hospitals, national_df, upper_bounds)
    return profiles.with_penalty(with_medians_df, excess, program).select(
        *HOSPITAL_CATEGORY_KEYS,
        "peer_group",
        "err",
        "peer_median_err",
        "excess_readmissions",
        "excess_cost",
        "penalty_amount",
        "penalty_pct",
        "national_penalty_amount",
    )


def _with_peer_medians(
    hospitals: DataFrame, assessed_df: DataFrame, boundaries: Sequence[float] | None
) -> DataFrame:
    boundaries = (
        compute_peer_boundaries(hospitals) if boundaries is None else boundaries
    )
    peer_group = sum(
        (
            (F.col(_DUAL_SHARE_COLUMN) > boundary).cast("bigint")
            for boundary in boundaries
        ),
        F.lit(1),
    )
    group_assignments = hospitals.filter(is_finite(_DUAL_SHARE_COLUMN)).select(
        *HOSPITAL_KEYS, peer_group.cast("bigint").alias("peer_group")
    )
    ratios = checkpoint(assessed_df.join(group_assignments, HOSPITAL_KEYS))

    twice_below = 2 * F.col("below")
    total = F.col("total")
    err = F.col("err")
    middle_values_sum = F.max(F.when(twice_below < total, err)) + F.max(
        F.when(twice_below <= total, err)
    )
    medians = (
        _rank_distinct_values(ratios, _PEER_KEYS, "err")
        .groupBy(*_PEER_KEYS)
        .agg(
            F.max(total).alias("peer_count"),
            (middle_values_sum / 2).alias("peer_median_err"),
        )
    )
    # Safe to broadcast: one row per peer group and category, regardless of the number of hospitals.
    return ratios.join(F.broadcast(medians), _PEER_KEYS)


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values, with the row count ``below`` each and the ``total``."""

    def rank_values(groups: RegularGroups) -> DataFrame:
        counts = groups.rows_of(df).groupBy(*keys, value_col).count()
        totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
        ranked_df = groups.running(
            counts, [value_col], below=sum_before(F.col("count"))
        )
        return groups.attach(ranked_df, totals)

    return apply_per_group(df, keys, rank_values)
