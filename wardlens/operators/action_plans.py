"""Action plans that combine several interventions, and their savings per hospital.

Because the penalty is capped, the savings of individual interventions are not additive. A plan is
first aggregated to its *effects*: for each category, the minimum target rate (``target``) and the
minimum rate multiplier (``share_left``) across its interventions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.labels import constant
from wardlens.functions.numbers import finite_or_null
from wardlens.operators.profiles import capped_penalty, excess_at_rate
from wardlens.operators.rates import HOSPITAL_KEYS
from wardlens.plans.groups import RegularGroups, min_before, apply_per_group
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint
from wardlens.program import HRRP, Program

_EFFECT_COLUMNS = ("target", "share_left")


def compute_plan_effects(
    interventions: DataFrame,
    plans: Mapping[int, Sequence[int]],
    program: Program = HRRP,
) -> DataFrame:
    """Compute the effects of ``plans`` (plan id to scenario ids), ignoring unknown scenarios."""
    plans_literal = constant(
        [
            {"plan_id": int(plan_id), "members": list(scenario_ids)}
            for plan_id, scenario_ids in plans.items()
        ],
        "array<struct<plan_id: bigint, members: array<bigint>>>",
    )
    plan_scenarios = (
        interventions.sparkSession.range(1, numPartitions=1)
        .select(F.inline(plans_literal))
        .select("plan_id", F.explode_outer("members").alias("scenario_id"))
    )
    return (
        _expand_to_all_categories(
            plan_scenarios.join(interventions, "scenario_id", "left"), program
        )
        .groupBy("plan_id", "hrrp_category")
        .agg(*(F.min(effect).alias(effect) for effect in _EFFECT_COLUMNS))
    )


def compute_rollout_effects(
    interventions: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Compute cumulative rollout effects, where plan ``n`` includes scenarios up to ``n``."""
    steps = _expand_to_all_categories(
        interventions.withColumn("plan_id", F.col("scenario_id")), program
    )

    def add_preceding_mins(groups: RegularGroups) -> DataFrame:
        preceding_mins = {
            f"earlier_{effect}": min_before(F.col(effect)) for effect in _EFFECT_COLUMNS
        }
        return groups.running(groups.rows_of(steps), ["plan_id"], **preceding_mins)

    running_mins = (
        F.least(effect, f"earlier_{effect}").alias(effect) for effect in _EFFECT_COLUMNS
    )
    return apply_per_group(steps, ["hrrp_category"], add_preceding_mins).select(
        *steps.columns[:2], *running_mins
    )


def combined_savings(
    assessed: DataFrame, effects: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Compute savings per hospital and plan, applying the penalty cap across all categories.

    Each category uses the lowest rate from any single intervention; reductions don't compound.
    """
    rate = F.col("hospital_rate")
    new_rate = F.col("new_rate")
    min_rate = F.greatest(
        F.least(rate, "target", rate * F.col("share_left")), F.lit(0.0)
    )

    def category_cost(category: str) -> Column:
        cost = excess_at_rate(new_rate) * F.col("readmission_cost")
        return F.zeroifnull(F.max(F.when(F.col("hrrp_category") == category, cost)))

    # Sum in the same order as the current cost, so an unchanged cost has no floating-point drift.
    new_cost = sum(map(category_cost, sorted(program.names)))
    return (
        Lookup(checkpoint(effects), ["hrrp_category"])
        .join(assessed, "inner")
        .withColumn("new_rate", min_rate)
        .groupBy(*HOSPITAL_KEYS, "plan_id")
        .agg(
            F.count_if(new_rate < rate).alias("categories_lowered"),
            F.sum(F.col("discharges") * (rate - new_rate)).alias(
                "prevented_readmissions"
            ),
            F.max("penalty_amount").alias("current_penalty"),
            F.max("revenue").alias("revenue"),
            new_cost.alias("new_cost"),
        )
        .withColumn("new_penalty", capped_penalty(F.col("new_cost"), program))
        .withColumn("saving", F.col("current_penalty") - F.col("new_penalty"))
        .drop("revenue", "new_cost")
    )


def _expand_to_all_categories(
    plan_interventions: DataFrame, program: Program
) -> DataFrame:
    """Explode each intervention to one row per category, with null effects outside its category."""
    is_match = F.col("hrrp_category") == F.col("category")
    target = finite_or_null("target_rate")
    return plan_interventions.withColumn(
        "category", F.explode(F.lit(program.names))
    ).select(
        "plan_id",
        F.col("category").alias("hrrp_category"),
        F.when(is_match, target).alias("target"),
        F.when(
            is_match & target.isNull(), 1 - finite_or_null("relative_reduction")
        ).alias("share_left"),
    )
