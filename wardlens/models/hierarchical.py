"""The excess readmission ratio as the program defines it: predicted over expected.

For each category, readmission follows a logistic model with the patient's risk factors and a
normally distributed random effect per hospital. *Predicted* readmissions use the hospital's own
effect and *expected* ones that of an average hospital. Effects are shrunk toward zero, more
strongly for hospitals with fewer admissions, so sampling noise alone doesn't put a small
hospital's ratio far from 1.

The model is fitted by penalized quasi-likelihood (Breslow and Clayton, 1993). In each iteration
Spark aggregates the gradient and Hessian per hospital, then eliminates the hospital effects from
the Newton system while aggregating per category. Only the per-category sums are collected to the
driver; the effects stay in a DataFrame.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlens.functions.labels import constant
from wardlens.models.logistic import WEIGHT_COLUMN, compress_to_weighted_rows
from wardlens.models.readmission import LABEL, TERMS, prepare_model_input
from wardlens.operators.rates import HOSPITAL_CATEGORY_KEYS
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint

# Each risk factor x is transformed to s * asinh(x / s) with these scales s: nearly linear below s
# and logarithmic far above it. Distinct values stay distinct, but outliers (a placeholder patient
# with thousands of visits, or a mistyped date) can't dominate the fitted slope.
FACTOR_SCALES = {
    "age": 150,
    "length_of_stay": 30,
    "total_conditions": 20,
    "prior_visits_1yr": 15,
}
_DESIGN_TERMS = ["1", *TERMS]
_NUM_COEFFICIENTS = len(_DESIGN_TERMS)
_UPPER_TRIANGLE_INDICES = list(
    combinations_with_replacement(range(_NUM_COEFFICIENTS), 2)
)

# Weak normal priors on the intercept and slopes keep the estimates finite for very small or
# single-class categories.
_PRIOR_PRECISION = np.array([0.01] + [1.0] * len(TERMS))

# Regularize the variance with two pseudo-hospitals of modest variance. This is negligible with
# many hospitals; with few, it keeps the estimate from collapsing to 0 or diverging.
_PRIOR_HOSPITALS = 2
_PRIOR_VARIANCE = 0.05


@dataclass(frozen=True)
class _Estimate:
    """One category's coefficients and random-effect variance, with their latest update steps."""

    coefficients: np.ndarray
    step: np.ndarray
    variance: float = _PRIOR_VARIANCE
    variance_step: float = 0.0
    change: float = np.inf


def hierarchical_err(
    admissions: DataFrame,
    max_iterations: int = 30,
    tolerance: float = 0.01,
    scales: Mapping[str, float] = FACTOR_SCALES,
) -> DataFrame:
    """Compute the excess readmission ratio per hospital and category.

    ``admissions`` contains the index admissions with their stay features. The fit converges when
    every category's log-odds and random-effect standard deviation change by less than
    ``tolerance``. Risk factors without an entry in ``scales`` are not transformed.
    """
    model_input = prepare_model_input(admissions).filter(
        F.col("hospital_id").isNotNull()
    )
    factors = {
        term: scale * F.asinh(F.col(term) / scale) for term, scale in scales.items()
    }
    weighted_df = compress_to_weighted_rows(
        model_input.withColumns(factors), [*HOSPITAL_CATEGORY_KEYS, *TERMS, LABEL]
    )
    estimates = _initial_estimates(weighted_df)
    with_effects = weighted_df.withColumn("effect", F.lit(0.0))
    lookup = None
    for _ in range(max_iterations):
        hospital_sums = checkpoint(
            _aggregate_by_hospital(_with_estimates(with_effects, estimates))
        )
        estimates = {
            row.hrrp_category: _update_estimate(estimates[row.hrrp_category], row)
            for row in _aggregate_by_category(hospital_sums).collect()
        }
        effects = _compute_hospital_effects(hospital_sums, estimates)
        lookup = (
            lookup.refilled(effects)
            if lookup
            else Lookup(effects, HOSPITAL_CATEGORY_KEYS)
        )
        with_effects = lookup.join(weighted_df, "inner")
        if all(estimate.change < tolerance for estimate in estimates.values()):
            break
    else:
        warnings.warn(
            f"the hierarchical model had not settled after {max_iterations} steps"
        )

    weight = F.col(WEIGHT_COLUMN)
    return (
        _with_estimates(with_effects, estimates)
        .groupBy(*HOSPITAL_CATEGORY_KEYS)
        .agg(
            F.sum(weight).alias("index_admissions"),
            F.sum(weight * F.col(LABEL)).alias("observed"),
            F.sum(weight * F.expr(_risk_sql("effect"))).alias("predicted"),
            F.sum(weight * F.expr(_risk_sql("0"))).alias("expected"),
            F.max("effect").alias("hospital_effect"),
            F.max("variance").alias("effect_variance"),
        )
        .withColumn("err", F.try_divide("predicted", "expected"))
    )


def _initial_estimates(weighted_df: DataFrame) -> dict[str, _Estimate]:
    """Initialize each category with an intercept-only model at its overall log-odds."""
    smoothed_rate = (F.sum(F.col(WEIGHT_COLUMN) * F.col(LABEL)) + 0.5) / (
        F.sum(WEIGHT_COLUMN) + 1
    )
    log_odds = weighted_df.groupBy("hrrp_category").agg(
        F.log(smoothed_rate / (1 - smoothed_rate))
    )
    return {
        category: _Estimate(
            np.r_[intercept, np.zeros(len(TERMS))], np.zeros(_NUM_COEFFICIENTS)
        )
        for category, intercept in log_odds.collect()
    }


def _with_estimates(df: DataFrame, estimates: dict[str, _Estimate]) -> DataFrame:
    """Add the ``coefficients``, ``step`` and ``variance`` of each row's category."""
    params_by_category = {
        category: {
            "coefficients": estimate.coefficients.tolist(),
            "step": estimate.step.tolist(),
            "variance": estimate.variance,
        }
        for category, estimate in estimates.items()
    }
    schema = (
        "struct<coefficients: array<double>, step: array<double>, variance: double>"
    )
    params = constant(params_by_category, f"map<string, {schema}>")[
        F.col("hrrp_category")
    ]
    return df.withColumns(
        {name: params[name] for name in ("coefficients", "step", "variance")}
    )


def _risk_sql(effect: str) -> str:
    fixed_effects = " + ".join(
        f"coefficients[{i}] * {term}" for i, term in enumerate(_DESIGN_TERMS)
    )
    return f"1 / (1 + exp(-({fixed_effects} + {effect})))"


def _aggregate_by_hospital(weighted_df: DataFrame) -> DataFrame:
    """Sum the log-likelihood's gradient ``g<i>`` and negative Hessian ``h<i><j>`` per hospital."""
    residual = f"{WEIGHT_COLUMN} * ({LABEL} - risk)"
    irls_weight = f"{WEIGHT_COLUMN} * risk * (1 - risk)"
    agg_exprs = [
        *(f"sum({residual} * {term}) AS g{i}" for i, term in enumerate(_DESIGN_TERMS)),
        *(
            f"sum({irls_weight} * {_DESIGN_TERMS[i]} * {_DESIGN_TERMS[j]}) AS h{i}{j}"
            for i, j in _UPPER_TRIANGLE_INDICES
        ),
    ]
    return (
        weighted_df.withColumn("risk", F.expr(_risk_sql("effect")))
        .groupBy(*HOSPITAL_CATEGORY_KEYS, "effect", "variance")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*", "1 / (1 + variance * h00) AS damping", "g0 + h00 * effect AS evidence"
        )
    )


def _aggregate_by_category(hospital_sums: DataFrame) -> DataFrame:
    """Aggregate each category's reduced Newton system and the sums for its variance update."""
    posterior_var = "variance * damping"
    gradient = (
        f"sum(g{i} + h0{i} * (effect - {posterior_var} * evidence))"
        for i in range(_NUM_COEFFICIENTS)
    )
    hessian = (
        f"sum(h{i}{j} - {posterior_var} * h0{i} * h0{j})"
        for i, j in _UPPER_TRIANGLE_INDICES
    )
    agg_exprs = [
        f"array({', '.join(gradient)}) AS gradient",
        f"array({', '.join(hessian)}) AS curvature",
        "sum(pow(evidence * damping, 2)) AS scatter",
        "sum(h00 * damping) AS precision",
        "sum(pow(h00 * damping, 2)) AS precision_squared",
        "sum(h00) AS information",
    ]
    return hospital_sums.groupBy("hrrp_category").agg(*map(F.expr, agg_exprs))


def _update_estimate(estimate: _Estimate, sums: Row) -> _Estimate:
    """Apply a Newton step to the coefficients and a Fisher scoring step to the variance."""
    hessian = np.zeros((_NUM_COEFFICIENTS, _NUM_COEFFICIENTS))
    for (i, j), value in zip(_UPPER_TRIANGLE_INDICES, sums.curvature):
        hessian[i, j] = hessian[j, i] = value
    gradient = np.array(sums.gradient) - _PRIOR_PRECISION * estimate.coefficients
    step = np.linalg.solve(hessian + np.diag(_PRIOR_PRECISION), gradient)
    variance_step = _variance_step(estimate, sums)
    variance = estimate.variance + variance_step
    log_odds_change = np.sqrt(abs(step @ hessian @ step) / sums.information)
    change = max(log_odds_change, abs(variance**0.5 - estimate.variance**0.5))
    return _Estimate(
        estimate.coefficients + step, step, variance, variance_step, change
    )


def _variance_step(estimate: _Estimate, sums: Row) -> float:
    # The third term corrects for the degree of freedom used to estimate the intercept.
    score = sums.scatter - sums.precision + sums.precision_squared / sums.precision
    prior_weight = _PRIOR_HOSPITALS / estimate.variance**2
    score += prior_weight * (_PRIOR_VARIANCE - estimate.variance)
    step = max(score / (sums.precision_squared + prior_weight), -estimate.variance / 2)
    # Fisher scoring can overshoot, so cap a step that reverses direction at half the previous one.
    sign_changed = step * estimate.variance_step < 0
    return min(step, -estimate.variance_step / 2, key=abs) if sign_changed else step


def _compute_hospital_effects(
    hospital_sums: DataFrame, estimates: dict[str, _Estimate]
) -> DataFrame:
    """Compute each hospital's random effect from the updated estimates."""
    adjustment = " + ".join(f"step[{i}] * h0{i}" for i in range(_NUM_COEFFICIENTS))
    effect = f"variance * (evidence - ({adjustment})) / (1 + variance * h00) AS effect"
    return _with_estimates(hospital_sums, estimates).selectExpr(
        *HOSPITAL_CATEGORY_KEYS, effect
    )
