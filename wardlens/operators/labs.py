"""Lab values: summaries, outliers, percentiles and monthly trends.

All rows with a finite value are included; duplicates are not removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import is_finite
from wardlens.plans.frames import merge_salt
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint

SERIES_KEYS = ["loinc_code", "unit"]
PERCENTILES = {"p025": 0.025, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p975": 0.975}
_VALUE_COLUMN = "value_as_number"


def lab_summary(measurements: DataFrame, count: int = 20) -> DataFrame:
    """Return the mean and sample standard deviation of the ``count`` most common test/unit pairs."""
    return (
        _select_valid_readings(measurements)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("measurement_count"),
            F.round(F.avg(_VALUE_COLUMN), 2).alias("avg_value"),
            F.round(F.stddev_samp(_VALUE_COLUMN), 2).alias("std_dev"),
        )
        .orderBy(F.desc("measurement_count"), *SERIES_KEYS)
        .limit(count)
    )


def lab_norms(measurements: DataFrame, sample_threshold: int = 100) -> DataFrame:
    """Compute the ``mean`` and standard ``deviation`` of each ``lab``, across all units.

    Only tests with more than ``sample_threshold`` values are included. Tests with zero variance
    have no outliers and are excluded.
    """
    is_usable = (F.count("*") > sample_threshold) & (
        F.min(_VALUE_COLUMN) < F.max(_VALUE_COLUMN)
    )
    return (
        _select_valid_readings(measurements)
        .filter(F.col("loinc_code").isNotNull())
        .groupBy(F.col("loinc_code").alias("lab"))
        .agg(
            F.avg(_VALUE_COLUMN).alias("mean"),
            F.stddev_samp(_VALUE_COLUMN).alias("deviation"),
            is_usable.alias("usable"),
        )
        .filter(F.col("usable") & is_finite("deviation"))
        .drop("usable")
    )


def z_score(value_column: str) -> Column:
    """Return the z-score of ``value_column`` for rows joined to ``lab_norms``."""
    return F.try_divide(F.col(value_column) - F.col("mean"), F.col("deviation"))


def abnormal_labs(
    measurements: DataFrame,
    z_threshold: float = 2.0,
    sample_threshold: int = 100,
    count: int = 50,
) -> DataFrame:
    """Return the top ``count`` readings by absolute z-score, among those above ``z_threshold``."""
    norms = Lookup(checkpoint(lab_norms(measurements, sample_threshold)), ["lab"])
    readings = measurements.filter(is_finite(_VALUE_COLUMN)).select(
        "measurement_id",
        "person_id",
        F.col("measurement_source_value").alias("lab"),
        _VALUE_COLUMN,
        "unit_source_value",
        "measurement_date",
    )
    abs_z_score = F.abs(z_score(_VALUE_COLUMN))
    return (
        norms.join(readings, "inner")
        .filter(abs_z_score > z_threshold)
        .orderBy(abs_z_score.desc(), "measurement_id")
        .limit(count)
        .select(*readings.columns, F.round(z_score(_VALUE_COLUMN), 2).alias("z_score"))
    )


def approx_lab_percentiles(
    measurements: DataFrame, sketch_size: int = 4_096
) -> DataFrame:
    """Estimate the central 95% range and the quartiles for each test and unit.

    Only KLL sketches are shuffled, not raw values. Results are exact up to ``sketch_size`` values;
    beyond that, the rank error is about 0.07% at the default size.
    """
    sketch = F.kll_merge_agg_double("sketch", sketch_size)
    estimates = F.kll_sketch_get_quantile_double(
        sketch, F.lit(list(PERCENTILES.values()))
    )
    return (
        _select_valid_readings(measurements)
        .filter(F.col("loinc_code").isNotNull())
        .groupBy(*SERIES_KEYS, merge_salt())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_double(_VALUE_COLUMN, sketch_size).alias("sketch"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("rows").alias("measurement_count"),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(PERCENTILES)
            ),
        )
    )


def lab_monthly_series(measurements: DataFrame, count: int = 10) -> DataFrame:
    """Return monthly means for the ``count`` largest series, forward-filling missing months.

    The table is scanned once. After the first aggregation each series has one row per calendar
    month, which bounds the size of both the collected array and the window partition.
    """
    monthly = (
        _select_valid_readings(measurements)
        .filter(
            "loinc_code IS NOT NULL AND unit IS NOT NULL AND measurement_date IS NOT NULL"
        )
        .groupBy(*SERIES_KEYS, F.trunc("measurement_date", "month").alias("measured"))
        .agg(F.count("*").alias("rows"), F.avg(_VALUE_COLUMN).alias("mean_value"))
    )
    top_series = (
        monthly.groupBy(*SERIES_KEYS)
        .agg(
            F.sum("rows").alias("total"),
            F.collect_list(F.struct("measured", "rows", "mean_value")).alias("months"),
        )
        .orderBy(F.desc("total"), *SERIES_KEYS)
        .limit(count)
        .select(*SERIES_KEYS, F.inline("months"))
    )
    month_index = F.year("measured") * 12 + F.month("measured")
    gap = (
        F.lead(month_index).over(Window.partitionBy(*SERIES_KEYS).orderBy("measured"))
        - month_index
        - 1
    )
    return (
        top_series.withColumn("gap", F.coalesce(gap, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            *SERIES_KEYS,
            F.add_months("measured", "offset").alias("month"),
            F.when(F.col("offset") == 0, F.col("rows"))
            .otherwise(0)
            .alias("measurement_count"),
            "mean_value",
        )
    )


def _select_valid_readings(measurements: DataFrame) -> DataFrame:
    return measurements.filter(is_finite(_VALUE_COLUMN)).withColumnsRenamed(
        {"measurement_source_value": "loinc_code", "unit_source_value": "unit"}
    )
