"""Forecasts of population lab means, from an ARIMA model per series.

Spark aggregates the measurements to one value per series and calendar month, which bounds the
group size, and fits each series within a single task. The fitted models are stored as table rows,
and forecasts are computed recursively with a column expression.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.models import arima
from wardlens.operators.labs import SERIES_KEYS
from wardlens.plans.scratch import checkpoint

MODEL_NAME = "lab_trend_forecast"

_MIN_MONTHS_FOR_CLIPPING = 24
_MODEL_SCHEMA = """
    loinc_code string, unit string, last_month date, training_rows bigint, ar_order bigint,
    differences bigint, lag_weights array<double>, time_weights array<double>,
    recent array<double>, lowest double, highest double"""

# Pickle the arima module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(arima)


def fit(series: DataFrame) -> DataFrame:
    """Fit one ARIMA model per series in ``lab_monthly_series``."""

    def fit_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("month")
        model = arima.fit(table["mean_value"].to_numpy())
        keys = {name: table[name][0].as_py() for name in SERIES_KEYS}
        return pa.Table.from_pylist(
            [{**keys, "last_month": table["month"][-1].as_py(), **model}]
        )

    return series.groupBy(*SERIES_KEYS).applyInArrow(fit_series, _MODEL_SCHEMA)


def predict(models: DataFrame, num_months: int = 12) -> DataFrame:
    """Forecast the next ``num_months`` values for each model. All forecasts are finite.

    For series with at least two years of history, forecasts are clipped to the observed range
    extended by its own width on each side.
    """

    def dot(weights_col: str, values: list[Column]) -> Column:
        return sum(F.col(weights_col)[i] * value for i, value in enumerate(values))

    def forecast_step(recent: Column, t: Column) -> Column:
        lags = [recent[lag] for lag in range(arima.LAGS)]
        angle = t * arima.RADIANS_PER_MONTH
        time_terms = [F.lit(1), t, F.sin(angle), F.cos(angle)]
        return F.array(
            dot("lag_weights", lags) + dot("time_weights", time_terms), *lags[:-1]
        )

    raw_forecast = F.aggregate(
        F.sequence(F.lit(1), "horizon"), "recent", forecast_step
    )[0]
    min_value = F.col("lowest")
    max_value = F.col("highest")
    margin = F.when(
        F.col("training_rows") >= _MIN_MONTHS_FOR_CLIPPING, max_value - min_value
    )
    lower_bound = F.greatest(min_value - margin, F.lit(-sys.float_info.max))
    upper_bound = F.least(max_value + margin, F.lit(sys.float_info.max))
    return models.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(num_months)))
    ).select(
        *SERIES_KEYS,
        F.col("horizon").cast("bigint"),
        F.add_months("last_month", "horizon").alias("month"),
        F.least(F.greatest(raw_forecast, lower_bound), upper_bound).alias("forecast"),
    )


def backtest(
    series: DataFrame, num_months: int = 12, min_length: int = 36
) -> DataFrame:
    """Hold out and forecast the last ``num_months`` of each series, with a naive baseline.

    Series with fewer than ``min_length`` observations are skipped.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    months_to_end = F.months_between(F.max("month").over(series_window), "month").cast(
        "int"
    )
    eligible = checkpoint(
        series.withColumns(
            {"length": F.count("*").over(series_window), "to_go": months_to_end}
        ).filter(F.col("length") >= min_length)
    )
    naive = F.max(F.when(F.col("to_go") == num_months, F.col("mean_value"))).over(
        series_window
    )
    actuals = eligible.select(
        *SERIES_KEYS, "month", F.col("mean_value").alias("actual"), naive.alias("naive")
    )
    return (
        predict(fit(eligible.filter(F.col("to_go") >= num_months)), num_months)
        .join(actuals, [*SERIES_KEYS, "month"])
        .select(*SERIES_KEYS, "horizon", "month", "actual", "naive", "forecast")
    )
