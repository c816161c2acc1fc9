"""Queries on lab values."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import forecast
from wardlens.operators import labs
from wardlens.sources.datasets import read_table


def lab_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the mean and standard deviation of the 20 most common lab test and unit pairs."""
    return labs.lab_summary(read_table(spark, dataset, "measurement"))


def abnormal_labs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 50 outlier lab values, ranked by absolute z-score relative to their test."""
    return labs.abnormal_labs(read_table(spark, dataset, "measurement"))


def approx_lab_percentiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the approximate central range and quartiles for each lab test and unit."""
    return labs.approx_lab_percentiles(read_table(spark, dataset, "measurement"))


def lab_monthly_series(spark: SparkSession, dataset: str) -> DataFrame:
    """Return forward-filled monthly population means for the ten most common lab tests."""
    return labs.lab_monthly_series(read_table(spark, dataset, "measurement"))


def lab_trend_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Forecast each series from ``lab_monthly_series`` twelve months ahead."""
    return forecast.predict(forecast.fit(lab_monthly_series(spark, dataset)))


def lab_forecast_backtest(spark: SparkSession, dataset: str) -> DataFrame:
    """Backtest the last twelve months of each series against actuals and a naive baseline."""
    return forecast.backtest(lab_monthly_series(spark, dataset))
