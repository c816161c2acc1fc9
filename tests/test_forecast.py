"""Tests for the lab forecast on synthetic series of known shape and on holdout months."""

import math
import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest

from tests.helpers import index_by_key, rows_of
from wardlens.models import forecast
from wardlens.queries import labs as queries


def seasonal_value(month):
    return 50 + 0.2 * month + 4 * math.sin(month * math.pi / 6)


def make_monthly_df(spark, shapes):
    rows = [
        {
            "loinc_code": name,
            "unit": "u",
            "month": date(2019 + month // 12, month % 12 + 1, 1),
            "mean_value": float(value),
        }
        for name, values in shapes.items()
        for month, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(1)
    return {
        "constant": [0.1] * 30,
        "zero": [0] * 30,
        "line": [3 - 0.7 * month for month in range(24)],
        "high line": [1e9 + month for month in range(40)],
        "seasonal": [seasonal_value(month) + rng.gauss(0, 0.2) for month in range(60)],
        "explosive": [2**month for month in range(30)],
        "late spike": [*(rng.random() for _ in range(29)), 1e200],
        "rarely ordered": [5] * 10 + [9] + [5] * 10 + [1] + [5] * 8 + [7] * 3,
        **{
            f"short {size}": [rng.random() for _ in range(size)]
            for size in range(1, 14)
        },
    }


@pytest.fixture(scope="module")
def forecasts(spark, shapes):
    rows = index_by_key(
        forecast.predict(forecast.fit(make_monthly_df(spark, shapes))),
        "loinc_code",
        "horizon",
    )
    assert len(rows) == 12 * len(shapes)
    assert rows["line", 12]["month"] == date(2021, 12, 1)
    return {
        name: [rows[name, horizon]["forecast"] for horizon in range(1, 13)]
        for name in shapes
    }


def test_extrapolates_constant_and_linear_series(forecasts):
    assert forecasts["constant"] == [0.1] * 12
    assert forecasts["zero"] == [0] * 12
    assert forecasts["rarely ordered"] == [7] * 12
    assert forecasts["line"] == pytest.approx(
        [3 - 0.7 * month for month in range(24, 36)]
    )
    assert forecasts["high line"] == pytest.approx(
        [1e9 + m for m in range(40, 52)], abs=0.01
    )


def test_extrapolates_annual_seasonality(forecasts):
    assert forecasts["seasonal"] == pytest.approx(
        [seasonal_value(m) for m in range(60, 72)], abs=0.4
    )


def test_forecasts_stay_near_observed_range(shapes, forecasts):
    for name, values in shapes.items():
        low, high = min(values), max(values)
        assert all(
            low - (high - low) <= value <= high + (high - low)
            for value in forecasts[name]
        )


def test_holdout_values_do_not_leak_into_forecasts(spark, shapes):
    train_values = shapes["seasonal"][:24]
    series = {
        "true": shapes["seasonal"][:36],
        "altered": train_values + [0] * 12,
        "too short": [1] * 35,
    }
    rows = index_by_key(
        forecast.backtest(make_monthly_df(spark, series)), "loinc_code", "horizon"
    )
    assert len(rows) == 24
    for horizon in range(1, 13):
        assert rows["true", horizon]["forecast"] == rows["altered", horizon]["forecast"]
        assert (
            rows["altered", horizon]["naive"],
            rows["altered", horizon]["actual"],
        ) == (train_values[-1], 0)


def test_forecast_outperforms_naive_baseline(spark, dataset):
    gain_by_series = defaultdict(float)
    for row in rows_of(queries.lab_forecast_backtest(spark, dataset)):
        gain = abs(row["naive"] - row["actual"]) - abs(row["forecast"] - row["actual"])
        gain_by_series[row["loinc_code"], row["unit"]] += gain
    assert len(gain_by_series) == 10
    assert sum(gain > 0 for gain in gain_by_series.values()) >= 7
    assert queries.lab_trend_forecast(spark, dataset).count() == 120
