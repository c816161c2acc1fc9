"""Tests for the rounding, timestamp and key column functions."""

import hashlib
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import column_by_key, rows_of
from wardlens.functions.keys import extract_reference_id, surrogate_key
from wardlens.functions.numbers import finite_or_null, round_half_up, rounded_ratio
from wardlens.functions.times import parse_fhir_timestamp, to_utc_date, utc_midnight


def evaluate_expression(spark, inputs, expression):
    df = spark.createDataFrame(pa.table({"text": list(inputs)}))
    return column_by_key(df.withColumn("result", expression), "text", "result")


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (n, d)
        for n in (*range(-45, 46), 201, 1005, 10**15 + 5)
        for d in (1, 8, 200, 1000)
    ]
    pairs = [pair for pair in pairs if abs(pair[0]) / pair[1] < 1e13]
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["n", "d"]))
    for row in rows_of(df.withColumn("got", rounded_ratio(F.col("n"), F.col("d"), 2))):
        expected = (Decimal(row["n"]) / row["d"]).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert row["got"] == float(expected)


def test_round_half_up_matches_integer_arithmetic(spark):
    basis_points = F.col("id") % 5_000
    discharges = F.floor(F.col("id") / 5_000) * 37 + 1
    excess = discharges * round_half_up(basis_points / 10_000 * 1.15, 12)
    millionths = discharges * basis_points * 115
    is_match = (
        round_half_up(excess, 1) == rounded_ratio(millionths, F.lit(10**6), 1)
    ) & (
        round_half_up(excess * 13_500, 2)
        == rounded_ratio(millionths * 13_500, F.lit(10**6), 2)
    )
    assert spark.range(1_000_000).filter(~is_match).count() == 0


def test_rounded_ratio_is_null_for_zero_denominator(spark):
    assert (
        spark.range(1).select(rounded_ratio(F.lit(1), F.col("id"), 2)).first()[0]
        is None
    )


def test_finite_or_null_replaces_nan_and_infinity(spark):
    df = spark.createDataFrame(
        pa.table({"x": [1.5, math.nan, math.inf, -math.inf, None]})
    )
    assert [row[0] for row in df.select(finite_or_null("x")).collect()] == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_fhir_timestamp(spark):
    valid = {
        "1980": datetime(1980, 1, 1),
        "1980-07": datetime(1980, 7, 1),
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T23:30:00-08:00": datetime(2021, 3, 15, 7, 30),
        "2021-03-14T02:30:00.123456789+05:30": datetime(2021, 3, 13, 21, 0, 0, 123456),
    }
    invalid = [
        *(
            "",
            "unknown",
            "0000",
            "80",
            "19800",
            "1980-7",
            "2021-02-29",
            "03/14/2021",
            "1980\n",
        ),
        *("2021-03-14T02:30:00", "2021-03-14T02:30Z", "2021-03-14 02:30:00Z", "١٩٨٠"),
        *("2021-03-14T24:00:00Z", "2021-03-14T02:30:00+25:00", "2021-03-14T02:30:00.Z"),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, expected, parse_fhir_timestamp(F.col("text")))
        == expected
    )


def test_dates_use_utc_before_and_after_epoch(spark):
    expected = {
        "2021-01-01T03:00:00Z": date(2021, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    utc_date = to_utc_date(parse_fhir_timestamp(F.col("text")))
    assert evaluate_expression(spark, expected, utc_date) == expected
    assert evaluate_expression(spark, expected, utc_midnight(utc_date))[
        "2021-01-01T03:00:00Z"
    ] == datetime(2021, 1, 1)


def test_surrogate_key_is_63_bits_of_md5_digest(spark):
    ids = ["p1", "P1", "p1 ", "é", *(f"id-{number}" for number in range(50))]
    expected = {
        text: int.from_bytes(hashlib.md5(text.encode()).digest()[:8]) % 2**63
        for text in ids
    }
    assert evaluate_expression(
        spark, [*ids, None], surrogate_key("text")
    ) == expected | {None: None}


def test_extract_reference_id_strips_at_most_one_prefix(spark):
    expected = {
        "Patient/p1": "p1",
        "urn:uuid:p1": "p1",
        "Patient/urn:uuid:p1": "urn:uuid:p1",
        "patient/p1": "patient/p1",
        "Group/Patient/p1": "Group/Patient/p1",
    }
    assert (
        evaluate_expression(
            spark, expected, extract_reference_id(F.col("text"), "Patient")
        )
        == expected
    )
