"""Timestamp and UTC date helpers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A FHIR dateTime: YYYY, YYYY-MM, YYYY-MM-DD, or a full timestamp with seconds and a time zone.
_FHIR_TIME_PATTERN = (
    r"\A(?!0000)\d{4}(-\d\d(-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))?)?)?\z"
)
_TIMESTAMP_PADDING = "YYYY-01-01T00:00:00Z"


def parse_fhir_timestamp(text: Column) -> Column:
    """Parse a FHIR dateTime into a timestamp, or null if it is malformed or out of range.

    A value without a time resolves to the start of its year, month or day in UTC.
    """
    padded = F.concat(text, F.substr(F.lit(_TIMESTAMP_PADDING), F.length(text) + 1))
    return F.when(text.rlike(_FHIR_TIME_PATTERN), padded.try_cast("timestamp"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def format_year_month(day: Column | str) -> Column:
    """Format a date as year and month, such as ``2021-03``."""
    return F.date_format(day, "yyyy-MM")


def date_literal(day: date) -> Column:
    """Build a date literal. The date is passed as a string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")
