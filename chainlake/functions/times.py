"""Arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that all tables and task retries get the same value."""
    return expr(f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'")


def from_unix_seconds(seconds: str) -> Column:
    return expr(f"{_EPOCH} + INTERVAL '1' SECOND * {seconds}")


def epoch_micros(timestamp: str) -> Column:
    return expr(f"({timestamp} - {_EPOCH}) div {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return expr(f"(({end} - {start}) div {_MICROSECOND}) / 1e6")


def hour_start(timestamp: str) -> Column:
    return expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour({timestamp})"
    )
