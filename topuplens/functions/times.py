"""Helpers for the platform's 17-digit timestamps (``yyyyMMddHHmmssSSS``) and UTC time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    octet_length,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from topuplens.functions.columns import as_column, integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

TIMESTAMP_LENGTH = 17


def parse_timestamp_digits(text: Column) -> Column:
    """Parse exactly 17 ASCII digits as a bigint; null for any other input."""
    # Wrapping the text in digits makes the cast reject signs and padding, twice as fast as a regex.
    wrapped = concat(lit("1"), text, lit("0")).try_cast("bigint")
    return when(
        octet_length(text) == TIMESTAMP_LENGTH,
        integer_divide(wrapped, 10) - 10**TIMESTAMP_LENGTH,
    )


def digits_to_epoch_millis(digits: Column) -> Column:
    """Convert :func:`parse_timestamp_digits` output to epoch milliseconds; null for invalid times.

    Spark's datetime parser rejects fractional seconds without a separator, and arithmetic is
    much faster than reformatting the string for it.
    """
    year = integer_divide(digits, 10**13)
    month, day, hour, minute = (
        integer_divide(digits, 10**exponent) % 100 for exponent in (11, 9, 7, 5)
    )
    millis = digits % 10**5
    month_start = when(
        (year > 0) & month.between(1, 12), make_date(year, month, lit(1))
    )
    is_valid_date = day.between(1, dayofmonth(last_day(month_start)))
    is_valid_time = (hour < 24) & (minute < 60) & (millis < MINUTE * 1000)
    seconds = (unix_date(month_start) + day - 1) * DAY + hour * HOUR + minute * MINUTE
    return when(is_valid_date & is_valid_time, seconds * 1000 + millis)


def timestamp_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_to_timestamp(period_index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp for a period index from :func:`timestamp_to_period`."""
    return timestamp_seconds(as_column(period_index) * period_seconds)


def floor_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``period_seconds`` since the Unix epoch."""
    return period_to_timestamp(
        timestamp_to_period(timestamp, period_seconds), period_seconds
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed ``seconds`` to a timestamp, regardless of local clock changes such as DST."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(timestamp_to_period(timestamp, DAY).cast("int"))


def format_day(date: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, as used in request ids and counter keys."""
    return replace(as_column(date).cast("string"), lit("-"))
