"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_MICROS = 86_400_000_000

# Exceeds the supported date range while staying well clear of bigint overflow.
FOREVER_MICROS = 2**60


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(duration_to_micros(aware_dt - EPOCH)))


def max_timestamp() -> Column:
    """Return a sentinel timestamp later than any the data can contain."""
    return F.timestamp_micros(F.lit(FOREVER_MICROS))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division; Spark's `/` casts to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour days from `start` to `end`."""
    return floor_div(micros_between(start, end), DAY_MICROS)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(floor_div(F.unix_micros(timestamp), DAY_MICROS // 24), F.lit(24))


def start_of_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(to_utc_date(timestamp), "week")


def month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * DAY_MICROS)


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end`, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive, or null if `end` is earlier."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(
        month_diff >= 0,
        F.transform(F.sequence(F.lit(0), month_diff), lambda n: F.add_months(start, n)),
    )
