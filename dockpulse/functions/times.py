"""UTC calendar arithmetic on epoch seconds, and parsers for the supported timestamp formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_SUNDAY, _SATURDAY = 1, 7

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"
_PLAIN_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_OF_DAY_PATTERN}\z"
_ISO_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}\.\d{{3}}(Z|[+-]\d\d:\d\d)\z"
)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``period_seconds`` that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column | str, hours_later: int = 0) -> Column:
    """Truncate ``timestamp`` to the UTC hour and add ``hours_later`` hours."""
    return F.timestamp_seconds((period_index(timestamp, HOUR) + hours_later) * HOUR)


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to midnight UTC."""
    return F.timestamp_seconds(period_index(timestamp, DAY) * DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 if ``timestamp`` falls on a Saturday or Sunday in UTC, otherwise 0."""
    return day_of_week(timestamp).isin(_SUNDAY, _SATURDAY).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_plain_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or return null if invalid."""
    return F.when(
        text.rlike(_PLAIN_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_history_time(text: Column) -> Column:
    """Parse the plain format or ``yyyy-MM-ddTHH:mm:ss.SSS`` with ``Z`` or an offset. Returns null if invalid."""
    return F.coalesce(
        parse_plain_time(text),
        F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp")),
    )
