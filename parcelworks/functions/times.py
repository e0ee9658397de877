"""Expressions for ``timestamp_ntz`` columns in UTC. All are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    translate,
    when,
)

from parcelworks.clock import ONE_DAY, to_naive_utc
from parcelworks.functions.columns import ColumnOrName, column

# The UTC offset that the carrier's services expect in timestamps.
SERVICE_OFFSET = "+05:30"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are converted to midnight."""
    return lit(to_naive_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Build an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def in_period(
    timestamp: ColumnOrName, start: date | datetime, end: date | datetime
) -> Column:
    """Check whether ``timestamp`` is in ``[start, end)``, using plain comparisons to allow predicate pushdown."""
    return (column(timestamp) >= timestamp_literal(start)) & (
        column(timestamp) < timestamp_literal(end)
    )


def on_day(timestamp: ColumnOrName, day: date) -> Column:
    return in_period(timestamp, day, day + ONE_DAY)


def in_days_before(timestamp: ColumnOrName, day: date, days: int) -> Column:
    """Check whether ``timestamp`` falls within the ``days`` full days before ``day``."""
    return in_period(timestamp, day - timedelta(days=days), day)


def later_by_more_than(
    later: ColumnOrName, earlier: ColumnOrName, threshold: timedelta
) -> Column:
    return column(later) > column(earlier) + span(threshold)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, truncated to an integer."""
    return (column(end) - column(start)).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours from ``start`` to ``end``, with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double") / 3600


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. ``width`` is truncated to whole seconds."""
    return call_function(
        "div",
        seconds_between(timestamp_literal(date.min), timestamp),
        lit(int(width.total_seconds())),
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(column(timestamp).cast("string"), ".", 1)


def parse_clock_text(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    return when(column(text).rlike(pattern), column(text).try_cast("timestamp_ntz"))


def format_iso_with_offset(
    timestamp: ColumnOrName, offset: str = SERVICE_OFFSET
) -> Column:
    """Convert a UTC timestamp to an offset such as ``+05:30`` and format it as ISO 8601 with second precision."""
    local_timestamp = column(timestamp) + span(
        datetime.strptime(offset, "%z").utcoffset()
    )
    return concat(translate(format_timestamp(local_timestamp), " ", "T"), lit(offset))


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, truncated to whole seconds."""
    return seconds_between(timestamp_literal(date(1970, 1, 1)), timestamp) * 1000
