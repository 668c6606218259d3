"""Date and time helpers for UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_date,
    unix_micros,
    when,
)

from barloom.functions.numeric import floor_to

# Durations in microseconds, the resolution of Spark's timestamps.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Beyond this many epoch milliseconds, the timestamp or the end of its bin would overflow.
MAX_EPOCH_MILLIS = 9 * 10**15

_ISO_INSTANT = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide, rounding towards negative infinity so that timestamps before 1970 are binned correctly."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def period_index(ts: Column | str, width: Column | int) -> Column:
    """Return the index of the ``width``-microsecond period containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), width)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(period_index(ts, HOUR), 24).cast("int")


def local_date(ts: Column | str, time_zone: str) -> Column:
    """Return the local date of ``ts`` in ``time_zone``."""
    return utc_date(from_utc_timestamp(ts, time_zone))


def utc_midnight(date: Column) -> Column:
    return timestamp_micros(unix_date(date).cast("bigint") * DAY)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(
        when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to microseconds."""
    return timestamp_micros(floor_div(nanos, 1000))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as an ISO 8601 string in UTC, with fractional seconds only when nonzero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("+00:00"))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Return null for any other input."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))
