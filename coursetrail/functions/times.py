"""Timestamp expressions.

Timestamps are ``timestamp_ntz`` values in UTC until they are localized for output. None of these
expressions depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    unix_micros,
)

from coursetrail.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "America/New_York"

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"

# Accepted input formats for an audit's start and end: a date, or a date with a full time.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_OF_DAY = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_SEPARATOR = rf"(?:[Tt]|{_WHITESPACE}+)"
_LOCAL_TIME_PATTERN = (
    rf"\A{_WHITESPACE}*({_DATE}(?:{_SEPARATOR}{_TIME_OF_DAY})?){_WHITESPACE}*\z"
)
_ISO_TIME_PATTERN = rf"\A\s*({_DATE}(?:[T ][0-9].*)?)\s*\z"


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return _interval_to_micros(as_column(timestamp) - expr(_EPOCH))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def floor_to(number: ColumnOrName, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    value = as_column(number)
    return value - pmod(value, lit(width))


def abs_diff_micros(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps, in microseconds."""
    return F.abs(_interval_to_micros(as_column(first) - as_column(second)))


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(instant))


def utc_to_local(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


def local_to_utc(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC. Times in a DST overlap or gap use the pre-transition offset."""
    return convert_timezone(lit(zone), lit("UTC"), timestamp)


def local_date(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date in ``zone`` for a UTC timestamp."""
    return utc_to_local(timestamp, zone).cast("date")


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a user-entered ``Y-M-D`` or ``Y-M-D H:M:S``; return null for anything else.

    Spark's cast alone would also accept offsets, fractional seconds and bare years, which would
    silently audit a different range than intended.
    """
    matched = regexp_extract(text, _LOCAL_TIME_PATTERN, 1)
    return regexp_replace(matched, _SEPARATOR, " ").try_cast("timestamp_ntz")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO-style date or timestamp, ignoring any offset; return null for anything else."""
    return regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def _interval_to_micros(interval: Column) -> Column:
    return call_function("div", interval, expr(_MICROSECOND))
