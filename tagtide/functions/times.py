"""UTC time arithmetic, parsing and formatting.

Calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    right,
    substr,
    timestamp_add,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Maximum offset from the epoch, in either direction, that a timestamp can represent.
MAX_MICROS = 2**63 - 1

# The feed formats creation times like "Mon Mar 10 20:19:24 +0200 2025".
CREATED_AT_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# ISO 8601: a full date, an optional (possibly partial) time and an optional offset.
ISO_PATTERN = r"\A(\d{4}-\d\d-\d\d(?:T\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?\z"
ISO_PADDING = "0000-00-00T00:00:00"


def to_micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def shift_timestamp(time: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, clamping to the representable range."""
    epoch_micros = unix_micros(time)
    delta_micros = to_micros(delta)
    limit = MAX_MICROS if delta_micros > 0 else -MAX_MICROS
    would_overflow = (
        epoch_micros > limit - delta_micros
        if delta_micros > 0
        else epoch_micros < limit - delta_micros
    )
    return timestamp_micros(
        when(would_overflow, limit).otherwise(epoch_micros + delta_micros)
    )


def window_start(time: Column | str, length: timedelta) -> Column:
    """Return the start of the UTC-aligned tumbling window ``[start, end)`` of size ``length`` containing ``time``."""
    epoch_micros = unix_micros(time)
    min_start = -(MAX_MICROS // to_micros(length) * to_micros(length))
    start = epoch_micros - pmod(epoch_micros, lit(to_micros(length)))
    return timestamp_micros(
        when(epoch_micros < min_start, -MAX_MICROS).otherwise(start)
    )


def window_end(time: Column | str, length: timedelta = MINUTE) -> Column:
    """Return the exclusive end of the tumbling window containing ``time``. Stored windows are keyed by this value."""
    return shift_timestamp(window_start(time, length), length)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def on_day(time: Column, day: str, offset: timedelta = timedelta()) -> Column:
    """Return whether ``time`` is in the 24 hours starting ``offset`` after midnight UTC on the ISO date ``day``.

    Unlike a filter on :func:`utc_date`, this range predicate can be pushed down to skip row groups.
    """
    start = datetime.fromisoformat(day) + offset
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(start + DAY))


def overlaps(
    start: Column, end: Column, lower_micros: int, upper_micros: int
) -> Column:
    """Return whether ``[start, end]`` overlaps the epoch microsecond range ``[lower_micros, upper_micros]``.

    The predicate can be pushed down to skip row groups, unless a bound is extreme enough to overflow Parquet's filters.
    """
    if max(-lower_micros, upper_micros) > MAX_MICROS // 2:
        return (unix_micros(end) >= lower_micros) & (unix_micros(start) <= upper_micros)
    return (end >= timestamp_micros(lit(lower_micros))) & (
        start <= timestamp_micros(lit(upper_micros))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def display_time(time: Column | str) -> Column:
    """A time as the charts read it: ``Mon Mar 03 08:05:00 UTC 2025``."""
    day = utc_date(time)
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    time_of_day = right(timestamp_ntz.cast("string"), lit(len("HH:mm:ss")))
    return concat(
        date_format(day, "EEE MMM dd "), time_of_day, date_format(day, " 'UTC' yyyy")
    )


def parse_created_at(text: Column | str) -> Column:
    """Parse the feed's creation time into a timestamp, returning null if it is malformed or out of range.

    The weekday is not validated against the date.
    """
    return try_to_timestamp(
        regexp_extract(text, CREATED_AT_PATTERN, 1), lit(CREATED_AT_FORMAT)
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date with optional time and optional offset (default UTC), returning null if invalid."""
    local_time = replace(regexp_extract(text, ISO_PATTERN, 1), lit(","), lit("."))
    padding = substr(lit(ISO_PADDING), F.length(local_time) + 1)
    offset = coalesce(nullif(regexp_extract(text, ISO_PATTERN, 2), lit("")), lit("Z"))
    return concat(local_time, padding, offset).try_cast("timestamp")
