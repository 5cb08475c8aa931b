"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickflow.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MINUTE_MICROS = MINUTE // MICROSECOND
HOUR_MICROS = HOUR // MICROSECOND

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def to_whole_seconds(duration: timedelta) -> int:
    """Convert ``duration`` to seconds, raising ``ValueError`` if it is fractional or negative."""
    if duration % SECOND or duration < timedelta(0):
        raise ValueError(
            f"expected a whole, non-negative number of seconds, got {duration}"
        )
    return duration // SECOND


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_whole_seconds(duration)} seconds"


def interval_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned interval of ``width`` that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / to_whole_seconds(width))


def interval_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the inclusive start of the epoch-aligned interval of ``width`` that contains ``timestamp``."""
    return timestamp_seconds(interval_index(timestamp, width) * to_whole_seconds(width))


def interval_end(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned interval of ``width`` that contains ``timestamp``."""
    return timestamp_seconds(
        (interval_index(timestamp, width) + 1) * to_whole_seconds(width)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """``time`` like ``2025-03-13T00:00:07.120500+00:00``, without fraction on whole seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(utc_text, lit(" "), lit("T")),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset; return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
