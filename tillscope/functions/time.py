"""Time-zone-independent expressions for the log's wall-clock timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert them through the session time zone, which shifts values in a daylight-saving gap.
These expressions return the same result in every session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, substring, trunc, when

from tillscope.functions.columns import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column | str) -> Column:
    """Parse the first 19 characters strictly as ``yyyy-MM-dd HH:mm:ss``, or return null.

    Trailing fractional seconds, time zones and offsets are ignored. Parsing dominates the runtime
    of nearly every job, so this uses Spark's cast, which is about twice as fast as a pattern
    parser. The cast also accepts unpadded fields, a ``T`` separator and a time zone; validating
    four byte positions rejects those formats.
    """
    text = as_column(text)

    def byte_at(position: int) -> Column:
        return substring(text.cast("binary"), position, 1)

    matches_format = (
        (byte_at(5) == b"-")
        & (byte_at(11) == b" ")
        & (byte_at(17) == b":")
        & byte_at(19).between(b"0", b"9")
    )
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def date_of(timestamp: Column | str = "event_time") -> Column:
    """Return the calendar date of a timestamp, aliased as ``date``."""
    return as_column(timestamp).cast("date").alias("date")


def month_of(timestamp: Column | str = "event_time") -> Column:
    """Format a timestamp or date as ``yyyy-MM``, aliased as ``month``."""
    return substring(as_column(timestamp).cast("date").cast("string"), 1, 7).alias(
        "month"
    )


def month_start(timestamp: Column | str = "event_time") -> Column:
    """Return the first day of the month as ``month``, a cheaper grouping key than a string."""
    return trunc(as_column(timestamp).cast("date"), "month").alias("month")


def to_seconds(timestamp: Column | str = "event_time") -> Column:
    """Convert a timestamp to epoch seconds, aliased as ``second``."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("long").alias("second")


def from_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + as_column(seconds).cast("interval second")


def time_slot(seconds: Column | str, width: int) -> Column:
    """Map epoch seconds to the index of a ``width``-second time bucket, aliased as ``slot``."""
    return floor(as_column(seconds) / width).alias("slot")


def floor_time(timestamp: Column | str, width: int) -> Column:
    """Round a timestamp down to a multiple of ``width`` seconds."""
    return from_seconds(time_slot(to_seconds(timestamp), width) * width)
