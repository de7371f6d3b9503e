"""Timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a DST gap. Subtracting two TIMESTAMP_NTZ values does not, so these
helpers use offsets from a fixed origin, chosen early enough that all offsets are positive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, unix_micros, when, window

from batchlens.functions.columns import ColumnOrName, as_column, integer_divide

MICROSECOND = 1e-6
HALF_MINUTE = 30
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(ts: datetime = _ORIGIN) -> Column:
    """Create a TIMESTAMP_NTZ literal; ``lit`` would create a timezone-aware timestamp."""
    return expr(f"TIMESTAMP_NTZ '{ts}'")


def interval_lit(seconds: float) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def add_seconds(ts: ColumnOrName, seconds: float) -> Column:
    return as_column(ts) + interval_lit(seconds)


def period_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the period of length ``seconds`` that contains ``ts``."""
    return integer_divide(as_column(ts) - timestamp_ntz_lit(), interval_lit(seconds))


def period_start(index: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_index`."""
    return timestamp_ntz_lit() + interval_lit(seconds) * as_column(index)


def truncate_time(ts: ColumnOrName, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its minute, hour or other period."""
    return period_start(period_index(ts, seconds), seconds)


def round_to_minute(ts: ColumnOrName) -> Column:
    """Round to the nearest minute; exactly 30 seconds rounds up."""
    return truncate_time(add_seconds(ts, HALF_MINUTE), MINUTE)


def period_window(
    ts: ColumnOrName, seconds: int, before: int = 0, after: int = 0
) -> Column:
    """Return the period containing ``ts`` as a Spark ``window`` struct of ``start`` and ``end``.

    This uses integer arithmetic and is several times faster than :func:`truncate_time`, so it is
    the join and grouping key for readings. However, Spark allows only one time window per
    projection and drops rows with a null timestamp. Windows extended by ``before`` and ``after``
    overlap, and a row is repeated for each window it falls in.
    """
    offset = (int((_ORIGIN - _UNIX_EPOCH).total_seconds()) - before) % seconds
    duration, slide, start = (
        f"{n} seconds" for n in (before + seconds + after, seconds, offset)
    )
    return window(ts, duration, slide, start)


def minute_key(ts: ColumnOrName) -> Column:
    """Return a :func:`period_window` key that groups timestamps by their nearest minute."""
    return period_window(ts, MINUTE, before=HALF_MINUTE, after=-HALF_MINUTE).start


def minute_from_key(key: ColumnOrName) -> Column:
    return add_seconds(key, HALF_MINUTE)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return integer_divide(interval, interval_lit(MICROSECOND)) / 1_000_000


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return interval_to_seconds(as_column(end) - as_column(start))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_lit(_UNIX_EPOCH) + interval_lit(MICROSECOND) * unix_micros(ts)


def duration_text(whole_seconds: ColumnOrName) -> Column:
    """A length like ``1 days 01:01:01``; a negative one gets a leading minus sign."""
    abs_seconds = F.abs(whole_seconds)
    formatted = format_string(
        "%s%d days %02d:%02d:%02d",
        when(as_column(whole_seconds) < 0, "-").otherwise(""),
        integer_divide(abs_seconds, DAY),
        integer_divide(abs_seconds % DAY, HOUR),
        integer_divide(abs_seconds % HOUR, MINUTE),
        abs_seconds % MINUTE,
    )
    return when(abs_seconds.isNotNull(), formatted)
