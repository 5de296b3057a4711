"""Arithmetic on ``TIMESTAMP_NTZ`` values that represent UTC.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert these values through the session time
zone, which shifts them around DST transitions. The expressions here are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from tradehall.functions import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC. A naive ``dt`` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole ``unit``s from ``start`` to ``end``."""
    return call_function("div", column(end) - column(start), lit(unit))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return elapsed(epoch(), timestamp, MICROSECOND)


def floor(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``unit`` since the epoch."""
    return column(timestamp) - lit(MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(unit // MICROSECOND)
    )


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, as required for watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    return epoch() + lit(MICROSECOND) * unix_micros(instant)


def day(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def week(timestamp: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return trunc(day(timestamp), "week")


def month(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day(timestamp), "month")
