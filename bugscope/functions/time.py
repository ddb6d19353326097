"""Column functions over wall-time (``timestamp_ntz``) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Resolution-time classes: (lower, upper] bounds in days for bins 0 to 4.
DURATION_BIN_EDGES = (0, 1, 7, 30, 365, 10000)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-time value (NULL stays NULL)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, as a double (23 h is 0, -1 h is -1)."""
    elapsed = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("double")


def duration_bin(days: str | Column, include_lowest: bool = False) -> Column:
    """Class 0-4 for days in (0,1], (1,7], (7,30], (30,365], (365,10000]; else NULL.

    ``include_lowest`` also puts 0 days into class 0.
    """
    d = _col(days)
    edges = DURATION_BIN_EDGES
    expr = None
    for i in range(len(edges) - 1):
        lo_ok = (d >= edges[i]) if (include_lowest and i == 0) else (d > edges[i])
        cond = lo_ok & (d <= edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None)).cast("int")


def parse_api_time(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' (or a space for 'T') into wall time; NULL if malformed."""
    s = _col(c)
    ok = s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z$")
    return F.when(ok, F.try_to_timestamp(F.regexp_replace(s, "[TZ]", " "), F.lit("yyyy-MM-dd HH:mm:ss "))).cast(
        "timestamp_ntz"
    )


def shift_hours(c: str | Column, hours: int) -> Column:
    """Add ``hours`` (may be negative) to a wall-time value."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def from_epoch_seconds(c: str | Column) -> Column:
    """Wall time (UTC) of a count of seconds since 1970-01-01, whatever the session time zone."""
    us = F.round(_col(c).cast("double") * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
