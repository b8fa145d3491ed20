"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(d) -> Column:
    """Month as an integer such as 202609; NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast(T.IntegerType())


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    # dayofweek: Sunday=1 .. Saturday=7  ->  days since Monday = (dow + 5) % 7
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def iso_weekday(ts) -> Column:
    """Weekday from 1 (Monday) to 7 (Sunday)."""
    ts = _col(ts)
    return (((F.dayofweek(ts) + 5) % 7) + 1).cast(T.IntegerType())


def truncate_to_second(ts) -> Column:
    """Drop the fraction of a second (no rounding), keeping a zone-less type."""
    ts = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_micros(ts.cast(T.TimestampType())) / 1_000_000)) \
        .cast(T.TimestampNTZType())


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (floor)."""
    later, earlier = _col(later), _col(earlier)
    micros = F.unix_micros(later.cast(T.TimestampType())) - F.unix_micros(earlier.cast(T.TimestampType()))
    return F.floor(micros / 1_000_000).cast(T.LongType())


def micros_between(later, earlier) -> Column:
    later, earlier = _col(later), _col(earlier)
    return F.unix_micros(later.cast(T.TimestampType())) - F.unix_micros(earlier.cast(T.TimestampType()))
