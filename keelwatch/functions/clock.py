"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Several Spark datetime functions first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion, so their results are
independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(ts)


def month_of(ts: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(ts), "month")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + seconds_interval(seconds)


def whole_second(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) % 1)
