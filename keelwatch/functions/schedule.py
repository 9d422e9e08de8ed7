"""Service schedule calculations, shared by run-hour and fuel-consumption meters."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, day_of, seconds_between

# Due dates more than this many days from the run date are treated as invalid.
MAX_PLAUSIBLE_DAYS = 17_800


def truncate_toward_zero(number: Column) -> Column:
    """Return the integer part of a number, as a double to avoid overflow."""
    return number - number % 1


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive, otherwise null."""
    return F.when(number > 0, number)


def completed_cycles(meter: Column, cycle_length: Column, daily_rate: Column) -> Column:
    """Return the number of completed plan cycles on a meter, or null if its daily rate is zero."""
    return F.when(daily_rate != 0, F.try_divide(meter, cycle_length).try_cast("long"))


def service_reading(
    reading: Column,
    service_date: Column,
    meter: Column,
    daily_rate: Column,
    last_ts: Column,
) -> Column:
    """Return the meter reading at a service, estimated from the service date if null or zero."""
    days_since = seconds_between(service_date.cast("timestamp_ntz"), last_ts) / DAY
    estimate = F.when(daily_rate != 0, meter - daily_rate * days_since)
    is_missing = reading.isNull() | (reading == 0)
    return F.when(is_missing & service_date.isNotNull(), estimate).otherwise(reading)


def schedule_shift(
    reading: Column, cycle_unit: Column, cycles: Column, interval: Column
) -> Column:
    """Return the offset of a service's ``reading`` from its planned value in the current cycle."""
    return reading - cycle_unit * cycles - interval


def usage_until_service(position: Column, interval: Column) -> Column:
    """Return the usage remaining until the next multiple of ``interval``.

    An exact multiple returns a full interval.
    """
    interval = positive_or_null(interval)
    return F.abs(
        position - interval * truncate_toward_zero(position / interval) - interval
    )


def days_until(
    remaining: Column,
    daily_rate: Column,
    last_ts: Column,
    fractional_days: bool = False,
) -> Column:
    """Return the number of calendar days from the last sample until ``remaining`` is consumed.

    With ``fractional_days``, a partial day is added to the sample's time of day instead of dropped.
    """
    days = F.try_divide(remaining, daily_rate)
    if fractional_days:
        time_of_day = seconds_between(day_of(last_ts).cast("timestamp_ntz"), last_ts)
        days = (time_of_day + F.round(days * DAY)) / DAY
    return truncate_toward_zero(days)


def plausible_date(start: Column, days: Column, run_date: date) -> Column:
    """Return ``start`` plus ``days``, or null if over ``MAX_PLAUSIBLE_DAYS`` from the run date."""
    offset = F.datediff(start, F.lit(run_date)) + days
    return F.when(
        F.abs(offset) <= MAX_PLAUSIBLE_DAYS,
        F.date_add(F.lit(run_date), offset.cast("int")),
    )
