"""Engine condition metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly value is flagged as drift when it deviates from its baseline by more than this fraction.
DRIFT_TOLERANCE = 0.1
# The width of a load band, in percent of full load.
BAND_WIDTH = 10

EARTH_RADIUS_KM = 6371.0


def is_running() -> Column:
    """Return whether the engine is running in a sample."""
    return F.col("rpm") > 0


def exhaust_bank_diff() -> Column:
    """Return the absolute left/right exhaust temperature difference, or null if either is null."""
    return F.abs(F.col("exh_l") - F.col("exh_r"))


def spread(readings: Column) -> Column:
    """Return the range (max minus min) of an array of readings, ignoring nulls."""
    return F.array_max(readings) - F.array_min(readings)


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def phase_imbalance(phases: Sequence[Column]) -> Column:
    """Return the maximum percent deviation from the phase mean; null unless the mean is positive."""
    mean = sum(phases[1:], phases[0]) / len(phases)
    return F.when(
        mean > 0, 100 * F.greatest(*(F.abs(phase - mean) for phase in phases)) / mean
    )


def band_lower_bound(load: Column, width: int = BAND_WIDTH) -> Column:
    """Return the lower bound of a load's band. Loads outside 0 to 100 are not clamped."""
    return F.try_multiply(F.floor(load / width), F.lit(width))


def band_label(lower: Column, width: int = BAND_WIDTH) -> Column:
    """Return the label of the band starting at ``lower``, such as ``70.0-80.0``."""
    return F.concat(
        lower.cast("string"), F.lit(".0-"), (lower + width).cast("string"), F.lit(".0")
    )


def drift_status(
    value: Column,
    baseline: Column,
    tolerance: float = DRIFT_TOLERANCE,
    symmetric: bool = False,
) -> Column:
    """Classify a value as ``above``, ``below`` or ``within`` the tolerance around a baseline.

    A null value gives ``no_data``; otherwise a null baseline gives ``no_baseline``.

    By default the thresholds are multiples of the baseline, so a negative baseline inverts them and
    no value is ``within``. ``symmetric`` applies the same absolute margin on both sides instead.
    """
    if symmetric:
        margin = tolerance * F.abs(baseline)
        is_above = value - baseline > margin
        is_below = baseline - value > margin
    else:
        is_above = value > (1 + tolerance) * baseline
        is_below = value < (1 - tolerance) * baseline
    return (
        F.when(value.isNull(), "no_data")
        .when(baseline.isNull(), "no_baseline")
        .when(is_above, "above")
        .when(is_below, "below")
        .otherwise("within")
    )


def is_drifting(status: Column) -> Column:
    """Return whether a drift status is out of tolerance."""
    return status.isin("above", "below")


def has_position() -> Column:
    """Return whether a sample has valid coordinates. GPS receivers without a fix report 91/181."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two positions in km, accurate down to metres."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
