"""Forecast planned maintenance due dates for each engine from run hours and fuel consumption."""

from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import schedule
from keelwatch.functions.clock import day_of, month_of
from keelwatch.operators.registry import get_engine_models
from keelwatch.operators.relational import first_per_key
from keelwatch.operators.timeline import drop_null_timestamps

# Maps each counter to its (last value, daily rate, planned interval) columns.
_COUNTER_COLUMNS = {
    "smh": ("last_smh", "smh_by_day", "target_smh"),
    "total_fuel": ("last_fuel", "fuel_by_day", "target_fuel"),
}
_TARGETS = ("target_smh", "target_fuel")


class MaintenanceTables(NamedTuple):
    """The engine registry, per-model maintenance plans and completed service records."""

    registry: DataFrame
    plans: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class ForecastOptions:
    """The run date and two optional corrections to the default forecast.

    By default, the schedule shift subtracts the service's own reading once per completed cycle, so
    the reading cancels out in the second cycle. ``shift_by_cycle`` subtracts the cycle length
    instead. ``fractional_days`` keeps partial days, which are dropped by default.
    """

    run_date: date = field(default_factory=date.today)
    shift_by_cycle: bool = False
    fractional_days: bool = False


def compute_cycle_lengths(plans: DataFrame) -> DataFrame:
    """Return the ``longest`` intervals of each model's plan, after which the plan repeats."""
    max_intervals = [
        F.max(schedule.positive_or_null(F.col(target))).alias(target)
        for target in _TARGETS
    ]
    return plans.groupBy("model").agg(F.struct(*max_intervals).alias("longest"))


def get_last_services(records: DataFrame) -> DataFrame:
    """Return each asset's last service, defined as its lowest ``record_id`` regardless of date."""
    return first_per_key(records.dropna(subset="asset"), ["asset"], "record_id")


def with_uploaded_services(records: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Prepend to the records each asset's first row from the latest workbook that contains it."""
    latest_first = F.desc("export_id"), F.desc("file_id"), "sheet_row"
    latest_uploads = first_per_key(
        uploaded.dropna(subset="asset"), ["asset"], *latest_first
    )
    first_record_id = F.zeroifnull(records.select(F.min("record_id")).scalar()) - 1
    return (
        latest_uploads.withColumn("record_id", first_record_id)
        .select(*records.columns)
        .union(records)
    )


def get_assets_with_last_service(tables: MaintenanceTables) -> DataFrame:
    """Return each registered asset with its model, last ``service`` and ``task_done`` intervals."""
    services = get_last_services(tables.records).select(
        "asset", "task", F.struct("smh", "total_fuel", "service_date").alias("service")
    )
    tasks = tables.plans.groupBy("model", "task").agg(
        F.min_by(F.struct(*_TARGETS), "plan_id").alias("task_done")
    )
    engines = get_engine_models(tables.registry)
    return engines.join(services, "asset", "left").join(
        tasks, ["model", "task"], "left"
    )


def _cycle_position(counter: str, shift_by_cycle: bool) -> Column:
    meter_name, rate_name, target = _COUNTER_COLUMNS[counter]
    meter = F.col(meter_name)
    rate = F.col(rate_name)
    service = F.col("service")
    cycle_length = F.col("longest")[target]
    cycles = schedule.completed_cycles(meter, cycle_length, rate)
    reading = schedule.service_reading(
        service[counter], service.service_date, meter, rate, F.col("last_ts")
    )
    shift = F.when(service.isNull(), 0.0).otherwise(
        schedule.schedule_shift(
            reading,
            cycle_length if shift_by_cycle else reading,
            cycles,
            F.col("task_done")[target],
        )
    )
    return F.struct(
        cycle_length.alias("cycle_length"),
        cycles.alias("cycles"),
        reading.alias("service_reading"),
        shift.alias("shift"),
        (meter - cycle_length * cycles - shift).alias("cycle_position"),
    )


def compute_cycle_positions(
    profile: DataFrame, tables: MaintenanceTables, shift_by_cycle: bool = False
) -> DataFrame:
    """Return each registered asset with its model, usage profile and maintenance cycle position.

    The position is one struct per counter. ``gap`` holds the reason an asset cannot be forecast.
    """
    gap_reason = (
        F.when(F.col("last_ts").isNull(), "no_telemetry")
        .when(F.col("longest").isNull(), "no_plan")
        .when(F.coalesce("last_smh", "last_fuel").isNull(), "no_counters")
    )
    return (
        get_assets_with_last_service(tables)
        .join(compute_cycle_lengths(tables.plans), "model", "left")
        .join(profile, "asset", "left")
        .select(
            "model",
            *profile.columns,
            gap_reason.alias("gap"),
            *(
                _cycle_position(counter, shift_by_cycle).alias(counter)
                for counter in _COUNTER_COLUMNS
            ),
        )
    )


def get_cycle_positions(positions: DataFrame) -> DataFrame:
    """Unpivot the cycle positions of forecastable assets to one row per asset and counter."""
    unpivoted = positions.filter(F.col("gap").isNull()).unpivot(
        "asset", list(_COUNTER_COLUMNS), "counter", "place"
    )
    return unpivoted.select("asset", "counter", "place.*")


def find_coverage_gaps(positions: DataFrame) -> DataFrame:
    """Return registered assets with no forecast for one or both counters, with the reason."""

    def build_gap_entry(counter: str, reason: Column) -> Column:
        return F.struct(F.lit(counter).alias("counter"), reason.alias("reason"))

    counter_gaps = [
        build_gap_entry(
            counter,
            F.when(F.zeroifnull(rate) == 0, "no_usage")
            .when(F.col(counter).cycle_length.isNull(), "no_interval")
            .when(F.col(counter).cycle_position.isNull(), "bad_service"),
        )
        for counter, (_, rate, _) in _COUNTER_COLUMNS.items()
    ]
    gap = F.col("gap")
    entries = F.when(gap.isNull(), F.array(*counter_gaps)).otherwise(
        F.array(build_gap_entry("both", gap))
    )
    return positions.select("asset", F.inline(entries)).dropna(subset="reason")


def compute_due_dates(
    positions: DataFrame, plans: DataFrame, options: ForecastOptions
) -> DataFrame:
    """Compute each counter's remaining usage and due date for every asset and plan row."""
    forecast = positions.filter(F.col("gap").isNull()).join(plans, "model")
    last_ts = F.col("last_ts")
    for unit, (counter, (_, rate, target)) in zip(
        ("smh", "fuel"), _COUNTER_COLUMNS.items()
    ):
        remaining = schedule.usage_until_service(
            F.col(counter).cycle_position, F.col(target)
        )
        days = schedule.days_until(
            remaining, F.col(rate), last_ts, options.fractional_days
        )
        due_date = schedule.plausible_date(
            day_of(last_ts), F.col(f"{unit}_days"), options.run_date
        )
        forecast = forecast.withColumns(
            {f"{unit}_remaining": remaining, f"{unit}_days": days}
        )
        forecast = forecast.withColumn(f"due_by_{unit}", due_date)
    return forecast.drop("gap", *_COUNTER_COLUMNS)


def forecast_services(
    profile: DataFrame, tables: MaintenanceTables, options: ForecastOptions
) -> DataFrame:
    """Forecast the due dates of all planned services from the assets' usage profiles."""
    return compute_due_dates(
        compute_cycle_positions(profile, tables, options.shift_by_cycle),
        tables.plans,
        options,
    )


def _count_services_before(day: Column) -> Column:
    """Count the occurrences of a recurring task that are due before ``day``.

    The closed-form count is subject to floating-point error, so the two nearest candidates are
    checked against the due date formula.
    """
    remaining = F.col("smh_remaining")
    interval = F.col("target_smh")
    rate = F.col("smh_by_day")
    days = F.datediff(day, day_of("last_ts"))
    estimate = F.ceil((days * rate - remaining) / interval)
    checks = [
        ((remaining + k * interval) / rate < days).cast("long")
        for k in (estimate - 1, estimate)
    ]
    return F.greatest(estimate - 1 + checks[0] + checks[1], F.lit(0))


def build_workload_calendar(forecast: DataFrame, until: date) -> DataFrame:
    """Count the recurring services due by run hours in each month through ``until``.

    Occurrences are counted rather than exploded into rows, as a faulty counter can imply millions.
    """
    months = F.sequence(
        month_of("due_by_smh"), month_of(F.lit(until)), F.expr("INTERVAL 1 MONTH")
    )
    month_end = F.date_add(F.least(F.last_day("month"), F.lit(until)), 1)
    return (
        forecast.select(
            "*", F.explode(F.when(F.col("due_by_smh") <= until, months)).alias("month")
        )
        .withColumn(
            "n_services",
            _count_services_before(month_end) - _count_services_before(F.col("month")),
        )
        .groupBy("month", "plan_id", "model", "task")
        .agg(
            F.sum("n_services").alias("n_services"),
            F.count_if(F.col("n_services") > 0).alias("n_assets"),
        )
        .filter(F.col("n_assets") > 0)
    )


def find_overdue_services(history: DataFrame, tables: MaintenanceTables) -> DataFrame:
    """Return tasks whose run-hour interval has elapsed since their highest service reading."""
    completed = (
        tables.records.filter(F.col("smh") > 0)
        .groupBy("asset", "task")
        .agg(F.max("smh").alias("done_smh"))
    )
    intervals = (
        tables.plans.filter(F.col("target_smh") > 0)
        .groupBy("model", "task")
        .agg(F.min("target_smh").alias("target_smh"))
    )
    meters = (
        drop_null_timestamps(history)
        .groupBy("asset")
        .agg(F.max("smh").alias("last_smh"))
    )
    return (
        meters.join(get_engine_models(tables.registry), "asset")
        .join(completed, "asset")
        .join(intervals, ["model", "task"])
        .select("asset", "task", "done_smh", "target_smh", "last_smh")
        .withColumn(
            "hours_overdue", F.col("last_smh") - F.col("done_smh") - F.col("target_smh")
        )
        .filter(F.col("hours_overdue") > 0)
    )


def get_next_services(forecast: DataFrame) -> DataFrame:
    """Return each asset's earliest due date, with its task and the counter that determines it."""
    due_dates = forecast.unpivot(
        ["asset", "plan_id", F.col("task").alias("next_task")],
        [F.col("due_by_smh").alias("smh"), F.col("due_by_fuel").alias("total_fuel")],
        "due_by",
        "next_due",
    )
    earliest = first_per_key(
        due_dates.dropna(subset="next_due"), ["asset"], "next_due", "plan_id", "due_by"
    )
    return earliest.select("asset", "next_due", "next_task", "due_by")
