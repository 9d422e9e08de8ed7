"""Fleet-level queries: end-to-end pipeline runs and the health overview."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.channels import STANDARD_CHANNELS
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.operators.overview import build_health_overview
from keelwatch.plans.fleets import PREFIX, refresh_fleets
from keelwatch.plans.refresh import RefreshOptions, summarize_exports, refresh
from keelwatch.plans.reports import load_service_book
from keelwatch.queries.inputs import RUN_DATE
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def fleet_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest the uploads, publish all six outputs and return row counts per asset and output.

    Counts come from the written files. If there are no new clean samples, only history and alerts
    are refreshed. Corrupt files and rejected lines are quarantined alongside the outputs.
    """
    options = RefreshOptions(forecast=ForecastOptions(run_date))
    release = refresh(FleetTables(spark, folder), Destination(spark, output), options)
    return summarize_exports(release).drop("first_ts", "last_ts")


def fleet_rebuild(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild and publish history, alerts and forecast from the uploads, ignoring stored data.

    No retention is applied. Returns the row count and the first and last timestamps per asset and
    output; the forecast has no timestamps.
    """
    options = RefreshOptions(
        rebuild=True, trends=None, forecast=ForecastOptions(run_date)
    )
    return summarize_exports(
        refresh(FleetTables(spark, folder), Destination(spark, output), options)
    )


def refresh_each_fleet(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish all six outputs for every fleet in one run, using each fleet's settings workbooks.

    Returns row counts per fleet, output and asset, plus the number of standard readings in the
    history and the earliest forecast due date. An engine registered in two fleets appears in both.
    """
    options = RefreshOptions(forecast=ForecastOptions(run_date))
    release = refresh_fleets(
        FleetTables(spark, folder), Destination(spark, output), options
    )
    metric_exprs = {
        "history": [
            f"size(array_compact(array({', '.join(STANDARD_CHANNELS)}))) AS readings"
        ],
        "forecast": ["least(due_by_smh, due_by_fuel) AS due"],
    }

    def read_export_rows(export_name: str) -> DataFrame:
        name = export_name.removeprefix(PREFIX)
        columns = (
            "fleet_id",
            f"'{name}' AS output_name",
            "asset",
            *metric_exprs.get(name, []),
        )
        return release.export(export_name).selectExpr(*columns)

    export_dfs = map(read_export_rows, release.renewed_exports())
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), export_dfs)
        .groupBy("fleet_id", "output_name", "asset")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("readings").alias("n_readings"),
            F.min("due").alias("next_due"),
        )
    )


def fleet_health_overview(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize last contact, next service, drift and severe alerts per registered engine.

    The next service is the earliest due date by either counter. Drift comes from the engine's
    latest month, and alerts are counted over the last 30 days of the fleet's alert history.
    """
    tables = FleetTables(spark, folder)
    history = tables["engine_history"]
    alerts = tables["stored_alerts"]
    return build_health_overview(
        history, alerts, load_service_book(tables), ForecastOptions(run_date)
    )
