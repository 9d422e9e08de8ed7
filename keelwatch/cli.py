"""Command-line interface."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from keelwatch.operators.history import RETENTION_DAYS
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.operators.trends import TrendOptions
from keelwatch.plans.fleets import refresh_fleets
from keelwatch.plans.refresh import RefreshOptions, refresh
from keelwatch.plans.telemetry import HistoryOptions
from keelwatch.queries.catalog import QUERIES
from keelwatch.session import build_session
from keelwatch.sinks.destination import Destination, Release
from keelwatch.sinks.partitioned import PERIODS
from keelwatch.sources.tables import FleetTables
from keelwatch.streaming import alerts, monitoring, telemetry
from keelwatch.streaming.runner import StreamOptions

STREAMS = {
    "log-rows": telemetry.upsert_log_rows,
    "archives": telemetry.ingest_archives,
    "alerts": alerts.append_new_alerts,
    "recent-alerts": alerts.drop_recent_repeats,
    "alert-bursts": alerts.flag_bursts,
    "alert-context": alerts.match_alerts_with_telemetry,
    "latest-readings": monitoring.track_latest_readings,
    "forecast": monitoring.track_forecast,
    "trend-status": monitoring.track_trend_status,
    "run-sessions": monitoring.track_run_sessions,
}


def _tables(spark: SparkSession, args: argparse.Namespace) -> FleetTables:
    return FleetTables(
        spark, args.input, {pattern: kind for kind, pattern in args.kind}
    )


def _print_output_paths(release: Release) -> None:
    print(f"release {release.manifest.number}")
    for name in release.manifest.exports:
        print("csv", name, release.export_folder(name), sep="\t")
    for name in release.manifest.tables:
        print("table", name, *release.table_folders(name), sep="\t")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    options = RefreshOptions(
        rebuild=args.rebuild,
        trends=(
            None if args.no_trends else TrendOptions(symmetric=args.symmetric_tolerance)
        ),
        history=HistoryOptions(None if args.keep_all else args.retention_days),
        forecast=ForecastOptions(
            args.run_date, args.shift_by_cycle, args.fractional_days
        ),
    )
    job = refresh_fleets if args.each_fleet else refresh
    _print_output_paths(
        job(_tables(spark, args), Destination(spark, args.output), options)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in ("output", "run_date")
        if name in query_params
    }
    result = query(spark, args.input, **options)
    if args.output is None:
        result.show(args.rows, truncate=40)
        return
    with Destination(spark, args.output).publishing() as draft:
        draft.write_table(args.name, result)
    _print_output_paths(draft)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    options = StreamOptions(
        args.interval, args.files_per_batch, args.period, args.buckets, args.prune
    )
    destination = Destination(spark, args.output)
    STREAMS[args.name](_tables(spark, args), destination, options).awaitTermination()
    _print_output_paths(destination.current())


def _list_outputs(spark: SparkSession, args: argparse.Namespace) -> None:
    destination = Destination(spark, args.output)
    if args.views_in:
        destination.current().create_views(args.views_in)
    if args.unused:
        print(*destination.unused_folders(), sep="\n")
    else:
        _print_output_paths(destination.current())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelwatch", description="Fleet engine telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("--input", required=True, help="the fleet's input folder")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="the folder that is published to"
    )
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )

    ingest_parser = argparse.ArgumentParser(
        add_help=False, parents=[input_parser, output_parser]
    )
    ingest_parser.add_argument(
        "--kind",
        nargs=2,
        action="append",
        default=[],
        metavar=("KIND", "PATTERN"),
        help="take the uploads whose names match for that kind, whatever they hold",
    )

    run = subparsers.add_parser(
        "refresh", parents=[ingest_parser, date_parser], help="publish all outputs"
    )
    run.set_defaults(command=_run_refresh)
    run.add_argument(
        "--rebuild", action="store_true", help="start over from the uploads alone"
    )
    run.add_argument(
        "--each-fleet", action="store_true", help="by each fleet's own settings"
    )
    run.add_argument(
        "--no-trends", action="store_true", help="skip the three trend outputs"
    )
    run.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    run.add_argument(
        "--keep-all", action="store_true", help="never trim the stored history"
    )
    run.add_argument(
        "--shift-by-cycle", action="store_true", help="count a service in every cycle"
    )
    run.add_argument(
        "--fractional-days", action="store_true", help="keep parts of days"
    )
    run.add_argument(
        "--symmetric-tolerance", action="store_true", help="for negative baselines"
    )

    query = subparsers.add_parser(
        "query", parents=[input_parser, date_parser], help="run a ready-made query"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    query.add_argument("--output", help="publish the result here instead of showing it")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    stream = subparsers.add_parser(
        "stream", parents=[ingest_parser], help="run a streaming job"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--period", choices=PERIODS, help="default: day, on one machine month"
    )
    stream.add_argument(
        "--prune", action="store_true", help="remove what its batches supersede"
    )
    stream.add_argument("--buckets", type=int, help="partitions of assets per period")

    outputs = subparsers.add_parser(
        "outputs", parents=[output_parser], help="tell where the outputs lie"
    )
    outputs.set_defaults(command=_list_outputs)
    outputs.add_argument(
        "--views-in", metavar="DATABASE", help="point its views at the tables"
    )
    outputs.add_argument(
        "--unused", action="store_true", help="list folders that can be cleared"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.command(build_session(), args)
    except FileNotFoundError as exc:
        raise SystemExit(f"keelwatch: {exc}") from exc
