"""Refresh multiple fleets in one run, each configured by its own settings workbooks.

Rather than looping over fleets, the run prefixes serials and models with their fleet ID. An engine
registered in two fleets becomes two assets, so the single-fleet operators process all fleets at once.
Each upload is unpacked once, regardless of the number of fleets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.clock import DAY, seconds_interval
from keelwatch.operators.alerts import conform_alerts, merge_alerts, suppress_alerts
from keelwatch.operators.history import SAMPLE_KEY, upsert_samples
from keelwatch.operators.layouts import (
    resolve_log_layouts,
    can_broadcast_lookups,
    split_logs,
)
from keelwatch.operators.maintenance import MaintenanceTables, forecast_services
from keelwatch.operators.registry import Blocklist
from keelwatch.operators.relational import join_lookup
from keelwatch.operators.samples import get_clean_samples, parse_lines, rejected_lines
from keelwatch.operators.timeline import drop_null_timestamps
from keelwatch.operators.usage import compute_daily_usage, compute_usage_profile
from keelwatch.plans.refresh import RefreshOptions, noting_run
from keelwatch.plans.reports import build_trend_tables
from keelwatch.plans.telemetry import get_extra_columns
from keelwatch.schemas import ALERTS, HISTORY, INPUT_TABLES, LONG, build_schema
from keelwatch.session import run_concurrently
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Destination, Draft, Release
from keelwatch.sinks.partitioned import LiveTable, record_partitioning
from keelwatch.sources import settings
from keelwatch.sources.archives import read_logs
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import build_quarantine_entries
from keelwatch.sources.workbooks import read_alert_workbooks

# Multi-fleet outputs use the single-fleet output names with this prefix.
PREFIX = "fleet_"
_REQUIRED_TABLES = ("settings_files", "export_files", "asset_rules", "service_records")
_OUTPUTS = ("history", "alerts", "forecast", "baseline", "monthly", "status")
_HISTORY = LiveTable(
    f"{PREFIX}history", build_schema(HISTORY, fleet_id=LONG), time_column="ts"
)


def _extract_fleet_id() -> Column:
    return F.substring_index("asset", ":", 1).cast("long")


def _add_fleet_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.concat("fleet_id", F.lit(":"), c) for c in columns})


def _strip_fleet_prefix(df: DataFrame) -> DataFrame:
    serial = F.substr("asset", F.instr("asset", ":") + 1)
    return df.withColumns({"fleet_id": _extract_fleet_id(), "asset": serial})


def _fan_out_to_fleets(df: DataFrame, members: DataFrame, salt_by: str) -> DataFrame:
    """Replicate each row for every fleet that registers its asset, adding the fleet prefix."""
    joined_df = join_lookup(df, members, ["asset"], salt_by=salt_by)
    return _add_fleet_prefix(joined_df, "asset").select(*df.columns)


class _MultiFleetRun:
    """Runs the refresh steps on the fleet-prefixed rows of all fleets."""

    def __init__(
        self, draft: Draft, tables: FleetTables, options: RefreshOptions
    ) -> None:
        self.draft = draft
        self.tables = tables
        self.options = options
        sheets, unreadable = settings.read_settings(tables["settings_files"])
        draft.write_table("unreadable_settings", unreadable)
        draft.write_table(
            "missing_settings",
            settings.find_missing_settings(sheets, tables["settings_files"]),
        )
        self.settings = scratch.stage(
            settings.drop_empty_settings(settings.get_latest_settings(sheets)),
            "settings",
        )
        members = self.settings.filter("setting = 'registry' AND asset IS NOT NULL")
        self.members = scratch.stage(
            members.select("fleet_id", "asset").distinct(), "members"
        )
        # Retain former members so that an engine that rejoins a fleet isn't backfilled twice.
        known_members = draft.table(f"{PREFIX}members", self.members.schema)
        self.newcomers = scratch.stage(
            self.members.subtract(known_members), "newcomers"
        )
        draft.append_table(f"{PREFIX}members", self.newcomers)

    def publish_alerts(self) -> None:
        uploads = self.tables["export_files"]
        alert_rows, _, unreadable = read_alert_workbooks(uploads)
        self.draft.write_table(
            "unreadable_workbooks", build_quarantine_entries(unreadable, uploads)
        )
        new_alerts = _fan_out_to_fleets(conform_alerts(alert_rows), self.members, "ts")
        new_alerts = suppress_alerts(new_alerts, self._blocklist("alert_blocklist"))
        published_alerts = self.draft.table(
            f"{PREFIX}alerts", build_schema(ALERTS, fleet_id=LONG)
        )
        stored_alerts = self._taken_over(self.tables["stored_alerts"].to(ALERTS))
        stored_alerts = stored_alerts.union(
            _add_fleet_prefix(published_alerts, "asset").to(ALERTS)
        )
        alerts = self.draft.write_table(
            f"{PREFIX}alerts",
            _strip_fleet_prefix(merge_alerts(stored_alerts, new_alerts)),
        )
        self._export(exports.ALERTS.name, exports.ALERTS.arranged(alerts, "fleet_id"))

    def publish_telemetry(self) -> None:
        samples = get_clean_samples(self._parsed_lines())
        history = self._merge_history(samples)
        extra_cols = get_extra_columns(self.tables, self.options.history)
        run_concurrently(
            self.draft.spark,
            lambda: self._export(
                "history",
                exports.format_history_for_export(history, extra_cols, "fleet_id"),
            ),
            lambda: self._publish_reports(history, samples),
        )

    def _parsed_lines(self) -> DataFrame:
        uploads = self.tables["export_files"]
        rules = self.tables["asset_rules"]
        aliases = self.tables["header_aliases"]
        raw_logs, unreadable = read_logs(uploads)
        self.draft.write_table(
            "unreadable_logs", build_quarantine_entries(unreadable, uploads)
        )
        renames = self._table("renames", "asset_rules").withColumn(
            "kind", F.lit("rename")
        )
        renames = renames.join(aliases, F.col("target_name") == F.col("header"), "left")
        renames = renames.withColumn(
            "target_name", F.coalesce("channel", "target_name")
        )
        profiles = _fan_out_to_fleets(
            rules.filter("kind = 'profile'"), self.members, "rule_id"
        )
        logs = _fan_out_to_fleets(
            split_logs(raw_logs.files, rules), self.members, "export_id"
        )
        registry = self._table("registry", "asset_registry")
        rules = profiles.union(renames.select(*rules.columns))
        layouts = resolve_log_layouts(
            logs, registry, rules, aliases, can_broadcast_lookups(registry, rules)
        )
        blocklist = self._blocklist("invalid_readings")
        derived_channels = self.options.history.derived
        lines = _strip_fleet_prefix(
            parse_lines(raw_logs.lines, scratch.stage(layouts, "layouts"), blocklist)
        )
        for channel in derived_channels:
            lines = channel.apply(lines)
        lines = scratch.stage(
            _add_fleet_prefix(lines, "asset").drop("fleet_id"), "parsed-lines"
        )
        self.draft.write_table(
            f"{PREFIX}rejected_lines", _strip_fleet_prefix(rejected_lines(lines))
        )
        return lines

    def _publish_reports(self, history: DataFrame, samples: DataFrame) -> None:
        """Recompute reports for fleets with a clean sample, leaving other fleets' unchanged."""
        updated_fleets = scratch.stage(
            samples.select(_extract_fleet_id().alias("fleet_id")).distinct(), "renewed"
        )
        history = _add_fleet_prefix(
            join_lookup(history, updated_fleets, ["fleet_id"], "left_semi", "ts"),
            "asset",
        )
        maintenance_tables = MaintenanceTables(
            self._table("registry", "asset_registry"),
            self._table("plans", "service_plans"),
            _fan_out_to_fleets(
                self.tables["service_records"], self.members, "record_id"
            ),
        )
        profile = compute_usage_profile(compute_daily_usage(history))
        forecast = forecast_services(profile, maintenance_tables, self.options.forecast)
        reports = (
            build_trend_tables(history, self.options.trends)
            if self.options.trends
            else []
        )

        def publish_report(export: exports.Export, df: DataFrame) -> None:
            df = _strip_fleet_prefix(df.to(export.schema))
            name = PREFIX + export.name
            unchanged_df = self.draft.table(name, df.schema).join(
                updated_fleets, "fleet_id", "left_anti"
            )
            df = self.draft.write_table(name, df.unionByName(unchanged_df))
            self._export(export.name, export.arranged(df, "fleet_id"))

        reports.append((exports.FORECAST, forecast))
        run_concurrently(
            self.draft.spark, *(partial(publish_report, *report) for report in reports)
        )

    def _table(self, setting: str, name: str) -> DataFrame:
        """Convert a setting to an input table, using the sheet row number as the ID."""
        schema = INPUT_TABLES[name]
        df = _add_fleet_prefix(
            self.settings.filter(F.col("setting") == setting), "asset", "model"
        )
        return df.withColumnRenamed("sheet_row", schema.names[0]).to(schema)

    def _blocklist(self, setting: str) -> Blocklist:
        lists = self.settings.withColumnRenamed("setting", "list_name")
        return Blocklist.named(lists, setting, _extract_fleet_id())

    def _taken_over(self, stored_df: DataFrame) -> DataFrame:
        """Return stored input rows to backfill engines new to their fleet, or none on a rebuild."""
        return _fan_out_to_fleets(
            stored_df.limit(0) if self.options.rebuild else stored_df,
            self.newcomers,
            "ts",
        )

    def _merge_history(self, samples: DataFrame) -> DataFrame:
        """Upsert into the history and return it. Rewrite only partitions with expired or replaced rows."""
        record_partitioning(self.draft)
        key_cols = ["fleet_id", *SAMPLE_KEY]
        backfill_df = _strip_fleet_prefix(
            drop_null_timestamps(
                self._taken_over(self.tables["engine_history"].to(HISTORY))
            )
        )
        delete_keys = _strip_fleet_prefix(samples).select(*key_cols)
        if (retention_days := self.options.history.retention_days) is not None:
            published_keys = _HISTORY.read(self.draft).select(*key_cols)
            cutoff = (F.max("ts") - seconds_interval(retention_days * DAY)).alias(
                "cutoff"
            )
            cutoffs = (
                published_keys.union(backfill_df.select(*key_cols))
                .groupBy("fleet_id")
                .agg(cutoff)
            )
            cutoffs = scratch.stage(cutoffs, "cutoffs")
            with_cutoff = partial(
                join_lookup, lookup=cutoffs, on=["fleet_id"], salt_by="ts"
            )
            backfill_df = with_cutoff(backfill_df).filter("ts >= cutoff")
            expired_keys = (
                with_cutoff(published_keys).filter("ts < cutoff").select(*key_cols)
            )
            delete_keys = delete_keys.union(scratch.stage(expired_keys, "expired"))
        new_samples = upsert_samples(
            _add_fleet_prefix(backfill_df, "asset").to(HISTORY), samples
        )
        _HISTORY.replace(self.draft, delete_keys, _strip_fleet_prefix(new_samples))
        return _HISTORY.read(self.draft)

    def _export(self, name: str, df: DataFrame) -> None:
        self.draft.write_export(PREFIX + name, df, "fleet_id")


def refresh_fleets(
    tables: FleetTables, destination: Destination, options: RefreshOptions | None = None
) -> Release:
    """Publish every fleet's six outputs in one release, with CSVs partitioned as ``fleet_id=N``.

    A fleet's registry, rename rules, invalid values and plans come from its latest readable
    workbooks. Missing sheets are treated as empty and listed in ``missing_settings``. A rebuild
    recomputes all fleets from the uploads alone.
    """
    options = options or RefreshOptions()
    tables.require(*_REQUIRED_TABLES)
    with (
        destination.publishing() as draft,
        noting_run(
            draft, f"{PREFIX}history", tables["export_files"], options
        ) as effective_options,
    ):
        if options.rebuild:
            draft.discard(*(PREFIX + name for name in _OUTPUTS))
        run = _MultiFleetRun(draft, tables, effective_options)
        run_concurrently(draft.spark, run.publish_telemetry, run.publish_alerts)
    if options.prune:
        destination.prune()
    return destination.current()
