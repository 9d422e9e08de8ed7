"""Tests for sorting exports that are large relative to the session's parallelism."""

import csv

from pyspark.sql import functions as F

from keelwatch.schemas import HISTORY
from keelwatch.sinks.csv_export import write_csv
from keelwatch.sinks.exports import format_history_for_export


def test_sort_partition_count_scales_with_row_count(
    many_engines, tmp_path, monkeypatch
):
    monkeypatch.setattr("keelwatch.operators.relational._TASK_ROWS", 2_000)
    history_df = many_engines.to(HISTORY).withColumn(
        "fleet_id", F.expr("int(asset) % 2")
    )
    write_csv(
        format_history_for_export(history_df, [], "fleet_id"),
        str(tmp_path / "csv"),
        "fleet_id",
    )
    for fleet_id in (0, 1):
        paths = sorted((tmp_path / f"csv/fleet_id={fleet_id}").glob("*.csv"))
        rows_per_file = [
            list(csv.reader(path.read_text().splitlines()))[1:] for path in paths
        ]
        sort_keys = [(asset, ts) for rows in rows_per_file for ts, asset, *_ in rows]
        assert len(sort_keys) == 30_000 and sort_keys == sorted(sort_keys)
        assert max(map(len, rows_per_file)) < 4_000
