"""Tests for CSV exports, releases and scratch space."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from keelwatch import scratch
from keelwatch.queries import alerts, history, trends
from keelwatch.schemas import ALERTS
from keelwatch.session import overriding
from keelwatch.sinks.csv_export import (
    read_csv,
    pad_part_file_numbers,
    with_line_numbers,
    write_csv,
)
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables
from tests.builders import (
    build_arrow_table,
    parse_ts,
    collect_sorted_rows,
    write_input_tables,
)
from tests.comparing import assert_same_rows


def read_csv_files(spark, output_dir, export_name):
    export_dir = (
        Destination(spark, str(output_dir)).current().export_folder(export_name)
    )
    for path in sorted(Path(export_dir.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            yield list(csv.reader(csv_file))


def test_history_rows_are_sorted_and_numbered_in_file_name_order(
    spark, awkward_fleet, tmp_path, uncoalesced
):
    loaded_df = history.history_csv_export(spark, awkward_fleet, str(tmp_path))
    files = list(read_csv_files(spark, tmp_path, "history"))
    assert len(files) > 4
    assert all(header == ["ts", "asset", *sorted(header[2:])] for header, *_ in files)
    written_keys = [(asset, ts) for _, *records in files for ts, asset, *_ in records]
    assert written_keys == sorted(written_keys)
    keys_by_line = {
        row.line_no: (row.asset, str(row.ts or "")) for row in loaded_df.collect()
    }
    assert keys_by_line == dict(enumerate(written_keys, start=1))


def test_part_file_names_sort_correctly_beyond_five_digits(spark, tmp_path):
    for part_number in (2, 10_001, 99_999, 100_000):
        (tmp_path / f"part-{part_number:05d}-job-c000.csv").write_text(str(part_number))
    pad_part_file_numbers(spark, str(tmp_path))
    part_numbers = [int(path.read_text()) for path in sorted(tmp_path.iterdir())]
    assert part_numbers == [2, 10_001, 99_999, 100_000]


def test_line_numbers_are_consecutive_across_arrow_batches(spark, tmp_path):
    df = spark.range(1, 100, numPartitions=20)
    write_csv(df, str(tmp_path / "csv"))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with overriding(spark, small_batch_conf):
        numbered_df = with_line_numbers(
            read_csv(spark, str(tmp_path / "csv"), df.schema)
        )
        assert sorted(map(tuple, numbered_df.collect())) == [
            (n, n) for n in range(1, 100)
        ]


def test_publish_writes_pointer_file_when_symlinks_are_unsupported(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.reports.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    destination = Destination(spark, "viewfs://reports/out/fleet")
    for row_count in (1, 2):
        with destination.publishing() as draft:
            draft.write_export("numbers", spark.range(row_count))
        pointer_file = tmp_path / "fleet/current/numbers.txt"
        assert pointer_file.read_text() == draft.export_folder("numbers")


def test_trend_files_sort_load_bands_lexicographically(
    spark, awkward_fleet, tmp_path, uncoalesced
):
    trends.trend_report(spark, awkward_fleet, str(tmp_path))
    for name in ("baseline", "monthly", "status"):
        keys = [
            [
                dict(zip(header, record)).get(c)
                for c in ("asset", "parameter", "month", "load_band")
            ]
            for header, *records in read_csv_files(spark, tmp_path, name)
            for record in records
        ]
        assert keys and keys == sorted(keys)


def test_arbitrary_alert_text_round_trips_through_csv(spark, tmp_path):
    # Fuzz with synthetic strings covering every character that CSV treats specially.
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "0",
        "\ufeff",
        "😀",
        "null",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "x" * 100_000]
    rows = [
        (rng.choice(texts[:50]), None, *rng.choices(texts[:-1], k=4), text)
        for text in texts
    ]
    loaded_df = alerts.alert_csv_export(
        spark, write_input_tables(tmp_path, stored_alerts=rows)
    )
    assert_same_rows(
        loaded_df.select(*ALERTS.names), build_arrow_table("stored_alerts", rows)
    )


def test_empty_export_has_header_and_replaces_previous_export(
    spark, awkward_fleet, empty_fleet, tmp_path
):
    alerts.alert_csv_export(spark, awkward_fleet, str(tmp_path))
    header = alerts.alert_csv_export(spark, empty_fleet, str(tmp_path)).columns
    assert list(read_csv_files(spark, tmp_path, "alerts")) == [[header]]


def test_missing_directory_loads_as_empty_dataframe(spark, tmp_path):
    loaded_df = read_csv(spark, str(tmp_path / "nothing"), ALERTS)
    assert (loaded_df.schema, loaded_df.collect()) == (ALERTS, [])


def test_loads_existing_history_and_alerts_from_csv(spark, tmp_path):
    (tmp_path / "engine_history.csv").write_bytes(
        b"Timestamp,Asset,Other [a.b],RPM,Load\r\n2024-03-10 02:30:00,00001234,1,n/a,50\r\n"
    )
    (tmp_path / "stored_alerts.csv").write_bytes(
        b'Timestamp,Asset,Code,Description\n,A,0012,"a\nb"\n'
    )
    tables = FleetTables(spark, str(tmp_path))
    assert collect_sorted_rows(
        tables["engine_history"], "asset", "ts", "load_pct", "rpm", "smh"
    ) == [("00001234", parse_ts("2024-03-10 02:30"), 50, None, None)]
    assert collect_sorted_rows(tables["stored_alerts"]) == [
        ("A", None, None, None, "0012", None, "a\nb")
    ]


def test_release_is_published_atomically(spark, tmp_path):
    destination = Destination(spark, str(tmp_path))
    with destination.publishing() as draft:
        draft.write_table("kept", spark.range(1))
        draft.write_table("changed", spark.range(1))
    with pytest.raises(KeyboardInterrupt), destination.publishing() as draft:
        draft.write_table("changed", spark.range(2))
        raise KeyboardInterrupt
    assert destination.current().table("changed").count() == 1

    with destination.publishing() as draft:
        draft.write_table("changed", spark.range(3))
    assert [
        destination.current().table(name).count() for name in ("kept", "changed")
    ] == [1, 3]
    assert destination.release(1).table("changed").count() == 1
    superseded_dir, aborted_dir = destination.unused_folders()
    assert [superseded_dir] == destination.release(1).table_folders("changed")
    assert spark.read.parquet(f"{aborted_dir}/tables/changed").count() == 2


def test_views_point_to_current_release(spark, tmp_path):
    destination = Destination(spark, str(tmp_path / "out"))
    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path / 'database'}'")
    for expected_count in (2, 4):
        with destination.publishing() as draft:
            draft.append_table("numbers", spark.range(2))
        destination.current().create_views("reports")
        assert spark.table("reports.numbers").count() == expected_count


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    destination = Destination(spark, str(tmp_path))
    with (
        pytest.raises(FileExistsError),
        destination.publishing(),
        destination.publishing() as first_to_commit,
    ):
        first_to_commit.manifest.notes["writer"] = "first"
    assert destination.current().manifest.notes == {"writer": "first"}


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_dirs(spark):
    unscoped_dir = Path(scratch.new_folder(spark, "outside"))
    with scratch.scope(spark):
        scoped_dir = Path(scratch.new_folder(spark, "inside"))
        assert scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_dir.exists(), scoped_dir.exists()) == (True, False)


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(scratch.new_folder(stub_session, "anything")).parent == tmp_path
