"""Tests for reading archives and workbooks. All files, including corrupt ones, are synthetic."""

import csv
import io
import json
from datetime import date
from zipfile import ZIP_STORED, ZipFile, is_zipfile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelwatch.queries import alerts, history, sql, uploads
from keelwatch.session import overriding
from keelwatch.sinks.destination import Destination
from keelwatch.sources import unpack
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import UNUSABLE_KINDS
from tests.builders import (
    build_zip_archive,
    build_arrow_table,
    parse_ts,
    build_log_file,
    read_input_tables,
    collect_sorted_rows,
    build_workbook,
    write_input_tables,
)
from tests.comparing import assert_same_rows, run_sql

SUMMARY_HEADERS = [
    "Unit Name",
    "High Severity Count",
    "Medium Severity Count",
    "Low Severity Count",
]
ALERT_HEADERS = ["Sample Time", "Type", "Source", "Code", "Severity", "Description"]
VALID_LOG = build_log_file(["A"], ["1"])


def write_inputs_with_uploads(input_dir, kind, *payloads):
    files = [
        (i, i, kind, f"upload {i}", payload)
        for i, payload in enumerate(payloads, start=1)
    ]
    return write_input_tables(input_dir, export_files=files)


def reference_unpack_logs(export_files):
    for upload in export_files:
        if upload["kind"] != "logs" or not is_zipfile(io.BytesIO(upload["payload"])):
            continue
        with ZipFile(io.BytesIO(upload["payload"])) as archive:
            for file_seq, name in enumerate(archive.namelist(), start=1):
                if name.lower().endswith(".csv"):
                    text = archive.read(name).decode("utf-16-le").removeprefix("\ufeff")
                    headers, *lines = (
                        r for r in csv.reader(io.StringIO(text, newline="")) if r
                    )
                    for row_seq, line in enumerate(lines, start=1):
                        cells = [cell or None for cell in line]
                        yield upload[
                            "export_id"
                        ], file_seq, name, row_seq, headers, cells


@given(
    st.lists(st.lists(st.text(st.characters(codec="utf-8")), min_size=1), min_size=1),
    st.booleans(),
)
def test_arbitrary_cells_round_trip_through_log_file(lines, include_bom):
    payload = build_log_file(["Header"], *lines, mark=include_bom)
    *blocks, _ = unpack.iter_log_records(payload, slice(None), "log.csv")
    assert [line for block in blocks for line in json.loads(block[2])] == lines


def test_each_log_keeps_its_own_headers(spark, tmp_path):
    members = {
        "readme.txt": b"not a log",
        "in/A.CSV": build_log_file(
            ["x,y", "B"], ['say "a,\r\nb"', " 1 "], [], [""], ["1", "", "3"]
        ),
        "only_header.csv": build_log_file(["A"]),
        "nothing.csv": b"",
        "B.csv": build_log_file(["B", "x,y"], ["é"], newline="\n", mark=False),
    }
    input_dir = write_inputs_with_uploads(tmp_path, "logs", build_zip_archive(members))
    assert collect_sorted_rows(uploads.scan_log_archives(spark, input_dir)) == [
        (1, 2, "in/A.CSV", 1, ["x,y", "B"], ['say "a,\r\nb"', " 1 "]),
        (1, 2, "in/A.CSV", 2, ["x,y", "B"], [None]),
        (1, 2, "in/A.CSV", 3, ["x,y", "B"], ["1", None, "3"]),
        (1, 5, "B.csv", 1, ["B", "x,y"], ["é"]),
    ]


def test_archive_with_any_corruption_yields_no_rows_and_is_quarantined(spark, tmp_path):
    valid_zip = build_zip_archive(
        {"A.csv": VALID_LOG, "notes.txt": b"intact"}, ZIP_STORED
    )
    bad_encoding_zip = build_zip_archive({"A.csv": VALID_LOG, "B.csv": VALID_LOG[:-1]})
    payloads = [
        valid_zip,
        b"",
        valid_zip[:-10],
        valid_zip.replace(b"intact", b"broken"),
        bad_encoding_zip,
    ]
    input_dir = write_inputs_with_uploads(tmp_path / "in", "logs", *payloads)
    logs_df = uploads.scan_log_archives(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(logs_df, "export_id") == [(1,)]
    quarantine_df = (
        Destination(spark, str(tmp_path / "out")).current().table("unreadable_logs")
    )
    assert collect_sorted_rows(quarantine_df, "upload_name") == [
        (f"upload {i}",) for i in (2, 3, 4, 5)
    ]


def test_large_archive_split_across_tasks_fails_atomically(spark, tmp_path):
    lines = [[str(i), "é😀\\" * 100] for i in range(1000)]
    valid_zip = build_zip_archive(
        {f"{i}.csv": build_log_file(["A", "B"], *lines) for i in range(9)}, ZIP_STORED
    )
    corrupt_zip = valid_zip[:100] + b"made up" + valid_zip[107:]
    logs_df = uploads.scan_log_archives(
        spark, write_inputs_with_uploads(tmp_path, "logs", valid_zip, corrupt_zip)
    )
    expected = reference_unpack_logs(
        [{"kind": "logs", "export_id": 1, "payload": valid_zip}]
    )
    assert_same_rows(logs_df, build_arrow_table("log_rows", expected))


def test_archives_and_unpacked_rows_produce_same_history(spark, fleet, tmp_path):
    tables = read_input_tables(fleet)
    tables["log_rows"] = list(reference_unpack_logs(tables["export_files"]))
    assert_same_rows(
        uploads.scan_log_archives(spark, fleet),
        build_arrow_table("log_rows", tables["log_rows"]),
    )
    expected = run_sql(
        write_input_tables(tmp_path, **tables), sql.load_statement("telemetry_history")
    )
    assert_same_rows(history.telemetry_history_from_archives(spark, fleet), expected)


def test_reads_uploads_from_directory(spark, tmp_path):
    files = {
        "export_id=7/logs.ZIP": build_zip_archive({"A.csv": VALID_LOG}),
        "export_id=7/more é+.zip": build_zip_archive(
            {"B.csv": build_log_file(["B"], ["2"])}
        ),
        "export_id=8/C.csv": build_log_file(["C"], ["3"]),
        "export_id=8/services.xlsx": build_workbook({"By SN": [["SN"], ["ENG00001"]]}),
        "export_id=8/notes.txt": b"ignored",
        "export_id=9/só 100%+.zip": b"",
    }
    for name, content in files.items():
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    logs_df = uploads.scan_log_archives(spark, str(tmp_path))
    assert collect_sorted_rows(logs_df, "export_id", "headers", "cells") == [
        (7, ["A"], ["1"]),
        (7, ["B"], ["2"]),
        (8, ["C"], ["3"]),
    ]
    assert collect_sorted_rows(
        uploads.scan_service_workbooks(spark, str(tmp_path)), "asset"
    ) == [("ENG00001",)]
    (empty_upload,) = (
        FleetTables(spark, str(tmp_path))["export_files"]
        .filter("export_id = 9")
        .collect()
    )
    assert (
        empty_upload.upload_name.endswith("/só 100%+.zip") and not empty_upload.payload
    )


def write_inputs_with_inbox(input_dir, files):
    for name, content in files.items():
        path = input_dir / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return write_input_tables(
        input_dir, export_files=None, asset_registry=[(1, "ENG00001")]
    )


def test_files_are_classified_by_content_or_quarantined(spark, tmp_path):
    log_archive = build_zip_archive({"A.csv": VALID_LOG})
    service_sheets = {"By SN": [["SN"], ["ENG00001"]]}
    usable = {
        "logs.xlsx": log_archive,
        "services_2024-10.xlsx": build_workbook(service_sheets),
        "no ending": build_workbook(
            {**service_sheets, "Engine Event Summary": [], "ASSET_LIST": []}
        ),
    }
    unusable = {
        "_c.zip": (log_archive, "hidden"),
        ".old/d.zip": (log_archive, "hidden"),
        "empty.zip": (b"", "unreadable"),
        "notes.txt": (b"words", "unreadable"),
        "photos.zip": (build_zip_archive({"a.jpg": b""}), "unrecognised"),
        "huge.zip": (b"0" * 5001, "oversized"),
    }
    input_dir = write_inputs_with_inbox(
        tmp_path / "in", usable | {name: file[0] for name, file in unusable.items()}
    )
    output_dir = str(tmp_path / "out")
    with overriding(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        detected_types = collect_sorted_rows(
            uploads.identify_uploads(spark, input_dir, output_dir),
            "container",
            "contents",
        )
        assert uploads.scan_log_archives(spark, input_dir, output_dir).count() == 1
        assert uploads.scan_service_workbooks(spark, input_dir).count() == 2
        assert uploads.upload_audit(spark, input_dir).filter(
            "NOT readable"
        ).count() == len(unusable)
    assert detected_types == [
        ("archive", ["logs"]),
        ("archive", []),
        *[("unreadable", [])] * 5,
        ("workbook", ["alerts", "registry", "services"]),
        ("workbook", ["services"]),
    ]
    release = Destination(spark, output_dir).current()
    reasons = dict(
        collect_sorted_rows(release.table("unreadable_logs"), "upload_name", "problem")
    )
    assert reasons == {
        name: UNUSABLE_KINDS[kind] for name, (_, kind) in unusable.items()
    }
    assert {
        row.upload_name for row in release.table("unusable_uploads").collect()
    } == set(unusable)


def test_caller_can_override_file_kind(spark, tmp_path):
    input_dir = write_inputs_with_inbox(
        tmp_path, {"raw/a+b.txt": VALID_LOG, "other.txt": VALID_LOG}
    )
    files_df = FleetTables(spark, input_dir, {"raw/*+b.txt": "loose_log"})[
        "export_files"
    ]
    assert collect_sorted_rows(files_df, "kind") == [("loose_log",), ("unreadable",)]


@pytest.mark.parametrize("parent", ["here", "export_id=1/é there"])
def test_archives_within_export_are_ordered_by_name_regardless_of_parent_path(
    spark, tmp_path, parent
):
    def build_log_archive(rpm):
        return build_zip_archive(
            {
                "ENG00001.csv": build_log_file(
                    ["Sample Time", "RPM"], ["3/9/24 1:00", rpm]
                )
            }
        )

    input_dir = write_inputs_with_inbox(
        tmp_path / parent,
        {f"export_id=7/{n}.zip": build_log_archive(n) for n in (3, 1, 4, 2)},
    )
    lines = collect_sorted_rows(
        uploads.scan_log_archives(spark, input_dir), "export_id", "file_seq", "cells"
    )
    assert lines == [(7, n, ["3/9/24 1:00", str(n)]) for n in (1, 2, 3, 4)]
    assert collect_sorted_rows(
        history.telemetry_history_from_archives(spark, input_dir), "rpm"
    ) == [(4,)]


def test_scan_and_audit_agree_on_workbook_readability(spark, tmp_path):
    unit_sheet = [["Description"], ["a_x000D_\nb _xD83D__xDE00_"]]
    sheets = {
        "A": unit_sheet,
        "Engine Event Summary": [SUMMARY_HEADERS, ["A", 1]],
        "Unselected": unit_sheet,
    }
    with ZipFile(io.BytesIO(build_workbook(sheets))) as valid_workbook:
        members = {
            name: valid_workbook.read(name) for name in valid_workbook.namelist()
        }
    partly_corrupt_workbook = build_zip_archive(
        members | {"xl/worksheets/sheet1.xml": "<no xml"}
    )
    input_dir = write_inputs_with_uploads(
        tmp_path / "in",
        "alerts",
        partly_corrupt_workbook,
        build_workbook({"A": unit_sheet}),
    )
    alerts_df = uploads.scan_alert_workbooks(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(alerts_df, "export_id", "description") == [
        (1, "a\r\nb 😀")
    ]
    quarantine_df = (
        Destination(spark, str(tmp_path / "out"))
        .current()
        .table("unreadable_workbooks")
    )
    unreadable_df = uploads.upload_audit(spark, input_dir).filter("NOT readable")
    assert (
        collect_sorted_rows(quarantine_df, "file_id")
        == collect_sorted_rows(unreadable_df, "file_id")
        == [(2,)]
    )


@pytest.mark.parametrize(
    "job",
    [history.telemetry_history_from_archives, alerts.alert_history_from_workbooks],
)
def test_directory_and_table_sources_produce_same_results(
    spark, small_fleet, tmp_path, job
):
    tables = read_input_tables(small_fleet)
    for upload in tables["export_files"]:
        path = (
            tmp_path
            / f"uploads/export_id={upload['export_id']}"
            / upload["upload_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(upload["payload"])
    file_input_dir = write_input_tables(tmp_path, **tables | {"export_files": None})
    assert_same_rows(job(spark, file_input_dir), job(spark, small_fleet))


@pytest.mark.parametrize("shared", [True, False])
def test_reads_only_sheets_selected_by_summary(spark, tmp_path, shared):
    unit_sheet = [
        ["Code", "Extra", "Description", "Sample Time"],
        [12.0, None, " a & <b> ", parse_ts("2024-03-10 02:30:00.250")],
        [None, ""],
        [None, "only this"],
        ["0036", None, 1.5, "noon"],
    ]
    summary = [
        SUMMARY_HEADERS,
        ["A", None, 1],
        ["A", 2],
        ["B", 0],
        ["Gone", 1],
        ["Totals", 3],
    ]
    workbook = build_workbook(
        {
            "A": unit_sheet,
            "Engine Event Summary": summary,
            "B": unit_sheet,
            "Totals": unit_sheet,
        },
        shared,
    )
    input_dir = write_inputs_with_uploads(
        tmp_path, "alerts", workbook, workbook[:-5], build_workbook({"A": unit_sheet})
    )
    alerts_df = uploads.scan_alert_workbooks(spark, input_dir)
    assert collect_sorted_rows(
        alerts_df, "unit_name", "sheet_row", "sample_time", "code", "description"
    ) == [
        ("A", 2, parse_ts("2024-03-10 02:30:00.250"), "12", " a & <b> "),
        ("A", 4, None, None, None),
        ("A", 5, None, "0036", "1.5"),
    ]


def test_alerts_round_trip_through_workbooks(spark, small_fleet, tmp_path):
    tables = read_input_tables(small_fleet)
    workbooks = {}
    for export_id, *row in map(dict.values, tables["alert_summaries"]):
        workbooks.setdefault(export_id, {}).setdefault(
            "Engine Event Summary", [SUMMARY_HEADERS]
        ).append(row)
    for export_id, unit_name, *row in map(dict.values, tables["alert_rows"]):
        workbooks.setdefault(export_id, {}).setdefault(
            unit_name, [ALERT_HEADERS]
        ).append(row)
    tables["export_files"] = [
        (i, i, "alerts", "a.xlsx", build_workbook(sheets))
        for i, sheets in workbooks.items()
    ]
    input_dir = write_input_tables(tmp_path, **tables)
    expected = run_sql(input_dir, sql.load_statement("alert_history"))
    assert_same_rows(alerts.alert_history_from_workbooks(spark, input_dir), expected)


def test_service_sheets_are_parsed_into_typed_columns(spark, tmp_path):
    sheet = [
        ["Date", "SN", "Run Hours", "Maintenance Name"],
        [date(2024, 3, 9), "ENG00001", 0, "Oil"],
        [],
        ["soon", 12345678, "120", None],
    ]
    workbook = build_workbook({"Notes": sheet, "By SN": sheet})
    input_dir = write_inputs_with_uploads(
        tmp_path, "services", workbook, build_workbook({"Notes": sheet})
    )
    assert collect_sorted_rows(uploads.scan_service_workbooks(spark, input_dir)) == [
        (1, 2, "ENG00001", "Oil", 0, None, date(2024, 3, 9)),
        (1, 4, "12345678", None, None, None, None),
    ]


def test_audit_detects_corrupt_and_duplicate_files(spark, tmp_path):
    log_archive = build_zip_archive(
        {"A.CSV": VALID_LOG, "B.csv": VALID_LOG, "C.txt": b"intact"}, ZIP_STORED
    )
    workbook = build_workbook({"By SN": [], "Other": []})
    files = [
        *[
            ("logs", log_archive),
            ("logs", log_archive),
            ("logs", log_archive.replace(b"intact", b"broken")),
        ],
        *[("services", workbook), ("alerts", workbook), ("alerts", b""), ("logs", b"")],
    ]
    rows = [
        (i, i, kind, "same name", payload)
        for i, (kind, payload) in enumerate(files, start=1)
    ]
    assert collect_sorted_rows(
        uploads.upload_audit(spark, write_input_tables(tmp_path, export_files=rows))
    ) == [
        (1, "logs", len(log_archive), True, 2, None),
        (2, "logs", len(log_archive), True, 2, 1),
        (3, "logs", len(log_archive), False, None, None),
        (4, "services", len(workbook), True, 2, None),
        (5, "alerts", len(workbook), False, None, 4),
        (6, "alerts", 0, False, None, None),
        (7, "logs", 0, False, None, 6),
    ]


def test_loads_reference_tables_from_settings_workbooks(spark, tmp_path):
    (tmp_path / "settings").mkdir()
    assets = {"ASSET_LIST": [["Model", "Serial"], ["V12", "ENG00001"]]}
    config = {
        "ListaParm": [
            ["SN", "Nome da coluna", "Renomear para"],
            ["ENG00001", "Carga", "Load"],
        ],
        "Profiles": [["SN", "Profile"], ["ENG00001", "cylinder"]],
        "DadosInvalidos": [["Any header"], [-9999], ["n/a"]],
        "AlertasDelete": [],
        "By Model": [["Model", "Maintenance Name", "Target SMH"], ["V12", "Oil", 250]],
    }
    (tmp_path / "settings/assets.xlsx").write_bytes(build_workbook(assets))
    (tmp_path / "settings/config.xlsx").write_bytes(build_workbook(config))
    tables = FleetTables(spark, str(tmp_path))
    assert collect_sorted_rows(tables["asset_registry"]) == [(2, "ENG00001", "V12")]
    assert collect_sorted_rows(tables["invalid_values"]) == [
        ("reading", "-9999"),
        ("reading", "n/a"),
    ]
    assert collect_sorted_rows(tables["service_plans"]) == [
        (2, "V12", "Oil", None, 250, None)
    ]
    assert collect_sorted_rows(
        tables["asset_rules"], "kind", "match_text", "target_name"
    ) == [
        ("profile", None, "cylinder"),
        ("rename", "Carga", "load_pct"),
    ]
    with pytest.raises(FileNotFoundError, match="By SN"):
        tables.require("service_records")
