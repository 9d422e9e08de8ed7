"""Read XLSX workbooks in parallel into typed DataFrames."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from keelwatch.functions.parsing import time_from_serial
from keelwatch.operators.alerts import TOTALS_ROW
from keelwatch.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP_NTZ,
    build_schema,
)
from keelwatch.sources import unpack
from keelwatch.sources.uploads import ScanResult, filter_by_kind, scan_uploads

# Maps each output column to (header in row 1 or 1-based position, data type).
SheetSchema = Mapping[str, tuple[str | int, DataType]]

# Sheet names and headers for exported alert workbooks and manually maintained service workbooks.
SUMMARY_SHEET = "Engine Event Summary"
SUMMARY_COLUMNS: SheetSchema = {
    "unit_name": ("Unit Name", STRING),
    "high_count": ("High Severity Count", DOUBLE),
    "medium_count": ("Medium Severity Count", DOUBLE),
    "low_count": ("Low Severity Count", DOUBLE),
}
ALERT_COLUMNS: SheetSchema = {
    "sample_time": ("Sample Time", TIMESTAMP_NTZ),
    "alert_type": ("Type", STRING),
    "alert_source": ("Source", STRING),
    "code": ("Code", STRING),
    "severity": ("Severity", STRING),
    "description": ("Description", STRING),
}
SERVICE_SHEET = "By SN"
SERVICE_COLUMNS: SheetSchema = {
    "asset": ("SN", STRING),
    "task": ("Maintenance Name", STRING),
    "smh": ("Run Hours", DOUBLE),
    "total_fuel": ("Total Fuel (L)", DOUBLE),
    "service_date": ("Date", DATE),
}

_RECORD_SCHEMA = build_schema(
    sheet=STRING, sheet_row=LONG, texts=STRING_ARRAY, numbers=ArrayType(DOUBLE)
)


def _cast_cell(index: int, data_type: DataType) -> Column:
    if data_type == STRING:
        return F.col("texts")[index]
    number = F.col("numbers")[index]
    return (
        time_from_serial(number).cast(data_type)
        if data_type in (TIMESTAMP_NTZ, DATE)
        else number.try_cast(data_type)
    )


def _cast_rows(records: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    cells = [
        _cast_cell(index, column_types[name]).alias(name)
        for index, name in enumerate(column_types)
    ]
    has_cells = F.array_max("texts").isNotNull().alias("has_cells")
    return records.select(
        "file_id", "export_id", "sheet", "sheet_row", *cells, has_cells
    )


def _get_column_headers(columns: SheetSchema) -> dict[str, str | int]:
    return {name: header for name, (header, _) in columns.items()}


def _get_column_types(*sheets: SheetSchema) -> dict[str, DataType]:
    return {
        name: data_type
        for columns in sheets
        for name, (_, data_type) in columns.items()
    }


def read_sheets(
    workbooks: DataFrame,
    sheets: Mapping[str, SheetSchema],
    required_sheet: str | None = None,
) -> ScanResult:
    """Read the non-empty rows of the given sheets from every workbook, unioning their columns.

    Rows include ``file_id``, ``export_id``, ``sheet`` and ``sheet_row``. Each existing sheet has a
    placeholder row 1 of nulls. Missing columns are null, as is text in a numeric, date or timestamp
    column; ``has_cells`` indicates whether any requested column had a value before casting. A
    workbook without ``required_sheet`` is treated as unreadable.
    """
    column_types = _get_column_types(*sheets.values())
    headers_by_sheet = {
        sheet: [*map(_get_column_headers(columns).get, column_types)]
        for sheet, columns in sheets.items()
    }
    scan = scan_uploads(
        workbooks,
        partial(unpack.sheet_records, headers_by_sheet, required_sheet),
        _RECORD_SCHEMA,
    )
    return ScanResult(_cast_rows(scan.rows, column_types), scan.unreadable)


def read_sheet(workbooks: DataFrame, sheet: str, columns: SheetSchema) -> ScanResult:
    """Read one required sheet from every workbook, like ``read_sheets`` but excluding row 1."""
    rows, unreadable = read_sheets(workbooks, {sheet: columns}, sheet)
    return ScanResult(rows.filter("sheet_row > 1").drop("has_cells"), unreadable)


def read_service_workbooks(uploads: DataFrame) -> ScanResult:
    """Read service records from the uploaded service workbooks."""
    return read_sheet(
        filter_by_kind(uploads, "services"), SERVICE_SHEET, SERVICE_COLUMNS
    )


def read_alert_workbooks(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the uploaded alert workbooks and return (alert rows, summaries, unreadable files).

    Only the summary sheet and the sheets it lists with a positive alert count are parsed.
    """
    summary_headers, alert_headers = (
        [*_get_column_headers(columns).values()]
        for columns in (SUMMARY_COLUMNS, ALERT_COLUMNS)
    )
    unpacker = partial(
        unpack.indexed_records,
        SUMMARY_SHEET,
        summary_headers,
        TOTALS_ROW,
        alert_headers,
    )
    records, unreadable = scan_uploads(
        filter_by_kind(uploads, "alerts"), unpacker, _RECORD_SCHEMA
    )
    records = records.filter("sheet_row > 1")
    is_summary = F.col("sheet") == SUMMARY_SHEET
    summaries = _cast_rows(
        records.filter(is_summary), _get_column_types(SUMMARY_COLUMNS)
    )
    alerts = _cast_rows(records.filter(~is_summary), _get_column_types(ALERT_COLUMNS))
    return (
        alerts.withColumnRenamed("sheet", "unit_name").drop("file_id", "has_cells"),
        summaries.select("export_id", *SUMMARY_COLUMNS),
        unreadable,
    )
