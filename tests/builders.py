"""Builders for small test tables, log archives and workbooks. All data is synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.schemas import INPUT_TABLES
from keelwatch.sources.frames import create_small_df

parse_ts = datetime.fromisoformat

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow input table from mappings or positional rows. Omitted columns are null."""
    schema = INPUT_TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build an input table as a DataFrame; see ``build_arrow_table``."""
    return spark.createDataFrame(build_arrow_table(name, rows), INPUT_TABLES[name])


def write_input_tables(
    folder: Path, **tables: Iterable[Mapping | Sequence] | None
) -> str:
    """Write the input tables to a folder as Parquet, skipping any passed as None.

    Omitted tables are written empty, except ``header_aliases``, which is skipped.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        dict.fromkeys(INPUT_TABLES, ()) | {"header_aliases": None} | tables
    ).items():
        if rows is not None:
            pq.write_table(
                build_arrow_table(name, rows),
                folder / f"{name}.parquet",
                row_group_size=500,
            )
    return str(folder)


def read_input_tables(folder: str) -> dict[str, list[dict]]:
    """Read a folder's input tables as lists of rows that can be modified and written back."""
    paths = {name: Path(folder, f"{name}.parquet") for name in INPUT_TABLES}
    return {
        name: pq.read_table(path).to_pylist()
        for name, path in paths.items()
        if path.exists()
    }


def evaluate_expression(
    spark: SparkSession, column: Column, schema: str, rows: Sequence
) -> list:
    """Evaluate a column expression on each row. Single-column rows may be passed as scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_small_df(spark, tuples, StructType.fromDDL(schema))
    return [row[0] for row in df.select(column).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def build_log_rows(
    file_name: str,
    headers: list[str],
    *lines: list,
    export_id: int = 1,
    file_seq: int = 1,
) -> list[tuple]:
    """Build the ``log_rows`` records for one file."""
    return [
        (export_id, file_seq, file_name, i, headers, cells)
        for i, cells in enumerate(lines, start=1)
    ]


def build_log_file(
    *records: Sequence, newline: str = "\r\n", mark: bool = True
) -> bytes:
    """Build a UTF-16 CSV file, with a byte order mark if ``mark`` is set."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows(records)
    return ("\ufeff" * mark + buffer.getvalue()).encode("utf-16-le")


def build_zip_archive(
    members: Mapping[str, bytes | str], compression: int = ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive in memory."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], use_shared_strings: bool = True
) -> bytes:
    """Build an XLSX workbook whose worksheet files are numbered in reverse sheet order."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, date):
            value = (
                parse_ts(value.isoformat()) - parse_ts("1899-12-30")
            ).total_seconds() / 86400
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    members, sheets_xml, rels_xml = {}, "", ""
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        sheet_path = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = ""
        for row_num, row in enumerate(rows, start=1):
            cells_xml = "".join(
                render_cell(f"{chr(65 + column)}{row_num}", v)
                for column, v in enumerate(row)
            )
            rows_xml += f'<row r="{row_num}">{cells_xml}</row>'
        members[f"xl/{sheet_path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="link{sheet_index}"/>'
        rels_xml += f'<Relationship Id="link{sheet_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
    rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    members["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    members["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="links">{rels_xml}</Relationships>'
    )
    return build_zip_archive(members)
