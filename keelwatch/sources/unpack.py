"""Parse ZIP archives and XLSX workbooks, which Spark can't read natively, inside a Spark task.

These helpers only convert bytes to records, one at a time. Filtering, casting and cleaning are
left to Spark. The module is pickled by value, so it imports nothing else from the library and
doesn't need to be installed on the executors.
"""

import csv
import io
import json
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

_BATCH_ROWS = 1024
_BLOCK_LINES = 256
_MAX_CELL_LENGTH = 2**31 - 1
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

# Column selectors: a header in row 1, a 1-based position, or None for an always-null column.
Headers = Sequence[str | int | None]


def record_batches(
    unpack: Callable[..., Iterator[tuple]],
    schema: pa.Schema,
    uploads: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Unpack each upload, or one split of it, into rows of (file_id, export_id, problem, *record).

    If a file fails at any point, emit one extra row with the error and null record fields.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in uploads:
            for values in zip(*batch.columns):
                file_id, export_id, payload, split_index, n_splits, *extra_args = (
                    v.as_py() for v in values
                )
                try:
                    for record in unpack(
                        payload, slice(split_index, None, n_splits), *extra_args
                    ):
                        yield file_id, export_id, None, *record
                except MemoryError:
                    raise
                except Exception as error:
                    error_message = f"{type(error).__name__}: {error}"
                    yield file_id, export_id, error_message, *[None] * (len(schema) - 3)

    rows = iter_rows()
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _is_log(name: str) -> bool:
    return name.lower().endswith(".csv")


def _parse_log_file(
    text: io.BufferedIOBase, file_seq: int, name: str
) -> Iterator[tuple]:
    """Yield (file_seq, line offset, lines as JSON, None, None) for each block of a CSV log.

    If the log has data lines, end with a trailer: (file_seq, line count, None, name, headers).
    """
    csv.field_size_limit(_MAX_CELL_LENGTH)
    if text.read(2) != b"\xff\xfe":
        text.seek(0)
    lines = filter(None, csv.reader(io.TextIOWrapper(text, "utf-16-le", newline="")))
    headers, n_lines = next(lines, None), 0
    while block := list(islice(lines, _BLOCK_LINES)):
        yield file_seq, n_lines, json.dumps(block, separators=(",", ":")), None, None
        n_lines += len(block)
    if n_lines:
        yield file_seq, n_lines, None, name, headers


def iter_log_records(
    payload: bytes, share: slice, loose_name: str | None
) -> Iterator[tuple]:
    """Yield records from one split of a ZIP archive, or a standalone log if ``loose_name`` is set.

    Archive members that aren't logs are read only to verify their checksums.
    """
    if loose_name:
        for file_bytes in [payload][share]:
            yield from _parse_log_file(io.BytesIO(file_bytes), 1, loose_name)
        return
    with ZipFile(io.BytesIO(payload)) as archive:
        for file_seq, member in list(enumerate(archive.infolist(), start=1))[share]:
            with archive.open(member) as content:
                if _is_log(member.filename):
                    yield from _parse_log_file(content, file_seq, member.filename)
                else:
                    while content.read(1 << 20):
                        pass


def labelled_log_records(
    payload: bytes, share: slice, loose_name: str | None, label: str
) -> Iterator[tuple]:
    """Yield the records from ``iter_log_records``, each prefixed with ``label``."""
    return ((label, *record) for record in iter_log_records(payload, share, loose_name))


def _iter_xml_elements(
    workbook: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _find_workbook_parts(
    workbook: ZipFile, needed_sheet: str | None
) -> tuple[dict[str, str], list[str]]:
    """Return the archive path of each sheet by name, and the paths of the shared string tables."""
    targets, string_parts, sheets = {}, [], {}
    for relationship in _iter_xml_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = target
        if relationship.get("Type", "").endswith("/sharedStrings"):
            string_parts.append(target)
    for sheet in _iter_xml_elements(workbook, "xl/workbook.xml", "sheet"):
        relationship_id = next(
            value for key, value in sheet.items() if key.endswith("}id")
        )
        sheets[_unescape(sheet.get("name"))] = targets[relationship_id]
    if needed_sheet not in (None, *sheets):
        raise LookupError(f"The workbook has no sheet {needed_sheet}")
    return sheets, string_parts


def _unescape(text: str) -> str:
    """Decode each ``_xHHHH_`` escape sequence as a UTF-16 code unit."""
    code_units, n_escapes = _ESCAPE_PATTERN.subn(
        lambda match: chr(int(match[1], 16)), text
    )
    return (
        code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if n_escapes
        else text
    )


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a string item, which holds either plain text or rich text runs."""
    return "".join(
        (
            _unescape(child.text or "")
            if child.tag.endswith("}t")
            else _parse_rich_text(child)
        )
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: Sequence[str]
) -> str | float | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child) or None
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)] or None
            return float(child.text) if cell_type == "n" else _unescape(child.text)
    return None


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_non_empty_rows(
    workbook: ZipFile, part: str, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict]]:
    row_no = 0
    for row in _iter_xml_elements(workbook, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = {}, 0
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if (value := _parse_cell_value(cell, shared_strings)) is not None:
                cells[column_no] = value
        if cells:
            yield row_no, cells


def _as_text(value: str | float | None) -> str | None:
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    return value


def _verify_checksums(archive: ZipFile) -> None:
    if corrupt_member := archive.testzip():
        raise BadZipFile(f"Member {corrupt_member} is damaged")


def _make_sheet_reader(
    payload: bytes, share: slice, needed_sheet: str | None
) -> Callable:
    """Return a function that yields a sheet's non-empty rows as (sheet, row, texts, numbers).

    Both lists are aligned with the headers. Row 1 is a placeholder without values, so that even
    an empty sheet can be detected. Only the first split verifies the archive's checksums.
    """
    workbook = ZipFile(io.BytesIO(payload))
    if not share.start:
        _verify_checksums(workbook)
    sheets, string_parts = _find_workbook_parts(workbook, needed_sheet)
    shared_strings = [
        _parse_rich_text(item)
        for part in string_parts
        for item in _iter_xml_elements(workbook, part, "si")
    ]

    def iter_records(sheet: str, headers: Headers) -> Iterator[tuple]:
        if sheet not in sheets:
            return
        yield sheet, 1, None, None
        columns = headers
        for row_no, cells in _iter_non_empty_rows(
            workbook, sheets[sheet], shared_strings
        ):
            if row_no == 1:
                position_by_header = {
                    header: column_no for column_no, header in reversed(cells.items())
                }
                columns = [
                    h if isinstance(h, int) else position_by_header.get(h)
                    for h in headers
                ]
                continue
            values = [cells.get(column) for column in columns]
            numbers = [value if isinstance(value, float) else None for value in values]
            yield sheet, row_no, [_as_text(value) for value in values], numbers

    return iter_records


def sheet_records(
    wanted: Mapping[str, Headers],
    needed_sheet: str | None,
    payload: bytes,
    share: slice,
) -> Iterator[tuple]:
    """Yield records from the requested sheets that belong to this split."""
    iter_records = _make_sheet_reader(payload, share, needed_sheet)
    for sheet, headers in list(wanted.items())[share]:
        yield from iter_records(sheet, headers)


def indexed_records(
    index: str,
    index_headers: Headers,
    but: str,
    headers: Headers,
    payload: bytes,
    share: slice,
) -> Iterator[tuple]:
    """Yield this split's records from an index sheet and the sheets it lists with a positive total.

    The first index column holds sheet names and the others hold counts. The entry named by
    ``but`` is excluded. Only the first split emits the index sheet itself.
    """
    iter_records = _make_sheet_reader(payload, share, index)
    index_rows = list(iter_records(index, index_headers))
    yield from () if share.start else index_rows
    sheet_names = {
        texts[0]
        for _, _, texts, numbers in index_rows[1:]
        if sum(filter(None, numbers[1:])) > 0
    }
    for sheet in sorted(sheet_names - {None, but, index})[share]:
        yield from iter_records(sheet, headers)


def part_count(payload: bytes, _: slice, needed_sheet: str | None) -> Iterator[tuple]:
    """Verify an archive and yield its log count, or its sheet count if ``needed_sheet`` is set."""
    with ZipFile(io.BytesIO(payload)) as archive:
        _verify_checksums(archive)
        n_logs = sum(map(_is_log, archive.namelist()))
        yield (
            (
                len(_find_workbook_parts(archive, needed_sheet)[0])
                if needed_sheet
                else n_logs
            ),
        )


def table_of_contents(verify: bool, payload: bytes, _: slice) -> Iterator[tuple]:
    """Yield a workbook's sheet names or, for any other archive, whether it contains logs."""
    with ZipFile(io.BytesIO(payload)) as archive:
        if verify:
            _verify_checksums(archive)
        try:
            yield list(_find_workbook_parts(archive, None)[0]), False
        except (KeyError, ElementTree.ParseError):
            yield None, any(map(_is_log, archive.namelist()))
