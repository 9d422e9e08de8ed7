"""Classify uploaded files by content alone."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.schemas import BOOLEAN, STRING_ARRAY, build_schema
from keelwatch.sources import unpack
from keelwatch.sources.settings import SHEET_BY_SETTING
from keelwatch.sources.uploads import unpack_uploads
from keelwatch.sources.workbooks import SERVICE_SHEET, SUMMARY_SHEET

_SHEET_BY_CONTENT = {
    "alerts": SUMMARY_SHEET,
    "services": SERVICE_SHEET,
    **SHEET_BY_SETTING,
}


def classify_uploads(uploads_df: DataFrame, verify: bool = True) -> DataFrame:
    """Return each upload's ``container`` type, detected ``contents`` and any error in ``problem``.

    The container is ``workbook``, ``archive`` or ``unreadable``. Archives can contain ``logs``, and
    workbook contents are inferred from sheet names. ``verify=False`` skips member integrity checks.
    """
    record_schema = build_schema(sheets=STRING_ARRAY, has_logs=BOOLEAN)
    inspected_df = unpack_uploads(
        uploads_df, partial(unpack.table_of_contents, verify), record_schema
    )
    container = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("sheets").isNotNull(), "workbook")
        .otherwise("archive")
    )
    sheet_contents = [
        F.when(F.array_contains("sheets", sheet), name)
        for name, sheet in _SHEET_BY_CONTENT.items()
    ]
    contents = F.sort_array(
        F.array_compact(F.array(F.when(F.col("has_logs"), "logs"), *sheet_contents))
    )
    no_content_error = F.when(
        F.size(contents) == 0, "It has no log and no known sheet."
    )
    return inspected_df.select(
        "file_id",
        container.alias("container"),
        contents.alias("contents"),
        F.coalesce("problem", no_content_error).alias("problem"),
    )
