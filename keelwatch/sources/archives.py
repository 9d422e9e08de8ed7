"""Read engine logs: UTF-16 CSV files with varying headers, usually packed in ZIP archives.

Spark's CSV reader matches columns across files by position, which would mix up their channels.
Each log is therefore read with its own header, and its cells are kept as an array. The task that
extracts a log emits blocks of lines, which downstream tasks can parse in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.layouts import FILE_KEY, RawLogs
from keelwatch.schemas import INT, LONG, STRING, STRING_ARRAY, build_schema
from keelwatch.sources import unpack
from keelwatch.sources.uploads import filter_by_kind, scan_uploads

_RECORD_SCHEMA = build_schema(
    upload=STRING,
    file_seq=INT,
    n_lines=LONG,
    block=STRING,
    file_name=STRING,
    headers=STRING_ARRAY,
)


def read_logs(uploads_df: DataFrame) -> tuple[RawLogs, DataFrame]:
    """Read archived and standalone log uploads, returning the logs and any unreadable files."""
    loose_name = F.when(F.col("kind") == "loose_log", F.col("upload_name")).alias(
        "loose_name"
    )
    upload_label = F.concat_ws(" #", "upload_name", "file_id").alias("upload")
    logs_df = filter_by_kind(uploads_df, "logs", "loose_log")
    parse_fn = unpack.labelled_log_records
    records_df, unreadable_df = scan_uploads(
        logs_df, parse_fn, _RECORD_SCHEMA, loose_name, upload_label
    )
    files_df = records_df.filter(F.col("file_name").isNotNull())
    parsed_block = F.from_json("block", "array<array<string>>")
    lines_df = records_df.select(
        "*", F.posexplode(parsed_block).alias("place", "cells")
    ).select(
        *FILE_KEY,
        (F.col("n_lines") + F.col("place") + 1).alias("row_seq"),
        F.transform("cells", lambda cell: F.when(cell != "", cell)).alias("cells"),
    )
    return (
        RawLogs(
            files_df.select(*FILE_KEY, "file_name", "headers", "n_lines"), lines_df
        ),
        unreadable_df,
    )
