"""CSV exports for reporting tools, in a format that round-trips without data loss."""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch import filesystem, scratch
from keelwatch.operators.relational import join_lookup
from keelwatch.sources.frames import create_empty_df

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def pad_part_file_numbers(spark: SparkSession, path: str) -> None:
    """Zero-pad newly written part file numbers to a fixed width if any exceeds Spark's five digits."""
    if filesystem.find_last_match(spark, f"{path}/part-{'[0-9]' * 6}*"):
        fs, pattern = filesystem.resolve(spark, f"{path}/part-*")
        for status in fs.globStatus(pattern):
            parent, _, name = status.getPath().toString().rpartition("/")
            _, number, suffix = name.split("-", 2)
            padded_path = filesystem.resolve(
                spark, f"{parent}/part-{int(number):010d}-{suffix}"
            )[1]
            fs.rename(status.getPath(), padded_path)


def write_csv(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write CSV files to a new directory. Reading them in file name order preserves row order.

    Each file has a header, and an empty DataFrame still produces one file. Nulls are written as
    empty fields and empty strings as ``""``.
    """
    df.write.partitionBy(list(partition_cols)).options(**_CSV_OPTIONS).csv(
        path, lineSep="\n"
    )
    pad_part_file_numbers(df.sparkSession, path + "/*" * len(partition_cols))


def build_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader for the ``write_csv`` dialect that fails on malformed records."""
    # Spark reads "" as null when nullValue is also empty. Unquoted empty fields are always null,
    # so a sentinel that never occurs in the data distinguishes nulls from empty strings.
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``, or return an empty DataFrame if it is missing."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return build_csv_reader(spark).csv(path, schema, lineSep="\n")


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Prepend ``line_no``, the row number across all files, to a DataFrame from ``read_csv``.

    Each task reads whole files in order, so it can number the rows within each file. Adding a
    per-file offset makes those numbers global without shuffling or copying the records.
    """

    @F.arrow_udf("long")
    def number_rows_per_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_file_hash, last_row_number = -1, 0
        for batch in batches:
            file_hashes = batch.to_numpy()
            indices = np.arange(len(batch))
            starts = np.where(
                np.diff(file_hashes, prepend=last_file_hash) != 0,
                indices,
                -last_row_number,
            )
            row_numbers = indices - np.maximum.accumulate(starts) + 1
            last_file_hash = file_hashes[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    with_file_df = df.withColumn("file", F.col("_metadata.file_name"))
    file_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offsets_df = (
        with_file_df.groupBy("file").count().select("file", file_offset.alias("offset"))
    )
    row_in_file = number_rows_per_file.asNondeterministic()(F.xxhash64("file"))
    offsets_df = scratch.stage(offsets_df, "offsets")
    numbered_df = join_lookup(
        with_file_df.withColumn("place", row_in_file),
        offsets_df,
        ["file"],
        "left",
        "place",
    )
    return numbered_df.selectExpr("offset + place AS line_no", "*").drop(
        "file", "place", "offset"
    )
