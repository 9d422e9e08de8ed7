"""Helpers for running this package's NumPy and Arrow code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextvars import Context
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from keelwatch import filesystem, scratch

Columns = Mapping[str, Any]

# Keep slices small: temporary arrays can take tens of times the size of the input text.
_SLICE_BYTES = 2 << 20

_shipped_to: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors so they can import it without having it installed."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(scratch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Store the archive outside any scratch scope, since executors added later also fetch it.
    path = f"{Context().run(scratch.new_folder, spark, 'code')}/keelwatch-tasks.zip"
    filesystem.create(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def _slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts of about ``_SLICE_BYTES``; an oversized text starts a new slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map ``func`` over small Arrow batches of ``df``, which must have a ``text`` column."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_size(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]), output_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in small slices. The first column must be the text."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _slice_by_size(columns[0])
        )
        values = pa.concat_arrays([pa.array(result, arrow_type) for result in results])
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply_in_slices, return_type)
