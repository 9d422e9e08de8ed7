"""Temporary staging tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates lineage, and has a size that can be checked before
a join. Each is written to a new, randomly named directory, under the warehouse directory if the
session has no checkpoint directory. This module only deletes directories that it created.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keelwatch import filesystem

# Small row groups let many tasks read one task's output in parallel, e.g. a very large archive.
_ROW_GROUP_BYTES = 8 << 20
# Compression codec for all Parquet tables, staged or published.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted on ``scope`` exit, or on process exit if unscoped."""
    folder = f"{_get_shared_root(spark)}/keelwatch-{label}-{uuid4().hex}"
    fs, path = filesystem.resolve(spark, folder)
    fs.mkdirs(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        fs.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long runs."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, path = filesystem.resolve(spark, folder)
            fs.delete(path, True)


def _write(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    writer = df.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(folder)


def stage(df: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table and read it back, using ``spark`` if provided."""
    spark = spark or df.sparkSession
    return _write(df, new_folder(spark, label), spark)


def stage_outcome(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    folder = new_folder(spark, label)
    with scope(spark):
        return _write(build(), folder, spark)
