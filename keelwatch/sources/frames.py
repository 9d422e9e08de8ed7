"""Helpers for creating DataFrames from in-memory data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so reading it needs no Python worker."""
    records = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema).coalesce(
        1
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from the plan."""
    return spark.createDataFrame([], schema).limit(0)
