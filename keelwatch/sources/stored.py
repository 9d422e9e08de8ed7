"""Read a fleet's existing historical data from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.functions.parsing import parse_time, plain_number
from keelwatch.schemas import DOUBLE, TIMESTAMP_NTZ
from keelwatch.sinks.csv_export import build_csv_reader
from keelwatch.sources.headers import CHANNEL_BY_SHORT_NAME
from keelwatch.sources.workbooks import ALERT_COLUMNS

_COLUMN_BY_HEADER = {
    "Asset": "asset",
    **CHANNEL_BY_SHORT_NAME,
    **{header: column for column, (header, _) in ALERT_COLUMNS.items()},
}
_PARSERS = {TIMESTAMP_NTZ: parse_time, DOUBLE: plain_number}


def read_stored_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read telemetry or alert history from a CSV file, or a folder of files with the same header.

    Columns are matched by full or short name, in any order. Columns not in the schema are dropped
    and missing columns are filled with nulls. Codes and serial numbers always remain strings.
    """
    # Only alert descriptions need multiLine. Without it, Spark can split a large file across tasks.
    is_multiline = "description" in schema.names
    raw_df = build_csv_reader(spark).csv(
        path, multiLine=is_multiline, enforceSchema=False
    )
    raw_df = raw_df.toDF(
        *(_COLUMN_BY_HEADER.get(header, header) for header in raw_df.columns)
    )
    parsed_columns = {
        field.name: _PARSERS[field.dataType](F.col(field.name))
        for field in schema
        if field.dataType in _PARSERS and field.name in raw_df.columns
    }
    return raw_df.withColumns(parsed_columns).to(schema)
