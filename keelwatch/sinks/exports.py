"""Schemas and sort orders for the six CSV exports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch import schemas
from keelwatch.operators.relational import named, estimate_num_partitions
from keelwatch.sinks.destination import Draft


def _sort_for_export(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort a materialized table, using more partitions if the session default would spill."""
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, df.count())
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


@dataclass(frozen=True)
class Export:
    """A CSV export with a fixed schema."""

    name: str
    schema: StructType
    order: Sequence[str]

    def arranged(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Sort by ``partition_cols``, then ``order``, and select the export and partition columns.

        Range partitioning uses the full sort key, so a large engine's rows spread across many tasks.
        """
        schema = StructType(
            [*self.schema, *(df.schema[name] for name in partition_cols)]
        )
        return _sort_for_export(df, *partition_cols, *self.order).to(schema)

    def write(self, draft: Draft, df: DataFrame) -> None:
        """Replace this export in the draft release."""
        draft.write_export(self.name, self.arranged(df))


def format_history_for_export(
    history_df: DataFrame, extras: Sequence[str] = (), *partition_cols: str
) -> DataFrame:
    """Format history for CSV export: timestamp and asset first, then channels sorted by name.

    Each channel in ``extras`` is flattened into its own column, as reporting tools require. This
    happens after the sort to avoid shuffling the sparse columns.
    """
    excluded_cols = ("ts", "asset", "extras", *partition_cols)
    columns = {
        name: F.col(name) for name in history_df.columns if name not in excluded_cols
    }
    # The lambda excludes this projection from whole-stage codegen, which for a row this wide
    # would generate a single method too large for the JVM to compile.
    readings = F.map_filter("extras", lambda _, reading: reading.isNotNull())
    channels = named(
        dict(sorted(({name: readings[name] for name in extras} | columns).items()))
    )
    return _sort_for_export(history_df, *partition_cols, "asset", "ts").select(
        "ts", "asset", *channels, *partition_cols
    )


_ALERT_STRING_COLUMNS = (
    "code",
    "description",
    "severity",
    "alert_source",
    "alert_type",
)

ALERTS = Export(
    "alerts",
    StructType(
        [schemas.ALERTS[name] for name in ("ts", "asset", *_ALERT_STRING_COLUMNS)]
    ),
    ["asset", "ts", *_ALERT_STRING_COLUMNS],
)
FORECAST = Export("forecast", schemas.FORECAST, ["asset", "plan_id"])
BASELINE = Export("baseline", schemas.BASELINE, ["asset", "parameter", "load_band"])
MONTHLY = Export(
    "monthly", schemas.MONTHLY, ["asset", "parameter", "month", "load_band"]
)
STATUS = Export("status", schemas.STATUS, ["asset", "parameter", "month"])
