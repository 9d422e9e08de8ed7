"""Explicit schemas for the input tables and published outputs.

Schemas are never inferred. Timestamps are timezone-naive and reflect the engine's own clock.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keelwatch.channels import STANDARD_CHANNELS

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*(base or []), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


ALERT_STRING_COLUMNS = ("alert_type", "alert_source", "code", "severity", "description")
_ALERT_STRING_TYPES = dict.fromkeys(ALERT_STRING_COLUMNS, STRING)

TELEMETRY = build_schema(
    asset=STRING, ts=TIMESTAMP_NTZ, **dict.fromkeys(STANDARD_CHANNELS, DOUBLE)
)
ALERTS = build_schema(asset=STRING, ts=TIMESTAMP_NTZ, **_ALERT_STRING_TYPES)

INPUT_TABLES = {
    "engine_history": TELEMETRY,
    "stored_alerts": ALERTS,
    "export_files": build_schema(
        file_id=LONG,
        export_id=LONG,
        kind=STRING,
        upload_name=STRING,
        payload=BinaryType(),
    ),
    "settings_files": build_schema(
        workbook_id=LONG, fleet_id=LONG, upload_name=STRING, payload=BinaryType()
    ),
    "log_rows": build_schema(
        export_id=LONG,
        file_seq=INT,
        file_name=STRING,
        row_seq=LONG,
        headers=STRING_ARRAY,
        cells=STRING_ARRAY,
    ),
    "alert_rows": build_schema(
        export_id=LONG,
        unit_name=STRING,
        sample_time=TIMESTAMP_NTZ,
        **_ALERT_STRING_TYPES,
    ),
    "alert_summaries": build_schema(
        export_id=LONG,
        unit_name=STRING,
        high_count=LONG,
        medium_count=LONG,
        low_count=LONG,
    ),
    "asset_registry": build_schema(entry_id=LONG, asset=STRING, model=STRING),
    "asset_rules": build_schema(
        rule_id=LONG, kind=STRING, asset=STRING, match_text=STRING, target_name=STRING
    ),
    "service_records": build_schema(
        record_id=LONG,
        asset=STRING,
        task=STRING,
        smh=DOUBLE,
        total_fuel=DOUBLE,
        service_date=DATE,
    ),
    "service_plans": build_schema(
        plan_id=LONG,
        model=STRING,
        task=STRING,
        task_type=STRING,
        target_smh=DOUBLE,
        target_fuel=DOUBLE,
    ),
    "header_aliases": build_schema(
        header=STRING, channel=STRING, priority=INT, essential=BOOLEAN, profile=STRING
    ),
    "invalid_values": build_schema(list_name=STRING, bad_text=STRING),
}

HISTORY = build_schema(
    TELEMETRY, exh_diff=DOUBLE, cyl_spread=DOUBLE, extras=MapType(STRING, DOUBLE)
)

FORECAST = build_schema(
    asset=STRING,
    plan_id=LONG,
    task=STRING,
    task_type=STRING,
    due_by_smh=DATE,
    due_by_fuel=DATE,
    smh_by_day=DOUBLE,
    fuel_by_day=DOUBLE,
)

_STATISTIC_TYPES = {"mean": DOUBLE, "median": DOUBLE, "stddev": DOUBLE, "n": LONG}
BASELINE = build_schema(
    asset=STRING, load_band=STRING, **_STATISTIC_TYPES, parameter=STRING
)
MONTHLY = build_schema(
    asset=STRING, month=DATE, load_band=STRING, **_STATISTIC_TYPES, parameter=STRING
)
STATUS = build_schema(
    month=DATE,
    asset=STRING,
    parameter=STRING,
    baseline_mean=DOUBLE,
    monthly_mean=DOUBLE,
    status=STRING,
)
