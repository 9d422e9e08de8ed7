"""Tests for updating a partitioned table when the key set is too large to broadcast."""

from pathlib import Path

import pytest

from keelwatch.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.session import BROADCAST_BYTES_KEY
from keelwatch.sinks.destination import Destination
from keelwatch.sinks.partitioned import LiveTable, record_partitioning
from tests.comparing import assert_same_rows

LIVE_TABLE = LiveTable(
    "live", build_schema(asset=STRING, ts=TIMESTAMP_NTZ, rpm=DOUBLE), "ts"
)


@pytest.mark.parametrize(
    ("limit", "merges"), [(20_000, False), (1_000, False), (1_000, True)]
)
def test_rewriting_daily_partitions_limits_file_count(spark, tmp_path, limit, merges):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, limit)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def build_samples(start, end, rpm):
        ts_expr = "timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 10)) AS ts"
        return session.range(start, end).selectExpr(
            "string(id) AS asset", ts_expr, f"{rpm}D AS rpm"
        )

    destination = Destination(session, str(tmp_path))
    updates_df = build_samples(1900, 3000, 2)
    with destination.publishing() as draft:
        record_partitioning(draft, "day", 1)
        LIVE_TABLE.append(draft, build_samples(0, 2000, 1))
    with destination.publishing() as draft:
        if merges:
            LIVE_TABLE.merge(
                draft, updates_df, ["asset", "ts"], lambda df: df.filter("rpm = 2")
            )
        else:
            LIVE_TABLE.replace(draft, updates_df.select("asset", "ts"), updates_df)

    assert_same_rows(
        LIVE_TABLE.read(draft), build_samples(0, 1900, 1).union(updates_df).toArrow()
    )
    partition_dirs = [
        Path(uri.removeprefix("file:")) for uri in draft.table_folders("live")
    ]
    assert [
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    ] == [2] * 10
