"""Tests for blocklists that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from keelwatch.operators.registry import Blocklist
from keelwatch.session import BROADCAST_BYTES_KEY


@pytest.mark.parametrize(("limit", "bytes_a_row"), [(500_000, 20), (20_000, 1000)])
def test_multi_fleet_blocklist_lookup_limits_shuffle_size(
    spark, shuffled_bytes, limit, bytes_a_row
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, limit)
    # The input contains 500 of the 10,000 entries (-500 to -1); half belong to a different fleet.
    entries_df = session.range(10_000).selectExpr(
        "id % 100 AS fleet_id", "double(-1 - id) AS entry"
    )
    reading_exprs = [f"double(abs(hash(id, {i}) % 100000))" for i in range(20)]
    values_col = F.expr(
        f"array(double(-1 - id % 500), NULL, {', '.join(reading_exprs)})"
    )
    blocklist = Blocklist(entries_df, fleet=F.expr("(id + id % 2) % 100"))
    result_df = blocklist.look_up(session.range(20_000), values_col)
    assert {row["id"]: row["listed"] for row in result_df.toArrow().to_pylist()} == {
        row_id: [] if row_id % 2 else [-1 - row_id % 500] for row_id in range(20_000)
    }
    assert shuffled_bytes() < bytes_a_row * 20_000
