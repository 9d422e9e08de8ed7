"""Tests for upserts into a history table that exceeds the session's broadcast threshold."""

from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators.history import upsert_samples
from keelwatch.operators.samples import ARRIVAL_ORDER_COLUMNS
from keelwatch.session import BROADCAST_BYTES_KEY


def test_upserting_many_late_samples_avoids_full_shuffle(
    spark, many_engines, shuffled_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, 20_000)
    stored_df = scratch.stage(many_engines, "stored", session)
    late_df = stored_df.where("int(asset) < 10").withColumns(
        dict.fromkeys([*ARRIVAL_ORDER_COLUMNS, "rpm"], F.lit(-1))
    )
    merged_df = upsert_samples(stored_df, late_df)
    actual = merged_df.toArrow().to_pandas()
    assert len(actual) == len(actual.drop_duplicates(["asset", "ts"])) == 60_000
    assert ((actual.rpm == -1) == (actual.asset.astype(int) < 10)).all()
    assert shuffled_bytes() < 20 * 60_000
