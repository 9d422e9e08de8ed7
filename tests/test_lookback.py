"""Tests for lookback windows over short and long time series."""

from collections import defaultdict

from pyspark.sql import functions as F

from keelwatch.operators.lookback import lag_sql, with_lookback
from keelwatch.operators.sensors import detect_spikes


def test_sparse_series_are_shuffled_once(many_engines, shuffled_bytes):
    spike_col = F.when(F.col("ts").cast("string") == "2024-02-29 12:00:00", 999.0)
    steady_state_df = many_engines.withColumns(
        {"load_pct": F.lit(50.0), "rpm": F.lit(900.0)}
    )
    spikes_df = detect_spikes(
        steady_state_df.withColumn("batt", F.coalesce(spike_col, "batt"))
    )
    assert sum(row.reading == 999 for row in spikes_df.collect()) == 500
    assert shuffled_bytes() < 150 * 60_000


def test_lookback_crosses_span_boundaries_in_long_series(spark, monkeypatch):
    monkeypatch.setattr("keelwatch.operators.lookback._SPAN_ROWS", 50)
    samples_df = spark.range(1500).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'short' WHEN id % 3 = 0 THEN 'long' END AS asset",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 20 * int(id)) AS ts",
        "double(id) AS dense",
        "if(id % 131 = 0, double(id), NULL) AS rare",
        "double(NULL) AS silent",
    )
    channels = ["dense", "rare", "silent"]
    expected = {}
    series_values = defaultdict(lambda: [None] * 3)
    for row in samples_df.collect():
        for channel in (channel for channel in channels if row[channel] is not None):
            series_values[row.asset, channel].append(row[channel])
            expected[row.asset, channel, row.ts] = series_values[row.asset, channel][
                -4:
            ]
    lags_col = F.array(*(F.expr(lag_sql(offset)) for offset in (3, 2, 1, 0)))
    readings_df = with_lookback(samples_df, ["asset"], channels, 3)
    actual = readings_df.select("asset", "channel", "ts", lags_col).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == expected
