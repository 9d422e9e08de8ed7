"""Physical plan tests covering scans, shuffles and partition sizes."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, from_epoch_seconds
from keelwatch.operators.derived import DerivedChannel
from keelwatch.operators.history import upsert_samples
from keelwatch.operators.relational import join_lookup
from keelwatch.operators.samples import ARRIVAL_ORDER_COLUMNS
from keelwatch.operators.sensors import detect_spikes
from keelwatch.operators.timeline import with_next
from keelwatch.operators.trends import compute_clipped_statistics
from keelwatch.plans.reports import publish_monthly, publish_trends
from keelwatch.queries.catalog import QUERIES
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles", "channels"),
    [
        ("daily_counter_usage", 1, 2),
        ("asset_usage_profile", 2, 2),
        ("drift_status", 2, 11),
        ("drift_streaks", 2, 11),
        ("load_adjusted_drift", 2, 12),
        ("weighted_baseline_mean", 1, 11),
        ("weighted_monthly_mean", 1, 11),
        ("resample_readings", 1, 3),
        ("daily_distance_and_fuel", 1, 3),
        ("engine_run_sessions", 2, 3),
    ],
)
def test_history_is_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, small_fleet, plan_of, name, shuffles, channels
):
    plan = plan_of(QUERIES[name](spark, small_fleet))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert read_schema.count(":double") == channels
    assert re.search(r"PushedFilters: .*IsNotNull\(ts\)", plan)
    assert count_nodes(plan, "Exchange") == shuffles
    assert "collect_list" not in plan


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (publish_trends, 2),
        (publish_monthly, 2),
        (
            lambda draft, history_df: draft.write_table(
                "spikes", detect_spikes(history_df)
            ),
            1,
        ),
        (
            lambda draft, history_df: draft.write_table(
                "clipped", compute_clipped_statistics(history_df)
            ),
            1,
        ),
    ],
)
def test_history_scan_count_including_eager_actions(spark, small_fleet, job, scans):
    history_df = FleetTables(spark, small_fleet)["engine_history"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with Destination(spark).publishing() as draft:
        job(draft, history_df.mapInArrow(count_rows, history_df.schema))
    assert rows_read.value == scans * history_df.count()


def test_rule_with_large_asset_list_uses_salted_join(
    spark, small_fleet, plan_of, as_if_huge
):
    samples_df = FleetTables(spark, small_fleet)["engine_history"]
    plan = plan_of(
        DerivedChannel("rpm", F.lit(0), samples_df.select("asset")).apply(samples_df)
    )
    assert re.findall(r"Left keys \[(\d)\]: \[asset#\d+, salt", plan) == ["2"]
    assert "ExistenceJoin" not in plan


def test_broadcastable_list_is_not_projected_into_every_row(
    spark, small_fleet, plan_of
):
    for name in ("dedupe_telemetry", "suppress_alerts"):
        plan = plan_of(QUERIES[name](spark, small_fleet))
        assert "Subquery" in plan and not re.search(r"\[id=#\d+\] AS listed", plan)


def test_small_upsert_shuffles_only_new_samples(spark, small_fleet, plan_of):
    history_df = FleetTables(spark, small_fleet)["engine_history"]
    plan = plan_of(
        upsert_samples(
            history_df,
            history_df.withColumns(dict.fromkeys(ARRIVAL_ORDER_COLUMNS, F.col("smh"))),
        )
    )
    assert count_nodes(plan, "Exchange") == 1
    assert count_nodes(plan, "WindowGroupLimit") == 2


def count_rows_per_partition(df):
    return Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )


@pytest.fixture
def one_engine(spark, uncoalesced):
    ts_col = from_epoch_seconds(F.col("id") * 60).alias("ts")
    return spark.range(100_000).select(F.signum(F.col("id") + 1).alias("asset"), ts_col)


def test_with_next_distributes_single_engine_across_partitions(one_engine):
    assert (
        max(count_rows_per_partition(with_next(one_engine, ["asset"], [], 60)).values())
        < 30_000
    )
    with pytest.raises(ValueError, match="at most a day"):
        with_next(one_engine, ["asset"], [], DAY + 1)


def test_non_broadcast_lookup_join_distributes_skewed_key(one_engine, plan_of):
    lookup_df = one_engine.groupBy("asset").count()
    joined_df = join_lookup(one_engine, lookup_df, ["asset"], salt_by="ts", fits=False)
    assert "Broadcast" not in plan_of(joined_df)
    partition_sizes = count_rows_per_partition(joined_df)
    assert partition_sizes.total() == 100_000 and max(partition_sizes.values()) < 40_000


def test_aqe_splits_skewed_partitions_of_salted_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 100_000, 1, 8).withColumn(
        "asset", F.signum(F.col("id") + 1)
    )
    joined_df = join_lookup(
        facts_df, facts_df.groupBy("asset").count(), ["asset"], salt_by="id", fits=False
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
