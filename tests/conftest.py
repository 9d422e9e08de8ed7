"""Shared Spark session and dataset fixtures."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from keelwatch.channels import STANDARD_CHANNELS
from keelwatch.session import BROADCAST_BYTES_KEY, build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving to catch conversions through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffle partitions stay separate, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast joins so small inputs use the same join strategy as large ones."""
    settings = {BROADCAST_BYTES_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a callable that reports the size of shuffle files written since the test started."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]

    def get_file_sizes():
        sizes = {}
        for path in (
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    baseline = get_file_sizes()
    return lambda: sum(
        size for path, size in get_file_sizes().items() if path not in baseline
    )


@pytest.fixture(scope="session")
def many_engines(spark):
    """Build a synthetic history of 60,000 samples from 500 engines, each reporting twice a day."""
    channel_exprs = (
        f"round(pmod(hash(id, '{c}'), 300) / 10, 1) AS {c}" for c in STANDARD_CHANNELS
    )
    ts_expr = (
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 12 * int(id div 500)) AS ts"
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "string(id % 500) AS asset", ts_expr, *channel_exprs
    )


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))
