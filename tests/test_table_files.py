"""Tests for the on-disk format of the Parquet tables a job writes."""

from pathlib import Path

import pyarrow.parquet as pq

from keelwatch.plans.reports import publish_trends
from keelwatch.sinks.destination import Destination


def test_staged_and_published_tables_use_zstd_compression(
    spark, many_engines, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    with Destination(spark, str(tmp_path)).publishing() as draft:
        publish_trends(draft, many_engines.filter("asset = '7'"))
        draft.write_partitions("numbers", spark.range(2).selectExpr("id", "id AS part"))
        for paths in (
            set(checkpoint_dir.rglob("*.parquet")) - existing_files,
            tmp_path.rglob("*.parquet"),
        ):
            nonempty_footers = [
                footer for footer in map(pq.read_metadata, paths) if footer.num_rows
            ]
            assert {
                footer.row_group(0).column(0).compression for footer in nonempty_footers
            } == {"ZSTD"}
