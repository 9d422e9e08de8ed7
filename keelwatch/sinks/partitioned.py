"""Partitioned tables that support incremental updates."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch import scratch
from keelwatch.functions.clock import DAY, day_of, epoch_seconds, seconds_interval
from keelwatch.operators.relational import fits_broadcast, join_lookup
from keelwatch.operators.sieve import split_by_bloom_filter
from keelwatch.sinks.destination import Draft, Release

PERIODS = ("day", "week", "month")
_CORES_PER_BUCKET = 256


def record_partitioning(
    draft: Draft, period: str | None = None, num_buckets: int | None = None
) -> None:
    """Record the partition period and number of asset buckets in the manifest, unless already set.

    The period defaults to a day on a cluster and a month in local mode, where daily partitions
    would produce very small files.
    """
    sc = draft.spark.sparkContext
    partitioning = {
        "period": period or ("month" if sc.master.startswith("local[") else "day"),
        "buckets": num_buckets or math.ceil(sc.defaultParallelism / _CORES_PER_BUCKET),
    }
    draft.manifest.notes.setdefault("partitioning", partitioning)


def _parse_partition_period(part: str) -> str:
    return part.rpartition("_")[0]


def _parse_partition_bucket(part: str) -> int:
    return int(part.rpartition("_")[2])


@dataclass(frozen=True)
class LiveTable:
    """A table partitioned by asset bucket and, if ``time_column`` is set, by time period."""

    name: str
    schema: StructType
    time_column: str | None = None

    def read(
        self, release: Release, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        return release.table(self.name, self.schema, partitions)

    def read_assets(self, release: Release, assets_df: DataFrame) -> DataFrame:
        """Read all rows for the given assets, scanning only their buckets."""
        buckets = {
            row[0]
            for row in assets_df.select(self._bucket(release)).distinct().collect()
        }
        partitions = [
            part
            for part in self._parts(release)
            if _parse_partition_bucket(part) in buckets
        ]
        return self.read(release, partitions).join(assets_df, "asset", "left_semi")

    def read_onwards(self, release: Release, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to and all later partitions in the same buckets."""
        first_by_bucket = {
            _parse_partition_bucket(part): part
            for part in sorted(self.parts_of(release, df))[::-1]
        }
        candidates = [
            part
            for part in self._parts(release)
            if _parse_partition_bucket(part) in first_by_bucket
        ]
        return self.read(
            release,
            [
                part
                for part in candidates
                if part >= first_by_bucket[_parse_partition_bucket(part)]
            ],
        )

    def parts_of(self, release: Release, df: DataFrame) -> list[str]:
        """Collect the partitions that ``df`` maps to, at most one per period and bucket."""
        return [row[0] for row in df.select(self._part(release)).distinct().collect()]

    def append(self, draft: Draft, df: DataFrame) -> None:
        """Append rows, rewriting existing data only to compact fragmented partitions."""
        self._write(draft, df, None, [])

    def replace(
        self,
        draft: Draft,
        keys_df: DataFrame,
        updates_df: DataFrame,
        retention_days: int | None = None,
    ) -> None:
        """Replace existing rows that match the staged ``keys_df`` with ``updates_df``.

        The keys must include the asset and any time column. A scan of only the key columns finds
        the affected partitions, and only those are rewritten, by copying rather than shuffling.
        Existing rows more than ``retention_days`` older than the latest are also removed. Only the
        cutoff period needs filtering; earlier periods are dropped without being read.
        """
        if not self._parts(draft):
            self.append(draft, updates_df)
            return
        can_broadcast = fits_broadcast(keys_df)
        candidates_df = self.read(draft, self.parts_of(draft, keys_df))
        matched_df = join_lookup(
            candidates_df, keys_df, keys_df.columns, "left_semi", fits=can_broadcast
        )
        if not can_broadcast:
            keys_df = matched_df = scratch.stage(
                matched_df.select(*keys_df.columns).distinct(), "matches"
            )
            can_broadcast = fits_broadcast(keys_df)
        cutoff_period, is_retained = self._retention(draft, retention_days)
        expiring_partitions = [
            part
            for part in self._parts(draft)
            if "" < _parse_partition_period(part) <= cutoff_period
        ]
        affected_partitions = sorted(
            {*self.parts_of(draft, matched_df), *expiring_partitions}
        )
        existing_df = self.read(
            draft,
            [
                part
                for part in affected_partitions
                if _parse_partition_period(part) >= cutoff_period
            ],
        )
        rebalance_df, passthrough_df = self._after_replacing(
            existing_df.filter(is_retained), keys_df, updates_df, can_broadcast
        )
        self._write(draft, rebalance_df, passthrough_df, affected_partitions)

    def merge(
        self,
        draft: Draft,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``merge_fn`` to staged updates and matching rows, then upsert and return the result."""
        if not self._parts(draft):
            self.append(draft, merged_df := merge_fn(updates_df))
            return merged_df
        candidates_df = self.read(draft, self.parts_of(draft, updates_df))
        matched_df = scratch.stage(
            join_lookup(
                candidates_df, updates_df.select(*key_cols), key_cols, "left_semi"
            ),
            "matches",
        )
        affected_partitions = self.parts_of(draft, matched_df)
        existing_df = self.read(draft, affected_partitions)
        keys_df = matched_df.select(*key_cols)
        merged_df = merge_fn(updates_df.unionByName(matched_df))
        rebalance_df, passthrough_df = self._after_replacing(
            existing_df, keys_df, merged_df, fits_broadcast(keys_df)
        )
        self._write(draft, rebalance_df, passthrough_df, affected_partitions)
        return merged_df

    def _after_replacing(
        self,
        existing_df: DataFrame,
        keys_df: DataFrame,
        updates_df: DataFrame,
        fits: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows that need rebalancing and the rows that can be copied without a shuffle.

        A shuffle join spreads each table partition across all tasks. Writing its output directly
        would create one file per task and partition, so it is rebalanced along with the new rows.
        """
        if fits:
            return updates_df, join_lookup(
                existing_df, keys_df, keys_df.columns, "left_anti", fits=True
            )
        passthrough_df, candidates_df = split_by_bloom_filter(existing_df, keys_df)
        unmatched_df = join_lookup(
            candidates_df, keys_df, keys_df.columns, "left_anti", fits=False
        )
        return (
            updates_df.to(self.schema).union(unmatched_df.to(self.schema)),
            passthrough_df,
        )

    def _retention(
        self, release: Release, retention_days: int | None
    ) -> tuple[str, Column]:
        """Return the earliest retained period and a predicate that selects the retained rows."""
        if retention_days is None:
            return "", F.lit(True)
        partitions = self._parts(release)
        latest_period = max(map(_parse_partition_period, partitions))
        latest_df = self.read(
            release,
            [
                part
                for part in partitions
                if _parse_partition_period(part) == latest_period
            ],
        )
        time_col = F.col(self.time_column)
        cutoff_df = latest_df.select(
            (F.max(time_col) - seconds_interval(retention_days * DAY)).alias(
                self.time_column
            )
        )
        cutoff_period, cutoff_seconds = cutoff_df.select(
            self._period(release), epoch_seconds(time_col)
        ).first()
        return cutoff_period, epoch_seconds(time_col) >= cutoff_seconds

    def _write(
        self,
        draft: Draft,
        rebalance_df: DataFrame,
        passthrough_df: DataFrame | None,
        partitions_to_drop: list[str],
    ) -> None:
        draft.drop_partitions(self.name, partitions_to_drop)
        output_df = self._partitioned(draft, rebalance_df).hint("rebalance", "part")
        for existing_df in (
            passthrough_df,
            draft.take_small_additions(self.name, self.schema),
        ):
            if existing_df is not None:
                output_df = output_df.union(self._partitioned(draft, existing_df))
        draft.write_partitions(self.name, output_df)

    def _parts(self, release: Release) -> list[str]:
        return list(release.manifest.tables.get(self.name, {}))

    def _bucket(self, release: Release) -> Column:
        return F.pmod(
            F.hash("asset"), F.lit(release.manifest.notes["partitioning"]["buckets"])
        )

    def _period(self, release: Release) -> Column:
        period = release.manifest.notes["partitioning"]["period"]
        day = day_of(self.time_column) if self.time_column else F.lit(None)
        return (day if period == "day" else F.trunc(day, period)).cast("string")

    def _part(self, release: Release) -> Column:
        return F.concat_ws("_", self._period(release), self._bucket(release))

    def _partitioned(self, release: Release, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn("part", self._part(release))
