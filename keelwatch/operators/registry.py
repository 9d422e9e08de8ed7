"""Lookups against manually maintained reference tables, which may have duplicates or conflicts."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.parsing import parse_strict_number
from keelwatch.operators.relational import join_lookup, with_matched_values


def get_engine_models(registry: DataFrame) -> DataFrame:
    """Return one row per registered asset, with the model from its first entry."""
    registered = registry.filter(F.col("asset").isNotNull())
    return registered.groupBy("asset").agg(F.min_by("model", "entry_id").alias("model"))


def with_model(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``model`` to per-asset totals. It is null for unregistered assets."""
    return totals.join(get_engine_models(registry), "asset", "left")


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep only the samples or alerts of registered assets."""
    return join_lookup(
        df, registry.select("asset"), ["asset"], "left_semi", salt_by="ts"
    )


def count_unregistered(
    export_counts: DataFrame, registry: DataFrame, origin: str
) -> DataFrame:
    """Aggregate export counts (asset, export_id, n_rows) for each unregistered serial number."""
    return (
        export_counts.join(registry, "asset", "left_anti")
        .groupBy(F.lit(origin).alias("origin"), "asset")
        .agg(
            F.count_distinct("export_id").alias("n_exports"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


@dataclass(frozen=True)
class Blocklist:
    """Values to replace with null, stored in the ``entry`` column.

    If a ``fleet`` expression gives each row's fleet, an entry applies only to its own ``fleet_id``.
    """

    entries: DataFrame
    fleet: Column | None = None

    @classmethod
    def named(
        cls, invalid_values: DataFrame, list_name: str, fleet: Column | None = None
    ) -> Self:
        """Build the blocklist for ``list_name``, either ``reading`` or ``alert``."""
        entries = invalid_values.filter(F.col("list_name") == list_name)
        return cls(entries.withColumnRenamed("bad_text", "entry"), fleet)

    def numbers(self) -> Self:
        """Return a copy with entries parsed as numbers, so ``-9999`` also matches ``-9999.0``."""
        number = parse_strict_number(F.col("entry"))
        return replace(self, entries=self.entries.withColumn("entry", number))

    def look_up(self, df: DataFrame, values: Column) -> DataFrame:
        """Add ``listed``, the blocklisted elements of each row's ``values`` array."""
        if self.fleet is None:
            return with_matched_values(df, values, self.entries.select("entry"))
        fleet = self.fleet.alias("fleet_id")
        fleet_values = F.transform(
            values, lambda value: F.struct(fleet, value.alias("entry"))
        )
        entries = self.entries.dropna(subset="entry").select(
            F.struct("fleet_id", "entry")
        )
        matched = with_matched_values(df, fleet_values, entries)
        return matched.withColumn("listed", F.col("listed.entry"))


def unless_listed(value: Column) -> Column:
    """Return the value, or null if ``Blocklist.look_up`` matched it."""
    return F.when(~F.array_contains("listed", value), value)
