"""Channels that are computed rather than logged. Supplied values always take precedence."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.channels import EXHAUST_PORTS, SUPPLIED_SPREAD
from keelwatch.functions.engine import exhaust_bank_diff, spread
from keelwatch.operators.relational import join_lookup


@dataclass(frozen=True)
class DerivedChannel:
    """A channel computed from a sample's channels and ``extras``, optionally limited to ``assets``.

    If ``name`` is an existing column, the formula fills its nulls. Otherwise the value is added to
    the ``extras`` map. For many ``assets``, prefer a single-column DataFrame to a list.
    """

    name: str
    formula: Column
    assets: list[str] | DataFrame | None = None

    def apply(self, samples: DataFrame) -> DataFrame:
        """Fill this channel's missing values using the formula."""
        if isinstance(self.assets, DataFrame):
            asset_lookup = (
                self.assets.toDF("asset")
                .distinct()
                .withColumn("is_listed", F.lit(True))
            )
            flagged = join_lookup(
                samples, asset_lookup, ["asset"], "left", salt_by="ts"
            )
            conditional_channel = DerivedChannel(
                self.name, F.when(F.col("is_listed"), self.formula)
            )
            return conditional_channel.apply(flagged).select(*samples.columns)
        value = self.formula.cast("double")
        if self.assets is not None:
            value = F.when(F.col("asset").isin(self.assets), value)
        if self.name in samples.columns:
            return samples.withColumn(self.name, F.coalesce(self.name, value))
        should_fill = value.isNotNull() & ~F.map_contains_key("extras", self.name)
        filled = F.map_concat("extras", F.create_map(F.lit(self.name), value))
        return samples.withColumn(
            "extras", F.when(should_fill, filled).otherwise(F.col("extras"))
        )


def attach_channel(samples: DataFrame, name: str, values: DataFrame) -> DataFrame:
    """Fill a channel from (asset, ts, value) rows, which must be unique on (asset, ts).

    Use this for values computed from more than one sample.
    """
    joined = samples.join(
        values.select("asset", "ts", "value"), ["asset", "ts"], "left"
    )
    return DerivedChannel(name, F.col("value")).apply(joined).select(*samples.columns)


def port_temperatures() -> Column:
    """Return a sample's exhaust port readings as an array."""
    ports = F.map_filter(
        "extras", lambda channel, _: channel.isin(*EXHAUST_PORTS.values())
    )
    return F.map_values(ports)


def with_cylinder_spread(samples: DataFrame) -> DataFrame:
    """Add ``cyl_spread``: the logged spread, or else the hottest exhaust port minus the coldest."""
    supplied = samples.withColumn("cyl_spread", F.col("extras")[SUPPLIED_SPREAD])
    return DerivedChannel("cyl_spread", spread(port_temperatures())).apply(supplied)


def with_exhaust_diff(samples: DataFrame) -> DataFrame:
    """Add ``exh_diff``, the temperature difference between the two exhaust banks."""
    return samples.withColumn("exh_diff", exhaust_bank_diff())
