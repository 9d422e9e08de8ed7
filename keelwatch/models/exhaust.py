"""Predict exhaust temperature from an engine's operating conditions."""

from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.models.linear import WEIGHTS_SCHEMA, fit_weights, weighted_sum
from keelwatch.operators.relational import join_lookup
from keelwatch.operators.trends import get_running_samples
from keelwatch.schemas import DOUBLE, STRING, build_schema
from keelwatch.sinks.destination import Draft, Release

_OFFSETS_SCHEMA = build_schema(asset=STRING, offset=DOUBLE)
# Shrink each asset's offset toward zero by adding this many pseudo-samples with zero residual.
_PRIOR_SAMPLES = 5


def _feature_columns() -> dict[str, Column]:
    load = F.col("load_pct")
    return {
        "load_pct": load,
        "load_pct_squared": load * load,
        "rpm": F.col("rpm"),
        "inlet_air_temp": F.col("inlet_air_temp"),
    }


def select_exhaust_samples(history: DataFrame) -> DataFrame:
    """Select running samples with non-null features and left exhaust temperature."""
    return get_running_samples(history).dropna(subset=["inlet_air_temp", "exh_l"])


class ExhaustModel(NamedTuple):
    """A fleet-wide exhaust temperature regression with a per-engine offset."""

    weights: DataFrame
    offsets: DataFrame

    @classmethod
    def fit(cls, samples: DataFrame) -> "ExhaustModel":
        """Fit the regression in one pass over the exhaust samples and the offsets in a second."""
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        weights = fit_weights(estimator, samples, _feature_columns(), F.col("exh_l"))
        residual = F.col("exh_l") - weighted_sum(weights, _feature_columns())
        offset = F.round(F.sum(residual) / (F.count("*") + _PRIOR_SAMPLES), 4)
        return cls(weights, samples.groupBy("asset").agg(offset.alias("offset")))

    @classmethod
    def load(cls, release: Release) -> "ExhaustModel":
        """Load the model from a release."""
        return cls(
            release.table("exhaust_weights", WEIGHTS_SCHEMA),
            release.table("exhaust_offsets", _OFFSETS_SCHEMA),
        )

    def save(self, draft: Draft) -> None:
        """Write the model to a draft release."""
        draft.write_table("exhaust_weights", self.weights)
        draft.write_table("exhaust_offsets", self.offsets)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen engines fall back to the fleet-wide prediction."""
        predicted = weighted_sum(self.weights, _feature_columns()) + F.zeroifnull(
            "offset"
        )
        joined = join_lookup(samples, self.offsets, ["asset"], "left", salt_by="ts")
        return joined.select(*samples.columns, predicted.alias("predicted"))
