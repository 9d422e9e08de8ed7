"""Linear models stored as human-readable (term, weight) tables and scored with Spark expressions."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.schemas import DOUBLE, STRING, build_schema
from keelwatch.sources.frames import create_small_df

WEIGHTS_SCHEMA = build_schema(term=STRING, weight=DOUBLE)

_INTERCEPT = "intercept"


def settled(number: float) -> float:
    """Round a fitted value to eight significant digits; the rest vary with task completion order."""
    return float(f"{number:.8g}")


def fit_weights(
    estimator: Estimator,
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
) -> DataFrame:
    """Fit a linear estimator on features that must be non-null. Empty input gives all-zero weights."""
    weights = dict.fromkeys([_INTERCEPT, *features], 0.0)
    training = examples.select(
        array_to_vector(F.array(*features.values())).alias("features"),
        label.cast("double").alias("label"),
    )
    if not training.isEmpty():
        model = estimator.fit(training)
        weights = dict(
            zip(weights, map(settled, [model.intercept, *model.coefficients.toArray()]))
        )
    return create_small_df(examples.sparkSession, list(weights.items()), WEIGHTS_SCHEMA)


def weighted_sum(weights: DataFrame, features: Mapping[str, Column]) -> Column:
    """Return a fitted model's linear predictor as a column expression."""
    coefs = dict(weights.collect())
    return sum(
        (coefs[name] * feature for name, feature in features.items()),
        F.lit(coefs[_INTERCEPT]),
    )
