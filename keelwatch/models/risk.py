"""Predict the probability that an engine raises a severe alert within the next week."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import day_of
from keelwatch.functions.engine import is_running
from keelwatch.models.linear import WEIGHTS_SCHEMA, fit_weights, settled, weighted_sum
from keelwatch.operators.alerts import is_severe
from keelwatch.operators.relational import named
from keelwatch.operators.timeline import drop_null_timestamps
from keelwatch.operators.trends import prepare_trend_samples
from keelwatch.schemas import DOUBLE, STRING, build_schema
from keelwatch.sinks.destination import Draft, Release
from keelwatch.sources.frames import create_small_df

HORIZON_DAYS = 7

_RISK_CHANNELS = ("load_pct", "coolant_temp", "oil_press", "oil_temp", "exh_diff")
_FEATURES = (
    "alerts_in_week",
    "severe_in_week",
    "severe_in_month",
    *(
        f"{channel}_{suffix}"
        for channel in _RISK_CHANNELS
        for suffix in ("recent", "excess")
    ),
)
_FILL_VALUES_SCHEMA = build_schema(input=STRING, usual=DOUBLE)


def build_risk_examples(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one example, labelled by ``had_alert``, per asset and day with samples.

    Features only use data available by the end of that day.
    """
    keys = ["asset", day_of("ts").alias("sample_date")]
    means = {
        channel: F.avg(F.when(is_running(), F.col(channel)))
        for channel in _RISK_CHANNELS
    }
    counts = {"n_alerts": F.count("*"), "n_severe": F.count_if(is_severe())}
    grouped_samples = prepare_trend_samples(history).groupBy(*keys)
    daily_readings = grouped_samples.agg(F.count("*").alias("n_samples"), *named(means))
    daily_alerts = drop_null_timestamps(alerts).groupBy(*keys).agg(*named(counts))
    day_window = Window.partitionBy("asset").orderBy("day_no")

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return F.zeroifnull(F.sum(column).over(day_window.rangeBetween(start, end)))

    features = {
        "alerts_in_week": F.log1p(rolling_sum("n_alerts", -6, 0)),
        "severe_in_week": F.log1p(rolling_sum("n_severe", -6, 0)),
        "severe_in_month": F.log1p(rolling_sum("n_severe", -29, 0)),
    }
    for channel in _RISK_CHANNELS:
        recent_mean = F.avg(channel).over(day_window.rangeBetween(-2, 0))
        baseline = F.avg(channel).over(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        features |= {
            f"{channel}_recent": recent_mean,
            f"{channel}_excess": recent_mean - baseline,
        }
    return (
        daily_readings.join(daily_alerts, ["asset", "sample_date"], "full")
        .withColumn("day_no", F.unix_date("sample_date"))
        .withColumns(
            features | {"had_alert": rolling_sum("n_severe", 1, HORIZON_DAYS) > 0}
        )
        .filter(F.col("n_samples") > 0)
        .select("asset", "sample_date", "had_alert", *_FEATURES)
    )


def _impute_features(fill_values_df: DataFrame) -> dict[str, Column]:
    fill_values = dict(fill_values_df.collect())
    return {name: F.coalesce(name, F.lit(fill_values[name])) for name in _FEATURES}


class RiskModel(NamedTuple):
    """Logistic regression weights and the fill values used to impute missing features."""

    weights: DataFrame
    usual_values: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "RiskModel":
        """Fit the model. Each example's one-week label window must be fully observed."""
        means = examples.agg(
            *named({name: F.zeroifnull(F.avg(name)) for name in _FEATURES})
        ).first()
        fill_values = create_small_df(
            examples.sparkSession,
            [*zip(_FEATURES, map(settled, means))],
            _FILL_VALUES_SCHEMA,
        )
        estimator = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4)
        return cls(
            fit_weights(
                estimator, examples, _impute_features(fill_values), F.col("had_alert")
            ),
            fill_values,
        )

    @classmethod
    def load(cls, release: Release) -> "RiskModel":
        """Load the model from a release."""
        return cls(
            release.table("risk_weights", WEIGHTS_SCHEMA),
            release.table("risk_inputs", _FILL_VALUES_SCHEMA),
        )

    def save(self, draft: Draft) -> None:
        """Write the model to a draft release."""
        draft.write_table("risk_weights", self.weights)
        draft.write_table("risk_inputs", self.usual_values)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a severe alert within the horizon."""
        log_odds = weighted_sum(self.weights, _impute_features(self.usual_values))
        return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))
