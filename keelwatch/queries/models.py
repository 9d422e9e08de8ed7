"""Regression and ML model queries. Trained models are published, then reloaded for scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.clock import day_of
from keelwatch.models import fits
from keelwatch.models.anomaly import compute_anomaly_scores
from keelwatch.models.exhaust import ExhaustModel, select_exhaust_samples
from keelwatch.models.modes import OperatingModes, select_mode_samples
from keelwatch.models.risk import HORIZON_DAYS, RiskModel, build_risk_examples
from keelwatch.models.useful_life import estimate_useful_life
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables

# Models train on data before this date and score data on or after it.
SCORE_FROM = date(2024, 8, 1)


def fuel_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each engine's fuel rate against load, for engine comparison and fuel budgeting.

    Uses linear least squares on running samples. Engines observed at only one load get no fit.
    """
    return fits.fit_fuel_curves(FleetTables(spark, folder)["engine_history"])


def parameter_wear_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the drift rate per engine and parameter, controlling for load.

    Time is measured in days since 2024-01-01. A fit requires 30 running readings spanning a week,
    and is null if load is constant or collinear with time.
    """
    return fits.fit_wear_rates(FleetTables(spark, folder)["engine_history"])


def sample_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score for each sample, relative to its engine.

    The score is a squared Mahalanobis distance over five channels, so it averages about 5. Engines
    with fewer than 30 complete running samples are excluded.
    """
    return compute_anomaly_scores(FleetTables(spark, folder)["engine_history"])


def exhaust_temp_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Return actual and predicted exhaust temperatures, to identify engines running hot.

    The model predicts left-bank temperature from load, speed, inlet air and engine ID. It trains on
    samples before ``score_from`` and scores the rest.
    """
    samples = select_exhaust_samples(FleetTables(spark, folder)["engine_history"])
    in_scoring_period = day_of("ts") >= score_from
    destination = Destination(spark, output)
    with destination.publishing() as draft:
        ExhaustModel.fit(samples.filter(~in_scoring_period)).save(draft)
    predictions = ExhaustModel.load(destination.current()).predict(
        samples.filter(in_scoring_period)
    )
    return predictions.select("asset", "ts", "exh_l", "predicted")


def operating_modes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each sample to one of five operating modes fitted on the whole fleet.

    Modes are clusters of load, speed, fuel rate and exhaust temperature, numbered from 0 in
    ascending order of load.
    """
    samples = select_mode_samples(FleetTables(spark, folder)["engine_history"])
    destination = Destination(spark, output)
    with destination.publishing() as draft:
        OperatingModes.fit(samples).save(draft)
    model = OperatingModes.load(destination.current())
    return model.assign(samples).select("asset", "ts", "mode_no")


def alert_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    score_from: date = SCORE_FROM,
    score_until: date = date(2024, 9, 23),
) -> DataFrame:
    """Predict each engine's daily risk of a severe alert within a week, with the actual outcome.

    To avoid label leakage, training ends early enough that no label window overlaps the scoring
    period.
    """
    tables = FleetTables(spark, folder)
    examples = scratch.stage(
        build_risk_examples(tables["engine_history"], tables["stored_alerts"]),
        "risk-cases",
    )
    sample_date = F.col("sample_date")
    destination = Destination(spark, output)
    with destination.publishing() as draft:
        RiskModel.fit(
            examples.filter(sample_date < score_from - timedelta(HORIZON_DAYS))
        ).save(draft)
    model = RiskModel.load(destination.current())
    predictions = model.predict(
        examples.filter(sample_date.between(score_from, score_until))
    )
    return predictions.select("asset", "sample_date", "had_alert", "risk")


def remaining_useful_life(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each engine's remaining useful life from drift, alerts and usage."""
    tables = FleetTables(spark, folder)
    return estimate_useful_life(
        tables["engine_history"],
        tables["stored_alerts"],
        tables["service_records"],
        tables["asset_registry"],
    )
