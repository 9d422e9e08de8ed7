"""Validate fits against NumPy, sketches against their error bounds, and models on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from keelwatch.models.anomaly import SCORED_CHANNELS
from keelwatch.models.modes import MODE_CHANNELS
from keelwatch.models.risk import build_risk_examples
from keelwatch.models.useful_life import estimate_useful_life
from keelwatch.queries import alerts, models, sql, trends
from keelwatch.sources.tables import FleetTables
from tests.builders import (
    parse_ts,
    read_input_tables,
    collect_sorted_rows,
    write_input_tables,
)
from tests.comparing import assert_same_rows, run_sql

START = parse_ts("2024-01-01")


def query_to_pandas(input_dir, statement):
    return run_sql(input_dir, sql.expand_includes(statement)).to_pandas()


def build_running_sample(asset, hour, **channels):
    return {
        "asset": asset,
        "ts": START + timedelta(hours=hour),
        "rpm": 900.0,
        **channels,
    }


def test_fuel_curves_match_least_squares_fit(spark, awkward_fleet):
    actual = {
        row.asset: row[1:]
        for row in models.fuel_curve_fit(spark, awkward_fleet).collect()
    }
    samples = query_to_pandas(
        awkward_fleet,
        "SELECT asset, ts, load_pct, fuel_rate FROM engine_history WHERE rpm > 0",
    )
    assert set(actual) == set(samples.dropna().asset)
    for asset, group in samples.dropna().groupby("asset"):
        slope, intercept = np.polyfit(group.load_pct, group.fuel_rate, 1)
        mse = np.mean((group.fuel_rate - intercept - slope * group.load_pct) ** 2)
        r2 = 1 - mse / group.fuel_rate.var(ddof=0)
        assert actual[asset] == pytest.approx(
            (len(group), intercept, slope, mse**0.5, r2), abs=1e-8
        )


def test_wear_rates_match_least_squares_fit(spark, fleet):
    actual = {
        row[:2]: row[2:] for row in models.parameter_wear_rates(spark, fleet).collect()
    }
    readings = query_to_pandas(
        fleet, "FROM {{parameter_readings}} WHERE rpm > 0"
    ).dropna()
    for key, group in readings.groupby(["asset", "parameter"]):
        days = (group.ts - START).dt.total_seconds() / 86400
        if len(group) >= 30 and days.max() - days.min() >= 7:
            design_matrix = np.column_stack([np.ones(len(group)), days, group.load_pct])
            coefficients = np.linalg.lstsq(design_matrix, group.reading)[0]
            assert actual.pop(key) == pytest.approx(
                (len(group), *coefficients), abs=1e-7
            )
    assert not actual


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, fleet):
    actual = (
        models.sample_anomaly_scores(spark, fleet)
        .toPandas()
        .set_index(["asset", "ts"])
        .score
    )
    samples = query_to_pandas(
        fleet, "FROM engine_history WHERE rpm > 0 AND ts IS NOT NULL"
    )
    expected = []
    complete_samples = samples.set_index(["asset", "ts"])[
        list(SCORED_CHANNELS)
    ].dropna()
    for _, group in complete_samples.groupby("asset"):
        if len(group) >= 30:
            centred = group - group.mean()
            expected.append(
                (centred * (centred.to_numpy() @ np.linalg.inv(group.cov()))).sum(
                    axis=1
                )
            )
    assert actual.sort_index().to_numpy() == pytest.approx(
        pd.concat(expected).sort_index().to_numpy()
    )


def test_degenerate_inputs_yield_nulls_and_perfect_fits_have_zero_error(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    samples = []
    for day in range(40):
        noise = dict(zip(SCORED_CHANNELS, rng.uniform(0, 100, 5)))
        samples += [
            build_running_sample("steady load", day * 24, **noise | {"load_pct": 0.1}),
            build_running_sample("steady fuel", day * 24, **noise | {"fuel_rate": 0.1}),
            build_running_sample(
                "in step",
                day * 24,
                **noise | {"load_pct": day * 0.7, "fuel_rate": 5 + day * 70.0},
            ),
        ]
    input_dir = write_input_tables(tmp_path, engine_history=samples)
    curves = {
        row.asset: row[2:] for row in models.fuel_curve_fit(spark, input_dir).collect()
    }
    assert curves == {
        "steady fuel": pytest.approx((0.1, 0, 0, None), abs=1e-9),
        "in step": pytest.approx((5, 100, 0, 1), abs=1e-9),
    }
    null_rates_df = models.parameter_wear_rates(spark, input_dir).where(
        "parameter = 'exh_l' AND per_day IS NULL"
    )
    assert collect_sorted_rows(null_rates_df, "asset", "intercept") == [
        ("in step", None),
        ("steady load", None),
    ]
    assert (
        collect_sorted_rows(models.sample_anomaly_scores(spark, input_dir), "score")
        == [(None,)] * 120
    )


@pytest.mark.parametrize(
    ("query", "source", "error"),
    [
        (trends.approx_baseline_quantiles, "{{parameter_readings}} WHERE true", 0.01),
        (
            trends.approx_model_limits,
            """{{parameter_readings}} JOIN {{engine_models}} USING (asset)
            WHERE rpm > 0 AND load_pct IS NOT NULL AND model IS NOT NULL""",
            0.001,
        ),
    ],
    ids=["baselines", "model limits"],
)
def test_approx_percentiles_stay_within_rank_error_bound(
    spark, fleet, query, source, error
):
    result_df = query(spark, fleet)
    groups_sql = (
        f"SELECT {', '.join(result_df.columns[:3])}, list(reading) FROM {source}"
    )
    reference_table = run_sql(
        fleet, sql.expand_includes(f"{groups_sql} AND reading IS NOT NULL GROUP BY ALL")
    )
    readings = {
        tuple(key): np.array(values)
        for *key, values in map(dict.values, reference_table.to_pylist())
    }
    for row in result_df.collect():
        values = readings.pop(row[:3])
        assert row.n == len(values)
        for column in result_df.columns[4:]:
            quantile = int(column[1:]) / 100
            estimate = row[column]
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + error
            assert np.mean(values <= estimate) >= quantile - error
    assert not readings


def test_approx_engines_per_alert_counts_distinct_engines(spark, tmp_path):
    engine_ids_by_day = {
        "2024-01-31": range(20_000),
        "2024-03-01": range(15_000, 30_000),
        "2024-04-01": range(3),
    }
    rows = [
        (f"E{i}", parse_ts(day), None, None, "E1")
        for day, engine_ids in engine_ids_by_day.items()
        for i in engine_ids
    ]
    input_dir = write_input_tables(
        tmp_path, stored_alerts=[*rows, ("untimed", None, None, None, "E1")]
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            alerts.approx_engines_per_alert(spark, input_dir)
        )
    ]
    expected = [(20_000, 20_000, 20_000), (15_000, 15_000, 30_000), (3, 3, 30_000)]
    assert np.array(actual) == pytest.approx(np.array(expected), rel=0.03)


def test_exhaust_model_beats_mean_baseline_without_label_leakage(
    spark, fleet, tmp_path
):
    scored_df = models.exhaust_temp_model(spark, fleet)
    predictions = scored_df.toPandas()
    train_mean = query_to_pandas(
        fleet, "FROM engine_history WHERE rpm > 0 AND ts < '2024-08-01'"
    ).exh_l.mean()
    assert np.mean(
        (predictions.exh_l - predictions.predicted) ** 2
    ) < 0.2**2 * np.mean((predictions.exh_l - train_mean) ** 2)

    history = read_input_tables(fleet)["engine_history"][::-1]
    for sample in history:
        if sample["exh_l"] and sample["ts"] and sample["ts"] >= parse_ts("2024-08-01"):
            sample["exh_l"] += 500
    history.append(
        build_running_sample(
            "unseen", 6000, load_pct=50.0, inlet_air_temp=30.0, exh_l=0.0
        )
    )
    modified_dir = write_input_tables(tmp_path, engine_history=history)
    rescored_df = models.exhaust_temp_model(spark, modified_dir).drop("exh_l")
    assert_same_rows(rescored_df.where("asset != 'unseen'"), scored_df.drop("exh_l"))
    assert 250 < rescored_df.where("asset = 'unseen'").first().predicted < 500


def test_operating_mode_clusters_are_compact_ordered_and_deterministic(
    spark, fleet, tmp_path
):
    modes_df = models.operating_modes(spark, fleet)
    samples = query_to_pandas(fleet, "FROM engine_history").dropna(
        subset=["ts", *MODE_CHANNELS]
    )
    samples = samples.merge(
        modes_df.toPandas(), on=["asset", "ts"], how="outer", validate="1:1"
    )
    points = samples[list(MODE_CHANNELS)]
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(samples.mode_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.load_pct.is_monotonic_increasing
    )
    assert np.mean(squared_distances.argmin(axis=1) == samples.mode_no) >= 0.99
    assert (
        squared_distances[samples.index, samples.mode_no].sum()
        <= 0.15 * (points**2).sum().sum()
    )

    reversed_dir = write_input_tables(
        tmp_path, engine_history=read_input_tables(fleet)["engine_history"][::-1]
    )
    assert_same_rows(models.operating_modes(spark, reversed_dir), modes_df)


@pytest.mark.parametrize("loads", [[1.0, 1.01, 1.02, 1.03, 90.0], [1.0, 2.0]])
def test_low_cardinality_input_yields_one_mode_per_distinct_point(
    spark, tmp_path, loads
):
    samples = [
        build_running_sample(str(i), hour, load_pct=load, fuel_rate=0.1, exh_l=300.0)
        for i, load in enumerate(loads)
        for hour in range(3)
    ]
    modes_df = models.operating_modes(
        spark, write_input_tables(tmp_path, engine_history=samples)
    )
    assert set(collect_sorted_rows(modes_df, "asset", "mode_no")) == {
        (str(i), i) for i in range(len(loads))
    }


def test_alert_risk_meets_auc_threshold_on_held_out_days(spark, fleet):
    scored_df = models.alert_risk_model(spark, fleet)
    labels_sql = """
        SELECT DISTINCT asset, ts::DATE AS sample_date, EXISTS (
            FROM stored_alerts a
            WHERE a.asset = h.asset AND severity = 'High'
              AND a.ts::DATE - h.ts::DATE BETWEEN 1 AND 7
        ) AS had_alert
        FROM engine_history h WHERE ts::DATE BETWEEN '2024-08-01' AND '2024-09-23'
    """
    assert_same_rows(scored_df.drop("risk"), run_sql(fleet, labels_sql))
    predictions = scored_df.toPandas()
    assert predictions.risk.between(0, 1).all()
    positive_scores = predictions.risk[predictions.had_alert].values
    negative_scores = predictions.risk[~predictions.had_alert].values
    assert np.mean(positive_scores[:, None] > negative_scores) > 0.8


def test_risk_features_do_not_leak_future_data(spark, awkward_fleet):
    tables = FleetTables(spark, awkward_fleet)
    history_df = tables["engine_history"]
    alerts_df = tables["stored_alerts"]
    before_cutoff = "to_date(ts) < '2024-04-01'"
    assert_same_rows(
        build_risk_examples(history_df, alerts_df)
        .where("sample_date < '2024-04-01'")
        .drop("had_alert"),
        build_risk_examples(
            history_df.where(before_cutoff), alerts_df.where(before_cutoff)
        ).drop("had_alert"),
    )


def test_risk_is_zero_for_fleet_without_alerts(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        engine_history=[build_running_sample("A", 0), build_running_sample("A", 5500)],
    )
    assert collect_sorted_rows(
        models.alert_risk_model(spark, input_dir), "had_alert", "risk"
    ) == [(False, 0)]


def test_useful_life_predicts_when_drift_exceeds_tolerance(spark, tmp_path):
    def simulate_coolant_temp(asset, day):
        return 80 + 0.04 * max(day - 100, 0) * (asset in ("creeping", "repaired"))

    assets = ["creeping", "repaired", "healthy", "faulty"]
    history = [
        build_running_sample(
            asset, 24 * day + hour, smh=10.0 * day + hour, load_pct=50.0
        )
        | {"coolant_temp": simulate_coolant_temp(asset, day)}
        for asset in assets
        for day in range(200)
        for hour in (0, 10)
    ]
    input_dir = write_input_tables(
        tmp_path,
        engine_history=history,
        stored_alerts=[
            ("faulty", START + timedelta(d), None, None, "E1", "High")
            for d in range(0, 200, 10)
        ],
        service_records=[
            (1, "repaired", "Cooler", None, None, (START + timedelta(197)).date())
        ],
        asset_registry=[
            (entry_id, asset, asset) for entry_id, asset in enumerate(assets)
        ],
    )
    estimates = {
        row.asset: row
        for row in models.remaining_useful_life(spark, input_dir).collect()
    }

    baseline = np.mean([simulate_coolant_temp("creeping", day) for day in range(200)])
    failure_day = next(
        day
        for day in range(200, 999)
        if simulate_coolant_temp("creeping", day) > 1.1 * baseline
    )
    assert estimates["creeping"].limited_by == "coolant_temp"
    assert estimates["creeping"].remaining_days == pytest.approx(
        failure_day - 199, abs=1
    )
    assert estimates["faulty"].limited_by == "alerts"
    assert estimates["faulty"].remaining_hours == pytest.approx(
        10 * estimates["faulty"].remaining_days
    )
    assert estimates["faulty"].remaining_days < 20 < estimates["healthy"].remaining_days
    assert (
        estimates["healthy"].days_by_drift is None
        and estimates["repaired"].days_by_drift is None
    )


def test_shorter_useful_life_predicts_earlier_severe_alerts(spark, large_fleet):
    tables = FleetTables(spark, large_fleet)
    severe_alerts = query_to_pandas(
        large_fleet, "FROM stored_alerts WHERE severity = 'High'"
    )
    failed_estimates, healthy_estimates = [], []
    # Faults cluster in time, so a single cutoff may leave too few for a reliable evaluation.
    for cutoff in (
        "2024-04-15",
        "2024-05-15",
        "2024-06-15",
        "2024-07-10",
        "2024-08-01",
        "2024-08-28",
    ):
        before_cutoff = f"to_date(ts) < '{cutoff}'"
        history_df, alerts_df = (
            tables[t].where(before_cutoff) for t in ("engine_history", "stored_alerts")
        )
        estimates_df = estimate_useful_life(
            history_df, alerts_df, tables["service_records"], tables["asset_registry"]
        )
        failed_assets = set(
            severe_alerts.asset[
                (severe_alerts.ts - parse_ts(cutoff)).dt.days.between(0, 9)
            ]
        )
        for engine in estimates_df.where(
            f"as_of >= date_sub('{cutoff}', 12)"
        ).collect():
            (
                failed_estimates if engine.asset in failed_assets else healthy_estimates
            ).append(engine.remaining_days)
    assert np.mean(np.less.outer(failed_estimates, healthy_estimates)) > 0.65
