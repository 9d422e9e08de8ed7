"""Tests for exact statistics on large groups, validated against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.operators.distributions import clip_outliers, describe
from keelwatch.operators.trends import (
    BY_ASSET,
    BY_MONTH,
    compute_band_statistics,
    compute_clipped_statistics,
)
from tests.comparing import assert_same_rows

DISTRIBUTION_EXPRS = {
    "rising": "id / 7",
    "heavy_tailed": "tan(id * 0.7390851)",
    "two_levels": "if(id % 2 = 0, 1D, 1000D)",
    "constant": "0.1D",
    "sparse": "if(id % 100000 = 5, double(id), NULL)",
}


@pytest.fixture(scope="module")
def one_group(spark):
    columns = [f"{expr} AS {name}" for name, expr in DISTRIBUTION_EXPRS.items()]
    return spark.range(0, 200_000, 1, 40).selectExpr(
        "string(NULL) AS asset", "id AS ts", *columns
    )


def test_medians_are_exact(one_group):
    stats_df = describe(one_group, [["asset"]], list(DISTRIBUTION_EXPRS))
    actual = {row.parameter: row for row in stats_df.collect()}
    for name, values in (
        one_group.select(*DISTRIBUTION_EXPRS).toArrow().to_pandas().items()
    ):
        assert (actual[name].median, actual[name].n) == (
            values.median(),
            values.count(),
        )


def test_sigma_clipping_iterates_until_no_outliers_remain(one_group):
    clipped_df = clip_outliers(one_group, ["asset"], list(DISTRIBUTION_EXPRS))
    actual = {row.parameter: row[2:] for row in clipped_df.collect()}
    for name, values in (
        one_group.select(*DISTRIBUTION_EXPRS).toArrow().to_pandas().items()
    ):
        inliers, iterations = values.dropna(), 0
        while not (
            is_inlier := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-6
        ).all():
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        expected = (
            len(inliers),
            values.count() - len(inliers),
            inliers.mean(),
            inliers.std(),
            iterations,
        )
        assert actual[name] == pytest.approx(expected, abs=1e-9)


def test_clipping_small_groups_shuffles_samples_once(many_engines, shuffled_bytes):
    clipped_df = compute_clipped_statistics(many_engines)
    actual = clipped_df.toArrow().to_pandas()
    assert (actual.n_kept + actual.n_removed).sum() == 12 * 60_000
    assert shuffled_bytes() < 100 * 60_000


@pytest.fixture(scope="module")
def uneven_groups(spark):
    asset_expr = (
        "CASE WHEN id < 3000 THEN NULL ELSE string(int(log2(id - 2999))) END AS asset"
    )
    columns = [f"{expr} AS {name}" for name, expr in DISTRIBUTION_EXPRS.items()]
    return spark.range(0, 5000, 1, 4).selectExpr(
        asset_expr, "id % 7 AS band", "id AS ts", *columns
    )


def test_clipping_is_independent_of_large_group_threshold(uneven_groups, monkeypatch):
    expected = clip_outliers(
        uneven_groups, ["asset"], list(DISTRIBUTION_EXPRS)
    ).toArrow()
    assert max(expected["rounds"].to_pylist()) > 3
    monkeypatch.setattr("keelwatch.operators.distributions._LANE_ROWS", 200)
    assert_same_rows(
        clip_outliers(uneven_groups, ["asset"], list(DISTRIBUTION_EXPRS)), expected
    )


def test_band_statistics_shuffle_samples_once_for_all_grains(
    many_engines, shuffled_bytes
):
    stats_df = compute_band_statistics(many_engines, [BY_ASSET, BY_MONTH])
    assert shuffled_bytes() < 100 * 60_000
    assert stats_df.toArrow().to_pandas().n.sum() == 2 * 12 * 60_000


@pytest.mark.parametrize(
    "grains", [[["asset"], ["asset", "band"]], [["asset"], ["band"]]]
)
def test_statistics_are_exact_for_groups_split_across_partitions(
    uneven_groups, monkeypatch, grains
):
    monkeypatch.setattr("keelwatch.operators.distributions._LANE_ROWS", 200)
    monkeypatch.setattr("keelwatch.operators.relational._TASK_ROWS", 700)
    readings = uneven_groups.unpivot(
        ["asset", "band"], list(DISTRIBUTION_EXPRS), "parameter", "x"
    )
    agg_functions = {
        "mean": F.avg,
        "median": F.median,
        "stddev": F.std,
        "n": F.count,
        "total": F.sum,
    }
    agg_exprs = [function("x").alias(name) for name, function in agg_functions.items()]
    first_grain_df, second_grain_df = (
        readings.groupBy(*grain, "parameter").agg(*agg_exprs) for grain in grains
    )
    actual = describe(uneven_groups, grains, list(DISTRIBUTION_EXPRS))
    assert_same_rows(
        actual,
        first_grain_df.unionByName(second_grain_df, True)
        .select(*actual.columns)
        .toArrow(),
    )
