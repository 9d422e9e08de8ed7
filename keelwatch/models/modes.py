"""Identify the fleet's operating modes with k-means on standardised channels.

Spark's k-means initialisation depends on partitioning, so the same rows in a different file layout
produce different modes. This implementation initialises from a coarse grid aggregated over all rows,
which makes the modes reproducible and needs only a few refinement passes over the data.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelwatch import scratch
from keelwatch.models.linear import settled
from keelwatch.operators.relational import select_non_null
from keelwatch.schemas import DOUBLE, STRING, build_schema
from keelwatch.sinks.destination import Draft, Release
from keelwatch.sources.frames import create_small_df

MODE_CHANNELS = ("load_pct", "rpm", "fuel_rate", "exh_l")

_MODEL_SCHEMA = build_schema(
    channel=STRING, mean=DOUBLE, scale=DOUBLE, centres=ArrayType(DOUBLE)
)
# Cells are 0.5 standard deviations wide, clamped at +/-4, so any input has at most 17**4 cells.
_CELLS_PER_DEVIATION, _OUTERMOST_CELL = 2, 8
# K-means has converged when a centre update reassigns at most this fraction of rows.
_CONVERGENCE_FRACTION = 0.005
_DECIMALS = 9


def select_mode_samples(history: DataFrame) -> DataFrame:
    """Select samples with a non-null asset, timestamp and clustering channels."""
    return select_non_null(history, "asset", "ts", *MODE_CHANNELS)


def _cluster_cells(cells: np.ndarray, weights: np.ndarray, n_modes: int) -> np.ndarray:
    """Return the best centres from several seeded k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centres) < n_modes and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(30):
            assignments = squared_distances(centres).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            centres = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        return centres.round(_DECIMALS)

    return min(
        (run_kmeans() for _ in range(8)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


@dataclass(frozen=True)
class OperatingModes:
    """K-means model with per-channel scaling and one row of standardised ``centres`` per mode."""

    means: list[float]
    scales: list[float]
    centres: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, n_modes: int = 5) -> "OperatingModes":
        """Fit the scaling and cluster centres, numbering the modes by ascending load."""
        samples = scratch.stage(samples.select(*MODE_CHANNELS), "mode-points")
        means, scales = samples.agg(
            F.array(*(F.zeroifnull(F.avg(c)) for c in MODE_CHANNELS)),
            F.array(
                *(
                    F.when(F.min(c) < F.max(c), F.stddev(c)).otherwise(1.0)
                    for c in MODE_CHANNELS
                )
            ),
        ).first()
        origin = np.zeros((1, len(MODE_CHANNELS)))
        model = cls([*map(settled, means)], [*map(settled, scales)], origin)
        grid = model._grid(samples)
        if not len(grid):
            return model
        initial_centres = _cluster_cells(grid[:, 1:], grid[:, 0], n_modes)
        return replace(model, centres=initial_centres)._refine(samples, n_modes)

    @classmethod
    def load(cls, release: Release) -> "OperatingModes":
        """Load the model from a release."""
        saved = {
            row.channel: row[1:]
            for row in release.table("operating_modes", _MODEL_SCHEMA).collect()
        }
        means, scales, centres = zip(*(saved[channel] for channel in MODE_CHANNELS))
        return cls(list(means), list(scales), np.array(centres).T)

    def save(self, draft: Draft) -> None:
        """Write the scaling and centres to a draft release, one row per channel."""
        rows = list(
            zip(MODE_CHANNELS, self.means, self.scales, self.centres.T.tolist())
        )
        draft.write_table(
            "operating_modes", create_small_df(draft.spark, rows, _MODEL_SCHEMA)
        )

    def assign(self, samples: DataFrame) -> DataFrame:
        """Add a ``mode_no`` column with the index of the nearest centre."""
        return samples.withColumn("mode_no", self._nearest())

    def _axes(self) -> list[str]:
        return [
            f"({c} - {m}D) / {s}D"
            for c, m, s in zip(MODE_CHANNELS, self.means, self.scales)
        ]

    def _point(self) -> list[Column]:
        return [F.expr(feature) for feature in self._axes()]

    def _distances(self) -> Column:
        """Return an array column of squared distances from a sample to each centre."""
        distance_exprs = [
            " + ".join(
                f"pow({feature} - {coord}D, 2)"
                for feature, coord in zip(self._axes(), centre)
            )
            for centre in self.centres.tolist()
        ]
        return F.expr(f"array({', '.join(distance_exprs)})")

    def _nearest(self) -> Column:
        distances = self._distances()
        return F.array_position(distances, F.array_min(distances)).cast("int") - 1

    def _grid(self, samples: DataFrame) -> np.ndarray:
        """Return the row count and centroid of each non-empty grid cell."""
        features = self._point()
        bound = F.lit(_OUTERMOST_CELL)
        cell_keys = [
            F.greatest(-bound, F.least(bound, F.floor(x * _CELLS_PER_DEVIATION)))
            for x in features
        ]
        cells = (
            samples.groupBy(*cell_keys)
            .agg(F.count("*"), *map(F.avg, features))
            .collect()
        )
        return np.array([row[len(cell_keys) :] for row in sorted(cells)]).round(
            _DECIMALS
        )

    def _refine(self, samples: DataFrame, n_modes: int) -> "OperatingModes":
        """Run Lloyd's algorithm on all rows until convergence, with one aggregation per iteration."""
        features = self._point()
        model = self
        previous = None
        while True:
            is_reassigned = F.col("mode_no") != (previous or model)._nearest()
            clusters = model.assign(samples).groupBy("mode_no")
            stats = np.array(
                sorted(
                    clusters.agg(
                        F.count("*"), F.count_if(is_reassigned), *map(F.avg, features)
                    ).collect()
                )
            )
            centres = stats[:, 3:].round(_DECIMALS)
            if len(centres) < n_modes and (outlier := model._farthest(samples)):
                model = replace(model, centres=np.vstack([centres, outlier]))
                previous = None
            elif (
                previous
                and stats[:, 2].sum() <= _CONVERGENCE_FRACTION * stats[:, 1].sum()
            ):
                # The current centres are the previous model's cluster means, so they give its mean loads.
                load_order = np.argsort(model.centres[:, 0], kind="stable")
                return replace(model, centres=previous.centres[load_order])
            else:
                model, previous = replace(model, centres=centres), model

    def _farthest(self, samples: DataFrame) -> list[float] | None:
        """Return the farthest point to reseed an empty cluster, or None if all rows lie on centres."""
        farthest = F.max(
            F.struct(F.array_min(self._distances()), F.array(*self._point()))
        )
        distance, point = samples.agg(farthest).first()[0]
        return point if distance > 10.0 ** (1 - 2 * _DECIMALS) else None
