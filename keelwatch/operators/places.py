"""Detect harbours and anchorages as connected components of grid cells where vessels stop."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.engine import has_position
from keelwatch.operators.timeline import drop_null_timestamps

CELLS_PER_DEGREE = 128

# A cell ID packs its row and column into 16 bits each, counted from the south-west.
_AXIS_BITS = 16
_ORIGIN = 1 << (_AXIS_BITS - 1)
# Components are merged within tiles of 256 cells per side, then 4096, and finally globally.
_TILE_BITS = (8, 12, 16)
# Offsets to a cell's four forward neighbours. The other four link to it via their own offsets.
_NEIGHBOUR_OFFSETS = [1, *((1 << _AXIS_BITS) + offset for offset in (-1, 0, 1))]


def _decode_cell(cell_id: Column) -> tuple[Column, Column]:
    return F.shiftright(cell_id, _AXIS_BITS), cell_id.bitwiseAND((1 << _AXIS_BITS) - 1)


def _get_tile_id(cell_col: str, bits: int) -> Column:
    row, column = _decode_cell(F.col(cell_col))
    return F.shiftleft(F.shiftright(row, bits), _AXIS_BITS) + F.shiftright(column, bits)


def _merge_components_within_tiles(edges: DataFrame) -> DataFrame:
    """Map each area to the lowest area ID reachable through its tile's edges."""

    def union_find(tile_edges: pd.DataFrame) -> pd.DataFrame:
        areas, endpoints = np.unique(
            tile_edges[["area", "other_area"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(areas))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"area": areas, "merged": areas[root]})

    return edges.groupBy("tile").applyInPandas(union_find, "area long, merged long")


def label_connected_components(cells: DataFrame) -> DataFrame:
    """Add ``area``, the lowest ``cell`` ID in each connected component of adjacent cells.

    The first pass processes each tile on its own. Later passes only process edges that cross the
    previous tile boundaries, as pairs of areas. The grid therefore bounds the size of every task,
    and a component of any size or shape takes at most three passes.
    """
    areas = cells.withColumn("area", F.col("cell"))
    for bits in _TILE_BITS:
        neighbours = areas.select(
            F.col("cell").alias("other"), F.col("area").alias("other_area")
        )
        edges = (
            areas.withColumn("step", F.explode(F.lit(_NEIGHBOUR_OFFSETS)))
            .withColumn("other", F.col("cell") + F.col("step"))
            .join(neighbours, "other")
            .where(F.col("area") != F.col("other_area"))
        )
        if bits != _TILE_BITS[0] and edges.isEmpty():
            break
        tile_edges = edges.where(
            _get_tile_id("cell", bits) == _get_tile_id("other", bits)
        )
        area_mapping = _merge_components_within_tiles(
            tile_edges.select(
                _get_tile_id("cell", bits).alias("tile"), "area", "other_area"
            ).distinct()
        )
        merged = areas.join(area_mapping, "area", "left").withColumn(
            "area", F.coalesce("merged", "area")
        )
        areas = scratch.stage(merged.drop("merged"), "areas")
    return areas


def find_berths(
    history: DataFrame, max_speed: float = 1.0, min_stops: int = 3
) -> DataFrame:
    """Return cells with at least ``min_stops`` stops, their area, and its cell and asset counts."""
    row, column = (
        F.floor(F.col(c) * CELLS_PER_DEGREE) + _ORIGIN
        for c in ("latitude", "longitude")
    )
    stops = drop_null_timestamps(history).where(
        (F.col("vessel_speed") < max_speed) & has_position()
    )
    cell_id = (F.shiftleft(row, _AXIS_BITS) + column).alias("cell")
    visits = scratch.stage(stops.groupBy(cell_id, "asset").count(), "visits")
    stop_counts = visits.groupBy("cell").agg(F.sum("count").alias("n_stops"))
    cells = label_connected_components(stop_counts.where(F.col("n_stops") >= min_stops))
    area_stats = (
        visits.join(cells, "cell")
        .groupBy("area")
        .agg(
            F.count_distinct("cell").alias("area_cells"),
            F.count_distinct("asset").alias("area_assets"),
        )
    )

    def get_coordinates(name: str) -> list[Column]:
        indices = _decode_cell(F.col(name))
        return [
            (n - _ORIGIN).cast("int").alias(f"{name}_{axis}")
            for n, axis in zip(indices, "yx")
        ]

    return cells.join(area_stats, "area").select(
        *get_coordinates("cell"),
        "n_stops",
        *get_coordinates("area"),
        "area_cells",
        "area_assets",
    )
