"""Tests for long or irregular berth areas that span multiple tiles."""

import random
from datetime import timedelta

from keelwatch.operators.places import find_berths
from tests.builders import parse_ts, table


def flood_fill(cells):
    area_by_cell = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in area_by_cell:
                area_by_cell[cell] = seed_cell
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return area_by_cell


def test_berth_areas_match_flood_fill(spark):
    rng = random.Random(5)
    coastline = {(4096 - step // 2 + step % 2, step - 700) for step in range(1500)}
    islands = {
        (y, x) for y in range(-20, 20) for x in range(236, 276) if rng.random() < 0.4
    }
    poles = {(11520, 23040), (11520, -23040), (-11520, -23040)}
    cells = coastline | islands | poles
    stops = [
        {
            "asset": "A",
            "ts": parse_ts("2024-01-01") + timedelta(seconds=i),
            "vessel_speed": 0.0,
        }
        | {"latitude": y / 128, "longitude": x / 128}
        for i, (y, x) in enumerate(cells)
    ]
    actual = find_berths(table(spark, "engine_history", stops), min_stops=1).collect()
    assert {(c.cell_y, c.cell_x): (c.area_y, c.area_x) for c in actual} == flood_fill(
        cells
    )
