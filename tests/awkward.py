"""Synthetic fleet data that covers the operators' edge cases.

The data is skewed towards one engine. Bursts cross day, week and month boundaries and a
daylight-saving gap, time steps fall on and just past each threshold, and every nullable field
includes nulls.
"""

import random
from collections.abc import Iterator
from datetime import date, timedelta

from keelwatch.channels import (
    EXHAUST_PORTS,
    GENERATOR_PHASES,
    STANDARD_CHANNELS,
    SUPPLIED_SPREAD,
)
from keelwatch.sources.headers import default_header_aliases
from tests.builders import parse_ts, build_log_rows

ASSETS = ["HOT00001", "ENG00002", "ENG00003", "eng00003", "AUX00004"]

_BURST_STARTS = [
    "2023-12-31 21:00:00",
    "2024-02-29 22:59:59",
    "2024-03-10 00:45:00",
    "2024-03-31 22:00:00",
    "2024-06-30 23:00:00",
    "2024-09-01 21:30:00",
]
_STEP_SECONDS = [
    1,
    1,
    2,
    30,
    59,
    60,
    60,
    300,
    599,
    600,
    601,
    900,
    1800,
    1801,
    3600,
    3601,
]
_HOUR_STEPS = [0, 0.25, 1, 50, -20]
_ALERT_CODES = ["E1", "E2", "12", "12.0", "0012", "É3", "BLOCKED"]
_RAW_TIMESTAMPS = [
    "2024-10-01 10:00:00",
    "10/1/24 10:00",
    "10/1/2024 12:00:01 am",
    "3/10/24 2:30 AM",
    "2024-9-1 21:30:00",
    "06/30/2024 23:00:00",
    "12/31/23 21:00:00",
    "12/24/2024 9:05",
    "2/30/24 1:00",
    "10/1/24 24:00",
    "10/1/24 10:00\n",
    None,
]
_RAW_CELL_VALUES = [
    "1",
    "2.5",
    "-0",
    "1e3",
    ".5",
    "7.",
    "-9999.0",
    "1e999",
    "NaN",
    " 3",
    "3\n",
    "n/a",
    "",
    None,
]


def _generate_history(rng: random.Random) -> Iterator[dict]:
    for asset in ASSETS:
        sample = dict.fromkeys(STANDARD_CHANNELS, 50.0) | {
            "smh": 900.0,
            "total_fuel": 30_000.0,
        }
        for start in _BURST_STARTS[: 4 if asset == "ENG00003" else None]:
            ts = parse_ts(start)
            for _ in range(220 if asset == ASSETS[0] else 18):
                sample |= {
                    "rpm": rng.choices([0.0, 900.0, 1500.0], [1, 3, 12])[0],
                    "load_pct": rng.choice([-0.5, 40.0, 45.5, 49.9, 50.0, 100.0]),
                    "coolant_temp": rng.gauss(80, 1)
                    + rng.choices([0, 9, 60], [90, 2, 1])[0],
                    "oil_press": rng.lognormvariate(5, 1),
                    "fuel_rate": rng.uniform(0, 200),
                    "exh_l": rng.uniform(300, 400),
                    "crank_press": -1 - ts.month / 8,
                    "batt": (
                        sample["batt"]
                        if rng.random() < 0.9
                        else rng.choice([24.0, 25.0])
                    ),
                    "smh": sample["smh"]
                    + rng.choices(_HOUR_STEPS, [30, 30, 3, 1, 1])[0],
                    "total_fuel": sample["total_fuel"] + rng.choice([0, 8, 16, 32, -4]),
                    "latitude": rng.choice(
                        [rng.uniform(-0.04, 0.04), 32.0, 31.999, 91.0]
                    ),
                    "longitude": rng.choice([rng.uniform(-0.04, 0.04), 180.0, -180.0]),
                    "vessel_speed": rng.choice([0.0, 0.5, 0.9, 1.0]),
                }
                yield {"asset": asset, "ts": ts} | {
                    channel: value
                    for channel, value in sample.items()
                    if rng.random() > 0.08
                }
                ts += timedelta(
                    seconds=rng.choice(
                        _STEP_SECONDS + [86_400, 86_401] * (rng.random() < 0.1)
                    )
                )
        yield {"asset": asset, "rpm": 1.0, "smh": 1e9}
    yield {"asset": "UNTIMED1", "smh": 1.0}
    yield {"asset": "LONELY01", "ts": parse_ts("2024-05-05 05:15:00")}


def _generate_alerts(rng: random.Random) -> Iterator[tuple]:
    for asset in [*ASSETS, "NODATA01"]:
        for start in _BURST_STARTS:
            ts = parse_ts(start)
            for _ in range(70 if asset == ASSETS[0] else 6):
                severity = rng.choice(["High", "High", "HIGH", "Medium", "Low", None])
                text = rng.choice(["", " padded ", 'a "b",\r\nc\\', "BLOCKED", None])
                alert_ts = ts if rng.random() > 0.05 else None
                source = rng.choice(["ECM", None])
                code = rng.choice(_ALERT_CODES)
                yield asset, alert_ts, "Event", source, code, severity, text
                ts += timedelta(seconds=rng.choice([0, 0, *_STEP_SECONDS]))


def _generate_log_rows(rng: random.Random) -> Iterator[tuple]:
    candidate_headers = [
        *[
            "Timestamp",
            "RPM",
            "Engine Speed [RPM]",
            "Load",
            "EXH_L",
            "EXH_R",
            "SMH",
            "Rotação",
        ],
        *["Aux RPM", "Aux Port RPM", "aux Load", "Engine Sped [RPM]", SUPPLIED_SPREAD],
        *list(EXHAUST_PORTS.values())[:4],
        *GENERATOR_PHASES["current"],
    ]
    file_names = [
        *(f"logs/Boat_{asset}.CSV" for asset in ASSETS),
        "HOT00001.csv",
        "NOSUCH01.csv",
        "x.csv",
    ]
    for export_id in (3, 20, 100):
        for file_seq, file_name in enumerate(rng.sample(file_names, 7), start=1):
            headers = rng.sample(candidate_headers, 15) + ["Sample Time"] * (
                rng.random() < 0.8
            )
            rng.shuffle(headers)
            lines = [
                [
                    rng.choice(
                        _RAW_TIMESTAMPS if "Time" in header else _RAW_CELL_VALUES
                    )
                    for header in [*headers, "x"]
                ]
                for _ in range(14)
            ]
            lines = [line[: rng.choice([0, 5, 16, 17, 17, 17])] for line in lines]
            yield from build_log_rows(
                file_name, headers, *lines, export_id=export_id, file_seq=file_seq
            )
    currents = [
        ["10", "11", "15"],
        ["0", "0", "0"],
        ["9", None, "9"],
        ["-1", "4", "4"],
        ["5"] * 3,
    ]
    lines = [[ts, *amps] for ts, amps in zip(_RAW_TIMESTAMPS[1:], currents)]
    headers = ["Sample Time", *GENERATOR_PHASES["current"]]
    yield from build_log_rows(
        "HOT00001.csv", headers, *lines, export_id=100, file_seq=8
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of the fleet's input tables, keyed by table name."""
    rng = random.Random(seed)
    alerts = list(dict.fromkeys(_generate_alerts(rng)))
    exported_alerts = [
        (
            rng.choice([1, 2]),
            f"Boat - {asset}",
            ts and ts + timedelta(milliseconds=millis),
            *text_fields,
        )
        for asset, ts, *text_fields in alerts[::3]
        for millis in (0, 999)
    ]
    rules = [
        ("split", "HOT00001", "Aux Port", "HOT00001"),
        ("split", "HOT00001", "Aux", "AUX00004"),
        ("split", "HOT00001", None, "ENG00002"),
        ("split", "NOSUCH01", "Aux", "AUX00004"),
        ("split", "NOSUCH01", "never there", "ENG00003"),
        ("rename", "AUX00004", "Aux RPM", "load_pct"),
        ("rename", "AUX00004", "Aux RPM", "rpm"),
        ("rename", "AUX00004", "Aux Port RPM", "rpm"),
        ("rename", "ENG00002", "Engine Speed [RPM]", "not a channel"),
        ("rename", "ENG00002", "Rotação", EXHAUST_PORTS[9]),
        ("rename", "ENG00003", "Load", None),
        ("rename", "ENG00003", "EXH_L", "exh_r"),
        ("profile", "HOT00001", None, "cylinder"),
        ("profile", "HOT00001", None, "cylinder"),
        ("profile", "HOT00001", None, "electrical"),
        ("profile", None, None, "cylinder"),
    ]
    registry = [
        *[
            ("HOT00001", "V12"),
            ("ENG00002", "V12"),
            ("ENG00003", "L6"),
            ("AUX00004", None),
        ],
        *[("HOT00001", "L6"), (None, "L6"), ("UNTIMED1", "L6"), ("LONELY01", "L6")],
    ]
    service_plans = [
        ("V12", "Oil", "Preventive", 25.0, 1_000.0),
        ("V12", "Oil", None, 0.0, -5.0),
        ("V12", None, "Overhaul", 700.0, 9e9),
        ("L6", "Oil", "Preventive", 0.7, None),
        (None, "Anodes", None, None, None),
    ]
    service_records = [
        ("HOT00001", "Oil", 0.0, 31_000.0, date(2024, 3, 31)),
        ("HOT00001", "Oil", 950.0, None, date(2024, 3, 31)),
        ("ENG00002", "Unplanned", 905.0, None, None),
        (None, "Oil", 1.0, 1.0, date(2024, 3, 1)),
    ]
    reference_tables = {
        "asset_rules": rules,
        "asset_registry": registry,
        "service_plans": service_plans,
        "service_records": service_records,
    }
    return {
        name: [(i, *row) for i, row in enumerate(rows)]
        for name, rows in reference_tables.items()
    } | {
        "engine_history": list(_generate_history(rng)),
        "header_aliases": default_header_aliases(),
        "log_rows": list(_generate_log_rows(rng)),
        "stored_alerts": alerts[: len(alerts) * 3 // 4],
        "alert_rows": [
            *exported_alerts,
            (1, "Totals", None, None, None, "E1"),
            (1, "tiny"),
        ],
        "alert_summaries": [
            *((1, f"Boat - {asset}", 1, None, 2) for asset in ASSETS * 2),
            *[
                (2, "Boat - HOT00001", 1, -1),
                (2, "Boat - ENG00002", None, None, 9),
                (2, "GONE0001", 1),
            ],
            *[(1, "Totals", 9), (1, None, 9), (1, "tiny", 1)],
        ],
        "invalid_values": [
            *[("reading", "-9999"), ("reading", "n/a"), ("reading", None)],
            *[
                ("alert", "BLOCKED"),
                ("alert", "BLOCKED"),
                ("alert", "0012"),
                ("alert", "unused"),
            ],
        ],
    }
