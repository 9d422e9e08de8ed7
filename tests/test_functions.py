"""Tests for column expressions, using hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from keelwatch.functions import clock, engine, parsing
from keelwatch.operators.registry import Blocklist, unless_listed
from tests.builders import parse_ts, evaluate_expression, table


def assert_function_outputs(spark, function, input_type, cases):
    assert evaluate_expression(
        spark, function(F.col("x")), f"x {input_type}", list(cases)
    ) == list(cases.values())


def test_serial_from_file_name(spark):
    cases = {
        "Boat_ENG00001.csv": "ENG00001",
        "in/eng00001.CSV": "eng00001",
        "XENG00001.csv": "ENG00001",
        "E1.csv": None,
        "ENG0000é.csv": None,
        "ENG00001.csv\n": None,
        "ENG00001.csv.bak": None,
    }
    assert_function_outputs(spark, parsing.serial_from_file_name, "string", cases)


def test_serial_from_unit_name(spark):
    assert_function_outputs(
        spark,
        parsing.serial_from_unit_name,
        "string",
        {"A - ENG00001": "ENG00001", "ab": "ab"},
    )


def test_each_time_format_is_recognised(spark):
    time_strings = [
        "2024-03-09 17:05:06",
        "3/9/24 17:05:06",
        "3/9/24 5:05 PM",
        "03/09/2024 17:05:06",
        "03/09/2024 05:05:06 pm",
        "3/9/24 17:05",
        "3/9/2024 17:05",
    ]
    assert_function_outputs(
        spark,
        parsing.time_format_no,
        "string",
        {text: i + 1 for i, text in enumerate(time_strings)},
    )
    expected_times = {
        text: parse_ts("2024-03-09 17:05").replace(second=6 * (":06" in text))
        for text in time_strings
    }
    assert_function_outputs(spark, parsing.parse_time, "string", expected_times)


def test_parse_time_edge_cases(spark):
    cases = {
        "3/9/24 12:00 AM": parse_ts("2024-03-09 00:00"),
        "3/9/24 12:00 PM": parse_ts("2024-03-09 12:00"),
        "1/1/99 0:00": parse_ts("2099-01-01 00:00"),
        "3/10/24 2:30": parse_ts("2024-03-10 02:30"),
        "1582-10-10 1:02:03": parse_ts("1582-10-10 01:02:03"),
    }
    out_of_range = [
        "2/30/24 1:00",
        "13/1/24 1:00",
        "3/9/24 24:00",
        "3/9/24 0:05 AM",
        "3/9/24 1:00:60",
    ]
    malformed = [
        " 3/9/24 1:00",
        "3/9/24 1:0",
        "2024-03-09T17:05:06",
        "0000-01-01 0:00:00",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        parsing.parse_time,
        "string",
        cases | dict.fromkeys(out_of_range + malformed),
    )


def test_number_parsing_nulls_malformed_and_blocklisted_readings(spark):
    valid_cases = {"1": 1.0, "+2.": 2.0, "-.5": -0.5, "1E3": 1000.0, "-9999.5": -9999.5}
    invalid_inputs = [
        "-9999",
        "-9999.0",
        "-9.999e3",
        "NaN",
        "1d",
        "12,5",
        " 1",
        "1\n",
        "1e999",
        "0x1p3",
        ".",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    blocklist_df = table(
        spark, "invalid_values", [("reading", "-9999"), ("reading", "n/a")]
    )
    number_col = parsing.plain_number(F.col("text"))
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    result_df = (
        Blocklist.named(blocklist_df, "reading")
        .numbers()
        .look_up(input_df, F.array(number_col))
    )
    assert dict(result_df.select("text", unless_listed(number_col)).collect()) == cases


def test_date_serials(spark):
    cases = {
        45360.5: parse_ts("2024-03-09 12:00"),
        45360.999999999: parse_ts("2024-03-10"),
        1e300: None,
    }
    assert_function_outputs(spark, parsing.time_from_serial, "double", cases)


def test_whole_second_truncates_fractional_seconds(spark):
    cases = {
        parse_ts("2024-03-10 02:30:59.999999"): parse_ts("2024-03-10 02:30:59"),
        parse_ts("1969-12-31 23:59:59.5"): parse_ts("1969-12-31 23:59:59"),
    }
    assert_function_outputs(spark, clock.whole_second, "timestamp_ntz", cases)


def test_load_bands(spark):
    cases = {
        0.0: "0.0-10.0",
        75.5: "70.0-80.0",
        100.0: "100.0-110.0",
        -5.0: "-10.0-0.0",
        None: None,
    }
    assert_function_outputs(
        spark,
        lambda load: engine.band_label(engine.band_lower_bound(load)),
        "double",
        cases,
    )


@pytest.mark.parametrize(
    ("symmetric", "negative"), [(False, "above"), (True, "within")]
)
def test_drift_status(spark, symmetric, negative):
    status_col = engine.drift_status(
        F.col("month"), F.col("baseline"), symmetric=symmetric
    )
    rows = [
        (111.0, 100.0),
        (110.0, 100.0),
        (90.0, 100.0),
        (89.0, 100.0),
        (None, 1.0),
        (-2.0, -2.0),
    ]
    actual = evaluate_expression(
        spark, status_col, "month double, baseline double", rows
    )
    assert actual == ["above", "within", "within", "below", "no_data", negative]


def test_spread_and_median_of_arrays(spark):
    arrays = [[400.0, None, 460.0], [400.0, None], [None]]
    assert evaluate_expression(
        spark, engine.spread(F.col("x")), "x array<double>", arrays
    ) == [60, 0, None]
    median_col = engine.sorted_array_median(F.col("x"))
    arrays = [[1.0, 2.0], [1.0, 2.0, 9.0], []]
    assert evaluate_expression(spark, median_col, "x array<double>", arrays) == [
        1.5,
        2,
        None,
    ]


def test_great_circle_distance_for_nearby_and_antipodal_points(spark):
    distance_km = engine.great_circle_km(
        F.lit(10.0), F.lit(20.0), F.col("lat"), F.col("lon")
    )
    actual = evaluate_expression(
        spark,
        distance_km,
        "lat double, lon double",
        [(10.00001, 20.0), (-10.0, -160.0)],
    )
    assert actual == pytest.approx([0.00111195, 20015.087], rel=1e-6)
