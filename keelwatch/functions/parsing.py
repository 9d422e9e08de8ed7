"""Parse serials, timestamps and numbers from exported text.

Malformed input returns null and never raises an error.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, from_epoch_seconds

# Timestamp formats written by the data loggers, in the order they are tried.
TIME_FORMATS = (
    "yyyy-M-d H:mm:ss",
    "M/d/yy H:mm:ss",
    "M/d/yy h:mm a",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy h:mm:ss a",
    "M/d/yy H:mm",
    "M/d/yyyy H:mm",
)

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("yy", "mm", "ss"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d", "H", "h"), "[0-9]{1,2}"),
    "a": "[AaPp][Mm]",
}

# Stricter than a cast, which also accepts "NaN", "1d" and padded numbers.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"

# Excel serial dates count days from 1899-12-30. These bounds are 0001-01-01 and 10000-01-01.
_SERIAL_DATE_RANGE = (-693_593, 2_958_466)


def serial_from_file_name(file_name: Column) -> Column:
    """Extract the eight alphanumeric characters before a log's ``.csv`` extension, or null."""
    serial = F.regexp_extract(file_name, r"([A-Za-z0-9]{8})[.](?i:csv)\z", 1)
    return F.when(serial != "", serial)


def serial_from_unit_name(unit_name: Column) -> Column:
    """Extract the serial number from the last eight characters of an alert sheet name."""
    return F.right(unit_name, F.lit(8))


def _matches_time_format(text: Column, time_format: str) -> Column:
    pattern = re.sub(
        "[A-Za-z]+", lambda match: _FIELD_PATTERNS[match.group()], time_format
    )
    return text.rlike(rf"\A{pattern}\z")


def time_format_no(text: Column) -> Column:
    """Return the 1-based index of the first format in ``TIME_FORMATS`` that matches the text."""
    return F.coalesce(
        *(
            F.when(_matches_time_format(text, fmt), i)
            for i, fmt in enumerate(TIME_FORMATS, start=1)
        )
    )


def parse_time(text: Column) -> Column:
    """Parse a timestamp in any of ``TIME_FORMATS``, returning null for an invalid date or time.

    A regex match selects the format first, because each failed parse costs a JVM exception.
    Parsing as UTC makes the result independent of the session time zone.
    """
    utc_text = F.concat(text, F.lit("Z"))
    candidates = [
        F.when(
            _matches_time_format(text, fmt),
            F.try_to_timestamp(utc_text, F.lit(f"{fmt}X")),
        )
        for fmt in TIME_FORMATS
    ]
    return from_epoch_seconds(F.unix_seconds(F.coalesce(*candidates)))


def parse_strict_number(text: Column) -> Column:
    """Parse the entire string as a double, or return null. Values that overflow become infinite."""
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.cast("double"))


def finite(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(F.abs(number) < math.inf, number)


def plain_number(text: Column) -> Column:
    """Parse the entire string as a finite double, or return null."""
    return finite(parse_strict_number(text))


def time_from_serial(serial: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest millisecond."""
    start_ms, end_ms = (days * DAY * 1000 for days in _SERIAL_DATE_RANGE)
    millis = F.round(serial * (DAY * 1000))
    offset = F.expr("INTERVAL '0.001' SECOND") * millis.cast("long")
    return F.when(
        millis.between(start_ms, end_ms - 1),
        F.expr("TIMESTAMP_NTZ '1899-12-30'") + offset,
    )
