"""Parse flight metadata from sensor file names.

Names end in ``DDMMYY-AAA-BBB-NNNN-RR-RRR.csv``: day, origin, destination, flight number and
registration. Anything before those 30 characters, such as a resend prefix, is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, substring, when

SUFFIX = ".csv"
NAME_LENGTH = 30

# Start position (1-based) and length of each field within the last 30 characters.
NAME_FIELDS = {
    "day": (1, 6),
    "origin": (8, 3),
    "destination": (12, 3),
    "flight_number": (16, 4),
    "aircraft_id": (21, 6),
}


def extract_name_field(name: Column, field: str) -> Column:
    """Extract the raw text of one of ``NAME_FIELDS`` from a file name."""
    start, length = NAME_FIELDS[field]
    return substring(name, start - 1 - NAME_LENGTH, length)


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``DDMMYY`` as a date in 20YY; return null if it is missing or invalid."""
    day, month, year = (substring(text, start, 2) for start in (1, 3, 5))
    iso_date = concat_ws("-", concat(lit("20"), year), month, day)
    return when(text.rlike(r"\A[0-9]{6}"), iso_date.try_cast("date"))


def file_day(name: Column) -> Column:
    """Return the flight date, or null if the file name is too short or has no valid date."""
    return when(
        F.length(name) >= NAME_LENGTH,
        parse_date_prefix(extract_name_field(name, "day")),
    )
