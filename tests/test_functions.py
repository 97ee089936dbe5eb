"""Test column expressions against Python reference results or tables of expected values."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, coalesce, col, floor, lit

from hangarcast.functions.chance import deterministic_uniform
from hangarcast.functions.file_names import NAME_FIELDS, file_day, extract_name_field
from hangarcast.functions.folds import scan_array
from hangarcast.functions.numbers import safe_divide, round_hundredths
from hangarcast.functions.times import (
    DateRange,
    as_date,
    clock_micros,
    date_sequence_ending_at,
)
from hangarcast.operators.sensor_files import with_values
from hangarcast.runtime import create_literal_table


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(column_fn(col("x"))).collect()]


def test_rounding_uses_exact_binary_value(spark):
    hours = [2.675, 2.665, 0.125, 0.375, 8.345, None]
    assert apply(spark, round_hundredths, hours, "double") == [
        2.67,
        2.67,
        0.12,
        0.38,
        8.35,
        None,
    ]


def test_rounding_matches_python_at_and_near_ties(spark):
    rng = random.Random(1)
    ties = [
        (2 * rng.randrange(10**digits) + 1) / 200 for digits in [3, 6, 10, 14] * 1000
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    values = [n / 1000 for n in range(-2000, 25_000)] + ties + near_ties
    assert apply(spark, round_hundredths, values, "double") == [
        round(v, 2) for v in values
    ]


def test_value_parsing_accepts_only_finite_decimals(spark):
    cases = {" 1.5\r": 1.5, "+.5": 0.5, "2.": 2.0, "-1E2": -100.0}
    cases |= dict.fromkeys(["", "NaN", "Infinity", "41.7F", "41,7", "0x1p3", "1e999"])
    lines = create_literal_table(
        spark, [(f";;{text}",) for text in cases], "line string"
    )
    assert [row.value for row in with_values(lines).collect()] == list(cases.values())


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert apply(spark, lambda x: safe_divide(lit(1), x), [4, 0], "int") == [0.25, None]


def test_file_day_requires_valid_date_at_expected_position(spark):
    cases = {
        "290216-AAA-BBB-0001-ZZ-ODD.csv": date(2016, 2, 29),
        "again_311299-AAA-BBB-0001-ZZ-ODD.csv": date(2099, 12, 31),
        "290215-AAA-BBB-0001-ZZ-ODD.csv": None,
        " 10216-AAA-BBB-0001-ZZ-ODD.csv": None,
        "290216-AAA-BBB-001-ZZ-ODD.csv": None,
    }
    assert apply(spark, file_day, cases) == list(cases.values())


def test_name_fields_are_indexed_from_end_of_file_name(spark):
    def extract_fields(name):
        return array(*(extract_name_field(name, field) for field in NAME_FIELDS))

    (actual,) = apply(spark, extract_fields, ["again_290216-AAA-BBB-0001-ZZ-ODD.csv"])
    assert actual == ["290216", "AAA", "BBB", "0001", "ZZ-ODD"]


def test_date_sequence_includes_leap_day(spark):
    (days,) = apply(
        spark, lambda day: date_sequence_ending_at(day, 3), [date(2020, 3, 1)], "date"
    )
    assert days == [date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]
    with pytest.raises(ValueError, match="at least one day"):
        date_sequence_ending_at(col("day"), 0)


def test_clock_micros_preserves_microseconds_and_ignores_dst(spark):
    timestamps = [
        datetime(2016, 3, 13) + n * timedelta(minutes=1, microseconds=7)
        for n in range(300)
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(spark, clock_micros, timestamps, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    "bad", ["2016/09/07", "20160907", "2016-02-30", datetime(2016, 9, 7), 7]
)
def test_as_date_rejects_invalid_input(bad):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        as_date(bad)


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2016, 9, 7), date(2016, 9, 6))


def test_scan_array_carries_accumulator_across_blocks(spark):
    def scan(items):
        return scan_array(items, lambda acc, item: coalesce(item - acc, item), "bigint")

    arrays = [[n * n for n in range(length)] for length in (1, 63, 64, 65, 1000)]
    expected = [
        list(accumulate(items, lambda acc, item: item - acc)) for items in arrays
    ]
    assert apply(spark, scan, arrays, "array<bigint>") == expected


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    num_rows = 90_000
    buckets = (
        floor(deterministic_uniform(salt, 42, "id") * 3).alias(salt)
        for salt in ("one", "other")
    )
    counts = [
        row["count"]
        for row in spark.range(num_rows).groupBy(*buckets).count().collect()
    ]
    assert counts == pytest.approx([num_rows / 9] * 9, abs=4 * math.sqrt(num_rows / 9))
