"""Approximate nearest neighbour search for historical aircraft-days similar to recent ones.

Comparing all pairs would be quadratic in fleet size. Instead, points are sorted along several
randomly shifted Z-order curves, and each recent point is compared with the adjacent historical
points on each curve. Close points are rarely far apart on every curve, and the cost per point does
not depend on local density.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    conv,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    sqrt,
    stddev_pop,
    struct,
)

from hangarcast.defaults import (
    AIRCRAFT_DAY_KEY,
    FEATURES_WITH_SENSOR,
    HORIZON_DAYS,
    SEED,
)
from hangarcast.functions.times import as_date
from hangarcast.operators.hot_keys import (
    TASK_ROWS,
    with_running_totals,
    skew_aware_join,
)
from hangarcast.operators.utilization import filter_complete_rows
from hangarcast.runtime import materialize

COORDINATES = FEATURES_WITH_SENSOR
# Coordinates with a standard deviation below this are effectively constant and are ignored.
MIN_STDDEV = 1e-6
NUM_CURVES = 8
# Historical points per block, per neighbour. The two nearest blocks on each curve are searched.
BLOCK_PER_NEIGHBOUR = 4

# Coordinates are clipped to _REACH standard deviations from the mean and quantized to 30 bits.
_REACH, _HALF_BITS = 64, 15


def find_nearest_neighbours(
    matrix: DataFrame,
    from_date: date | str,
    num_neighbours: int = 5,
    horizon_days: int = HORIZON_DAYS,
    num_curves: int = NUM_CURVES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Find the nearest historical neighbours and their labels for each aircraft-day since a date.

    Each aircraft-day is the mean of its complete rows, standardized with historical statistics.
    History ends one horizon before ``from_date`` to prevent label leakage from recent days.
    Distances are exact, but a true neighbour may be missed; raising ``num_curves`` improves recall.
    """
    first_day = as_date(from_date)
    is_historical = col("day") <= first_day - timedelta(days=horizon_days)
    points = materialize(
        filter_complete_rows(matrix)
        .filter(is_historical | (col("day") >= first_day))
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(
            *(avg(name).alias(name) for name in COORDINATES),
            F.max("label").alias("label"),
        )
    )
    stats = points.filter(is_historical).agg(
        *(array(avg(c), stddev_pop(c)) for c in COORDINATES)
    )
    standardized = {
        name: (col(name) - mean) / stddev if (stddev or 0) >= MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(COORDINATES, stats.first())
    }
    points = _with_curve_positions(
        points.withColumns(standardized | {"past": is_historical.cast("int")}),
        num_curves,
    )
    ranked = materialize(
        with_running_totals(points, ["curve"], "place", ["past"], task_rows)
    )

    block_size = BLOCK_PER_NEIGHBOUR * num_neighbours
    historical_rank = col("past_so_far")
    candidate = struct(*AIRCRAFT_DAY_KEY, "label", *COORDINATES).alias("other")
    block_id = floor((historical_rank - 1) / block_size).alias("block")
    historical = ranked.filter(is_historical).select("curve", block_id, candidate)
    nearest_blocks = array(
        *(floor(historical_rank / block_size + offset) for offset in (-0.5, 0.5))
    )
    recent = ranked.filter(~is_historical).withColumn("block", explode(nearest_blocks))
    distance = sqrt(
        sum((col(name) - col(f"other.{name}")) ** 2 for name in COORDINATES)
    )
    neighbour_cols = [f"similar_{name}" for name in (*AIRCRAFT_DAY_KEY, "label")]
    pairs = skew_aware_join(recent, historical, ["curve", "block"]).select(
        *AIRCRAFT_DAY_KEY,
        *(
            col(name.replace("similar_", "other.")).alias(name)
            for name in neighbour_cols
        ),
        distance.alias("distance"),
    )
    distance_window = Window.partitionBy(*AIRCRAFT_DAY_KEY).orderBy(
        "distance", *neighbour_cols
    )
    rank = dense_rank().over(distance_window)
    ranked_pairs = pairs.select(
        *AIRCRAFT_DAY_KEY, rank.alias("position"), *neighbour_cols, "distance"
    )
    return ranked_pairs.filter(col("position") <= num_neighbours).distinct()


def _with_curve_positions(points: DataFrame, num_curves: int) -> DataFrame:
    """Explode each point into one row per ``curve``, with its Z-order sort key in ``place``."""
    rng = Random(SEED)
    shifts = {
        name: [rng.random() / 2 for _ in range(num_curves)] for name in COORDINATES
    }

    def quantize(name: str) -> Column:
        clipped = greatest(lit(-_REACH), least(lit(_REACH), name))
        normalized = (clipped + _REACH) / (4 * _REACH) + lit(shifts[name])[col("curve")]
        return floor(normalized * 4**_HALF_BITS)

    def interleave_bits(low_bit: int) -> Column:
        # Parsing binary digits as hexadecimal leaves three free bits between them.
        halves = (
            shiftright(quantize(name), low_bit) % 2**_HALF_BITS for name in COORDINATES
        )
        return sum(
            conv(F.bin(half), 16, 10).cast("long") * 2**n
            for n, half in enumerate(halves)
        )

    sort_key = struct(
        interleave_bits(_HALF_BITS), interleave_bits(0), *AIRCRAFT_DAY_KEY
    )
    return points.withColumn("curve", explode(lit([*range(num_curves)]))).withColumn(
        "place", sort_key
    )
