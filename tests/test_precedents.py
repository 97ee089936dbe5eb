"""Test the nearest-neighbour search for similar days against brute-force pairwise distances."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from hangarcast.operators.precedents import find_nearest_neighbours
from hangarcast.plans import batch_sql, monitoring
from hangarcast.runtime import create_literal_table
from tests.compare import assert_same_rows, fetch_sql_rows

MATRIX_SCHEMA = (
    "aircraft_id string, day date, flight_hours double, flight_cycles int, delayed_minutes int, "
    "sensor_avg double, label int"
)
POINTS_SQL = f"""
SELECT aircraft_id, day, max(label), avg(flight_hours), avg(flight_cycles), avg(delayed_minutes),
       avg(sensor_avg)
FROM ({batch_sql.BUILD_TRAINING_MATRIX})
WHERE flight_hours + flight_cycles + delayed_minutes IS NOT NULL GROUP BY 1, 2
"""
LAST_PAST = date(2016, 8, 31)
FIRST_RECENT = date(2016, 9, 7)


def test_approximate_neighbours_have_high_top_five_recall(spark, large_fleet):
    points = fetch_sql_rows(large_fleet, POINTS_SQL)
    candidates = {row[:3]: row[3:] for row in points if row[1] <= LAST_PAST}
    features = np.array(list(candidates.values()))
    neighbours = defaultdict(list)
    for row in sorted(monitoring.find_similar_days(spark, large_fleet).collect()):
        neighbours[row[:2]].append(row)
    in_top_five = []
    for point in (point for point in points if point[1] >= FIRST_RECENT):
        distances = np.linalg.norm((features - point[3:]) / features.std(0), axis=1)
        rows, exact_distances = neighbours.pop(point[:2]), dict(
            zip(candidates, distances)
        )
        assert [row.position for row in rows] == [1, 2, 3, 4, 5]
        assert len({row[3:5] for row in rows}) == 5
        assert [row.distance for row in rows] == pytest.approx(
            sorted(exact_distances[r[3:6]] for r in rows)
        )
        in_top_five += [row.distance <= np.sort(distances)[4] + 1e-9 for row in rows]
    assert not neighbours and fmean(in_top_five) >= 0.98


def test_neighbour_search_handles_few_candidates_constant_features_and_gap_days(spark):
    rows = [
        ("A", LAST_PAST, 1.0, 2, 0, 40.0, 1),
        ("B", LAST_PAST, 2.0, 2, 0, 40.0, 0),
        ("B", LAST_PAST, 4.0, 2, 0, 40.0, 0),
        ("B", LAST_PAST, 9.0, None, 0, 40.0, 0),
        ("C", date(2016, 9, 1), 500.0, 9, 0, 70.0, 0),
        ("C", FIRST_RECENT, 500.0, 9, 0, 70.0, 0),
    ]
    neighbours = find_nearest_neighbours(
        create_literal_table(spark, rows, MATRIX_SCHEMA), FIRST_RECENT, task_rows=2
    )
    expected = [(1, "B", LAST_PAST, 0, 497.0), (2, "A", LAST_PAST, 1, 499.0)]
    assert_same_rows(neighbours, [("C", FIRST_RECENT, *row) for row in expected])
    assert (
        find_nearest_neighbours(
            create_literal_table(spark, rows[4:], MATRIX_SCHEMA), FIRST_RECENT
        ).collect()
        == []
    )
