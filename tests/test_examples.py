"""Small hand-computed examples that illustrate each business rule."""

from datetime import date, datetime, timedelta

import pytest

from hangarcast.operators import alerts, feed, recorders
from hangarcast.operators.daily_means import file_means
from hangarcast.operators.events import group_episodes, select_unscheduled_events
from hangarcast.operators.labels import compute_time_to_next_event
from hangarcast.operators.matrix import assemble_training_matrix
from hangarcast.operators.readings import detect_gaps, summarize_flights
from hangarcast.operators.sensor_files import get_file_errors, compute_file_stats
from hangarcast.operators.sensor_trends import (
    compute_anomaly_scores,
    compute_smoothed_trend,
)
from hangarcast.runtime import create_literal_table
from tests.compare import assert_same_rows
from tests.odd_rows import make_sensor_file_content

DAY_KEY_SCHEMA = "aircraft_id string, day date"
USAGE_SCHEMA = (
    f"{DAY_KEY_SCHEMA}, flight_hours double, flight_cycles int, delayed_minutes int"
)
LOG_SCHEMA = "aircraftregistration string, starttime timestamp_ntz, subsystem string, kind string"


def day(offset):
    """Return the date `offset` days from 1 March 2020; day(-1) is a leap day."""
    return date(2020, 3, 1) + timedelta(days=offset)


def timestamp_at_minute(minute):
    return datetime(2020, 3, 1) + timedelta(minutes=minute)


@pytest.fixture
def flights(spark):
    """Return a factory that builds one aircraft's readings from {minute: value} per flight."""

    def make_readings(**values):
        rows = [
            (f, "A", timestamp_at_minute(minute), float(v))
            for f in values
            for minute, v in values[f].items()
        ]
        schema = "flight_id string, aircraft_id string, ts timestamp_ntz, value double"
        return create_literal_table(spark, rows, schema)

    return make_readings


def test_matrix_averages_all_daily_readings_and_labels_six_days_ahead(spark):
    maintenance_log = [
        ("ZZ-AAA", datetime(2020, 3, 2, 23, 59), "3453", "Delay"),
        ("ZZ-AAA", datetime(2020, 3, 2, 1), "3453", "Safety"),
        ("ZZ-BBB", datetime(2020, 3, 3, 12), "3453", "Maintenance"),
        ("ZZ-BBB", datetime(2020, 3, 3, 12), "2100", "Delay"),
        ("ZZ-CCC", datetime(2020, 3, 3, 12), "3453", "AircraftOnGround"),
    ]
    expected = [
        ("ZZ-AAA", day(-6), 1.0, 0),
        ("ZZ-AAA", day(-5), 2.0, 1),
        ("ZZ-AAA", day(1), 3.0, 1),
        ("ZZ-AAA", day(2), 4.0, 0),
        ("ZZ-BBB", day(0), 5.0, 0),
        ("ZZ-CCC", day(0), 6.0, 1),
    ]
    readings = [
        (aircraft, flight_date, [mean]) for aircraft, flight_date, mean, _ in expected
    ]
    readings += [("ZZ-AAA", day(0), [10, 20, 30]), ("ZZ-AAA", day(0), [60])]
    expected += [("ZZ-AAA", day(0), 30.0, 1)]
    readings += [("ZZ-DDD", day(0), [7])]
    usage_keys = [row[:2] for row in expected] + [("ZZ-CCC", day(1))]

    files = [
        (
            f"{flight_date:%d%m%y}-AAA-BBB-{flight_number:04d}-{aircraft}.csv",
            make_sensor_file_content(*values),
        )
        for flight_number, (aircraft, flight_date, values) in enumerate(readings)
    ]
    matrix = assemble_training_matrix(
        create_literal_table(
            spark, [(*key, 5.0, 2, 0) for key in usage_keys], USAGE_SCHEMA
        ),
        file_means(
            create_literal_table(spark, files, "file_name string, content string")
        ),
        select_unscheduled_events(
            create_literal_table(spark, maintenance_log, LOG_SCHEMA)
        ),
    )
    assert_same_rows(
        matrix.select("aircraft_id", "day", "sensor_avg", "label"), expected
    )


def test_file_errors_include_line_number_and_reason(spark):
    # The malformed content is synthetic test data.
    name = "010320-AAA-BBB-0001-ZZ-AAA.csv"
    files = [(name, "date;series;value\n\n\r\nx;y;41,7\n"), ("short.csv", "broken")]
    file_stats = compute_file_stats(
        create_literal_table(spark, files, "file_name string, content string")
    )
    assert sorted(get_file_errors(file_stats).collect()) == [
        (name, 0, "no_readings", None),
        (name, 3, "short_line", "\r"),
        (name, 4, "bad_value", "x;y;41,7"),
        ("short.csv", 0, "bad_name", None),
    ]


def test_seven_day_gap_between_events_starts_new_episode(spark):
    events = [("A", day(offset)) for offset in (0, 0, 6, 12, 19)]
    episodes = group_episodes(
        create_literal_table(spark, events, "aircraft_id string, event_day date")
    )
    expected = [("A", day(0), day(12), 4, 3, None), ("A", day(19), day(19), 1, 1, 7)]
    assert_same_rows(episodes, expected)


def test_day_is_censored_unless_log_covers_full_horizon(spark):
    usage = create_literal_table(
        spark, [("A", day(offset), 5.0, 2, 0) for offset in (-6, -5)], USAGE_SCHEMA
    )
    maintenance_log = create_literal_table(
        spark, [("B", timestamp_at_minute(0), "2100", "Revision")], LOG_SCHEMA
    )
    expected = [("A", day(-6), None, None, False), ("A", day(-5), None, None, True)]
    assert_same_rows(compute_time_to_next_event(usage, maintenance_log), expected)


def test_anomaly_baseline_uses_preceding_thirty_days(spark):
    means_by_offset = {-31: 9.0, -30: 9.0, -2: 10.0, -1: 11.0, 0: 14.0}
    rows = [("A", day(offset), mean) for offset, mean in means_by_offset.items()]
    scores = compute_anomaly_scores(
        create_literal_table(spark, rows, f"{DAY_KEY_SCHEMA}, sensor_avg double")
    ).collect()
    by_day = {row.day: row[3:] for row in scores}
    assert by_day[day(0)] == (3, 10.0, 4.0)
    assert by_day[day(-2)] == (2, 9.0, None)


def test_warnings_never_extend_a_work_order(spark):
    predictions = [("A", day(offset), 1.0) for offset in (0, 0, 6, 7, 12, 14)] + [
        ("A", day(-1), 0.0)
    ]
    orders = alerts.generate_work_orders(
        create_literal_table(spark, predictions, f"{DAY_KEY_SCHEMA}, prediction double")
    )
    assert_same_rows(
        orders, [("A", day(0), 1, 2), ("A", day(7), 2, 2), ("A", day(14), 3, 1)]
    )


def test_trend_accumulates_sustained_rise_and_resets_on_drop(spark):
    trend = [(0, 40, 40, 0), (1, 48, 42, 7), (9, 46, 43, 10), (10, 23, 38, 0)]
    expected = [("A", day(offset), *map(float, values)) for offset, *values in trend]
    means = create_literal_table(
        spark, [row[:3] for row in expected], f"{DAY_KEY_SCHEMA}, sensor_avg double"
    )
    assert_same_rows(compute_smoothed_trend(means), expected)


def test_gaps_count_whole_missed_sampling_intervals(flights):
    gaps = detect_gaps(flights(f={0: 1, 9.9: 1, 15: "nan", 19.9: 1, 39: 1}))
    expected = [
        ("f", timestamp_at_minute(9.9), timestamp_at_minute(19.9), 1),
        ("f", timestamp_at_minute(19.9), timestamp_at_minute(39), 2),
    ]
    assert_same_rows(gaps, expected)


def test_flight_summary_has_exact_median_and_hourly_slope(flights):
    summary = summarize_flights(flights(f={0: 1, 30: 2, 60: 3, 150: 6}))
    assert_same_rows(summary, [("f", 4, 1.0, 6.0, 3.0, 2.5, (14 / 3) ** 0.5, 2.0)])


def test_late_reading_merges_two_sessions(flights):
    sessions = feed.merge_spans(
        feed.compute_activity_spans(flights(f={0: 1}, g={60: 2}))
    )
    assert sessions.count() == 2
    merged = feed.merge_spans(
        sessions.union(feed.compute_activity_spans(flights(h={30: 3})))
    )
    assert_same_rows(
        merged, [("A", timestamp_at_minute(0), timestamp_at_minute(60), 3, 6.0)]
    )


def test_alert_ends_on_low_value_but_not_on_time_gap(flights):
    readings = flights(f={0: 61, 5: 99, 10: 60, 15: 61, 20: 63, 300: 62})
    assert_same_rows(
        feed.find_runs_above_threshold(readings),
        [("f", timestamp_at_minute(15), timestamp_at_minute(300), 3, 63.0)],
    )


def test_flight_overlap_uses_inclusive_bounds(flights):
    disjoint = {"f": {0: 1, 60: 1}, "g": {61: 1, 90: 1}}
    assert recorders.find_overlapping_flights(flights(**disjoint)).isEmpty()
    overlaps = recorders.find_overlapping_flights(flights(**disjoint, h={90: 1}))
    assert_same_rows(overlaps, [("A", day(0), 3, 2)])
