"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import os
import random
import shutil
import time
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hangarcast.learning.tree import DecisionTree, Node
from hangarcast.operators.sensor_files import with_mean
from hangarcast.plans import streams, streams_sql, upkeep_sql
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    READINGS,
    SAVED_TREE,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.sources import FileTable, SavedModel, SensorFolder, schemas
from hangarcast.sources.loaded_tables import KeyedTable
from hangarcast.streaming import days, retraining, sensors
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.odd_rows import make_sensor_file_content

SCHEMAS = {
    FILES: schemas.SENSOR_FILES,
    READINGS: schemas.SENSOR_READINGS,
    UTILIZATION: schemas.UTILIZATION,
    MAINTENANCE: schemas.MAINTENANCE_LOG,
}
DELIVERIES = 3


def await_batches(stream, count):
    """Wait until a running stream has written `count` micro-batches to its table."""
    deadline = time.monotonic() + 120
    while not stream.table.has_load(f"batch-{count - 1}"):
        assert time.monotonic() < deadline, "the stream did not pick up the delivery"
        stream.query.processAllAvailable()


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a table's landing directory and return a streaming DataFrame over it."""

    def write_batch(name, rows, landing_dir="inbox"):
        folder = tmp_path / landing_dir / name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, tmp_path / "upload")
        (tmp_path / "upload").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
        return FileTable(str(folder)).stream(spark, SCHEMAS[name])

    return write_batch


@pytest.fixture
def crash_after_load(monkeypatch):
    """Run a stream and crash it after the upsert commits but before the checkpoint does."""

    def run(start_stream, location):
        original_upsert = KeyedTable.upsert

        def upsert_and_crash(table, *args, **kwargs):
            original_upsert(table, *args, **kwargs)
            if table.location == location:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_crash)
            start_stream().result()

    return run


@pytest.fixture
def roughly(odd_fleet, tmp_path, deliver, crash_after_load):
    """Run a job on several batches of out-of-order rows, with restarts and one crash."""

    def run(job, *table_names):
        location, batches = f"{tmp_path}/table", {}
        for name in table_names:
            table = pq.read_table(f"{odd_fleet}/{name}.parquet")
            order = random.Random(4).sample(range(len(table)), len(table))
            batches[name] = [
                table.take(order[i::DELIVERIES]) for i in range(DELIVERIES)
            ]
        for i in range(DELIVERIES):
            inputs = [deliver(name, batches[name][i]) for name in table_names]
            if i == 1:
                crash_after_load(lambda: job(*inputs, location), location)
            stream = job(*inputs, location)
            stream.result()
        return stream.table

    return run


def test_daily_means_of_ingested_files(roughly, odd_fleet):
    means = with_mean(roughly(sensors.ingest_files, FILES).read())
    assert_matches_sql(means, odd_fleet, streams_sql.STREAM_INGEST_SENSOR_FILES)


def test_deduplication(roughly, odd_fleet):
    table = roughly(sensors.deduplicate, READINGS)
    assert_matches_sql(table.read(), odd_fleet, streams_sql.STREAM_DEDUP_READINGS)
    invalid_sql = """SELECT * FROM sensor_readings WHERE aircraft_id IS NULL OR day IS NULL
                  OR ts IS NULL OR isfinite(value) IS NOT TRUE"""
    assert_matches_sql(table.records("quarantine"), odd_fleet, invalid_sql)


def test_hourly_windows(roughly, odd_fleet):
    windows = with_mean(roughly(sensors.track_hours, READINGS).read())
    assert_matches_sql(windows, odd_fleet, streams_sql.STREAM_SENSOR_WINDOWS)


def test_operating_sessions(roughly, odd_fleet):
    sessions = with_mean(roughly(sensors.track_sessions, READINGS).read())
    assert_matches_sql(sessions, odd_fleet, streams_sql.STREAM_OPERATING_SESSIONS)


def test_alerts(roughly, odd_fleet):
    alerts = roughly(sensors.raise_alerts, READINGS).read()
    assert_matches_sql(alerts, odd_fleet, streams_sql.STREAM_SENSOR_ALERTS)


@pytest.mark.parametrize("task_rows", [4, 100])
def test_alerts_handle_invalid_rows_and_skewed_flights(
    odd_fleet, tmp_path, deliver, monkeypatch, written_plans, task_rows
):
    monkeypatch.setattr(sensors, "TASK_ROWS", task_rows)
    schema = pq.read_schema(f"{odd_fleet}/{READINGS}.parquet")
    times = [datetime(2016, 3, 1, hour) for hour in range(7)]

    def run_alerts(*readings):
        rows = [
            dict(zip(("flight_id", "ts", "value"), reading)) for reading in readings
        ]
        readings_df = deliver(READINGS, pa.Table.from_pylist(rows, schema))
        return sensors.raise_alerts(readings_df, f"{tmp_path}/table").result()

    high_readings = [
        (flight, ts, 61.0) for flight in ("f", "", None) for ts in times[:3]
    ]
    invalid_readings = [
        ("f", None, 1.0),
        ("f", times[1], None),
        ("f", times[2], float("nan")),
    ]
    duplicates = [("g", times[0], 99.0)] * 3
    expected = [(flight, times[0], times[2], 3, 61.0) for flight in ("f", "")]
    assert_same_rows(
        run_alerts(*high_readings, *invalid_readings, *duplicates), expected
    )
    assert_same_rows(run_alerts(), expected)
    late_readings = [("f", times[3], 60.0), *(("f", ts, 62.0) for ts in times[4:])]
    assert_same_rows(
        run_alerts(*late_readings), [*expected, ("f", times[4], times[6], 3, 62.0)]
    )
    assert any("rangepartitioning" in plan for plan in written_plans) == (
        task_rows < len(times)
    )


def test_labels(roughly, odd_fleet):
    labels = roughly(days.track_labels, UTILIZATION, MAINTENANCE).read()
    assert_matches_sql(labels, odd_fleet, streams_sql.STREAM_LABEL_DAYS)


def test_predictions(spark, roughly, odd_fleet):
    readings, model = map(FleetDataset(spark, odd_fleet).source, (READINGS, SAVED_TREE))

    def start_scoring(usage, location):
        return days.track_predictions(usage, readings, model, location)

    predictions = roughly(start_scoring, UTILIZATION).read()
    assert_matches_sql(predictions, odd_fleet, streams_sql.STREAM_SCORE_FLIGHTS)


def test_scoring_uses_readings_added_after_stream_start(
    spark, odd_fleet, tmp_path, deliver
):
    usage, readings = (
        pq.read_table(f"{odd_fleet}/{name}.parquet") for name in (UTILIZATION, READINGS)
    )
    deliver(READINGS, readings[:0])
    stream = days.track_predictions(
        deliver(UTILIZATION, usage[:0]),
        FileTable(f"{tmp_path}/inbox/{READINGS}"),
        FleetDataset(spark, odd_fleet).source(SAVED_TREE),
        f"{tmp_path}/table",
        interval="100 milliseconds",
    )
    try:
        await_batches(stream, 1)
        deliver(READINGS, readings)
        deliver(UTILIZATION, usage)
        await_batches(stream, 2)
    finally:
        stream.query.stop()
    assert_matches_sql(stream.table.read(), odd_fleet, streams_sql.STREAM_SCORE_FLIGHTS)


def test_running_stream_ingests_files_regardless_of_mtime(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    files = SensorFolder(str(landing_dir)).stream(spark)
    stream = sensors.ingest_files(
        files, f"{tmp_path}/table", interval="100 milliseconds"
    )
    try:
        for flight, values, mtime in [
            ("0001", (10, 20, 30), 1.6e9),
            ("0002", (60,), 1.5e9),
        ]:
            staged_file = landing_dir / f"010320-AAA-BBB-{flight}-ZZ-ODD.csv.tmp"
            staged_file.write_text(make_sensor_file_content(*values))
            os.utime(staged_file, (mtime, mtime))
            staged_file.rename(staged_file.with_suffix(""))
            await_batches(stream, int(flight))
    finally:
        stream.query.stop()
    assert with_mean(stream.table.read()).collect() == [
        ("ZZ-ODD", date(2020, 3, 1), 2, 4, 30.0)
    ]


def test_ingest_folder_counts_hidden_and_empty_files_once(spark, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    (landing_dir / "_010320-AAA-BBB-0001-ZZ-ODD.csv").write_text(
        make_sensor_file_content(10)
    )
    (landing_dir / "010320-AAA-BBB-0002-ZZ-ODD.csv").touch()
    for flight, value in [("0003", 20), ("0004", 60)]:
        (landing_dir / f"010320-AAA-BBB-{flight}-ZZ-ODD.csv").write_text(
            make_sensor_file_content(value)
        )
        stream = sensors.ingest_folder(
            spark, SensorFolder(str(landing_dir)), f"{tmp_path}/table"
        )
        totals = stream.result()
    assert with_mean(totals).collect() == [("ZZ-ODD", date(2020, 3, 1), 3, 3, 30.0)]
    assert [row.reason for row in stream.table.records("quarantine").collect()] == [
        "no_readings"
    ]


def test_late_readings_merge_into_multi_day_session(odd_fleet, tmp_path, deliver):
    start = datetime(2016, 1, 30, 23)
    schema = pq.read_schema(f"{odd_fleet}/{READINGS}.parquet")
    for minutes in (range(0, 6000, 20), [1510, -25]):
        times = [start + timedelta(minutes=minute) for minute in minutes]
        rows = [
            {"flight_id": "f", "ts": ts, "received_at": ts, "value": 1.0}
            for ts in times
        ]
        batch = pa.Table.from_pylist(
            [row | {"aircraft_id": "ZZ-ODD"} for row in rows], schema
        )
        sessions = sensors.track_sessions(
            deliver(READINGS, batch), f"{tmp_path}/table"
        ).result()
    assert [(row.first_ts, row.readings) for row in sessions.collect()] == [
        (times[-1], 302)
    ]


def test_resume_fails_when_checkpoint_is_missing(spark, odd_fleet, tmp_path):
    readings_df = FleetDataset(spark, odd_fleet).stream(
        READINGS, schemas.SENSOR_READINGS
    )
    sensors.track_hours(readings_df, f"{tmp_path}/table").result()
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(tmp_path / "table", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(RuntimeError, match="_checkpoint is missing"):
        sensors.track_hours(readings_df, f"{tmp_path}/copy")


def test_retraining_runs_at_quarter_start_without_label_leakage():
    policy = retraining.RetrainingPolicy()
    july = date(2016, 7, 1)
    assert (
        policy.contest_before(july) == policy.contest_before(date(2016, 9, 30)) == july
    )
    assert policy.contest_before(date(2015, 12, 31)) == date(2015, 10, 1)
    validation = policy.validation_period(july)
    label_lookahead = timedelta(days=6)
    assert policy.training_period(july).last + label_lookahead < validation.first
    assert (
        validation.last + label_lookahead + timedelta(days=policy.logging_days) < july
    )


def make_delay_correlated_tables(
    schema_dir: str, day_offsets: range
) -> dict[str, pa.Table]:
    """Build 2016 usage and maintenance tables with delays in exactly the week up to each event."""
    usage, log = [], []
    for offset in day_offsets:
        noon = datetime(2016, 1, 1, 12) + timedelta(days=offset)
        measures = {
            "flighthours": 5,
            "flightcycles": 2,
            "delayedminutes": 60 * (offset % 20 > 12),
        }
        row = {"aircraftid": "ZZ-ODD", "timeid": noon.date(), "loaded_at": noon}
        usage.append(row | {name: Decimal(value) for name, value in measures.items()})
        kind = "Delay" if offset % 20 == 19 else "Maintenance"
        entry = {
            "event_id": offset,
            "aircraftregistration": "ZZ-ODD",
            "subsystem": "3453",
        }
        log.append(entry | {"kind": kind, "starttime": noon, "logged_at": noon})
    return {
        name: pa.Table.from_pylist(
            rows, pq.read_schema(Path(schema_dir) / f"{name}.parquet")
        )
        for name, rows in [(UTILIZATION, usage), (MAINTENANCE, log)]
    }


def test_model_is_swapped_only_when_challenger_scores_higher(
    spark, small_fleet, tmp_path, deliver, crash_after_load, monkeypatch
):
    always_negative_model = FileTable(f"{tmp_path}/first")
    DecisionTree([Node(0, negatives=1)]).to_table(spark).write.parquet(
        always_negative_model.path
    )

    def start_stream(name, day_offsets):
        tables = make_delay_correlated_tables(small_fleet, day_offsets)
        inputs = [
            deliver(table, rows, f"{name}-inbox") for table, rows in tables.items()
        ]
        return retraining.score_and_retrain(
            *inputs, always_negative_model, f"{tmp_path}/{name}"
        )

    crash_after_load(lambda: start_stream("live", range(100)), f"{tmp_path}/live")
    predictions = start_stream("live", range(100, 200)).result()
    report = retraining.build_retraining_report(spark, f"{tmp_path}/live", predictions)
    assert_same_rows(
        report.drop("fit_rows"),
        [
            (None, None, None, None, False, 91, 0),
            (date(2016, 4, 1), 42, 0.5, 1.0, True, 91, 35),
            (date(2016, 7, 1), 42, 1.0, 1.0, False, 18, 7),
        ],
    )
    serving_tree = DecisionTree.from_table(
        SavedModel(f"{tmp_path}/live/model").read(spark)
    )
    assert serving_tree.root.feature == "delayed_minutes"
    assert_same_rows(start_stream("backlog", range(200)).result(), predictions)

    def start_lagging_stream(usage, log):
        inputs = deliver(UTILIZATION, usage, "lagging"), deliver(
            MAINTENANCE, log, "lagging"
        )
        return retraining.score_and_retrain(
            *inputs, always_negative_model, f"{tmp_path}/late"
        )

    usage, log = make_delay_correlated_tables(small_fleet, range(200)).values()
    assert (
        start_lagging_stream(usage, log[:0]).result().filter("prediction = 1").isEmpty()
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="zero"
    ):
        patch.setattr(retraining._MicroBatchScorer, "_score", lambda _: 1 / 0)
        start_lagging_stream(usage[:0], log).result()
    assert_same_rows(start_lagging_stream(usage[:0], log[:0]).result(), predictions)


def test_retraining_scores_every_current_row(spark, odd_fleet):
    report = streams.stream_retrain_and_swap(spark, odd_fleet).collect()
    scorable_sql = f"""SELECT count(flighthours + flightcycles + delayedminutes)
                   FROM ({upkeep_sql.UPSERT_UTILIZATION})"""
    assert [(sum(row.scored_rows for row in report),)] == fetch_sql_rows(
        odd_fleet, scorable_sql
    )
    assert all(
        row.challenger_score > row.serving_score for row in report if row.swapped
    )
