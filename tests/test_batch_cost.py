"""Test that micro-batch read cost scales with the affected rows, not with table size."""

import json
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, concat, expr, lit, make_dt_interval, when

from hangarcast.sources import FileTable, schemas
from hangarcast.streaming import sensors

READINGS_PER_AIRCRAFT = 40


@contextmanager
def records_read(spark, folder):
    """Capture the Spark event log and yield a list filled on exit with records read per task."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    counts = []
    conf = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    arguments = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*arguments)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    counts += [metrics["Input Metrics"]["Records Read"] for metrics in task_metrics]


def readings(spark, num_aircraft, minute):
    """Generate hourly readings for one flight per aircraft. Each reading forms its own session."""
    registration = expr(f"string(id div {READINGS_PER_AIRCRAFT})")
    offset = make_dt_interval(hours=col("id") % READINGS_PER_AIRCRAFT, mins=lit(minute))
    ts = lit("2016-03-01").cast("timestamp_ntz") + offset
    return spark.range(num_aircraft * READINGS_PER_AIRCRAFT, numPartitions=1).select(
        concat(lit("010316-AAA-BBB-0001-"), registration).alias("flight_id"),
        registration.alias("aircraft_id"),
        ts.cast("date").alias("day"),
        ts.alias("ts"),
        lit("eventData").alias("series"),
        lit(50.0).alias("value"),
        ts.alias("received_at"),
    )


@pytest.mark.parametrize(
    "job", [sensors.deduplicate, sensors.track_sessions, sensors.raise_alerts]
)
def test_late_reading_cost_does_not_scale_with_fleet_size(
    spark, tmp_path, configure, job
):
    configure({"spark.sql.shuffle.partitions": "1"})

    def measure_read_cost(num_aircraft):
        input_dir, table_dir = (
            f"{tmp_path}/{name}-{num_aircraft}" for name in ("inbox", "table")
        )
        readings(spark, num_aircraft, 0).write.parquet(input_dir)
        stream = FileTable(input_dir).stream(spark, schemas.SENSOR_READINGS)
        job(stream, table_dir).result()
        readings(spark, 1, 5).limit(1).write.parquet(input_dir, mode="append")
        with records_read(spark, tmp_path / f"log-{num_aircraft}") as counts:
            job(stream, table_dir).result()
        return sum(counts)

    small_cost = measure_read_cost(200)
    large_cost = measure_read_cost(2000)
    assert (
        0 < large_cost <= 2 * small_cost
        and large_cost < 2000 * READINGS_PER_AIRCRAFT / 10
    )


def test_alert_scans_per_batch_are_bounded(spark, tmp_path, configure):
    # Spark counts a cached block as one record, so each block gets a single row.
    configure({"spark.sql.inMemoryColumnarStorage.batchSize": "1"})
    input_dir, num_aircraft = f"{tmp_path}/inbox", 100
    value = when(col("aircraft_id") == "0", 70.0).otherwise(col("value"))
    # Writing, aggregating and selecting alert candidates take one scan each. A later batch also
    # fills its cache first, lists its flights for both lookups, and reads the day's stored values.
    for batch, num_scans in enumerate([3, 6]):
        overrides = {"flight_id": concat("flight_id", lit(f"-{batch}")), "value": value}
        readings(spark, num_aircraft, 0).withColumns(overrides).write.parquet(
            input_dir, mode="append"
        )
        stream = FileTable(input_dir).stream(spark, schemas.SENSOR_READINGS)
        with records_read(spark, tmp_path / f"log-{batch}") as counts:
            alerts = sensors.raise_alerts(stream, f"{tmp_path}/table").result()
        assert [row.readings for row in alerts.collect()] == [READINGS_PER_AIRCRAFT] * (
            batch + 1
        )
        assert (
            0 < sum(counts) < (num_scans + 0.5) * num_aircraft * READINGS_PER_AIRCRAFT
        )
