"""Test the outputs and crash recovery of the batch and incremental jobs."""

import logging
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from hangarcast.defaults import AIRCRAFT_DAY_KEY, FEATURES, SCORING_START
from hangarcast.jobs import incremental, ingest, train
from hangarcast.jobs.all_stages import run_all
from hangarcast.jobs.matrix import build_matrix
from hangarcast.jobs.score import score
from hangarcast.operators.daily_means import filter_valid_stored_means
from hangarcast.operators.labels import with_label
from hangarcast.operators.sensor_files import with_mean
from hangarcast.operators.utilization import (
    filter_complete_rows,
    filter_incomplete_rows,
    since,
    get_distinct_usage_days,
)
from hangarcast.plans import batch, batch_sql, steps, streams_sql, upkeep_sql
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    SAVED_TREE,
    STORED_MEANS,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.sources import MeanStore, RunningMeans, SavedModel, SensorFolder, kept
from hangarcast.sources.versions import VersionedFolder, resolve_current_path
from tests.brute_force import confusion, mean_recall
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import make_sensor_file_content


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def fleet(spark, odd_fleet):
    return FleetDataset(spark, odd_fleet)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def published(spark, output):
    def read(dataset, format="parquet"):
        return spark.read.load(
            resolve_current_path(spark, output, dataset), format, numFeatures=3
        )

    return read


def collect_libsvm_rows(matrix):
    return [(row.label, *row.features.toArray().tolist()) for row in matrix.collect()]


def as_doubles(df, label):
    return df.select(
        label.cast("double"), *(col(name).cast("double") for name in FEATURES)
    )


def test_ingest_quarantines_errors_logs_samples_and_overwrites_store(
    spark, fleet, output, published, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "hangarcast")
    ingest.ingest(spark, fleet.source(FILES), output)
    errors = published("quarantine/sensor_faults")
    assert_matches_sql(errors, fleet.data_dir, batch_sql.VALIDATE_SENSOR_FILES)
    assert f"Set {errors.count()} rows aside" in caplog.text
    logged_samples = re.findall("Sample mean: aircraft (.*)", caplog.text)
    preview = steps.preview_rows(spark, fleet.data_dir).collect()
    assert (
        logged_samples == ["%s on %s: %.3f" % tuple(row) for row in preview]
        and len(logged_samples) == 5
    )

    after_midnight = make_sensor_file_content(60, time="2020-03-02 00:10:00.000")
    (tmp_path / "010320-AAA-BBB-0001-ZZ-ODD.csv").write_text(
        make_sensor_file_content(10, 20, 30)
    )
    (tmp_path / "010320-BBB-AAA-0002-ZZ-ODD.csv").write_text(after_midnight)
    ingest.ingest(spark, SensorFolder(f"{tmp_path}/*.csv"), output)
    stored = filter_valid_stored_means(MeanStore(output).read(spark))
    assert stored.collect() == [("ZZ-ODD", date(2020, 3, 1), 30.0)]


def test_consolidate_quarantines_invalid_rows_from_each_source(
    spark, fleet, output, published
):
    source_names = {
        "files": FILES,
        "readings": "sensor_readings",
        "stored": STORED_MEANS,
    }
    sources = {
        arg: fleet.source(name)
        for arg, name in (source_names | {"utilization": UTILIZATION}).items()
    }
    history = ingest.consolidate(spark, **sources, output=output)
    assert_same_rows(published("history"), history)
    total_readings = (
        history.agg(F.sum("live_readings")).first()[0]
        + published("quarantine/readings").count()
    )
    assert total_readings == sources["readings"].read(spark).count()
    assert all(
        published(f"quarantine/{name}").count()
        for name in ("sensor_faults", "stored_rows")
    )


def test_matrix_export_contains_only_complete_rows(spark, fleet, output, published):
    matrix = build_matrix(
        spark,
        utilization=fleet.source(UTILIZATION),
        maintenance=fleet.source(MAINTENANCE),
        sensors=fleet.source(STORED_MEANS),
        sensor_mode="store",
        output=output,
    )
    exported = collect_libsvm_rows(published("libsvm", "libsvm"))
    assert_same_rows(exported, as_doubles(filter_complete_rows(matrix), col("label")))
    assert (
        published("quarantine/null_features").count()
        == matrix.count() - len(exported)
        > 0
    )
    stored = fleet.table(STORED_MEANS)
    invalid_count = stored.count() - filter_valid_stored_means(stored).count()
    assert published("quarantine/sensor_faults").count() == invalid_count


def test_scoring_publishes_parquet_text_and_libsvm_outputs(
    spark, fleet, output, published
):
    predictions = score(
        spark,
        utilization=fleet.source(UTILIZATION),
        sensors=fleet.source(FILES),
        model=fleet.source(SAVED_TREE),
        output=output,
        from_date="2016-08-31",
    )
    assert predictions.agg(F.min("day")).first()[0] == date(2016, 8, 31)
    assert_same_rows(published("predictions"), predictions)
    assert_same_rows(
        collect_libsvm_rows(published("libsvm", "libsvm")),
        as_doubles(predictions, lit(99)),
    )
    rows = as_doubles(predictions, col("prediction")).collect()
    lines = [(str((prediction, features)),) for prediction, *features in rows]
    assert_same_rows(published("prediction_lines", "text"), lines)
    incomplete = filter_incomplete_rows(since(fleet.usage(), "2016-08-31"))
    assert_same_rows(published("quarantine/null_features"), incomplete)
    assert (
        not published("quarantine/sensor_faults")
        .filter("reason = 'bad_name'")
        .isEmpty()
    )


def test_scoring_supports_model_with_sensor_feature(spark, fleet, output, tmp_path):
    comparison = train.train_with_sensor(spark, fleet.matrix(), f"{tmp_path}/model")
    assert not comparison.filter("base_prediction != sensor_prediction").isEmpty()
    holdout = comparison.filter("role = 'holdout'").collect()
    metrics = spark.read.parquet(
        resolve_current_path(spark, f"{tmp_path}/model", "metrics")
    ).collect()
    assert {row.model: row[1:5] for row in metrics} == {
        name: confusion((row.label, row[f"{name}_prediction"]) for row in holdout)
        for name in ("base", "sensor")
    }
    predictions = score(
        spark,
        utilization=fleet.source(UTILIZATION),
        sensors=fleet.source(FILES),
        model=SavedModel(f"{tmp_path}/model"),
        output=output,
        from_date="2000-01-01",
    )
    assert_same_rows(predictions, comparison.drop("label", "role", "base_prediction"))


def test_task_retries_after_partial_output_do_not_affect_results(spark, fleet, output):
    def make_flaky_source(name):
        def fail_first_attempt(batches):
            for batch in batches:
                if TaskContext.get().attemptNumber() == 0:
                    yield batch.slice(0, len(batch) // 2)
                    raise OSError("executor lost")
                yield batch

        table = fleet.table(name)
        return SimpleNamespace(
            read=lambda _: table.mapInArrow(fail_first_attempt, table.schema)
        )

    source_names = {
        "sensors": FILES,
        "utilization": UTILIZATION,
        "maintenance": MAINTENANCE,
    }
    matrix = build_matrix(
        spark,
        output=output,
        **{k: make_flaky_source(v) for k, v in source_names.items()},
    )
    assert_matches_sql(matrix, fleet.data_dir, batch_sql.BUILD_TRAINING_MATRIX)


def test_invalid_arguments_are_rejected_before_reading_sources(spark, output):
    stub_args = {"utilization": None, "sensors": None, "output": output}
    with pytest.raises(ValueError, match="sensor mode 'ftp'"):
        build_matrix(spark, **stub_args, maintenance=None, sensor_mode="ftp")
    with pytest.raises(ValueError, match="sensor mode 'ftp'"):
        score(spark, **stub_args, model=None, sensor_mode="ftp")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        score(spark, **stub_args, model=None, from_date="2016-09-07' OR '1' = '1")


def test_crashed_run_resumes_and_matches_uninterrupted_run(
    spark, large_fleet, output, monkeypatch
):
    fleet = FleetDataset(spark, large_fleet)
    source_names = {
        "files": FILES,
        "utilization": UTILIZATION,
        "maintenance": MAINTENANCE,
    }

    def run(**overrides):
        sources = {arg: fleet.source(name) for arg, name in source_names.items()}
        return run_all(spark, **sources, output=output, run_id="today", **overrides)

    def count_stage_versions():
        stages = ("store", "matrix", "model", "scores")
        return [
            len(VersionedFolder(spark, f"{output}/{stage}").versions())
            for stage in stages
        ]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(train, "save_tree", stop)
        run()
    assert count_stage_versions() == [1, 1, 0, 0]
    resumed = run()
    assert count_stage_versions() == [1, 1, 1, 1]
    assert_same_rows(resumed, batch.run_all_stages(spark, large_fleet))
    assert_same_rows(run(from_date="2016-10-01"), since(resumed, "2016-10-01"))
    assert count_stage_versions() == [1, 1, 1, 2]

    matrix = since(filter_complete_rows(fleet.matrix()), SCORING_START)
    assert_same_rows(resumed.drop("prediction"), matrix.drop("label"))
    labelled = with_label(resumed, fleet.events())
    assert mean_recall(labelled.select("label", "prediction").collect()) >= 0.62


def test_in_place_backfill_is_crash_safe_and_idempotent(
    spark, fleet, output, monkeypatch
):
    def run(stored):
        backfill_args = {
            "first_day": "2016-06-01",
            "last_day": "2016-08-31",
            "files": fleet.source(FILES),
        }
        return ingest.backfill(spark, stored=stored, store=output, **backfill_args)

    run(fleet.source(STORED_MEANS))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("hangarcast.jobs.output.write_table", stop)
        run(MeanStore(output))
    assert_matches_sql(
        run(MeanStore(output)), fleet.data_dir, upkeep_sql.BACKFILL_STORED_MEANS
    )


def test_sensor_file_merge_is_idempotent(spark, fleet, output):
    table = kept.totals(spark, output)
    files = fleet.table(FILES)
    for file_batch in (files.filter("hash(file_name) % 2 = 0"), files, files):
        incremental.merge_sensor_files(table, file_batch)
    statement = streams_sql.STREAM_INGEST_SENSOR_FILES
    assert_matches_sql(with_mean(table.read()), fleet.data_dir, statement)
    assert_matches_sql(
        table.records("quarantine"), fleet.data_dir, batch_sql.VALIDATE_SENSOR_FILES
    )
    assert_same_rows(
        filter_valid_stored_means(RunningMeans(output).read(spark)), fleet.file_means()
    )


def test_compaction_limits_folders_scanned_per_merge(spark, fleet, output, monkeypatch):
    monkeypatch.setattr("hangarcast.sources.loaded_tables.COMPACT_EVERY", 2)
    table = kept.totals(spark, output)
    files = fleet.table(FILES)
    for bucket in range(4):
        incremental.merge_sensor_files(
            table, files.filter(f"pmod(hash(file_name), 3) = {bucket}")
        )
    unmerged = incremental.find_unmerged_files(table, files)
    ledger_paths = [
        file.split("/merged_files/")
        for file in unmerged.inputFiles()
        if "/merged_" in file
    ]
    assert len({folder for folder, _ in ledger_paths}) == 1 and all(
        "month=" in f for _, f in ledger_paths
    )
    assert unmerged.filter(col("file_name").endswith(".csv")).isEmpty()


def test_utilization_upsert_is_order_independent_and_idempotent(spark, fleet, output):
    table = kept.utilization(spark, output)
    utilization = fleet.table(UTILIZATION)
    for bucket in (2, 0, 1, 0):
        incremental.merge_utilization(
            table, utilization.filter(pmod(F.hash("*"), 3) == bucket)
        )
    assert_matches_sql(table.read(), fleet.data_dir, upkeep_sql.UPSERT_UTILIZATION)


def test_label_correction_matches_full_recompute_and_is_idempotent(
    spark, fleet, output
):
    table = kept.open_labels_table(spark, output)
    days = get_distinct_usage_days(fleet.table(UTILIZATION))
    initial_events, late_events = (
        fleet.events().filter(f"pmod(event_id, 2) = {bucket}") for bucket in (0, 1)
    )
    incremental.append_labels(table, days, initial_events)
    assert not incremental.correct_labels(table, late_events).isEmpty()
    assert incremental.correct_labels(table, late_events).isEmpty()
    assert_same_rows(
        table.read().select(*AIRCRAFT_DAY_KEY, "label"),
        with_label(days, fleet.events()),
    )
