"""Test the CLI commands in the order a user would run them."""

import json
from unittest.mock import Mock

import pytest

from hangarcast import cli
from hangarcast.plans import labels_sql
from hangarcast.sources import (
    DatabaseTable,
    FileTable,
    RunningMeans,
    SparkTreeFolder,
    kept,
)
from hangarcast.sources.versions import resolve_current_path
from tests.compare import assert_matches_sql, assert_same_rows


def test_individual_stages_match_run_all(spark, odd_fleet, sensor_folder, tmp_path):
    utilization = f"--utilization {odd_fleet}/aircraftutilization.parquet"
    maintenance = f"--maintenance {odd_fleet}/maintenanceevents.parquet"
    store = f"--sensors {tmp_path}/store --sensor-mode store"
    for command in [
        f"ingest --sensors {sensor_folder} --store {tmp_path}/store",
        f"backfill --sensors {sensor_folder} --store {tmp_path}/store "
        "--first-day 2016-09-01 --last-day 2016-09-30",
        f"matrix {utilization} {maintenance} {store} --output {tmp_path}/matrix",
        f"train --matrix {tmp_path}/matrix --model {tmp_path}/model --max-depth 3",
        f"score {utilization} {store} --model {tmp_path}/model --output {tmp_path}/scores",
        f"run-all {utilization} {maintenance} --sensors {odd_fleet}/sensor_files.parquet --max-depth 3 "
        f"--output {tmp_path}/all --run-id today",
    ]:
        cli.main(command.split())
    stepwise_df, run_all_df = (
        spark.read.parquet(
            resolve_current_path(spark, f"{tmp_path}/{scores_dir}", "predictions")
        )
        for scores_dir in ("scores", "all/scores")
    )
    assert not stepwise_df.isEmpty()
    assert_same_rows(stepwise_df, run_all_df)


def test_query_writes_to_output_path(spark, odd_fleet, tmp_path):
    cli.main(
        [
            "query",
            "event_rates",
            "--data-dir",
            odd_fleet,
            "--output",
            f"{tmp_path}/rates",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rates"), odd_fleet, labels_sql.EVENT_RATES
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-ingest --sensors {files}", kept.totals),
        ("stream-feed {readings} --keep hours", kept.hours),
        ("stream-labels {usage} {log}", kept.live_labels),
        ("stream-score {usage} {readings} {model}", kept.predictions),
        ("stream-retrain {usage} {log} {model}", kept.retrained_predictions),
    ],
)
def test_stream_command_populates_table_idempotently(
    spark, odd_fleet, empty_fleet, sensor_folder, tmp_path, command, table
):
    arguments = command.format(
        files=sensor_folder,
        readings=f"--readings {odd_fleet}/sensor_readings.parquet",
        usage=f"--utilization {odd_fleet}/aircraftutilization.parquet",
        log=f"--maintenance {empty_fleet}/maintenanceevents.parquet",
        model=f"--model {odd_fleet}/saved_tree.parquet",
    )
    for _ in range(2):
        cli.main([*arguments.split(), "--output", str(tmp_path)])
    output_table = table(spark, str(tmp_path))
    assert not output_table.read().isEmpty() and not output_table.has_load("batch-1")


def test_each_database_uses_its_own_config_file(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        cli, "build_matrix", lambda spark, **kwargs: calls.append(kwargs)
    )
    for name in ("usage", "log"):
        (tmp_path / name).write_text(
            json.dumps({"url": f"jdbc:x:{name}", "table": name})
        )
    sources = f"--utilization db:{tmp_path}/usage --maintenance db:{tmp_path}/log"
    cli.main(f"matrix {sources} --sensors files --output matrix".split())
    assert calls[0]["utilization"] == DatabaseTable("jdbc:x:usage", "usage")
    assert calls[0]["maintenance"] == DatabaseTable("jdbc:x:log", "log")


def test_prefix_selects_source_type(spark, monkeypatch):
    mock_score = Mock()
    monkeypatch.setattr(cli, "score", mock_score)
    inputs = "--utilization file:/u --sensors totals:t --model sparkml:file:/m"
    cli.main(f"score {inputs} --sensor-mode store --output o".split())
    sources = [
        mock_score.call_args.kwargs[name]
        for name in ("utilization", "sensors", "model")
    ]
    assert sources == [
        FileTable("file:/u"),
        RunningMeans("t"),
        SparkTreeFolder("file:/m"),
    ]


@pytest.mark.parametrize("mistake", ["--from-date 2016/09/07", "--sensor-mode ftp"])
def test_rejects_invalid_option_value(mistake, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            f"score --utilization u --sensors s --model m --output o {mistake}".split()
        )
    assert mistake.split()[1] in capsys.readouterr().err


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "top_risk_aircraft\n    List each recent day's five" in capsys.readouterr().out
    )
