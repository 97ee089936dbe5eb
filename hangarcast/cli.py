"""Predict unscheduled aircraft maintenance with Spark.

An input is given in one of these ways:
  db:FILE.json   a database table; the file holds url, table, properties and so on
  totals:PATH    the output of stream-ingest, as --sensors in store mode
  sparkml:PATH   a bare Spark ML decision tree, as --model
  PATH.parquet   a Parquet table
  PATH           the input's own format: a folder of sensor files or LibSVM text,
                 or the output location of the job that makes it

The stream commands watch folders of Parquet or sensor files, and resume where they left off.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hangarcast import defaults
from hangarcast.functions.times import as_date
from hangarcast.jobs.all_stages import run_all
from hangarcast.jobs.ingest import backfill, ingest
from hangarcast.jobs.matrix import build_matrix
from hangarcast.jobs.score import score
from hangarcast.jobs.sensor_input import SensorMode
from hangarcast.jobs.train import train
from hangarcast.learning.settings import TreeSettings
from hangarcast.operators.labels import LabelRule
from hangarcast.plans.catalog import QUERIES
from hangarcast.runtime import build_session
from hangarcast.sources import (
    DatabaseTable,
    FileTable,
    MatrixFolder,
    MeanStore,
    RunningMeans,
    SavedModel,
    SensorFolder,
    Source,
    SparkTreeFolder,
    schemas,
)
from hangarcast.streaming import days, retraining, sensors

Arguments = argparse.Namespace

_FEED_TABLES = {
    "readings": sensors.deduplicate,
    "hours": sensors.track_hours,
    "sessions": sensors.track_sessions,
    "alerts": sensors.raise_alerts,
}

_OPTIONS = {
    "sensors": {"help": "raw sensor files or, in store mode, stored means"},
    "sensor-mode": {"choices": [mode.value for mode in SensorMode], "default": "files"},
    "utilization": {"help": "the warehouse's utilization table"},
    "maintenance": {"help": "the maintenance log"},
    "readings": {"help": "the live feed of sensor readings"},
    "keep": {"choices": list(_FEED_TABLES), "help": "which table to keep current"},
    "interval": {
        "default": None,
        "help": "such as '1 minute'; without it, catch up and end",
    },
    "store": {"help": "location of the stored daily means"},
    "matrix": {"help": "the labelled LibSVM matrix"},
    "model": {"help": "location of the model"},
    "output": {"help": "where to publish the result"},
    "run-id": {"help": "names the run; give the same one again to resume it"},
    "first-day": {"type": as_date, "help": "first day to rebuild, as YYYY-MM-DD"},
    "last-day": {"type": as_date, "help": "last day to rebuild, as YYYY-MM-DD"},
    "from-date": {"type": as_date, "default": defaults.SCORING_START},
    "subsystem": {"default": defaults.TARGET_SUBSYSTEM},
    "kinds": {"nargs": "+", "default": defaults.UNSCHEDULED_KINDS},
    "horizon-days": {"type": int, "default": defaults.HORIZON_DAYS},
    "holdout-share": {"type": float, "default": defaults.HOLDOUT_FRACTION},
    "balance-factor": {"type": float, "default": defaults.BALANCE_FACTOR},
    "max-depth": {"type": int, "default": defaults.MAX_DEPTH},
    "seed": {"type": int, "default": defaults.SEED},
}
_RULE_OPTIONS = "subsystem kinds horizon-days"
_TREE_OPTIONS = "holdout-share balance-factor max-depth seed"
_TWO_STREAMS = "utilization maintenance output interval"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hangarcast").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="hangarcast", description=__doc__, **parser_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = {
        "ingest": (_run_ingest, "sensors store"),
        "backfill": (_run_backfill, "sensors store first-day last-day"),
        "matrix": (
            _run_matrix,
            f"utilization maintenance sensors sensor-mode output {_RULE_OPTIONS}",
        ),
        "train": (_run_train, f"matrix model {_TREE_OPTIONS}"),
        "score": (_score, "utilization sensors sensor-mode model output from-date"),
        "run-all": (
            _run_all,
            "sensors utilization maintenance output run-id from-date "
            f"{_RULE_OPTIONS} {_TREE_OPTIONS}",
        ),
        "stream-ingest": (_run_stream_ingest, "sensors output interval"),
        "stream-feed": (_run_stream_feed, "readings keep output interval"),
        "stream-labels": (_run_stream_labels, f"{_TWO_STREAMS} {_RULE_OPTIONS}"),
        "stream-score": (
            _run_stream_score,
            "utilization readings model output from-date interval",
        ),
        "stream-retrain": (
            _run_stream_retrain,
            f"{_TWO_STREAMS} model {_RULE_OPTIONS}",
        ),
    }
    for name, (handler, options) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            spec = {"help": "default: %(default)s", **_OPTIONS[option]}
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )

    epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    query = subparsers.add_parser(
        "query", help=_run_query.__doc__, epilog=epilog, **parser_kwargs
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those listed below"
    )
    query.add_argument("--data-dir", required=True, help="the folder of fleet tables")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, rows are shown"
    )
    return parser


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Compact per-flight sensor files into stored daily means."""
    ingest(spark, _source(args.sensors, SensorFolder), args.store)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a date range in the daily means store."""
    backfill(
        spark,
        stored=MeanStore(args.store),
        files=_source(args.sensors, SensorFolder),
        first_day=args.first_day,
        last_day=args.last_day,
        store=args.store,
    )


def _run_matrix(spark: SparkSession, args: Arguments) -> None:
    """Build the labelled training matrix."""
    build_matrix(
        spark,
        utilization=_source(args.utilization, FileTable),
        maintenance=_source(args.maintenance, FileTable),
        sensors=_get_sensor_source(args),
        sensor_mode=args.sensor_mode,
        output=args.output,
        rule=_build_label_rule(args),
    )


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the decision tree."""
    train(
        spark,
        _source(args.matrix, MatrixFolder),
        args.model,
        _build_tree_settings(args),
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score aircraft-days on or after a start date."""
    score(
        spark,
        utilization=_source(args.utilization, FileTable),
        sensors=_get_sensor_source(args),
        sensor_mode=args.sensor_mode,
        model=_source(args.model, SavedModel),
        output=args.output,
        from_date=args.from_date,
    ).show()


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, matrix, train and score in order, resuming a stopped run."""
    run_all(
        spark,
        files=_source(args.sensors, SensorFolder),
        utilization=_source(args.utilization, FileTable),
        maintenance=_source(args.maintenance, FileTable),
        output=args.output,
        run_id=args.run_id,
        from_date=args.from_date,
        rule=_build_label_rule(args),
        settings=_build_tree_settings(args),
    ).show()


def _run_stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Update daily sensor totals as files arrive."""
    source = _source(args.sensors, SensorFolder)
    if isinstance(source, SensorFolder):
        sensors.ingest_folder(spark, source, args.output, args.interval).result()
    else:
        files = source.stream(spark, schemas.SENSOR_FILES)
        sensors.ingest_files(files, args.output, args.interval).result()


def _run_stream_feed(spark: SparkSession, args: Arguments) -> None:
    """Update deduplicated readings, hourly aggregates, sessions or alerts from the live feed."""
    readings = FileTable(args.readings).stream(spark, schemas.SENSOR_READINGS)
    _FEED_TABLES[args.keep](readings, args.output, interval=args.interval).result()


def _run_stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Update labels as utilization rows and maintenance log entries arrive."""
    days.track_labels(
        *_read_input_streams(spark, args),
        args.output,
        _build_label_rule(args),
        args.interval,
    ).result()


def _run_stream_score(spark: SparkSession, args: Arguments) -> None:
    """Update the prediction for each aircraft-day as utilization rows arrive."""
    days.track_predictions(
        FileTable(args.utilization).stream(spark, schemas.UTILIZATION),
        FileTable(args.readings),
        _source(args.model, SavedModel),
        args.output,
        args.from_date,
        args.interval,
    ).result()


def _run_stream_retrain(spark: SparkSession, args: Arguments) -> None:
    """Score incoming rows, retrain quarterly and promote the new model if it performs better."""
    retraining.score_and_retrain(
        *_read_input_streams(spark, args),
        _source(args.model, SavedModel),
        args.output,
        retraining.RetrainingPolicy(rule=_build_label_rule(args)),
        args.interval,
    ).result()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of fleet tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _source(spec: str, default_factory: Callable[[str], Source]) -> Source:
    prefix, _, path = spec.partition(":")
    factories = {
        "db": _database_from_config,
        "totals": RunningMeans,
        "sparkml": SparkTreeFolder,
    }
    if path and prefix in factories:
        return factories[prefix](path)
    return (
        FileTable(spec)
        if spec.rstrip("/").endswith(".parquet")
        else default_factory(spec)
    )


def _database_from_config(settings_file: str) -> DatabaseTable:
    # Read connection settings from a file to keep passwords out of the process list.
    return DatabaseTable(**json.loads(Path(settings_file).read_text()))


def _get_sensor_source(args: Arguments) -> Source:
    from_store = args.sensor_mode == SensorMode.STORE
    return _source(args.sensors, MeanStore if from_store else SensorFolder)


def _read_input_streams(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return (
        FileTable(args.utilization).stream(spark, schemas.UTILIZATION),
        FileTable(args.maintenance).stream(spark, schemas.MAINTENANCE_LOG),
    )


def _build_label_rule(args: Arguments) -> LabelRule:
    return LabelRule(args.subsystem, tuple(args.kinds), args.horizon_days)


def _build_tree_settings(args: Arguments) -> TreeSettings:
    return TreeSettings(
        holdout_share=args.holdout_share,
        balance_factor=args.balance_factor,
        max_depth=args.max_depth,
        seed=args.seed,
    )
