"""Resumable end-to-end pipeline: ingestion, matrix building, training and scoring."""

from __future__ import annotations

import hashlib
import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hangarcast.defaults import SCORING_START
from hangarcast.functions.times import as_date
from hangarcast.jobs.ingest import ingest
from hangarcast.jobs.matrix import build_matrix
from hangarcast.jobs.score import PREDICTIONS, score
from hangarcast.jobs.sensor_input import SensorMode
from hangarcast.jobs.train import train
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from hangarcast.sources import MatrixFolder, MeanStore, SavedModel, Source
from hangarcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    *,
    files: Source,
    utilization: Source,
    maintenance: Source,
    output: str,
    run_id: str,
    from_date: date | str = SCORING_START,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Run the full pipeline on the raw sources and return the predictions.

    Stages exchange data through the ``store``, ``matrix``, ``model`` and ``scores`` directories
    under ``output``. Reusing a ``run_id`` resumes that run: a stage is skipped if it already
    completed with the same arguments and the same upstream version. Use a new ``run_id``, such
    as the date, to process new data.
    """
    store, matrix, model, scores = (
        f"{output}/{n}" for n in ("store", "matrix", "model", "scores")
    )
    inputs = {
        "utilization": utilization,
        "sensors": MeanStore(store),
        "sensor_mode": SensorMode.STORE,
    }
    stages = {
        store: partial(ingest, files=files, store=store),
        matrix: partial(
            build_matrix, **inputs, maintenance=maintenance, rule=rule, output=matrix
        ),
        model: partial(
            train, matrix=MatrixFolder(matrix), settings=settings, model=model
        ),
        scores: partial(
            score,
            **inputs,
            model=SavedModel(model),
            from_date=as_date(from_date),
            output=scores,
        ),
    }
    upstream = run_id
    for location, stage in stages.items():
        folder = VersionedFolder(spark, location)
        tag = hashlib.sha256(repr((upstream, stage.keywords)).encode()).hexdigest()[:16]
        if folder.last_number() and folder.latest().tag == tag:
            log.info(
                "Skipping %s, which has finished in run %s", stage.func.__name__, run_id
            )
        else:
            stage(spark, tag=tag)
        upstream = folder.latest()
    return spark.read.parquet(upstream.path(PREDICTIONS))
