"""Streaming scoring with periodic champion/challenger retraining.

Every few months an evaluation runs (a ``contest`` in the stored data). A challenger is trained on
the labels that have matured by then and compared with the champion, the serving model, on a later
holdout period. The selected model scores all rows loaded until the next evaluation. If the
maintenance log lags and delays an evaluation, rows loaded since its scheduled date are rescored.

Scheduling uses the sources' ingestion timestamps rather than the wall clock, so processing a
backlog runs the same evaluations as a live run. The location holds the predictions and::

    usage/, events/   the data ingested so far, used for training
    clock/            the ingestion dates of each source
    model/            one version per evaluation: its results and the selected model

Batch jobs can load the serving model with ``SavedModel(f"{location}/model")``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.times import DateRange, date_literal
from hangarcast.jobs.incremental import merge_utilization
from hangarcast.learning.experiments import ROW_ID, prepare_training_rows
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.learning.tree import DecisionTree
from hangarcast.learning.trials import TrialResult, Trial, evaluate_tree, run_trials
from hangarcast.operators.labels import (
    DEFAULT_LABEL_RULE,
    LabelRule,
    find_first_logged_events,
)
from hangarcast.operators.utilization import WAREHOUSE_KEY, extract_usage_features
from hangarcast.runtime import background, cached, create_literal_table, write_table
from hangarcast.sources import Source, kept
from hangarcast.sources.loaded_tables import AppendTable
from hangarcast.sources.models import NODES, save_tree
from hangarcast.sources.versions import VersionedFolder
from hangarcast.streaming.runner import RunningStream, start

_EVALUATION = "contest"
_EVALUATION_SCHEMA = (
    "contest_day date, fit_rows bigint, validation_rows bigint, serving_score double, "
    "challenger_score double, swapped boolean"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """The schedule, data windows and promotion criteria for retraining.

    A label is mature once its horizon plus ``logging_days`` have passed. Models are compared by
    mean class recall on the latest ``validation_days`` of mature labels, and the challenger must
    beat the champion by more than ``margin``. It trains on up to ``training_days`` of earlier data.
    """

    every_months: int = 3
    logging_days: int = 14
    validation_days: int = 42
    training_days: int = 365
    margin: float = 0.0
    rule: LabelRule = DEFAULT_LABEL_RULE
    settings: TreeSettings = DEFAULT_TREE_SETTINGS

    def contest_before(self, day: date) -> date:
        """Return the last evaluation date on or before ``day``: by default, its quarter start."""
        month = day.year * 12 + day.month - 1
        year, month_in_year = divmod(month - month % self.every_months, 12)
        return date(year, month_in_year + 1, 1)

    def validation_period(self, evaluation_date: date) -> DateRange:
        """Return the holdout period on which both models are evaluated."""
        end = evaluation_date - timedelta(
            days=self.rule.horizon_days + self.logging_days
        )
        return DateRange(end - timedelta(days=self.validation_days - 1), end)

    def training_period(self, evaluation_date: date) -> DateRange:
        """Return the challenger's training period. A gap before validation avoids label leakage."""
        end = self.validation_period(evaluation_date).first - timedelta(
            days=self.rule.horizon_days
        )
        return DateRange(end - timedelta(days=self.training_days - 1), end)


def score_and_retrain(
    utilization: DataFrame,
    log: DataFrame,
    initial_model: Source,
    location: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
    interval: str | None = None,
) -> RunningStream:
    """Score the utilization stream, starting with ``initial_model`` and retraining per ``policy``.

    Each prediction's ``contest_day`` is the date of the evaluation that selected its model, or
    null before the first evaluation.
    """
    spark = utilization.sparkSession
    scorer = _MicroBatchScorer(
        spark, location, DecisionTree.from_table(initial_model.read(spark)), policy
    )
    combined_stream = utilization.select(struct("*").alias("usage")).unionByName(
        log.select(struct("*").alias("entry")), allowMissingColumns=True
    )
    return start(combined_stream, scorer.predictions, scorer.apply, interval)


def build_retraining_report(
    spark: SparkSession, location: str, predictions: DataFrame
) -> DataFrame:
    """Report each evaluation's scores and outcome, with current prediction counts for its model."""
    paths = [
        v.path(_EVALUATION)
        for v in VersionedFolder(spark, f"{location}/model").versions()
    ]
    evaluations = create_literal_table(spark, [], _EVALUATION_SCHEMA)
    if paths:
        evaluations = spark.read.schema(_EVALUATION_SCHEMA).parquet(*paths)
    prediction_counts = predictions.groupBy("contest_day").agg(
        count("*").alias("scored_rows"),
        count_if(col("prediction") == 1).alias("flagged_rows"),
    )
    return evaluations.join(prediction_counts, "contest_day", "full").fillna(
        {"swapped": False, "scored_rows": 0, "flagged_rows": 0}
    )


class _MicroBatchScorer:
    """Processes micro-batches. Each step persists its result and is skipped on replay."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial_tree: DecisionTree,
        policy: RetrainingPolicy,
    ) -> None:
        self._spark = spark
        self._policy = policy
        self._usage = kept.utilization(spark, f"{location}/usage")
        events_schema = "event_id bigint, aircraft_id string, event_day date, logged_at timestamp_ntz"
        self._events = AppendTable(
            spark, f"{location}/events", events_schema, col("event_day")
        )
        null_date = lit(None).cast("date")
        self._clock = AppendTable(
            spark, f"{location}/clock", "loaded date, logged date", null_date
        )
        self.predictions = kept.retrained_predictions(spark, location)
        self._models = VersionedFolder(spark, f"{location}/model")
        self._winners: dict[date | None, DecisionTree] = {None: initial_tree}
        self._first_contest_of: dict[str, date] = {}
        for version in self._models.versions():
            day, _, load_id = version.tag.partition("_")
            nodes = spark.read.parquet(version.path(NODES))
            self._note_winner(
                date.fromisoformat(day), DecisionTree.from_table(nodes), load_id
            )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            usage = batch.filter(col("usage").isNotNull()).select("usage.*")
            log = batch.filter(col("entry").isNotNull()).select("entry.*")
            self._store(usage, log, load_id)
            due_dates = self._due_contests()
            for day, challenger in zip(due_dates, self._fit_challengers(due_dates)):
                self._hold_contest(day, challenger, load_id)
            rows = self._usage.lookup(usage, WAREHOUSE_KEY)
            if rescore_from := self._first_contest_of.get(load_id):
                is_earlier = _is_before("loaded_at", rescore_from)
                rows = rows.filter(is_earlier).unionByName(
                    self._usage.read().filter(~is_earlier)
                )
            features = extract_usage_features(rows, "loaded_at")
            scored = features.withColumn("scored", self._score()).select(
                "*", "scored.*"
            )
            self.predictions.upsert(
                scored, load_id, withdrawn=col("prediction").isNull()
            )

    def _store(self, usage: DataFrame, log: DataFrame, load_id: str) -> None:
        load_dates = usage.select(col("loaded_at").cast("date").alias("loaded"))
        log_dates = log.select(col("logged_at").cast("date").alias("logged"))
        ingestion_dates = load_dates.unionByName(
            log_dates, allowMissingColumns=True
        ).distinct()
        with background(self._spark) as submit:
            if not self._usage.has_load(load_id):
                submit(merge_utilization, self._usage, usage, load_id)
            if not self._events.has_load(load_id):
                submit(self._events.append, self._policy.rule.events(log), load_id)
            if not self._clock.has_load(load_id):
                submit(self._clock.append, ingestion_dates, load_id)

    def _due_contests(self) -> list[date]:
        """Return pending evaluation dates that both sources have reached, with rows to score."""
        progress = self._clock.read().agg(collect_set("loaded"), F.max("logged"))
        load_dates, last_logged = progress.first()
        if not (load_dates and last_logged):
            return []
        last_evaluated = list(self._winners)[-1] or min(load_dates)
        candidate_dates = set(map(self._policy.contest_before, load_dates))
        return sorted(
            day for day in candidate_dates if last_evaluated < day <= last_logged
        )

    def _fit_challengers(self, evaluation_dates: list[date]) -> list[TrialResult]:
        """Fit all due challengers together, each on data ingested before its evaluation date."""
        if not evaluation_dates:
            return []
        policy = self._policy
        period = DateRange(
            policy.training_period(evaluation_dates[0]).first, evaluation_dates[-1]
        )
        first_events = find_first_logged_events(
            self._events.read(period), policy.rule.horizon_days
        )
        features = extract_usage_features(self._usage.read(period), "loaded_at")
        rows = features.join(first_events, list(AIRCRAFT_DAY_KEY), "left")
        trials = []
        for i, day in enumerate(evaluation_dates):
            has_known_event = coalesce(_is_before("known_at", day), lit(False))
            rows = rows.withColumn(f"label_{i}", has_known_event.cast("int"))
            train_filter, validation_filter = (
                split.covers(col("day")) & _is_before("loaded_at", day)
                for split in (
                    policy.training_period(day),
                    policy.validation_period(day),
                )
            )
            trials.append(
                Trial(train_filter, validation_filter, policy.settings, f"label_{i}")
            )
        return run_trials(prepare_training_rows(rows), trials, ROW_ID)

    def _hold_contest(self, day: date, challenger: TrialResult, load_id: str) -> None:
        champion = list(self._winners.values())[-1]
        baseline = evaluate_tree(champion, challenger.test_cells)
        challenger_score = (
            challenger.confusion.mean_recall if challenger.confusion else None
        )
        # With only one class in the validation set, a constant classifier could score perfectly.
        has_both_classes = (
            baseline.tp + baseline.fn > 0 and baseline.tn + baseline.fp > 0
        )
        promoted = (
            has_both_classes
            and challenger_score is not None
            and challenger_score > baseline.mean_recall + self._policy.margin
        )
        train_count = challenger.fit_positives + challenger.fit_negatives
        record = (
            day,
            train_count,
            sum(baseline),
            baseline.mean_recall,
            challenger_score,
            promoted,
        )
        selected_model = challenger.tree if promoted else champion
        with self._models.publish(f"{day.isoformat()}_{load_id}") as version:
            save_tree(self._spark, selected_model, version.path(NODES))
            evaluation = create_literal_table(self._spark, [record], _EVALUATION_SCHEMA)
            write_table(evaluation, version.path(_EVALUATION))
        self._note_winner(day, selected_model, load_id)

    def _note_winner(
        self, day: date, selected_model: DecisionTree, load_id: str
    ) -> None:
        self._winners[day] = selected_model
        self._first_contest_of.setdefault(load_id, day)

    def _score(self) -> Column:
        """Build a column that scores each row with the model serving when it was loaded."""
        branches = []
        for since, until in pairwise([*self._winners, None]):
            prediction = self._winners[since].prediction().alias("prediction")
            scored = struct(prediction, lit(since).cast("date").alias("contest_day"))
            branches.append(
                when(_is_before("loaded_at", until), scored) if until else scored
            )
        return coalesce(*branches)


def _is_before(timestamp_col: str, day: date) -> Column:
    return col(timestamp_col).cast("date") < date_literal(day)
