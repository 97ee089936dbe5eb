"""Test ML and approximate queries against holdout thresholds or brute-force references."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from hangarcast.defaults import FEATURES
from hangarcast.jobs.train import (
    backtest_months,
    subsystem_model_path,
    train_at_best_depth,
    train_forest,
    train_subsystem_models,
)
from hangarcast.learning import survival
from hangarcast.learning.alternatives import (
    fit_logistic_coefficients,
    score_with_forest,
)
from hangarcast.learning.experiments import walk_forward_backtest
from hangarcast.learning.regimes import cluster_profiles
from hangarcast.learning.tree import DecisionTree
from hangarcast.operators.utilization import filter_complete_rows
from hangarcast.plans import sensors, shared_sql, training
from hangarcast.plans.fleet import MAINTENANCE, MATRIX_LINES, UTILIZATION, FleetDataset
from hangarcast.runtime import create_literal_table, materialize
from hangarcast.sources import MatrixFolder, SavedModel
from hangarcast.sources.versions import resolve_current_path
from tests.brute_force import confusion, mean_recall, compute_auc
from tests.compare import assert_same_rows, fetch_sql_rows

PROFILES_SCHEMA = "flight_id string, mean_value double, stddev_value double"


@pytest.fixture(scope="module")
def fleet(spark, large_fleet):
    return FleetDataset(spark, large_fleet)


def compute_macro_recall(counts):
    return (
        counts.tp / (counts.tp + counts.fn) + counts.tn / (counts.tn + counts.fp)
    ) / 2


def test_weaker_undersampling_lowers_recall_and_error(spark, large_fleet):
    rows = sorted(training.sweep_balance_factor(spark, large_fleet).collect())
    assert [str(row.factor) for row in rows] == ["1.0", "1.7", "3.0", "6.0"]
    assert (
        len({(row.tp + row.fn, row.fp + row.tn, row.fit_positives) for row in rows})
        == 1
    )
    assert [row.fit_negatives for row in rows] == sorted(
        {row.fit_negatives for row in rows}
    )
    assert rows[0].positive_recall > rows[-1].positive_recall
    assert rows[0].test_error > rows[-1].test_error
    assert all(compute_macro_recall(row) >= 0.63 for row in rows)


def test_cross_validation_selects_best_depth(spark, large_fleet):
    rows = sorted(training.tune_tree_depth(spark, large_fleet).collect())
    by_depth = {
        depth: [row for row in rows if row.max_depth == depth] for depth in (3, 5, 7)
    }
    fold_sizes = {
        tuple(r.tp + r.fp + r.tn + r.fn for r in folds) for folds in by_depth.values()
    }
    assert [sum(folds) for folds in fold_sizes] == [rows[0].total_rows]
    assert [row.score for row in rows] == pytest.approx(
        [compute_macro_recall(row) for row in rows]
    )
    scores = {
        depth: fmean(row.score for row in folds) for depth, folds in by_depth.items()
    }
    assert [row.max_depth for row in rows if row.chosen] == [
        max(scores, key=scores.get)
    ] * 3
    assert max(scores.values()) >= 0.7


def test_tie_selects_shallowest_tree_and_refits_on_all_rows(spark, tmp_path):
    (tmp_path / "lines").write_text("1 3:60\n" * 40 + "0 3:1\n" * 80)
    matrix = MatrixFolder(f"{tmp_path}/lines")
    model = SavedModel(f"{tmp_path}/model")
    scores = train_at_best_depth(
        spark, matrix, model.location, depths=(4, 2), folds=2
    ).collect()
    assert {(row.max_depth, row.score, row.chosen) for row in scores} == {
        (2, 1, 1),
        (4, 1, 0),
    }
    assert DecisionTree.from_table(model.read(spark)).root.positives == 40


def test_logistic_coefficients_match_newtons_method(spark, odd_fleet):
    samples = np.array(
        FleetDataset(spark, odd_fleet)
        .lines()
        .select(lit(1), *FEATURES, "label")
        .collect()
    )
    x = samples[:, :4]
    y = samples[:, 4]
    weights = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))
    actual = training.fit_logistic_baseline(spark, odd_fleet).collect()
    expected = dict(zip(["intercept", *FEATURES], weights))
    assert {row.term: row.coefficient for row in actual} == pytest.approx(
        expected, abs=1e-5
    )
    assert {row.fit_rows for row in actual} == {len(samples)}


@pytest.mark.parametrize(
    "condition", ["false", "label = 0", "label = int(delayed_minutes > 20)"]
)
def test_logistic_fit_returns_all_terms_for_degenerate_data(
    spark, small_fleet, condition
):
    train_df = FleetDataset(spark, small_fleet).lines().filter(condition)
    assert (
        len(
            fit_logistic_coefficients(
                train_df.withColumn("flight_hours", lit(1.0))
            ).collect()
        )
        == 4
    )


def test_forest_meets_holdout_auc_threshold(spark, large_fleet):
    rows = training.train_tree_ensemble(spark, large_fleet).collect()
    assert (
        compute_auc((row.label, row.risk) for row in rows if row.role == "holdout")
        >= 0.79
    )
    assert all(
        0 <= row.risk <= 1 and row.prediction == (row.risk > 0.5) for row in rows
    )


def test_reloaded_forest_reproduces_risk_scores(spark, odd_fleet, tmp_path):
    fleet = FleetDataset(spark, odd_fleet)
    scored_df = train_forest(spark, fleet.source(MATRIX_LINES), str(tmp_path))
    reloaded_model = SavedModel(str(tmp_path)).load_pipeline(spark)
    assert_same_rows(
        score_with_forest(fleet.lines(), reloaded_model), scored_df.drop("role")
    )


def test_sensor_mean_feature_improves_holdout_recall(spark, fleet):
    rows = training.train_with_sensor_feature(spark, fleet.data_dir).collect()
    assert_same_rows([row[:7] for row in rows], filter_complete_rows(fleet.matrix()))
    assert len({(*row[:2], row.role) for row in rows}) == len({row[:2] for row in rows})
    holdout = [row for row in rows if row.role == "holdout"]
    assert mean_recall((row.label, row.base_prediction) for row in holdout) >= 0.58
    assert mean_recall((row.label, row.sensor_prediction) for row in holdout) >= 0.77


def test_walk_forward_predicts_each_month_from_prior_data(spark, fleet):
    rows = training.walk_forward_backtest(spark, fleet.data_dir).collect()
    test_period_df = fleet.labelled_usage().filter(
        "day BETWEEN '2016-09-01' AND '2016-11-30'"
    )
    assert_same_rows([row[:6] for row in rows], filter_complete_rows(test_period_df))
    cutoffs = {
        (9, date(2016, 8, 25)),
        (10, date(2016, 9, 24)),
        (11, date(2016, 10, 25)),
    }
    assert {(row.day.month, row.train_until) for row in rows} == cutoffs
    assert mean_recall((row.label, row.prediction) for row in rows) >= 0.63


def test_backtest_publishes_monthly_confusion_counts(spark, small_fleet, tmp_path):
    labelled_df = FleetDataset(spark, small_fleet).labelled_usage()
    months = [date(2016, 8, 1), date(2016, 9, 1)]
    rows = backtest_months(spark, labelled_df, months, str(tmp_path)).collect()
    metrics = spark.read.parquet(
        resolve_current_path(spark, str(tmp_path), "metrics")
    ).collect()
    assert {row.month: row[1:5] for row in metrics} == {
        month: confusion(
            (r.label, r.prediction) for r in rows if r.day.month == month.month
        )
        for month in months
    }


def test_walk_forward_excludes_last_six_days_from_training(spark):
    def make_rows(day, label, copies=1):
        return [("ZZ-ODD", day, 5.0, 2, 60 * label, label)] * copies

    rows = make_rows(date(2016, 8, 25), 0, 40) + make_rows(date(2016, 8, 26), 1, 40)
    rows += (
        make_rows(date(2016, 9, 30), 1)
        + make_rows(date(2016, 10, 1), 1)
        + make_rows(date(2016, 10, 2), 0)
    )
    schema = (
        "aircraft_id string, day date, flight_hours double, flight_cycles int, "
        "delayed_minutes int, label int"
    )
    predictions = walk_forward_backtest(
        create_literal_table(spark, rows, schema), [date(2016, 9, 1), date(2016, 10, 1)]
    )
    assert [row.prediction for row in sorted(predictions.collect())] == [None, 1.0, 0.0]


def test_trains_one_model_per_failing_subsystem(spark, fleet, tmp_path):
    rows = train_subsystem_models(
        spark,
        utilization=fleet.source(UTILIZATION),
        maintenance=fleet.source(MAINTENANCE),
        models=str(tmp_path),
    ).collect()
    expected_sql = f"""
    WITH events AS ({shared_sql.UNSCHEDULED_EVENTS}), usage AS (
      FROM ({shared_sql.USAGE}) WHERE flight_hours + flight_cycles + delayed_minutes IS NOT NULL)
    SELECT *, (SELECT count(*) FROM usage), (SELECT count(*) FROM usage u WHERE EXISTS (
      FROM events e WHERE e.subsystem = s.subsystem AND e.aircraft_id = u.aircraft_id
      AND event_day BETWEEN day AND day + 6))
    FROM (SELECT subsystem, count(*) FROM events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5) s
    """
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(fleet.data_dir, expected_sql)
    )
    assert (
        compute_macro_recall(next(row for row in rows if row.subsystem == "3453"))
        >= 0.62
    )
    for row in rows:
        nodes = SavedModel(subsystem_model_path(str(tmp_path), row.subsystem)).read(
            spark
        )
        fit_positives = DecisionTree.from_table(nodes).root.positives
        assert fit_positives + row.tp + row.fn == row.total_positives


def test_survival_regression_recovers_weibull_parameters_under_censoring(spark):
    rng = np.random.default_rng(3)
    covariates = rng.normal(size=(4000, len(survival.COVARIATES)))
    event_times = np.exp(3 - 0.5 * covariates[:, 0]) * rng.weibull(2, size=4000)
    censor_times = rng.uniform(1, 40, size=4000)
    samples = np.column_stack(
        [covariates, np.minimum(event_times, censor_times), event_times <= censor_times]
    )
    schema = ", ".join(
        f"{name} double" for name in (*survival.COVARIATES, "duration", "observed")
    )
    survival_df = create_literal_table(spark, samples.tolist(), schema).coalesce(1)
    model = survival.fit_survival_model(survival_df)
    fitted_params = (model.intercept, model.coefficients["wear"], model.scale)
    assert fitted_params == pytest.approx((3, -0.5, 0.5), abs=0.05)
    predictions = survival_df.select(model.days_until(0.5), model.chance_within(7))
    medians, risks = np.array(predictions.collect()).T
    assert np.mean(event_times < medians) == pytest.approx(0.5, abs=0.03)
    assert risks.mean() == pytest.approx(np.mean(event_times < 7), abs=0.02)


def test_survival_model_generalizes_to_holdout_aircraft(spark, fleet):
    readings_df = fleet.table("sensor_readings")
    survival_df = materialize(
        survival.build_survival_dataset(fleet.raw_usage(), fleet.events(), readings_df)
    )
    is_holdout = xxhash64("aircraft_id") % 3 == 0
    model = survival.fit_survival_model(survival_df.filter(~is_holdout))
    known_outcome_df = survival_df.filter(
        is_holdout & ((col("observed") == 1) | (col("duration") >= 7))
    )
    pairs = known_outcome_df.select(
        col("duration") < 7, model.chance_within(7)
    ).collect()
    assert compute_auc(pairs) >= 0.7


def test_time_to_event_predicts_from_latest_day_per_aircraft(spark, odd_fleet):
    rows = training.predict_time_to_event(spark, odd_fleet).collect()
    latest_day_sql = (
        f"SELECT aircraft_id, max(day) FROM ({shared_sql.USAGE_DAYS}) GROUP BY 1"
    )
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(odd_fleet, latest_day_sql)
    )
    assert all(
        0 < row.earliest_days < row.remaining_days < row.latest_days for row in rows
    )
    assert all(0 <= row.horizon_risk <= 1 for row in rows)


def test_clusters_are_compact_and_flights_map_to_nearest_centroid(spark, large_fleet):
    rows = sensors.cluster_flight_profiles(spark, large_fleet).collect()
    profiles_sql = """SELECT flight_id, avg(value), stddev_pop(value) FROM sensor_readings
                  WHERE isfinite(value) GROUP BY 1"""
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(large_fleet, profiles_sql)
    )
    points = np.array([row[1:3] for row in rows])
    clusters = np.array([row[3] for row in rows])
    centers = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert ((points - centers[clusters]) ** 2).sum() <= 0.3 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_cluster_count_is_min_of_distinct_points_and_k(spark, distinct):
    rows = [(f"flight-{i}", float(min(i, distinct - 1)), 0.0) for i in range(300)]
    assignments = cluster_profiles(
        create_literal_table(spark, rows, PROFILES_SCHEMA)
    ).collect()
    assert {row.cluster for row in assignments} == set(range(min(distinct, 4)))


def test_approx_percentiles_are_within_rank_tolerance(spark, odd_fleet):
    values_by_aircraft = defaultdict(list)
    finite_sql = "SELECT aircraft_id, value FROM sensor_readings WHERE isfinite(value)"
    for aircraft, value in fetch_sql_rows(
        odd_fleet, finite_sql + " AND aircraft_id IS NOT NULL"
    ):
        values_by_aircraft[aircraft].append(value)
    rows = sensors.approx_sensor_quantiles(spark, odd_fleet).collect()
    assert Counter(row.aircraft_id for row in rows) == dict.fromkeys(
        values_by_aircraft, 6
    )
    for aircraft, percent, count, estimate in rows:
        values = np.array(values_by_aircraft[aircraft])
        assert count == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percent / 100 + 0.005) * count + 1
        assert np.sum(values <= estimate) >= (percent / 100 - 0.005) * count - 1


def test_activity_estimates_are_close_to_exact_counts(spark, odd_fleet):
    exact_sql = """
    SELECT coalesce(month, 'all'), count(*), count(DISTINCT aircraft_id),
           count(DISTINCT (aircraft_id, day)), count(DISTINCT flight_id)
    FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM sensor_readings)
    WHERE aircraft_id IS NOT NULL AND day IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1
    """
    rows = sorted(sensors.approx_fleet_activity(spark, odd_fleet).collect())
    for row, expected in zip(rows, fetch_sql_rows(odd_fleet, exact_sql), strict=True):
        assert row[:2] == expected[:2]
        assert all(
            math.isclose(*pair, rel_tol=0.04) for pair in zip(row[2:], expected[2:])
        )


@pytest.mark.parametrize(
    "query",
    [
        sensors.approx_sensor_quantiles,
        sensors.cluster_flight_profiles,
        training.predict_time_to_event,
        training.train_per_subsystem,
        training.walk_forward_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_fleet, query):
    assert query(spark, empty_fleet).collect() == []
