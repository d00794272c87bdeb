"""Validate the models against reference solutions, simulated ground truth and held-out data."""

import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from scorehall.models import forecasts, segments
from scorehall.models.rasch import RaschModel
from scorehall.models.responses import ResponseMatrices, calibrate, get_latest_attempts
from scorehall.models.three_parameter import ThreeParameterModel
from scorehall.queries import models
from scorehall.queries.inputs import read_tables, scratch_store
from scorehall.queries.items import KNOWN_ANSWERS_SQL
from scorehall.queries.sheets import LATEST_ANSWERS_SQL
from scorehall.queries.standings import CANDIDATE_PROGRESS_SQL
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS, RANKINGS, SUBJECTS
from tests.builders import create_df, new_store
from tests.comparison import assert_matches_sql, open_tables, collect_sorted_rows
from tests.odd_tables import generate_edge_case_rows

ATTEMPTS_SQL = (
    f"SELECT * FROM ({KNOWN_ANSWERS_SQL}) WHERE lower(status) IN ('benar', 'salah')"
)
SITTING = ["exam_id", "user_id"]
QUESTION = ["exam_id", "subject_id", "item_no"]


def one_hot_encode(df, key):
    """Return an indicator matrix with one column per distinct key, in sorted key order."""
    return pd.get_dummies(df.groupby(key).ngroup()).to_numpy(float)


@pytest.fixture(scope="module")
def rasch_optimum(odd_dir):
    """Fit all logits jointly and return (attempts, correct, logit) for candidates, then questions."""
    attempts = open_tables(odd_dir).sql(ATTEMPTS_SQL).df()
    design = np.hstack(
        [one_hot_encode(attempts, SITTING), -one_hot_encode(attempts, QUESTION)]
    )
    correct = attempts.point.to_numpy()
    logits = np.zeros(design.shape[1])
    for _ in range(15):
        p_correct = 1 / (1 + np.exp(-design @ logits))
        hessian = (design.T * p_correct * (1 - p_correct)) @ design + np.eye(
            len(logits)
        )
        logits += np.linalg.solve(hessian, design.T @ (correct - p_correct) - logits)
    return np.column_stack([abs(design).sum(axis=0), correct @ abs(design), logits])


def test_models_can_be_unpickled_without_the_package_installed():
    script = "import pickle, sys; sys.modules['scorehall'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([RaschModel(), ThreeParameterModel()])
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def test_rasch_measures_match_reference_optimum(spark, odd_dir, rasch_optimum):
    fitted = np.array(
        [
            row[-3:]
            for row in collect_sorted_rows(models.rasch_calibration(spark, odd_dir))
        ]
    )
    np.testing.assert_allclose(
        fitted, rasch_optimum * [1, 1, 10] + [0, 0, 200], atol=1e-7, rtol=0
    )


def test_rasch_fit_is_independent_of_block_size(spark, odd_dir, rasch_optimum):
    answer_log_df, questions_df = read_tables(spark, odd_dir, ANSWER_LOG, QUESTIONS)
    attempts_df = get_latest_attempts(answer_log_df, questions_df)
    fitted = calibrate(RaschModel(), attempts_df, questions_df, block_size=2)
    actual = [row[-3:] for row in collect_sorted_rows(fitted.as_one_table())]
    np.testing.assert_allclose(actual, rasch_optimum, atol=1e-8)


@pytest.mark.parametrize(
    "n_candidates, n_questions, n_tracks",
    [(3, 2, 1), (600, 150, 2), (900, 300, 30), (40, 5000, 1)],
)
def test_rasch_fit_converges_quickly_with_twelve_statistics_per_question(
    n_candidates, n_questions, n_tracks
):
    rng = np.random.default_rng(0)
    attempted = (
        np.arange(n_candidates)[:, None] % n_tracks == np.arange(n_questions) % n_tracks
    )
    logits = rng.normal(size=(n_candidates, 1)) - rng.normal(0.5, 1.5, n_questions)
    responses = ResponseMatrices(
        1.0 * attempted, 1.0 * attempted * (rng.logistic(size=logits.shape) < logits)
    )
    model = RaschModel()
    parameters = np.tile(model.initial_parameters, (n_questions, 1))
    for _ in range(25):
        statistics = model.statistics(parameters, responses)
        prev_parameters = parameters
        parameters = model.update(parameters, statistics)

    assert statistics.shape == (n_questions, 12)
    assert model.has_settled(prev_parameters, parameters)
    p_correct = 1 / (1 + np.exp(parameters[:, 0] - model.score(parameters, responses)))
    residual_sums = (attempted * p_correct - responses.correct).sum(axis=0)
    np.testing.assert_allclose(residual_sums, parameters[:, 0], atol=1e-8)


def test_calibrate_returns_only_after_convergence(spark):
    questions_df = create_df(spark, QUESTIONS, [(1, 1, 1)])
    attempts_df = get_latest_attempts(
        create_df(spark, ANSWER_LOG, [(1, 1, 1, 1, 1, "benar")]), questions_df
    )
    with pytest.raises(ArithmeticError, match="exam 1 does not settle"):
        calibrate(RaschModel(), attempts_df, questions_df, starting_steps=0, patience=1)
    fitted = calibrate(RaschModel(), attempts_df, questions_df, starting_steps=0)
    ability = fitted.candidates.first().logit
    assert ability == pytest.approx(1 / (1 + np.exp(2 * ability)))


def test_three_parameter_model_recovers_simulated_item_parameters_and_abilities(spark):
    rng = np.random.default_rng(1)
    ability = rng.normal(size=(4000, 1))
    difficulty, discrimination, guessing = rng.uniform(
        [-1, 0.8, 0.05], [1.5, 2.5, 0.35], (40, 3)
    ).T
    p_correct = guessing + (1 - guessing) / (
        1 + np.exp(discrimination * (difficulty - ability))
    )
    statuses = np.where(
        rng.random(p_correct.shape) < p_correct, "benar", "salah"
    ).astype(object)
    statuses[rng.random(p_correct.shape) < 0.1] = "kosong"
    rows = [
        (n, u, 1, 1, q, s) for n, ((u, q), s) in enumerate(np.ndenumerate(statuses))
    ]
    questions_df = create_df(
        spark, QUESTIONS, [(1, 1, item_no) for item_no in range(40)]
    )

    attempts_df = get_latest_attempts(create_df(spark, ANSWER_LOG, rows), questions_df)
    fitted = calibrate(
        ThreeParameterModel(), attempts_df, questions_df, block_size=1500
    )
    items = fitted.questions.toPandas().sort_values("item_no")
    assert np.abs(items.difficulty - difficulty).mean() < 0.1
    assert np.abs(items.discrimination - discrimination).mean() < 0.15
    assert np.abs(items.guessing - guessing).mean() < 0.04
    candidates = fitted.candidates.toPandas().sort_values("user_id")
    within_interval = (
        np.abs(candidates.ability - ability.ravel()) < 1.96 * candidates.standard_error
    )
    assert within_interval.mean() == pytest.approx(0.95, abs=0.02)
    assert np.corrcoef(candidates.expected_share, p_correct.mean(axis=1))[0, 1] > 0.9


def test_three_parameter_fit_converges_with_few_candidates(spark, sample_dir):
    answer_log_df, questions_df = read_tables(spark, sample_dir, ANSWER_LOG, QUESTIONS)
    attempts_df = get_latest_attempts(answer_log_df, questions_df)
    fitted = calibrate(ThreeParameterModel(), attempts_df, questions_df, patience=3)
    assert fitted.candidates.count() == attempts_df.select(SITTING).distinct().count()


@pytest.mark.parametrize("n_blocks", [1, 10, 100])
def test_three_parameter_fit_converges_quickly_with_item_parameters_at_bounds(n_blocks):
    rng = np.random.default_rng(2)
    ability = rng.normal(size=(3000, 1))
    difficulty, discrimination, guessing = rng.uniform(
        [-1, 0.8, 0.1], [1.5, 2, 0.3], (60, 3)
    ).T
    # The first four questions have non-positive discrimination; the next two are very easy to guess.
    discrimination[:4], guessing[4:6] = [0, -0.1, -0.3, -1], 0.7
    p_correct = guessing + (1 - guessing) / (
        1 + np.exp(discrimination * (difficulty - ability))
    )
    responses = ResponseMatrices(
        np.ones(p_correct.shape), 1.0 * (rng.random(p_correct.shape) < p_correct)
    )
    model = ThreeParameterModel()
    parameters = np.tile(model.initial_parameters, (60, 1))
    for _ in range(50):
        statistics = n_blocks * model.statistics(parameters, responses)
        prev_parameters = parameters
        parameters = model.update(parameters, statistics)
    assert model.has_settled(prev_parameters, parameters)


def test_three_parameter_estimates_stay_in_range_on_edge_cases(
    spark, odd_dir, rasch_optimum
):
    fitted = models.three_parameter_calibration(spark, odd_dir).toPandas()
    items = fitted[fitted.kind == "question"]
    candidates = fitted[fitted.kind == "candidate"]
    assert len(fitted) == len(rasch_optimum)
    assert (items.difficulty.abs().lt(6) & items.discrimination.between(0.2, 5)).all()
    assert items.guessing.between(0.05, 0.5).all()
    assert (candidates.ability.abs().lt(4) & candidates.standard_error.gt(0)).all()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_season_ratings_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = open_tables(data_dir).sql(CANDIDATE_PROGRESS_SQL).df()
    user_indicators = one_hot_encode(results, "user_id")
    design = np.hstack([user_indicators, -one_hot_encode(results, "exam_id")])
    z = (results.standard_score.to_numpy() - 500) / 100
    solution = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ z
    )
    expected = np.column_stack(
        [user_indicators.sum(axis=0), 500 + 100 * solution[: user_indicators.shape[1]]]
    )
    actual = [
        row[1:] for row in collect_sorted_rows(models.season_ratings(spark, data_dir))
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6, rtol=0)


def test_answer_forecast_beats_the_baseline_on_held_out_attempts(spark, sample_dir):
    store = scratch_store(spark, sample_dir)
    predictions_df = forecasts.predict_answer_correctness(store)
    held_out_sql = f"""SELECT answer_id, exam_id, user_id, subject_id, item_no, point = 1 AS is_correct
        FROM ({ATTEMPTS_SQL}) WHERE answer_id % 5 = 0"""
    assert_matches_sql(predictions_df.drop("probability"), held_out_sql, sample_dir)
    rows = predictions_df.toPandas()
    log_loss = -np.log(
        np.where(rows.is_correct, rows.probability, 1 - rows.probability)
    ).mean()
    (report,) = store.read(forecasts.FORECAST_QUALITY).collect()
    assert (report.n_held_out, report.error) == (len(rows), pytest.approx(log_loss))
    assert report.error < 0.85 * report.baseline_error


def test_held_out_labels_do_not_leak_into_the_answer_forecast(spark, odd_dir, tmp_path):
    rows = generate_edge_case_rows()
    opposite_status = {"benar": "salah", "salah": "benar"}
    rows[ANSWER_LOG] = [
        (*row[:5], opposite_status.get(row[5], row[5])) if row[0] % 5 == 0 else row
        for row in rows[ANSWER_LOG]
    ]
    flipped_df = forecasts.predict_answer_correctness(new_store(spark, tmp_path, rows))
    original_df = models.predict_answer_correctness(spark, odd_dir)
    probabilities = [
        dict(collect_sorted_rows(df, "answer_id", "probability"))
        for df in (flipped_df, original_df)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])
    assert 0 < min(probabilities[0].values()) <= max(probabilities[0].values()) < 1


def test_standing_forecast_beats_the_baseline_on_held_out_users(spark, sample_dir):
    store = scratch_store(spark, sample_dir)
    predictions_df = forecasts.predict_next_standing(store)
    held_out_sql = f"""SELECT exam_id, user_id, sitting_no - 1 AS n_earlier, percentile AS actual
        FROM ({CANDIDATE_PROGRESS_SQL}) WHERE sitting_no > 1 AND user_id % 5 = 0"""
    assert_matches_sql(predictions_df.drop("predicted"), held_out_sql, sample_dir)
    rows = predictions_df.toPandas()
    (report,) = store.read(forecasts.FORECAST_QUALITY).collect()
    assert report.error == pytest.approx(
        np.sqrt(((rows.predicted - rows.actual) ** 2).mean())
    )
    assert report.error < 0.75 * report.baseline_error


def test_standing_forecast_has_no_target_leakage(spark, tmp_path):
    totals = np.random.default_rng(2).uniform(0, 100, (3, 30))

    def run_forecast(dir_name):
        rankings = [
            (exam, user, "", "", total)
            for (exam, user), total in np.ndenumerate(totals)
        ]
        store = new_store(spark, tmp_path / dir_name, {RANKINGS: rankings})
        return [
            row[-1]
            for row in collect_sorted_rows(forecasts.predict_next_standing(store))
        ]

    original_predictions = run_forecast("before")
    totals[-1, ::5] = totals[-1, ::5][::-1]
    assert run_forecast("after") == pytest.approx(original_predictions)


@pytest.mark.parametrize("users", [[5], [5, 6], [5, 6, 7]])
def test_standing_forecast_handles_minimal_training_data(spark, tmp_path, users):
    rankings = [(exam, user, "", "", user * exam) for exam in (0, 1) for user in users]
    store = new_store(spark, tmp_path, {RANKINGS: rankings})
    (row,) = forecasts.predict_next_standing(store).collect()
    assert 0 <= row.predicted <= 100


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_segments_are_compact_and_stored_profiles_match_centroids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    accuracy_sql = f"""
        SELECT user_id, subject_id, count(*) AS n, avg((lower(status) = 'benar')::INT) AS accuracy
        FROM ({LATEST_ANSWERS_SQL}) JOIN subjects USING (subject_id)
        WHERE lower(status) IN ('benar', 'salah') AND list_count([exam_id, user_id, item_no]) = 3
        GROUP BY ALL"""
    accuracies = open_tables(data_dir).sql(accuracy_sql).df()
    profiles = accuracies.pivot(
        index="user_id", columns="subject_id", values="accuracy"
    )
    profiles = profiles.fillna(profiles.mean())

    store = scratch_store(spark, data_dir)
    assignments = (
        segments.cluster_candidates(store).toPandas().set_index("user_id").sort_index()
    )
    assert (
        assignments.attempts.to_dict()
        == accuracies.groupby("user_id").n.sum().to_dict()
    )
    centroids = profiles.groupby(assignments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.98
    within_cluster_sse = squared_distances[
        np.arange(len(assignments)), assignments.segment
    ].sum()
    assert (
        within_cluster_sse
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    stored_profiles = np.array(
        collect_sorted_rows(store.read(segments.SEGMENT_PROFILES))
    )
    np.testing.assert_allclose(stored_profiles[:, 3], centroids.to_numpy().ravel())
    assert (
        dict(stored_profiles[:, [0, 2]]) == assignments.segment.value_counts().to_dict()
    )


def test_clustering_assigns_all_users_when_fewer_users_than_segments(spark, tmp_path):
    answers = [(user_id, user_id, 1, 1, 1, "benar") for user_id in (1, 2)]
    store = new_store(spark, tmp_path, {ANSWER_LOG: answers, SUBJECTS: [(1,)]})
    assert collect_sorted_rows(segments.cluster_candidates(store)) == [
        (1, 1, 0),
        (2, 1, 0),
    ]
