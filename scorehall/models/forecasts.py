"""Forecast answer correctness and standings, evaluating each against a baseline on a holdout set."""

import logging
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, sqrt, when

from scorehall import keys
from scorehall.analysis.standings import candidate_progress
from scorehall.functions.numbers import clamp
from scorehall.models.rasch import RaschModel
from scorehall.models.responses import calibrate, get_latest_attempts
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS, RANKINGS, Table

logger = logging.getLogger(__name__)

# Examples whose id is a multiple of this are held out.
HOLDOUT_MODULUS = 5
MEDIAN_PERCENTILE = 50.0

# L2 penalty equivalent to about ten examples, so its effect decreases as the training set grows.
_RIDGE_PENALTY = 300.0

FORECAST_QUALITY = Table(
    "forecast_quality",
    {
        "forecast": "string",
        "measure": "string",
        "n_held_out": "bigint",
        "error": "double",
        "baseline_error": "double",
    },
    key=["forecast"],
)


def predict_answer_correctness(store: ResultStore) -> DataFrame:
    """Predict the `probability` that each held-out attempt is correct, using a Rasch model.

    The model is fitted on the remaining attempts. Candidates and questions unseen in training are
    treated as average. The log loss is upserted into `FORECAST_QUALITY`, along with that of a
    baseline that always predicts the fraction of correct training attempts.
    """
    questions = store.read(QUESTIONS)
    attempts = materialize(get_latest_attempts(store.read(ANSWER_LOG), questions))
    training = attempts.filter(~_is_held_out("answer_id"))
    calibration = calibrate(RaschModel(), training, questions)
    abilities = calibration.candidates.select(
        *keys.SITTING_KEY, col("logit").alias("ability")
    )
    difficulties = calibration.questions.select(
        *keys.QUESTION_KEY, col("logit").alias("difficulty")
    )
    predictions = materialize(
        attempts.filter(_is_held_out("answer_id"))
        .join(materialize(difficulties), keys.QUESTION_KEY, "left")
        .join(abilities, keys.SITTING_KEY, "left")
        .fillna(0.0, ["ability", "difficulty"])
        .select(
            "answer_id",
            "exam_id",
            "user_id",
            "subject_id",
            "item_no",
            col("verdict").alias("is_correct"),
            (1 / (1 + exp(col("difficulty") - col("ability")))).alias("probability"),
        )
    )

    def log_loss(probability: Column) -> Column:
        likelihood = when(col("is_correct"), probability).otherwise(1 - probability)
        return -avg(log(clamp(likelihood, 1e-15, 1)))

    correct_rate = training.agg(avg(col("verdict").cast("double"))).first()[0]
    baseline = lit(correct_rate).cast("double")
    _report_forecast_error(
        store, "answer_correctness", predictions, log_loss, col("probability"), baseline
    )
    return predictions


def predict_next_standing(store: ResultStore) -> DataFrame:
    """Return each held-out user's `predicted` percentile per exam, using only their prior exams.

    The RMSE is upserted into `FORECAST_QUALITY`, along with that of a baseline that always predicts
    the 50th percentile.
    """
    examples = materialize(
        _build_standing_examples(candidate_progress(store.read(RANKINGS)))
    )
    examples = examples.withColumn("features", array_to_vector(col("history")))
    training = examples.filter(~_is_held_out("user_id"))
    held_out = examples.filter(_is_held_out("user_id"))
    if n_examples := training.count():
        ridge = LinearRegression(
            labelCol="actual", regParam=_RIDGE_PENALTY / n_examples, solver="normal"
        )
        forecasts = ridge.fit(training).transform(held_out)
    else:
        forecasts = held_out.withColumn("prediction", lit(MEDIAN_PERCENTILE))
    predicted = clamp(col("prediction"), 0, 100).alias("predicted")
    predictions = forecasts.select(
        "exam_id", "user_id", "n_earlier", "actual", predicted
    )

    def rmse(percentile: Column) -> Column:
        return sqrt(avg((percentile - col("actual")) ** 2))

    _report_forecast_error(
        store,
        "next_standing",
        predictions,
        rmse,
        col("predicted"),
        lit(MEDIAN_PERCENTILE),
    )
    return predictions


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0


def _build_standing_examples(progress: DataFrame) -> DataFrame:
    """Build an example per sitting after a user's first, with `history` features from prior ones.

    The smoothed mean includes one pseudo-observation at the median, which shrinks short histories
    more strongly.
    """
    history_window = Window.partitionBy("user_id").orderBy("exam_id")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)

    def smoothed_mean(deviation: Column) -> Column:
        return F.sum(deviation).over(history_window) / col("sitting_no")

    history = array(
        smoothed_mean(col("percentile") - MEDIAN_PERCENTILE),
        avg("percentile").over(history_window),
        avg("standard_score").over(history_window),
        F.max("percentile").over(history_window),
        col("previous_percentile"),
        1 / col("sitting_no"),
    )
    examples = progress.select(
        *keys.SITTING_KEY,
        (col("sitting_no") - 1).alias("n_earlier"),
        col("percentile").alias("actual"),
        history.alias("history"),
    )
    return examples.filter(col("n_earlier") > 0)


def _report_forecast_error(
    store: ResultStore,
    forecast_name: str,
    predictions: DataFrame,
    metric: Callable[[Column], Column],
    predicted: Column,
    baseline: Column,
) -> None:
    """Evaluate a forecast and its baseline with `metric`, then upsert and log the results."""
    quality = materialize(
        predictions.agg(
            lit(forecast_name).alias("forecast"),
            lit(metric.__name__).alias("measure"),
            count("*").alias("n_held_out"),
            metric(predicted).alias("error"),
            metric(baseline).alias("baseline_error"),
        )
    )
    store.upsert(FORECAST_QUALITY, quality)
    logger.info(
        "%s: %s on %d held-out examples is %s, against a baseline of %s",
        *quality.first(),
    )
