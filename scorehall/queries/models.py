"""Queries that fit statistical models."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.models import forecasts, rasch, ratings, segments, three_parameter
from scorehall.queries.inputs import SourceLike, read_table, read_tables, scratch_store
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS, RANKINGS


def rasch_calibration(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Fit a Rasch model to estimate question difficulty and candidate ability on one scale."""
    return rasch.rasch_calibration(*read_tables(spark, data, ANSWER_LOG, QUESTIONS))


def three_parameter_calibration(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate 3PL question parameters (difficulty, discrimination, guessing) and abilities."""
    tables = read_tables(spark, data, ANSWER_LOG, QUESTIONS)
    return three_parameter.three_parameter_calibration(*tables)


def season_ratings(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each candidate's rating across all exams, adjusted for opponent strength."""
    return ratings.season_ratings(read_table(spark, data, RANKINGS))


def predict_answer_correctness(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Predict the probability that each held-out attempt is correct."""
    return forecasts.predict_answer_correctness(scratch_store(spark, data))


def predict_next_standing(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Predict held-out candidates' percentiles in each exam from their earlier exams."""
    return forecasts.predict_next_standing(scratch_store(spark, data))


def cluster_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Cluster candidates into five study profiles by per-subject accuracy."""
    return segments.cluster_candidates(scratch_store(spark, data))
