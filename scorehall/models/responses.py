"""Distributed fitting of an item response model to each exam.

Attempts are shuffled once into *blocks*: candidate-by-question matrices for one exam, each with a
bounded number of candidates. Fitting then alternates two steps until an exam's parameters converge.
Tasks reduce each block to statistics whose size depends only on the number of questions, and Spark
sums these per exam for the update. No iteration shuffles a block or collects an exam's candidates.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from scorehall import keys
from scorehall.functions.marking import verdict
from scorehall.operators.versions import (
    keep_latest,
    get_latest_answer_attributes,
    filter_known_questions,
)
from scorehall.operators.weights import assign_question_slots
from scorehall.sources.scratch import iterate, materialize

_UNATTEMPTED, _WRONG, _CORRECT = 0, 1, 2
_BLOCK_SCHEMA = "exam_id bigint, n_candidates int, user_ids array<bigint>, cells binary"
_STATE_SCHEMA = "exam_id bigint, parameters array<double>, settled boolean"


class ResponseMatrices(NamedTuple):
    """A block as two binary matrices, with a row per candidate and a column per question."""

    attempted: np.ndarray
    correct: np.ndarray


class ResponseModel(Protocol):
    """Interface for an item response model, whose parameter matrix has one row per question.

    The leading parameters are reported as `question_columns`. Any others are internal solver state.
    """

    question_columns: tuple[str, ...]
    candidate_columns: tuple[str, ...]
    initial_parameters: tuple[float, ...]

    def statistics(
        self, parameters: np.ndarray, responses: ResponseMatrices
    ) -> np.ndarray:
        """Compute a block's statistics for the next update, with one row per question."""

    def update(self, parameters: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """Return updated parameters, given the statistics summed over all the exam's blocks."""

    def has_settled(self, previous: np.ndarray, updated: np.ndarray) -> bool:
        """Return whether the update was small enough for the fit to have converged."""

    def score(self, parameters: np.ndarray, responses: ResponseMatrices) -> np.ndarray:
        """Compute the `candidate_columns` for a block, with one row per candidate."""


class Calibration(NamedTuple):
    """Candidate and question estimates, each with its `attempts` and `correct` counts."""

    candidates: DataFrame
    questions: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union candidates and questions, labelled by `kind`. Inapplicable columns are null."""
        combined = self.candidates.withColumn("kind", lit("candidate")).unionByName(
            self.questions.withColumn("kind", lit("question")), allowMissingColumns=True
        )
        id_columns = ["kind", "exam_id", "user_id", "subject_id", "item_no"]
        return combined.select(
            *id_columns,
            *(column for column in combined.columns if column not in id_columns),
        )


def get_latest_attempts(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the latest answers to known questions, with id and `verdict`. Drop null verdicts."""
    known_answers = filter_known_questions(answer_log, questions)
    latest_answers = get_latest_answer_attributes(
        known_answers, answer_id=col("answer_id"), verdict=verdict()
    )
    return latest_answers.dropna(subset="verdict")


def calibrate(
    model: ResponseModel,
    attempts: DataFrame,
    questions: DataFrame,
    block_size: int = 10_000,
    starting_steps: int = 1000,
    patience: int = 1000,
) -> Calibration:
    """Fit `model` to each exam's attempts, and score the candidates with it.

    Regardless of exam size, convergence is accepted only after an iteration over all its blocks.

    Args:
        model: The model to fit.
        attempts: The result of `get_latest_attempts`.
        questions: The questions of the exams.
        block_size: The maximum number of candidates per block.
        starting_steps: The maximum number of warm-start updates.
        patience: The maximum number of full iterations before raising a non-convergence error.
    """
    question_slots = materialize(assign_question_slots(questions))
    blocks = materialize(
        _pack_response_blocks(
            attempts.join(question_slots, keys.QUESTION_KEY), block_size
        )
    )
    iteration_counter = itertools.count()

    def advance_state(state: DataFrame) -> DataFrame | None:
        unconverged = state.where("NOT settled")
        if (sample_row := unconverged.select("exam_id").first()) is None:
            return None
        if next(iteration_counter) == patience:
            raise ArithmeticError(
                f"the fit of exam {sample_row.exam_id} does not settle"
            )
        return state.where("settled").union(_run_iteration(model, blocks, unconverged))

    state = iterate(_warm_start(model, blocks, starting_steps), advance_state)
    return Calibration(
        _score_candidates(model, blocks, state),
        _summarize_questions(model, blocks, state, question_slots),
    )


def _pack_response_blocks(attempts: DataFrame, block_size: int) -> DataFrame:
    def build_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunks = batch.groupby(
                ["exam_id", "n_slots", np.arange(len(batch)) // block_size]
            )
            for (exam_id, n_slots, _), chunk in chunks:
                codes = np.concatenate(chunk.codes.tolist())
                row_indices = np.repeat(np.arange(len(chunk)), chunk.codes.map(len))
                cells = np.full((len(chunk), n_slots), _UNATTEMPTED, np.int8)
                cells[row_indices, codes // 2] = np.where(codes % 2, _CORRECT, _WRONG)
                yield pd.DataFrame(
                    [(exam_id, len(chunk), chunk.user_id.to_numpy(), cells.tobytes())]
                )

    response_code = col("slot") * 2 + col("verdict").cast("int")
    return (
        attempts.groupBy(*keys.SITTING_KEY, "n_slots")
        .agg(collect_list(response_code).alias("codes"))
        .hint("rebalance", "exam_id")
        .sortWithinPartitions("exam_id", "user_id")
        .mapInPandas(build_blocks, _BLOCK_SCHEMA)
    )


def _warm_start(model: ResponseModel, blocks: DataFrame, max_steps: int) -> DataFrame:
    """Fit initial parameters on each exam's largest block, which saves most full iterations."""

    def fit_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_rows(batches):
            responses = _unpack_responses(block)
            parameters = np.tile(
                model.initial_parameters, (responses.correct.shape[1], 1)
            )
            for _ in range(max_steps):
                statistics = model.statistics(parameters, responses)
                parameters, converged = _update_parameters(
                    model, parameters, statistics
                )
                if converged:
                    break
            yield pd.DataFrame([(block.exam_id, parameters.ravel(), False)])

    largest_blocks = keep_latest(blocks, ["exam_id"], "n_candidates")
    # The blocks are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    n_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    return largest_blocks.repartition(n_partitions).mapInPandas(
        fit_block, _STATE_SCHEMA
    )


def _run_iteration(
    model: ResponseModel, blocks: DataFrame, state: DataFrame
) -> DataFrame:
    """Run one iteration over all blocks of the exams in `state`."""

    def compute_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_rows(batches):
            statistics = model.statistics(
                _unpack_parameters(model, block), _unpack_responses(block)
            )
            yield pd.DataFrame([(block.exam_id, statistics.ravel())])

    def update_state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for exam in _iter_rows(batches):
            previous = _unpack_parameters(model, exam)
            updated, converged = _update_parameters(
                model, previous, exam.statistics.reshape(len(previous), -1)
            )
            yield pd.DataFrame([(exam.exam_id, updated.ravel(), converged)])

    summed_statistics = vector_to_array(
        Summarizer.sum(array_to_vector(col("statistics")))
    )
    return (
        blocks.drop("user_ids")
        .join(state, "exam_id")
        .mapInPandas(compute_statistics, "exam_id bigint, statistics array<double>")
        .groupBy("exam_id")
        .agg(summed_statistics.alias("statistics"))
        .join(state, "exam_id")
        .mapInPandas(update_state, _STATE_SCHEMA)
    )


def _score_candidates(
    model: ResponseModel, blocks: DataFrame, state: DataFrame
) -> DataFrame:
    def score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_rows(batches):
            responses = _unpack_responses(block)
            scores = model.score(_unpack_parameters(model, block), responses)
            measures = dict(zip(model.candidate_columns, scores.T, strict=True))
            ids = {"exam_id": block.exam_id, "user_id": block.user_ids}
            yield pd.DataFrame(ids | _count_responses(responses, axis=1) | measures)

    measure_fields = ", ".join(f"{column} double" for column in model.candidate_columns)
    schema = f"exam_id bigint, user_id bigint, attempts bigint, correct bigint, {measure_fields}"
    return blocks.join(state, "exam_id").mapInPandas(score_blocks, schema)


def _summarize_questions(
    model: ResponseModel, blocks: DataFrame, state: DataFrame, question_slots: DataFrame
) -> DataFrame:
    def count_by_question(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_rows(batches):
            counts = pd.DataFrame(_count_responses(_unpack_responses(block), axis=0))
            yield counts.assign(exam_id=block.exam_id, slot=counts.index)

    n_parameters = len(model.initial_parameters)
    parameter_columns = (
        col("parameters")[col("slot") * n_parameters + offset].alias(column)
        for offset, column in enumerate(model.question_columns)
    )
    return (
        blocks.drop("user_ids")
        .mapInPandas(
            count_by_question,
            "exam_id bigint, slot int, attempts bigint, correct bigint",
        )
        .groupBy("exam_id", "slot")
        .agg(F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct"))
        .where(col("attempts") > 0)
        .join(question_slots, ["exam_id", "slot"])
        .join(state, "exam_id")
        .select(*keys.QUESTION_KEY, "attempts", "correct", *parameter_columns)
    )


def _update_parameters(
    model: ResponseModel, parameters: np.ndarray, statistics: np.ndarray
) -> tuple[np.ndarray, bool]:
    updated = model.update(parameters, statistics)
    return updated, model.has_settled(parameters, updated)


def _iter_rows(batches: Iterator[pd.DataFrame]) -> Iterator:
    for batch in batches:
        yield from batch.itertuples(index=False)


def _unpack_responses(block) -> ResponseMatrices:
    cells = np.frombuffer(block.cells, np.int8).reshape(block.n_candidates, -1)
    return ResponseMatrices(
        (cells != _UNATTEMPTED).astype(float), (cells == _CORRECT).astype(float)
    )


def _unpack_parameters(model: ResponseModel, row) -> np.ndarray:
    return row.parameters.reshape(-1, len(model.initial_parameters))


def _count_responses(responses: ResponseMatrices, axis: int) -> dict[str, np.ndarray]:
    return {
        "attempts": responses.attempted.sum(axis).astype(np.int64),
        "correct": responses.correct.sum(axis).astype(np.int64),
    }
