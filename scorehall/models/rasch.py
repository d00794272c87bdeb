"""Estimate candidate abilities and question difficulties on a common scale with the Rasch model."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorehall.models.responses import ResponseMatrices, calibrate, get_latest_attempts

# Offset and scale factor for converting logits to reported measures.
MEASURE_CENTRE = 200
POINTS_PER_LOGIT = 10

# Number of directions along which each iteration computes the exact curvature.
_N_DIRECTIONS = 10
# Parameter layout per question: its difficulty, then its component of each direction vector.
_DIFFICULTY = slice(0, 1)
_DIRECTIONS = slice(1, None)


class RaschModel:
    """Joint maximum likelihood with a standard normal prior on abilities and difficulties.

    Abilities are solved exactly within each block, leaving a concave problem in the difficulties.
    Its negative Hessian is a diagonal matrix minus a coupling matrix that links questions through
    abilities. The coupling matrix is never materialised, only multiplied by a few direction
    vectors: a uniform shift of all difficulties, and the most recent steps. Each block therefore
    emits only 12 values per question.
    """

    question_columns = ("logit",)
    candidate_columns = ("logit",)
    initial_parameters = (0.0, 1.0) + (0.0,) * (_N_DIRECTIONS - 1)

    def statistics(
        self, parameters: np.ndarray, responses: ResponseMatrices
    ) -> np.ndarray:
        """Return the block's gradient, information diagonal and coupling-direction products."""
        abilities = self.score(parameters, responses)
        expected, information = _response_moments(abilities, parameters, responses)
        gradient = (expected - responses.correct).sum(axis=0)
        precision = 1 + information.sum(axis=1, keepdims=True)
        coupling_products = information.T @ (
            information @ parameters[:, _DIRECTIONS] / precision
        )
        return np.column_stack([gradient, information.sum(axis=0), coupling_products])

    def update(self, parameters: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """Apply a quasi-Newton step, scaled so that no difficulty changes by more than one logit."""
        difficulties = parameters[:, _DIFFICULTY]
        directions = parameters[:, _DIRECTIONS]
        residuals, information, coupling_products = np.hsplit(statistics, [1, 2])
        step = _solve_newton_step(
            1 + information, directions, coupling_products, residuals - difficulties
        )
        step /= max(1.0, np.abs(step).max())
        return np.hstack([difficulties + step, _update_directions(step, directions)])

    def has_settled(self, previous: np.ndarray, current: np.ndarray) -> bool:
        """Check for convergence, using a tight tolerance because steps can undershoot."""
        return np.abs(current - previous)[:, _DIFFICULTY].max() < 1e-9

    def score(self, parameters: np.ndarray, responses: ResponseMatrices) -> np.ndarray:
        """Return each candidate's maximum a posteriori (MAP) ability, given the difficulties."""
        abilities = np.zeros((len(responses.correct), 1))
        step = np.inf
        while np.abs(step).max() >= 1e-7:
            expected, information = _response_moments(abilities, parameters, responses)
            gradient = (responses.correct - expected).sum(
                axis=1, keepdims=True
            ) - abilities
            step = gradient / (1 + information.sum(axis=1, keepdims=True))
            abilities += np.clip(step, -1, 1)
        return abilities


def rasch_calibration(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the per-exam Rasch `measure` of every candidate and question with an attempt."""
    calibration = calibrate(
        RaschModel(), get_latest_attempts(answer_log, questions), questions
    )
    measure = MEASURE_CENTRE + POINTS_PER_LOGIT * col("logit")
    return calibration.as_one_table().withColumn("measure", measure).drop("logit")


def _response_moments(
    abilities: np.ndarray, parameters: np.ndarray, responses: ResponseMatrices
) -> tuple[np.ndarray, np.ndarray]:
    """Return each response's success probability and variance. Both are 0 if not attempted."""
    probability = 1 / (1 + np.exp(parameters[:, _DIFFICULTY].T) * np.exp(-abilities))
    expected = responses.attempted * probability
    return expected, expected * (1 - probability)


def _solve_newton_step(
    diagonal: np.ndarray,
    directions: np.ndarray,
    coupling_products: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the quasi-Newton step using the Woodbury identity.

    The system matrix is the diagonal minus a Nystrom approximation of the coupling matrix. The
    curvature is exact along `directions` and overestimated elsewhere, so steps are conservative.
    """
    scaled = coupling_products / diagonal
    core = (directions - scaled).T @ coupling_products
    return (
        gradient / diagonal
        + scaled @ np.linalg.lstsq(core, scaled.T @ gradient, 1e-12)[0]
    )


def _update_directions(step: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the uniform shift and recent steps, dropping the oldest."""
    basis = np.linalg.qr(np.hstack([directions[:, :1], step, directions[:, 1:-1]]))[0]
    return np.pad(basis, [(0, 0), (0, _N_DIRECTIONS - basis.shape[1])])
