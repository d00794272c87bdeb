"""The three-parameter logistic (3PL) model, which allows for guessing and varying discrimination.

A candidate of ability t answers correctly with probability

    guessing + (1 - guessing) / (1 + exp(-discrimination * (t - difficulty)))

and each exam's abilities are standard normal.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame

from scorehall import rules
from scorehall.models.responses import ResponseMatrices, calibrate, get_latest_attempts

# Quadrature points for marginalizing over candidate ability.
_ABILITY_GRID = np.linspace(-4, 4, 41)

# Normal priors on difficulty, log discrimination and the logit of guessing. They shrink questions
# with few attempts towards a typical question, where guessing is uniform over the options.
_PRIOR_CENTRE = (0.0, 1.0, 1 / len(rules.OPTIONS))
_PRIOR_PRECISION = 1 / np.array([2.0, 0.5, 0.5]) ** 2

# Without bounds, the parameters would diverge for a question where ability doesn't improve accuracy.
_LOWER_BOUNDS = np.array([-6.0, 0.1, 0.01])
_UPPER_BOUNDS = np.array([6.0, 5.0, 0.5])

# Step size 0 comes first, so the line search moves only on a strict improvement.
_STEP_SIZES = np.array([0, 1, 1 / 3, 1 / 10])
_TOLERANCE = 2e-5
# Fisher scoring is stable far from the optimum, but converges slowly on a poorly fitting question,
# such as one with a wrong answer key. Switch to Newton's method after this many steps.
_SCORING_STEPS = 50
_NEWTON_STEP_SIZES = np.array([0, *3.0 ** -np.arange(8)])


class ThreeParameterModel:
    """Marginal maximum a posteriori estimation by the EM algorithm of Bock and Aitkin (1981)."""

    question_columns = ("difficulty", "discrimination", "guessing")
    candidate_columns = ("ability", "standard_error", "expected_share")
    initial_parameters = _PRIOR_CENTRE

    def statistics(
        self, parameters: np.ndarray, responses: ResponseMatrices
    ) -> np.ndarray:
        """Compute the expected attempts, correct attempts and candidates at each grid point."""
        posterior = _ability_posterior(parameters, responses)
        attempts = responses.attempted.T @ posterior
        correct = responses.correct.T @ posterior
        return np.hstack(
            [attempts, correct, np.broadcast_to(posterior.sum(axis=0), correct.shape)]
        )

    def update(self, parameters: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """Re-estimate the ability scale to speed up EM convergence, then refit each question."""
        attempts, correct, candidate_counts = np.hsplit(statistics, 3)
        location, scale = _estimate_ability_scale(parameters, candidate_counts[0])
        grid = (_ABILITY_GRID - location) / scale
        unconstrained = _to_unconstrained(
            (parameters - [location, 0, 0]) * [1 / scale, scale, 1]
        )
        return _to_constrained(_run_m_step(unconstrained, grid, attempts, correct))

    def has_settled(self, previous: np.ndarray, updated: np.ndarray) -> bool:
        """Return whether each response curve's population-averaged change is within tolerance."""
        abs_change = np.abs(
            _item_response_curves(updated, _ABILITY_GRID)[1]
            - _item_response_curves(previous, _ABILITY_GRID)[1]
        )
        mean_change = np.average(
            abs_change, axis=1, weights=np.exp(-(_ABILITY_GRID**2) / 2)
        )
        return mean_change.max() < _TOLERANCE

    def score(self, parameters: np.ndarray, responses: ResponseMatrices) -> np.ndarray:
        """Return each candidate's posterior ability mean and SD, and expected fraction correct."""
        posterior = _ability_posterior(parameters, responses)
        ability = posterior @ _ABILITY_GRID
        variance = (posterior * (_ABILITY_GRID - ability[:, None]) ** 2).sum(axis=1)
        _, p_correct = _item_response_curves(parameters, _ABILITY_GRID)
        return np.column_stack(
            [ability, np.sqrt(variance), posterior @ p_correct.mean(axis=0)]
        )


def three_parameter_calibration(
    answer_log: DataFrame, questions: DataFrame
) -> DataFrame:
    """Estimate the parameters of every attempted question and the ability of every candidate."""
    attempts = get_latest_attempts(answer_log, questions)
    return calibrate(ThreeParameterModel(), attempts, questions).as_one_table()


def _item_response_curves(
    parameters: np.ndarray, grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(correct) per question and ability, first without and then with guessing."""
    difficulty, discrimination, guessing = np.split(parameters, 3, axis=-1)
    sigmoid = 1 / (1 + np.exp(np.clip(discrimination * (difficulty - grid), -25, 25)))
    return sigmoid, guessing + (1 - guessing) * sigmoid


def _ability_posterior(
    parameters: np.ndarray, responses: ResponseMatrices
) -> np.ndarray:
    """Compute each candidate's posterior distribution over the ability grid."""
    _, p_correct = _item_response_curves(parameters, _ABILITY_GRID)
    wrong = responses.attempted - responses.correct
    log_density = (
        responses.correct @ np.log(p_correct)
        + wrong @ np.log1p(-p_correct)
        - _ABILITY_GRID**2 / 2
    )
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    return density / density.sum(axis=1, keepdims=True)


def _estimate_ability_scale(
    parameters: np.ndarray, candidate_counts: np.ndarray
) -> tuple[float, float]:
    """Estimate the ability location and scale that best fit the candidate and question priors."""
    difficulty, log_discrimination, _ = _to_unconstrained(parameters).T
    points = np.concatenate([_ABILITY_GRID, difficulty])
    precision = np.concatenate(
        [candidate_counts, np.full_like(difficulty, _PRIOR_PRECISION[0])]
    )
    location = np.average(points, weights=precision)
    sum_squares = precision @ (points - location) ** 2
    gradient = (
        sum_squares
        - candidate_counts.sum()
        - _PRIOR_PRECISION[1] * log_discrimination.sum()
    )
    return location, np.exp(
        gradient / (2 * sum_squares + _PRIOR_PRECISION[1] * len(difficulty))
    )


def _run_m_step(
    unconstrained: np.ndarray,
    grid: np.ndarray,
    attempts: np.ndarray,
    correct: np.ndarray,
) -> np.ndarray:
    """Return the unconstrained parameters that maximize each question's log posterior.

    Runs to convergence, as a single step depends on the chosen step size and can make EM oscillate.
    """
    bounds = _to_unconstrained(_LOWER_BOUNDS), _to_unconstrained(_UPPER_BOUNDS)
    unconstrained = unconstrained.clip(*bounds)
    for iteration in itertools.count():
        gradient, information = _gradient_and_information(
            unconstrained, grid, attempts, correct
        )
        step_sizes = _STEP_SIZES
        if iteration >= _SCORING_STEPS:
            information = _observed_information(unconstrained, grid, attempts, correct)
            step_sizes = _NEWTON_STEP_SIZES
        step = _solve_constrained_step(unconstrained, gradient, information)
        trials = (unconstrained + step_sizes[:, None, None] * step).clip(*bounds)
        best_indices = _log_posterior(trials, grid, attempts, correct).argmax(axis=0)
        previous = unconstrained
        unconstrained = trials[best_indices, np.arange(len(best_indices))]
        if not np.abs(unconstrained - previous).max() > _TOLERANCE / 20:
            return unconstrained


def _solve_constrained_step(
    unconstrained: np.ndarray, gradient: np.ndarray, information: np.ndarray
) -> np.ndarray:
    """Solve for each question's step in unconstrained space, with a max norm of at most 1.

    A parameter that would cross a bound is fixed there and the others are solved again. Clipping
    alone may give a descent direction, so the question would drift with the scale and not converge.
    """
    step_bounds = (
        _to_unconstrained(_LOWER_BOUNDS) - unconstrained,
        _to_unconstrained(_UPPER_BOUNDS) - unconstrained,
    )
    is_fixed = np.isclose(np.where(gradient < 0, *step_bounds), 0)
    step = np.zeros_like(unconstrained)
    for _ in range(unconstrained.shape[1]):
        coefficients = np.where(
            is_fixed[..., None], np.eye(unconstrained.shape[1]), information
        )
        proposed_step = np.linalg.solve(
            coefficients, np.where(is_fixed, step, gradient)[..., None]
        )[..., 0]
        proposed_step /= np.maximum(1, np.abs(proposed_step).max(axis=1, keepdims=True))
        step = proposed_step.clip(*step_bounds)
        is_fixed |= step != proposed_step
    return step


def _gradient_and_information(
    unconstrained: np.ndarray,
    grid: np.ndarray,
    attempts: np.ndarray,
    correct: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and expected (Fisher) information of each question's log posterior."""
    parameters = _to_constrained(unconstrained)
    difficulty, discrimination, guessing = np.hsplit(parameters, 3)
    sigmoid, p_correct = _item_response_curves(parameters, grid)
    slope = (1 - guessing) * sigmoid * (1 - sigmoid) * discrimination
    jacobian = np.stack(
        [-slope, slope * (grid - difficulty), (1 - p_correct) * guessing], 1
    )
    weighted_jacobian = jacobian / (p_correct * (1 - p_correct))[:, None]
    penalty_gradient = _PRIOR_PRECISION * _deviation_from_prior(unconstrained)
    gradient = (weighted_jacobian @ (correct - attempts * p_correct)[..., None])[
        ..., 0
    ] - penalty_gradient
    information = (weighted_jacobian * attempts[:, None]) @ jacobian.swapaxes(1, 2)
    return gradient, information + np.diag(_PRIOR_PRECISION)


def _observed_information(
    unconstrained: np.ndarray,
    grid: np.ndarray,
    attempts: np.ndarray,
    correct: np.ndarray,
) -> np.ndarray:
    """Return the finite-difference negative Hessian, made positive definite to ensure ascent."""

    def compute_gradient(delta: np.ndarray) -> np.ndarray:
        return _gradient_and_information(
            unconstrained + delta, grid, attempts, correct
        )[0]

    differences = [
        compute_gradient(-delta) - compute_gradient(delta)
        for delta in np.eye(unconstrained.shape[1]) * _TOLERANCE
    ]
    eigvals, eigvecs = np.linalg.eigh(np.stack(differences, 1) / (2 * _TOLERANCE))
    return (
        eigvecs * np.maximum(np.abs(eigvals), _TOLERANCE)[:, None]
    ) @ eigvecs.swapaxes(1, 2)


def _log_posterior(
    unconstrained: np.ndarray,
    grid: np.ndarray,
    attempts: np.ndarray,
    correct: np.ndarray,
) -> np.ndarray:
    _, p_correct = _item_response_curves(_to_constrained(unconstrained), grid)
    log_likelihood = correct * np.log(p_correct) + (attempts - correct) * np.log1p(
        -p_correct
    )
    return (
        log_likelihood.sum(axis=-1)
        - (_PRIOR_PRECISION * _deviation_from_prior(unconstrained) ** 2).sum(axis=-1)
        / 2
    )


def _deviation_from_prior(unconstrained: np.ndarray) -> np.ndarray:
    return unconstrained - _to_unconstrained(np.array(_PRIOR_CENTRE))


def _to_unconstrained(parameters: np.ndarray) -> np.ndarray:
    difficulty, discrimination, guessing = np.moveaxis(parameters, -1, 0)
    return np.stack(
        [difficulty, np.log(discrimination), np.log(guessing / (1 - guessing))], -1
    )


def _to_constrained(unconstrained: np.ndarray) -> np.ndarray:
    difficulty, log_discrimination, guessing_logit = np.moveaxis(unconstrained, -1, 0)
    return np.stack(
        [difficulty, np.exp(log_discrimination), 1 / (1 + np.exp(-guessing_logit))], -1
    )
