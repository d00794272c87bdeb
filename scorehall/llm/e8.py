"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

E8 quantises eight dimensions better than a grid, so at equal cell size nearby points collide
more often (Jégou et al., "Query Adaptative Locality Sensitive Hashing", 2008).
"""

import math
from dataclasses import dataclass, field
from itertools import product

import numpy as np

from scorehall.llm.hashing import random_keys

DIMENSIONS = 8

# Per-coordinate second moment of an E8 Voronoi cell (Conway and Sloane).
_CELL_VARIANCE = 929 / 12960
# Minimum and maximum target collision rate of unrelated vectors for a single block.
_FINEST_SHARE, _COARSEST_SHARE = 1e-3, 0.05
_N_SIMULATED_PAIRS = 2_000
# Growth factor of the cell count between candidate plans, and tables used to test each on a sample.
_REFINEMENT, _TRIAL_TABLES = 4, 32
# Number of blocks decoded per batch. Each needs a few kilobytes of working memory.
_DECODING_BATCH_SIZE = 8_192


def _shortest_vectors() -> np.ndarray:
    integers = np.array(list(product((-1, 0, 1), repeat=DIMENSIONS)), float)
    half_integers = np.array(list(product((-0.5, 0.5), repeat=DIMENSIONS)))
    points = np.concatenate([integers, half_integers])
    return points[(np.sum(points**2, axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a lattice point to the 240 neighbours whose cells share a face with its own.
NEIGHBOUR_OFFSETS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each point along the last axis.

    E8 is the union of the integer points with an even sum and the same points shifted by 1/2.
    """
    integer = _nearest_even_sum_points(points)
    shifted = _nearest_even_sum_points(points - 0.5) + 0.5
    integer_dist, shifted_dist = (
        np.sum((points - p) ** 2, -1, keepdims=True) for p in (integer, shifted)
    )
    return np.where(integer_dist <= shifted_dist, integer, shifted)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the largest-error coordinate the other way."""
    nearest = np.rint(points)
    error = points - nearest
    is_max_error = np.arange(DIMENSIONS) == np.abs(error).argmax(-1, keepdims=True)
    is_odd = nearest.sum(-1, keepdims=True) % 2 != 0
    return nearest + np.copysign(is_max_error & is_odd, error)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables. Each table projects a unit vector into eight-dimensional blocks.

    Attributes:
        n_tables: Number of independent hash tables.
        n_blocks: Number of lattice points combined into a cell key.
        n_probes: Number of nearest neighbouring cells probed in addition to the home cell.
        scale: Standard deviation of a projected coordinate. Higher values give smaller cells.
        seed: Random seed for the projections.
    """

    n_tables: int
    n_blocks: int
    n_probes: int
    scale: float
    seed: int = 0
    _projections: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def planned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        cell_size: int,
        n_probes: int = 2,
    ) -> "LatticeHash":
        """Plan for about `cell_size` unrelated vectors per cell, with enough tables for `recall`.

        Assumes uniformly distributed unit vectors. The per-table collision probability of a pair
        at the threshold is estimated by simulation and does not depend on the pair's position.
        """
        collision_rate = min(cell_size / max(n_vectors, 1), _COARSEST_SHARE)
        n_blocks = math.ceil(math.log(collision_rate, _FINEST_SHARE))
        scale = math.sqrt(
            collision_rate ** (-2 / DIMENSIONS / n_blocks) / (4 * math.pi)
            - _CELL_VARIANCE
        )
        single_table = cls(1, n_blocks, n_probes, scale)
        rng = np.random.default_rng(0)
        shape = (4_000, 1, n_blocks, DIMENSIONS)
        n_collisions = n_trials = 0
        while n_collisions < _N_SIMULATED_PAIRS:
            points = rng.uniform(0, 2, shape)
            neighbours = points + rng.normal(
                0, scale * math.sqrt(2 - 2 * threshold), shape
            )
            left = single_table._decode(points)[:, 0]
            right = single_table._decode(neighbours)[:, 0]
            n_collisions += np.sum(
                probes_partner_cell(left, right) | probes_partner_cell(right, left)
            )
            n_trials += len(points)
        n_tables = math.ceil(math.log(1 - recall, 1 - n_collisions / (n_trials + 1)))
        return cls(n_tables, n_blocks, n_probes, scale)

    @classmethod
    def fitted(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        recall: float,
        cell_size: int,
    ) -> "LatticeHash":
        """Like `planned`, but use finer cells if `sample` indicates they would be oversized.

        Finer cells need more tables. Returns the cheapest plan, costing each table entry as
        `cell_size` comparisons. All plans have the same recall, so an unrepresentative sample only
        affects runtime.
        """
        unrelated = sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]
        n_planned = max(n_vectors, cell_size / _COARSEST_SHARE)
        costs = {}
        while True:
            plan = cls.planned(n_planned, threshold, recall, cell_size)
            n_collisions = n_vectors * plan.share_in_one_cell(unrelated)
            if not costs and n_collisions <= 2 * cell_size:
                return plan
            costs[plan] = plan.n_tables * (cell_size + n_collisions)
            if n_collisions <= cell_size / 2 or costs[plan] > 2 * min(costs.values()):
                return min(costs, key=costs.get)
            n_planned *= _REFINEMENT

    def share_in_one_cell(self, unit_vectors: np.ndarray) -> float:
        """Estimate the fraction of vector pairs that share a home cell in a single table."""
        if len(unit_vectors) < 2:
            return 0.0
        trial = LatticeHash(_TRIAL_TABLES, self.n_blocks, 0, self.scale)
        _, sizes = np.unique(trial.cells(unit_vectors), return_counts=True)
        return (
            np.sum(sizes * (sizes - 1) / 2)
            / math.comb(len(unit_vectors), 2)
            / _TRIAL_TABLES
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys of shape (vectors, tables, 1 + probes), with the home cell first."""
        matrix, shift = self._projection(unit_vectors.shape[1])
        shape = (len(unit_vectors), self.n_tables, self.n_blocks, DIMENSIONS)
        points = (unit_vectors @ matrix + shift).reshape(shape)
        step = max(_DECODING_BATCH_SIZE // (self.n_tables * self.n_blocks), 1)
        keys = [
            self._decode(points[start : start + step])
            for start in range(0, len(points), step)
        ]
        return np.concatenate(keys) + unit_vectors.shape[1]

    def _projection(self, n_inputs: int) -> tuple[np.ndarray, np.ndarray]:
        if n_inputs not in self._projections:
            rng = np.random.default_rng([self.seed, n_inputs])
            n_outputs = self.n_tables * self.n_blocks * DIMENSIONS
            matrix = rng.normal(0, self.scale, (n_inputs, n_outputs))
            self._projections[n_inputs] = matrix, rng.uniform(0, 2, n_outputs)
        return self._projections[n_inputs]

    def _decode(self, points: np.ndarray) -> np.ndarray:
        """Compute cell keys. They are linear in the coordinates, so a probe just adds an offset."""
        centres = nearest_points(points)
        factors = (
            random_keys(self.seed, points[0].size)
            .view(np.int64)
            .reshape(points[0].shape)
        )
        table_keys = random_keys(self.seed + 1, self.n_tables).view(np.int64)
        home_keys = (
            np.sum((2 * centres).astype(np.int64) * factors, axis=(2, 3)) + table_keys
        )
        if not self.n_probes:
            return home_keys[:, :, None]

        probe_scores = (points - centres).reshape(-1, DIMENSIONS) @ NEIGHBOUR_OFFSETS.T
        probe_scores = probe_scores.reshape(len(points), self.n_tables, -1)
        key_offsets = (factors @ (2 * NEIGHBOUR_OFFSETS.T).astype(np.int64)).reshape(
            self.n_tables, -1
        )
        keys = [home_keys]
        for _ in range(self.n_probes):
            face = probe_scores.argmax(axis=2)
            keys.append(home_keys + key_offsets[np.arange(self.n_tables), face])
            np.put_along_axis(probe_scores, face[:, :, None], -np.inf, axis=2)
        return np.stack(keys, axis=2)


def probes_partner_cell(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return whether each left vector's keys in one table include the right vector's home cell."""
    return (left_keys == right_keys[:, :1]).any(axis=1)
