"""Compact SimHash sketches for pruning vector pairs that are too dissimilar to be worth comparing.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability equal to their angle divided by π (Charikar, 2002), regardless of dimensionality.
"""

import math
from dataclasses import dataclass, field

import numpy as np

SKETCH_BYTES = 32
_BITS = 8 * SKETCH_BYTES


@dataclass(frozen=True)
class SignSketch:
    """Computes sketches and rejects pairs whose Hamming distance exceeds `max_distance`."""

    max_distance: int
    _planes: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def planned(cls, threshold: float, miss_rate: float) -> "SignSketch":
        """Build the strictest filter missing at most `miss_rate` of pairs at cosine `threshold`."""
        mismatch_prob = math.acos(threshold) / math.pi
        tail_prob = 0.0
        for distance in range(_BITS, 0, -1):
            pattern_prob = mismatch_prob**distance * (1 - mismatch_prob) ** (
                _BITS - distance
            )
            tail_prob += math.comb(_BITS, distance) * pattern_prob
            if tail_prob > miss_rate:
                return cls(distance)
        return cls(0)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return one sketch of `SKETCH_BYTES` bytes per vector."""
        n_dims = vectors.shape[1]
        if n_dims not in self._planes:
            rng = np.random.default_rng([n_dims, _BITS])
            self._planes[n_dims] = rng.normal(size=(n_dims, _BITS))
        return np.packbits(vectors @ self._planes[n_dims] > 0, axis=1)

    def may_be_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a (len(left), len(right)) mask of the sketch pairs within `max_distance`."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.max_distance
