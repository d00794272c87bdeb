"""Improved consistent weighted sampling (Ioffe, 2010) for weighted Jaccard similarity."""

import numpy as np

from scorehall.llm.hashing import GOLDEN_GAMMA, mix64, random_keys

# Elements per chunk, sized so that their random numbers fit in the CPU cache.
_CHUNK_SIZE = 128
_UNIFORMS_PER_SAMPLE = 5


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute a weighted MinHash signature of length `n_samples`.

    Two sets match at each position with probability equal to their weighted Jaccard similarity.
    Random numbers are derived by hashing each element, so they are consistent across sets without
    a lookup table.
    """
    keys = random_keys(seed, (n_samples * _UNIFORMS_PER_SAMPLE + 1) // 2)
    elements = elements.view(np.uint64)
    log_weights = np.log(weights, dtype=np.float32)
    sample_idx = np.arange(n_samples)
    min_log_draw = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        u1, u2, u3, u4, offset = _hash_to_uniforms(chunk, keys, n_samples)
        step_size = -np.log(u1 * u2)
        gamma = -np.log(u3 * u4)
        level = np.floor(
            log_weights[start : start + _CHUNK_SIZE, None] / step_size + offset
        )
        log_draw = np.log(gamma) - step_size * (level - offset + 1)

        min_idx = log_draw.argmin(axis=0)
        selected_level = level[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        is_new_min = log_draw[min_idx, sample_idx] < min_log_draw
        samples = np.where(
            is_new_min, chunk[min_idx] + selected_level * GOLDEN_GAMMA, samples
        )
        min_log_draw = np.minimum(min_log_draw, log_draw[min_idx, sample_idx])
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples, salted to avoid collisions between bands."""
    salted = mix64(samples + random_keys(n_bands, len(samples)))
    return salted.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def weighted_intersection(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> float:
    """Sum the element-wise minimum weights of two sets, each a (sorted elements, weights) pair."""
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    left_idx = np.searchsorted(left_elements[:-1], right_elements)
    is_common = left_elements[left_idx] == right_elements
    return np.minimum(left_weights[left_idx], right_weights).sum(
        dtype=float, where=is_common
    )


def _hash_to_uniforms(
    elements: np.ndarray, keys: np.ndarray, n_samples: int
) -> list[np.ndarray]:
    """Hash elements to arrays of shape (n_elements, n_samples), uniform on the open range (0, 1)."""
    bits = mix64(elements[:, None] + keys).view(np.uint32)[
        :, : n_samples * _UNIFORMS_PER_SAMPLE
    ]
    uniforms = (bits >> 8 | 1).astype(np.float32) * 2.0**-24
    return np.split(uniforms, _UNIFORMS_PER_SAMPLE, axis=1)
