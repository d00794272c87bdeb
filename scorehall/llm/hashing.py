"""Array hash functions that are deterministic across processes and machines."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values to decorrelate similar inputs."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate `count` pseudorandom 64-bit values deterministically from `seed`."""
    return mix64(
        mix64(np.array([seed]).astype(np.uint64)) + np.arange(count, dtype=np.uint64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
