"""MinHash locality-sensitive hashing (LSH) to find similar sets without comparing all pairs."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS_PER_PART = 1024
# Signature length grows with the number of sets, so limit batches by MinHash values, not by rows.
MINIMA_PER_BATCH = 500_000


def choose_band_shape(
    n_sets: int,
    threshold: float,
    baseline_similarity: float = 0.2,
    miss_rate: float = 0.001,
) -> tuple[int, int]:
    """Return the band count and hashes per band for finding similar pairs among `n_sets` sets.

    The band size keeps collisions to about one unrelated set per band, regardless of `n_sets`.
    The band count targets a false negative rate of `miss_rate` for pairs exactly at the threshold.
    """
    band_size = max(4, math.ceil(math.log(max(n_sets, 1), 1 / baseline_similarity)))
    collision_prob = min(threshold**band_size, 1 - miss_rate)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), band_size


def minhash_bands(members: DataFrame, key: list[str], threshold: float) -> DataFrame:
    """Return one row per set with its LSH band hashes in `bands`. Equal sets match in every band.

    Large sets are hashed in parts and the partial signatures merged, so no task has to hold an
    entire large set in memory.

    Args:
        members: One row per set and `member` (a 64-bit hash), with `set_size` and `n_sets`, the
            number of sets searched for matches.
        key: The columns that identify a set.
        threshold: The minimum Jaccard similarity to detect.
    """

    def compute_signatures(df: DataFrame) -> DataFrame:
        schema = f"{df.select(key).schema.toDDL()}, band_size int, minima array<bigint>"
        return df.mapInArrow(
            lambda batches: _compute_signature_batches(batches, key, threshold), schema
        )

    def hash_band(index: Column) -> Column:
        size = col("band_size")
        return xxhash64(index, F.slice("minima", index * size + 1, size))

    n_parts = ceil(col("set_size") / MEMBERS_PER_PART)
    parts = members.groupBy(*key, "set_size", "n_sets", pmod("member", n_parts))
    parts = parts.agg(collect_list("member").alias("members"))
    ordered_minima = sort_array(collect_list(struct("place", "minimum")))
    merged_signatures = (
        compute_signatures(parts.filter(n_parts > 1))
        .select(*key, "band_size", posexplode("minima").alias("place", "minimum"))
        .groupBy(*key, "band_size", "place")
        .agg(F.min("minimum").alias("minimum"))
        .groupBy(*key, "band_size")
        .agg(ordered_minima["minimum"].alias("minima"))
    )
    bands = transform(expr("sequence(0, int(size(minima) / band_size) - 1)"), hash_band)
    signatures = compute_signatures(parts.filter(n_parts == 1)).union(merged_signatures)
    return signatures.select(*key, bands.alias("bands"))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], key: list[str], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_sets = batch["n_sets"].to_numpy()
        for n in np.unique(n_sets):
            group, (n_bands, band_size) = batch.filter(n_sets == n), choose_band_shape(
                n, threshold
            )
            max_rows = max(1, MINIMA_PER_BATCH // (n_bands * band_size))
            for start in range(0, len(group), max_rows):
                yield _compute_signatures(
                    group.slice(start, max_rows), key, n_bands, band_size
                )


def _compute_signatures(
    batch: pa.RecordBatch, key: list[str], n_bands: int, band_size: int
) -> pa.RecordBatch:
    members = batch["members"].flatten().to_numpy()
    sizes = batch["members"].value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    odd_multipliers = (
        np.random.default_rng(0).integers(0, 2**63, n_bands * band_size) | 1
    )
    minima = np.stack(
        [np.minimum.reduceat(members * m, starts) for m in odd_multipliers], 1
    )
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(odd_multipliers)
    columns = {
        "band_size": np.full(len(batch), band_size, np.int32),
        "minima": pa.ListArray.from_arrays(offsets, minima.ravel()),
    }
    return pa.record_batch({name: batch[name] for name in key} | columns)
