"""Link near-duplicate embeddings by cosine similarity, using E8 lattice LSH.

In each hash table, a vector has one home cell and probes the nearest neighbouring cells. A matrix
product compares all members of a cell with its residents, the vectors whose home cell it is. Pairs
are never shuffled: each task emits per-vector match counts and just enough edges for connectivity.

Embeddings often share a common direction, so the cell size is fitted on a bounded sample. Identical
vectors are deduplicated first. Oversized cells are split into tiles and distributed across tasks.

Each vector is assigned to dozens of tiles and has no match in most of them. A compact sketch is
therefore shuffled first, and the full vector is sent only to tiles with a candidate match.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorehall.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    map_groups,
    run_offsets,
    flatten_strings,
    to_binary,
    to_lists,
)
from scorehall.llm.e8 import LatticeHash, probes_partner_cell
from scorehall.llm.frames import broadcast_if_small, deduplicate_by_id
from scorehall.llm.sign_sketch import SKETCH_BYTES, SignSketch
from scorehall.operators.components import connected_components
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize, materialize_result

# Number of vectors hashed per batch.
_HASHING_STEP = 256
# Fraction of the false negative budget given to the sketch filter. The LSH tables compensate.
_SKETCH_SHARE_OF_MISSES = 0.01
# Sampled vectors are randomly projected to this dimension, which approximately preserves angles.
_SAMPLE_LENGTH = 512


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    cell_size: int = 128,
    tile_size: int = 512,
    sample_size: int = 2_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    `n_links` counts the other vectors found with a cosine similarity of at least `threshold`, in
    double precision. Each connected component is labelled by its smallest id, which is the one kept.

    Vectors that are null, zero, or contain a null or non-finite element are never linked, nor are
    vectors of different dimensions. Duplicate ids are resolved by keeping the greatest vector. Rows
    with a null id have no links or component and are kept. Other columns are ignored, and empty
    input returns no rows. Vectors are never truncated; each task holds a small multiple of
    `tile_size` of them in memory.

    Args:
        vectors: DataFrame with `vec_id` and `embedding` columns.
        threshold: Minimum cosine similarity for a link.
        recall: Probability of finding a pair exactly at the threshold, regardless of input size.
            Recall is higher for more similar pairs.
        cell_size: Target number of unrelated vectors per cell. Larger cells need more computation
            but fewer tables, which reduces shuffling.
        tile_size: Approximate maximum number of vectors on each side of a matrix product.
        sample_size: Approximate number of vectors used to fit the cell size, at 2 kB of driver
            memory each. It does not affect recall, as all vectors are still hashed and compared.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")

    def compute() -> DataFrame:
        rows = vectors.select(col("vec_id").cast("bigint"), "embedding")
        rows = deduplicate_by_id(rows, "vec_id", col("embedding"))
        rows = rows.withColumn("fingerprint", _vector_fingerprint())
        sketch_miss_rate = (1 - recall) * _SKETCH_SHARE_OF_MISSES
        sketcher = SignSketch.planned(threshold, sketch_miss_rate)
        n_rows = rows.count()
        sample = _sample_unit_vectors(rows, n_rows, sample_size)
        hashing = LatticeHash.fitted(
            sample, n_rows, threshold, recall + sketch_miss_rate, cell_size
        )
        distinct = materialize(_hash_distinct_vectors(rows, hashing, sketcher))
        assignments = materialize(
            _filter_by_sketch(_assign_tiles(distinct, hashing, tile_size), sketcher)
        )
        embeddings = distinct.select("vec_id", "copies", "embedding")
        tiles = embeddings.join(
            broadcast_if_small(assignments, assignments.count()), "vec_id"
        )
        return _summarise_links(
            rows, distinct, materialize(_compare(tiles, hashing, threshold))
        )

    return materialize_result(vectors.sparkSession, compute)


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row is not valid for comparison."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hashes = (xxhash64(lit(field), vector).alias(field) for field in ("high", "low"))
    return when(is_valid, struct(*hashes))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and rescale so squares stay in range. A power-of-two scale avoids rounding."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _iter_normalized_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of same-dimension embeddings, each paired with its unit vectors."""
    for batch in batches:
        dims = np.diff(flatten_lists(batch["embedding"])[1])
        for dim in np.unique(dims):
            same_dim = batch.filter(dims == dim)
            for start in range(0, len(same_dim), _HASHING_STEP):
                sub_batch = same_dim.slice(start, _HASHING_STEP)
                yield sub_batch, _normalize_vectors(
                    flatten_lists(sub_batch["embedding"])[0].reshape(-1, dim)
                )


def _sample_unit_vectors(rows: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
    """Sample about `sample_size` vectors by id hash and return their normalized projections."""

    def project(batches: Batches) -> Batches:
        for batch, unit_vectors in _iter_normalized_batches(batches):
            shape = (unit_vectors.shape[1], _SAMPLE_LENGTH)
            projected = _normalize_vectors(
                unit_vectors @ np.random.default_rng(shape).normal(size=shape)
            )
            offsets = np.arange(len(batch) + 1) * _SAMPLE_LENGTH
            lists = to_lists(projected.astype(np.float32).ravel(), offsets)
            yield pa.record_batch({"vec_id": batch["vec_id"], "direction": lists})

    is_sampled = pmod(xxhash64("vec_id"), lit(max(n_rows, 1))) < sample_size
    sampled_rows = (
        rows.filter(is_sampled)
        .filter("fingerprint IS NOT NULL")
        .select("vec_id", "embedding")
    )
    sample = map_batches(
        sampled_rows, project, "vec_id bigint, direction array<float>"
    ).toArrow()
    return flatten_lists(sample.sort_by("vec_id")["direction"])[0].reshape(
        -1, _SAMPLE_LENGTH
    )


def _hash_distinct_vectors(
    rows: DataFrame, hashing: LatticeHash, sketcher: SignSketch
) -> DataFrame:
    """Deduplicate vectors, keeping the smallest id, and add `copies`, `cells` and `sketch`."""
    by_fingerprint = rows.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    distinct = by_fingerprint.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        any_value("embedding").alias("embedding"),
    )

    def add_cells_and_sketches(batches: Batches) -> Batches:
        for batch, unit_vectors in _iter_normalized_batches(batches):
            keys = hashing.cells(unit_vectors)
            offsets = np.arange(len(batch) + 1)
            cells = to_lists(keys.ravel(), offsets * keys[0].size)
            sketches = to_binary(
                sketcher.of(unit_vectors).ravel(), offsets * SKETCH_BYTES
            )
            yield batch.append_column("cells", cells).append_column("sketch", sketches)

    schema = f"{distinct.schema.toDDL()}, cells array<bigint>, sketch binary"
    return map_batches(distinct, add_cells_and_sketches, schema)


def _assign_tiles(
    distinct: DataFrame, hashing: LatticeHash, tile_size: int
) -> DataFrame:
    """Assign each vector to every `tile` where it is a matrix row, a matrix column, or both.

    A cell's members are hashed to tile rows and its residents to tile columns. Members are
    replicated along their row and residents down their column, so each such pair is compared once.
    """
    keys_per_table = hashing.n_probes + 1
    members = distinct.selectExpr("*", "posexplode(cells) AS (place, cell)").selectExpr(
        *("vec_id", "sketch", "cell"),
        f"CAST(place DIV {keys_per_table} AS int) AS table",
        f"place % {keys_per_table} = 0 AS is_resident",
    )
    grid_sizes = members.groupBy("cell").agg(
        ceil(F.count("*") / tile_size).alias("n_rows"),
        ceil(count_if("is_resident") / tile_size).alias("n_columns"),
    )
    hot_cells = materialize(grid_sizes.filter("n_rows > 1"))
    members = join_hot_keys(
        members, broadcast_if_small(hot_cells, hot_cells.count()), ["cell"], "left"
    )

    n_rows, n_columns = (greatest(count, lit(1)) for count in ("n_rows", "n_columns"))
    tile_row, tile_column = (
        pmod(xxhash64("vec_id"), count) for count in (n_rows, n_columns)
    )
    row_tiles = sequence(tile_row * n_columns, (tile_row + 1) * n_columns - 1)
    column_tiles = sequence(tile_column, n_rows * n_columns - 1, n_columns)
    tile_indices = when(
        col("is_resident"), array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    tile_index = col("part")
    return members.withColumn("part", explode(tile_indices)).select(
        xxhash64("cell", tile_index).alias("tile"),
        (tile_index - tile_index % n_columns == tile_row * n_columns).alias("is_row"),
        (col("is_resident") & (tile_index % n_columns == tile_column)).alias(
            "is_column"
        ),
        *("table", "vec_id", "sketch"),
    )


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each tile's start and end offsets, and its row and column indices relative to start."""
    names = ("tile", "is_row", "is_column")
    tile, is_row, is_column = (
        batch[name].to_numpy(zero_copy_only=False) for name in names
    )
    for start, end in pairwise(run_offsets(tile).tolist()):
        if end - start > 1 and is_column[start:end].any():
            yield start, end, np.flatnonzero(is_row[start:end]), np.flatnonzero(
                is_column[start:end]
            )


def _filter_by_sketch(assignments: DataFrame, sketcher: SignSketch) -> DataFrame:
    """Keep the tile assignments whose sketch has a candidate match in the same tile."""

    def filter_batch(batch: pa.RecordBatch) -> Batches:
        sketches = flatten_strings(batch["sketch"])[0].reshape(-1, SKETCH_BYTES)
        has_candidate = np.zeros(len(batch), bool)
        for start, _, rows, columns in _iter_tiles(batch):
            is_candidate = sketcher.may_be_close(
                sketches[start + rows], sketches[start + columns]
            )
            is_candidate &= rows[:, None] != columns
            has_candidate[start + rows] |= is_candidate.any(axis=1)
            has_candidate[start + columns] |= is_candidate.any(axis=0)
        yield batch.drop_columns("sketch").filter(has_candidate)

    return map_groups(
        assignments, "tile", filter_batch, assignments.drop("sketch").schema.toDDL()
    )


def _compare(tiles: DataFrame, hashing: LatticeHash, threshold: float) -> DataFrame:
    """Return each matched vector's partial link count and the lowest id in its local component."""

    def compare_batch(batch: pa.RecordBatch) -> Batches:
        ids, node = np.unique(batch["vec_id"].to_numpy(), return_inverse=True)
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        lowest = np.arange(len(ids))
        for left, right in _find_similar_pairs(batch, hashing, threshold):
            np.add.at(n_links, node[left], copies[right])
            np.add.at(n_links, node[right], copies[left])
            _union_components(lowest, node[left], node[right])
        links = pa.record_batch(
            {"vec_id": ids, "n_links": n_links, "lowest": ids[lowest]}
        )
        yield links.filter(n_links > 0)

    return map_groups(
        tiles, "tile", compare_batch, "vec_id bigint, n_links bigint, lowest bigint"
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, hashing: LatticeHash, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the batch indices of similar pairs that first collide in that tile."""
    table = batch["table"].to_numpy()
    ids = batch["vec_id"].to_numpy()
    values, offsets = flatten_lists(batch["embedding"])
    for start, end, rows, columns in _iter_tiles(batch):
        vectors = _rescale_vectors(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        is_similar = _cosines(vectors[rows], vectors[columns]) >= threshold
        row, column = np.nonzero(is_similar & (rows[:, None] != columns))
        if len(row):
            linked = np.flatnonzero(
                np.bincount(np.concatenate([rows[row], columns[column]]))
            )
            pairs = (
                np.searchsorted(linked, rows)[row],
                np.searchsorted(linked, columns)[column],
            )
            cells = hashing.cells(_normalize_vectors(vectors[linked]))[
                :, : table[start] + 1
            ]
            left, right = _deduplicate_pairs(*pairs, cells, ids[start + linked])
            yield start + linked[left], start + linked[right]


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, cells: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that first collide in the last table of `cells`, dropping symmetric duplicates."""
    for earlier_table in cells.swapaxes(0, 1)[:-1]:
        a, b = earlier_table[left], earlier_table[right]
        is_new = ~(probes_partner_cell(a, b) | probes_partner_cell(b, a))
        left, right = left[is_new], right[is_new]
    is_canonical = (ids[left] < ids[right]) | ~probes_partner_cell(
        cells[right, -1], cells[left, -1]
    )
    return left[is_canonical], right[is_canonical]


def _union_components(lowest: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `lowest`, a union-find array of each node's lowest connected node."""
    while (is_disjoint := lowest[left] != lowest[right]).any():
        left = lowest[left[is_disjoint]]
        right = lowest[right[is_disjoint]]
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while (lowest[lowest] != lowest).any():
            lowest[:] = lowest[lowest]


def _summarise_links(
    rows: DataFrame, distinct: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.selectExpr("vec_id AS a", "lowest AS b"))
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_partners"))
    linked = link_counts.join(components.toDF("vec_id", "component"), "vec_id")
    by_vector = distinct.join(linked, "vec_id", "left").selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(n_partners, 0) AS n_links",
        "coalesce(component, vec_id) AS component",
    )
    return join_hot_keys(rows, by_vector, ["fingerprint"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
