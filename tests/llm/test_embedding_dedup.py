"""Test embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from scorehall.llm import e8, embedding_dedup, frames
from scorehall.llm.embedding_dedup import link_embeddings
from scorehall.llm.queries import EMBEDDING_LINKS_SQL, embedding_links
from scorehall.llm.sign_sketch import SignSketch
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns, write_table


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - np.sum(noise * vectors, axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_table(vectors, ids=None, dtype=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(dtype))}
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = e8.nearest_points(points)
    assert len(e8.NEIGHBOUR_OFFSETS) == 240
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        (nearest - nearest[:, :1]) % 1 == 0
    )
    neighbour_distances = np.linalg.norm(
        (points - nearest)[:, None] - e8.NEIGHBOUR_OFFSETS, axis=2
    )
    assert np.all(
        np.linalg.norm(points - nearest, axis=1) <= neighbour_distances.min(axis=1)
    )


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**9])
def test_planned_hash_tables_maintain_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(300, 64)))
    hasher = e8.LatticeHash.planned(n_vectors, 0.9, recall=0.98, cell_size=128)
    neighbours = make_vectors_at_cosine(rng, vectors, 0.9)
    left_cells, right_cells = (
        hasher.cells(v).swapaxes(0, 1) for v in (vectors, neighbours)
    )
    hits = [
        e8.probes_partner_cell(a, b) | e8.probes_partner_cell(b, a)
        for a, b in zip(left_cells, right_cells)
    ]
    assert np.any(hits, axis=0).mean() > 0.94


def make_correlated_vectors(rng, n_vectors, baseline_cosine):
    """Generate unit vectors with a shared component and pairwise cosines near `baseline_cosine`."""
    return make_vectors_at_cosine(
        rng, np.tile(normalize(np.ones(128)), (n_vectors, 1)), np.sqrt(baseline_cosine)
    )


@pytest.mark.parametrize("n_vectors, least_gain", [(10**5, 3), (10**7, 10)])
def test_fitted_hash_reduces_comparisons_for_correlated_vectors(n_vectors, least_gain):
    rng = np.random.default_rng(6)
    sample = make_correlated_vectors(rng, 2000, 0.5)
    vectors = make_correlated_vectors(rng, 1000, 0.5)
    planned = e8.LatticeHash.planned(n_vectors, 0.9, 0.98, 128)
    fitted = e8.LatticeHash.fitted(sample, n_vectors, 0.9, 0.98, 128)
    planned_cost, fitted_cost = (
        n_vectors * plan.n_tables * plan.share_in_one_cell(vectors)
        for plan in (planned, fitted)
    )
    left_cells, right_cells = (
        fitted.cells(v).swapaxes(0, 1)
        for v in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    hits = np.any(
        [
            e8.probes_partner_cell(a, b) | e8.probes_partner_cell(b, a)
            for a, b in zip(left_cells, right_cells)
        ],
        axis=0,
    )
    assert planned_cost > least_gain * fitted_cost and hits.mean() > 0.95


@pytest.mark.parametrize(
    "n_spread, n_copies", [(0, 0), (0, 50), (1000, 0), (1000, 500)]
)
def test_uncorrelated_vectors_and_near_duplicates_leave_plan_unchanged(
    n_spread, n_copies
):
    rng = np.random.default_rng(7)
    sample = np.concatenate(
        [
            make_correlated_vectors(rng, n_spread, 0),
            make_correlated_vectors(rng, n_copies, 0.97),
        ]
    )
    settings = (10**5, 0.9, 0.98, 128)
    assert e8.LatticeHash.fitted(sample, *settings) == e8.LatticeHash.planned(*settings)


def test_recall_against_brute_force_for_correlated_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = make_correlated_vectors(rng, 3000, 0.5)
    vectors = np.concatenate(
        [vectors, make_vectors_at_cosine(rng, vectors[:1000], 0.9001)]
    )
    expected = np.sum(vectors @ vectors.T >= 0.9, axis=1) - 1
    linked_df = link_embeddings(
        spark.createDataFrame(create_embeddings_table(vectors)), cell_size=16
    )
    n_links = np.array(
        [n for _, n in collect_sorted_rows(linked_df, "vec_id", "n_links")]
    )
    assert np.all(n_links <= expected) and n_links.sum() > 0.95 * expected.sum()


def test_long_vectors_are_compared_in_full_and_threshold_is_inclusive(spark):
    prefix, suffix = np.random.default_rng(9).normal(size=(2, 5_000)).tolist()
    long_vectors = [
        prefix + suffix,
        prefix + suffix[::-1],
        prefix + suffix[:-1] + [0.0],
    ]
    table = create_embeddings_table(
        [*long_vectors, [1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]]
    )
    linked_df = link_embeddings(spark.createDataFrame(table), recall=1 - 1e-7)
    assert collect_sorted_rows(linked_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 3),
    ]


@pytest.mark.parametrize("threshold, length", [(0.9, 64), (0.9, 768), (0.7, 256)])
def test_sketches_accept_pairs_at_threshold_with_few_false_positives(threshold, length):
    rng = np.random.default_rng(4)
    vectors = normalize(rng.normal(size=(2000, length)))
    sketch = SignSketch.planned(threshold, miss_rate=0.001)
    neighbours = make_vectors_at_cosine(rng, vectors, threshold)
    is_candidate = sketch.may_be_close(sketch.of(vectors), sketch.of(neighbours))
    assert is_candidate.diagonal().mean() > 0.995
    assert is_candidate[~np.eye(len(vectors), dtype=bool)].mean() < 1e-4


def test_vectors_without_candidate_matches_are_pruned_before_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    vectors = normalize(rng.normal(size=(500, 256)))
    table = create_embeddings_table(
        np.concatenate([vectors, make_vectors_at_cosine(rng, vectors[:3], 0.99)])
    )
    original_compare = embedding_dedup._compare
    compared_ids = set()

    def compare_spy(tiles_df, *args):
        compared_ids.update(row.vec_id for row in tiles_df.select("vec_id").collect())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    duplicates_df = link_embeddings(spark.createDataFrame(table)).filter("NOT kept")
    assert collect_sorted_rows(duplicates_df, "vec_id", "component_id") == [
        (500, 0),
        (501, 1),
        (502, 2),
    ]
    assert compared_ids == {0, 1, 2, 500, 501, 502}


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(2)
    vectors = normalize(rng.normal(size=(2000, 64)))
    cosines = np.where(np.arange(2000) < 1000, 0.9001, 0.8999)[:, None]
    table = create_embeddings_table(
        np.concatenate([vectors, 5 * make_vectors_at_cosine(rng, vectors, cosines)])
    )
    linked_df = link_embeddings(spark.createDataFrame(table), cell_size=8)
    n_links = np.array(
        [n for _, n in collect_sorted_rows(linked_df, "vec_id", "n_links")]
    ).reshape(2, 2, 1000)
    assert np.array_equal(n_links[0], n_links[1])
    assert (
        n_links[0, 0].mean() > 0.95 and n_links.max() == 1 and n_links[:, 1].max() == 0
    )


@pytest.mark.parametrize("tile_size", [512, 16])
def test_clusters_chains_and_duplicates_match_reference_sql(
    spark, tmp_path, monkeypatch, tile_size
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", tile_size - 17)
    rng = np.random.default_rng(3)
    chain = [normalize(rng.normal(size=32))]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = make_vectors_at_cosine(
        rng, np.tile(-chain[0], (150, 1)), rng.uniform(0.93, 1, (150, 1))
    )
    vectors = np.concatenate(
        [chain, cluster, cluster[:5], [chain[3]] * 9, rng.normal(size=(99, 32))]
    )
    table = create_embeddings_table(
        vectors.astype(np.float32), rng.permutation(len(vectors)), pa.float32()
    )
    linked_df = link_embeddings(
        spark.createDataFrame(table), recall=1 - 1e-7, tile_size=tile_size
    )
    assert_matches_sql(
        linked_df, EMBEDDING_LINKS_SQL, write_table(tmp_path, "embeddings", table)
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        embedding_links(spark, sample_dir), EMBEDDING_LINKS_SQL, sample_dir
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]] * 2
    valid = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        *[[2.0, 2.0]] * 2,
        [1.0, -1.0],
    ]
    table = create_embeddings_table(
        [*invalid, *valid, [2.0, 2.0]], [*range(12), 20, 21, 22, 23, 23, 23, None]
    )
    assert collect_sorted_rows(
        link_embeddings(with_clashing_columns(spark.createDataFrame(table)))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 2, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        link_embeddings(spark.createDataFrame(create_embeddings_table([]))).collect()
        == []
    )
