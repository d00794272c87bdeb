"""Test near-duplicate clustering against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scorehall.llm import frames, minhash
from scorehall.llm.minhash import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from scorehall.llm.queries import document_classes
from scorehall.llm.weighted_sampling import weighted_samples
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_docs_df, replace_random_words, prose, read_sample


def expected_classes(texts):
    """Compute each text's near-duplicate class by comparing all pairs that share a shingle."""
    counts = {}
    for text in texts:
        words = text.lower().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    weights = {
        text: {
            shingle: tf * (2 - math.log(doc_freq[shingle], len(counts)))
            for shingle, tf in doc_counts.items()
        }
        for text, doc_counts in counts.items()
    }
    shared = {
        text: {shingle for shingle in counts[text] if doc_freq[shingle] > 1}
        for text in counts
    }
    total = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}
    class_ids = {text: texts.index(text) for text in counts}
    for a, b in combinations(filter(shared.get, counts), 2):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in shared[a] & shared[b]
        )
        min_id, max_id = sorted((class_ids[a], class_ids[b]))
        if min_id < max_id and intersection >= 0.8 * (
            total[a] + total[b] - intersection
        ):
            class_ids = {
                text: min_id if old_id == max_id else old_id
                for text, old_id in class_ids.items()
            }
    return [
        (doc_id, class_ids[text], class_ids[text] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(-(2**62), 2**62, 300)
    weights_a = rng.exponential(3, 300)
    for weights_b in (
        weights_a,
        weights_a / 2,
        weights_a * rng.uniform(0.3, 3, 300),
        np.append(weights_a[:-1], 900),
    ):
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        samples_a = weighted_samples(elements, weights_a, 3000)
        samples_b = weighted_samples(elements[::-1].copy(), weights_b[::-1], 3000)
        assert np.mean(samples_a == samples_b) == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("tile_size", [64, 4])
def test_dense_clusters_chains_and_boilerplate_match_brute_force(
    spark, configure, monkeypatch, tile_size
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", (tile_size - 5) * 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3 * tile_size})
    chain = [prose(1)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    dense_cluster = [replace_random_words(prose(2), n, n % 5) for n in range(120)]
    nearby_cluster = [
        replace_random_words(replace_random_words(prose(2), 500, 4), n, n % 3)
        for n in range(40)
    ]
    with_boilerplate = [f"{prose(100 + n, 2 * n)} {prose(3, 80)}" for n in range(30)]
    texts = [
        *chain,
        *dense_cluster,
        *nearby_cluster,
        *with_boilerplate,
        *[prose(4)] * 50,
        prose(4).upper(),
        "a b",
        "A  b",
    ]
    texts = np.random.default_rng(1).permutation(texts).tolist()
    classes_df = near_duplicate_classes(
        create_docs_df(spark, texts), MatchConfig(tile_size=tile_size)
    )
    assert collect_sorted_rows(classes_df) == expected_classes(texts)


def test_sample_document_classes_match_brute_force(spark, sample_dir):
    texts = read_sample(sample_dir, "documents").sort_values("doc_id").text.tolist()
    assert collect_sorted_rows(document_classes(spark, sample_dir)) == expected_classes(
        texts
    )


def test_handles_edge_case_rows_and_texts_with_long_common_prefix(spark):
    prefix = prose(5, 60_000)
    suffix = prose(6, 40_000)
    long_texts = [
        f"{prefix} {suffix}",
        f"{prefix} {prose(7, 40_000)}",
        f"{prefix} {replace_random_words(suffix, 0, 50)}",
    ]
    texts = [
        *long_texts,
        None,
        None,
        "",
        "",
        " ",
        "same",
        "same",
        "other",
        "same",
        "same",
    ]
    docs_df = create_docs_df(spark, texts, [*range(8), 8, 8, 8, 9, None])
    classes = dict(
        collect_sorted_rows(near_duplicate_classes(docs_df), "doc_id", "class_id")
    )
    assert classes == {None: None, **{n: n for n in range(10)}, 2: 0, 6: 5, 9: 8}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "same"), *((n, texts[n]) for n in (0, 1, 3, 4, 5, 7, 8))]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_docs_df(spark, [])).collect() == []


def test_verification_scales_linearly_for_distinct_pages_with_shared_template(
    spark, monkeypatch
):
    # Synthetic pages: a long shared template plus unique content. Every second page has a near-duplicate.
    n_pages = 3000
    template = " ".join(f"menu{n}" for n in range(200))
    pages = {
        2 * page: " ".join([template, *(f"page{page}word{n}" for n in range(20))])
        for page in range(n_pages)
    }
    near_duplicates = {
        doc_id + 1: f"{text} again" for doc_id, text in pages.items() if doc_id % 4 == 0
    }
    docs_df = create_docs_df(
        spark, [*pages.values(), *near_duplicates.values()], [*pages, *near_duplicates]
    )

    verify, task_counts = minhash._verify, []

    def count_and_verify(tasks, *args):
        task_counts.append(tasks.count())
        assert sum(task_counts) < 3 * len(pages | near_duplicates)
        return verify(tasks, *args)

    monkeypatch.setattr(minhash, "_verify", count_and_verify)
    classes = dict(
        collect_sorted_rows(near_duplicate_classes(docs_df), "doc_id", "class_id")
    )
    assert classes == {
        doc_id: doc_id - doc_id % 2 for doc_id in pages | near_duplicates
    }


def test_pruning_bounds_preserve_matches_for_templated_pages_near_threshold(spark):
    # Synthetic pages: most of a shared template, one of a few footers, and some unique content.
    rng = np.random.default_rng(2)
    template = prose(8, 200).split()
    texts = [
        f"{' '.join(template[start:])} {prose(900 + n, n_body_words)} {prose(20 + footer, 6 * footer)}"
        for n, (start, n_body_words, footer) in enumerate(
            rng.integers(0, [60, 25, 8], (300, 3)).tolist()
        )
    ]
    expected = expected_classes(texts)
    assert 30 < sum(is_canonical for _, _, is_canonical in expected) < 270
    classes_df = near_duplicate_classes(
        create_docs_df(spark, texts), MatchConfig(tile_size=2)
    )
    assert collect_sorted_rows(classes_df) == expected


def make_teaser_pages(n_pages):
    """Generate pages with a long shared template and three teasers, using each teaser twice overall."""
    template = " ".join(f"menu{n}" for n in range(200))
    teasers = np.random.default_rng(3).permutation(3 * n_pages).reshape(n_pages, 3) // 2
    return [
        " ".join(
            [template, *(f"teaser{teaser}word{n}" for teaser in page for n in range(7))]
        )
        for page in teasers
    ]


def test_verification_scales_linearly_for_templated_pages_with_shared_teasers(
    spark, monkeypatch
):
    verify, task_counts = minhash._verify, Counter()

    def count_and_verify(tasks, *args):
        task_counts[n_pages] += tasks.count()
        assert task_counts[n_pages] < 10 * n_pages
        return verify(tasks, *args)

    monkeypatch.setattr(minhash, "_verify", count_and_verify)
    for n_pages in (2000, 4000):
        near_duplicate_classes(create_docs_df(spark, make_teaser_pages(n_pages)))
    assert task_counts[4000] < 2.3 * task_counts[2000]


def test_blocking_on_rare_shingles_preserves_matches(spark, monkeypatch):
    # Synthetic pages with rare and common teasers that determine whether a pair meets the 0.8 threshold.
    rng = np.random.default_rng(4)
    template = prose(9, 230)
    teasers = rng.integers([0, 40, 400], [40, 400, 800], (400, 3)).tolist()
    texts = [
        " ".join([template, *(prose(1000 + n, 5 + n % 6) for n in page)])
        for page in teasers
    ]
    expected = expected_classes(texts)
    assert 40 < sum(is_canonical for _, _, is_canonical in expected) < 360

    # Give all pages identical LSH bands so that only rare shingles can identify candidate pairs.
    def add_constant_bands(shingle_sets_df, config):
        return shingle_sets_df.selectExpr(
            "*", f"sequence(1L, {config.n_bands}L) AS bands"
        )

    monkeypatch.setattr(minhash, "_add_bands", add_constant_bands)
    classes_df = near_duplicate_classes(
        create_docs_df(spark, texts), MatchConfig(n_bands=1, tile_size=4)
    )
    assert collect_sorted_rows(classes_df) == expected
