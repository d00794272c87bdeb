"""Test shingle weights against reference counts for different numbers of shuffle hops."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from scorehall.llm import shingles
from tests.llm.corpus import create_docs_df, replace_random_words, prose

# Synthetic texts: near-duplicates, shared boilerplate, repetition within a text, and blank strings.
TEXTS = [
    *(replace_random_words(prose(1), n, 1 + n % 4) for n in range(30)),
    *(f"{prose(100 + n, 3 * n)} {prose(2, 40)}" for n in range(30)),
    *(" ".join([prose(3, 9)] * n) for n in range(1, 5)),
    prose(4),
    "a b",
    "A  b",
    "",
    " ",
]


def expected_weights(texts):
    """Return (shared count, shared weight, total weight) for each text that has shared shingles."""
    counts = [
        Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in (text.lower().split() for text in texts)
    ]
    doc_freq = Counter(shingle for doc_counts in counts for shingle in doc_counts)
    expected = {}
    for doc_id, doc_counts in enumerate(counts):
        weights = {
            shingle: tf * (2 - math.log(doc_freq[shingle], len(texts)))
            for shingle, tf in doc_counts.items()
        }
        if shared := [
            weight for shingle, weight in weights.items() if doc_freq[shingle] > 1
        ]:
            expected[doc_id] = pytest.approx(
                (len(shared), sum(shared), sum(weights.values()))
            )
    return expected


@pytest.mark.parametrize("n_hops", [1, 2, 3])
def test_weights_are_independent_of_hop_count(spark, configure, monkeypatch, n_hops):
    n_buckets = spark.sparkContext.defaultParallelism * shingles._BUCKETS_PER_TASK
    monkeypatch.setattr(shingles, "_FAN_OUT", math.ceil(n_buckets ** (1 / n_hops)))
    assert len(shingles._bucket_widths(n_buckets)) == n_hops
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    docs_df = create_docs_df(spark, TEXTS).select("doc_id", "text")
    shingle_sets_df = shingles.find_shared_shingles(
        docs_df, len(TEXTS), sum(map(len, TEXTS)), 5, 1e-6
    )
    actual = {
        row.doc_id: (len(row.shingles), row.shared, row.total)
        for row in shingle_sets_df.collect()
    }
    assert actual == expected_weights(TEXTS)


def test_reuses_shuffle_exchange_to_avoid_rescanning_texts(spark, monkeypatch, capsys):
    monkeypatch.setattr(shingles, "_FAN_OUT", 8)
    docs_df = create_docs_df(spark, TEXTS).select("doc_id", "text")
    shingle_sets_df = shingles.find_shared_shingles(
        docs_df, len(TEXTS), sum(map(len, TEXTS)), 5, 0.8
    )
    shingle_sets_df.collect()
    shingle_sets_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    "terabytes, n_hops", [(0.01, 1), (1, 2), (100, 2), (10_000, 3)]
)
def test_fan_out_stays_bounded_as_corpus_grows(terabytes, n_hops):
    n_buckets = int(terabytes * 1e12) // shingles._TEXT_BYTES_PER_BUCKET
    widths = shingles._bucket_widths(n_buckets)
    assert len(widths) == n_hops
    assert shingles._N_HASHES / widths[-1] == pytest.approx(n_buckets, rel=0.01)
    for parent_width, child_width in pairwise([shingles._N_HASHES, *widths]):
        assert parent_width / child_width <= shingles._FAN_OUT
