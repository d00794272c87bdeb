"""Test that top-k search matches brute-force ranking while scoring far fewer documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorehall.llm import posting_blocks, queries, search
from scorehall.llm.posting_blocks import Hits, ShardReader
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, create_docs_table, prose


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(texts, query_texts, k):
    counts = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    n_docs = len(counts)
    n_terms = sum(tf.total() for tf in counts.values())
    doc_freq = Counter(term for tf in counts.values() for term in tf)
    rows = []

    def score(tf, terms):
        length_norm = 50 + 50 * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in terms
        )

    for query_id, text in query_texts.items():
        terms = set(tokenize(text))
        ranked = sorted(
            (-score(tf, terms & set(tf)), doc_id) for doc_id, tf in counts.items()
        )
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return rows


def run(spark, index_df, query_texts, k):
    queries_df = create_docs_df(
        spark, list(query_texts.values()), list(query_texts)
    ).withColumnRenamed("doc_id", "id")
    return collect_sorted_rows(search.search(index_df, queries_df, k, "id"))


def make_topical_texts(n_texts):
    """Generate texts from 40 topics, each biased toward five words of a 100-word vocabulary."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    topics = [rng.sample(words, 5) for _ in range(40)]
    token_lists = (
        rng.choices(rng.choice(topics), k=20) + rng.sample(words, 3)
        for _ in range(n_texts)
    )
    return [" ".join(tokens) for tokens in token_lists], topics


def test_search_across_shards_and_groups_matches_brute_force(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(search, "SHARD_DOCS", 150)
    monkeypatch.setattr(search, "GROUP_TERMS", 100)
    texts = [prose(n, 5 + n % 90, ["en", "de", "es"][n % 3]) for n in range(700)]
    texts += [texts[50]] * 200 + EDGE_CASE_TEXTS + ["É é X_x", prose(1, 200_000)]
    texts = dict(zip(random.Random(2).sample(range(-5000, 5000), len(texts)), texts))
    query_texts = [prose(n, 8, ["en", "de"][n % 2]) for n in range(20)] + [
        prose(50, 55, "es")
    ]
    query_texts = dict(
        enumerate([*query_texts, *EDGE_CASE_TEXTS, "É", "X", "unknown", prose(3, 3000)])
    )

    docs_df = create_docs_df(spark, list(texts.values()), list(texts)).repartition(2)
    search.build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    for k in (3, 1200):
        assert run(spark, index_df, query_texts, k) == brute_force_search(
            texts, query_texts, k
        )


def test_handles_duplicate_and_null_ids(spark):
    docs_df = create_docs_df(
        spark, ["a", "a b", "a b", "b c", "a a a"], [1, 1, 1, 2, None]
    )
    queries_df = create_docs_df(spark, ["a", "c", "c"], [None] * 3).withColumnRenamed(
        "doc_id", "item_id"
    )
    actual = collect_sorted_rows(search.search(search.build_index(docs_df), queries_df))
    assert actual == brute_force_search({1: "a b", 2: "b c"}, {None: "a c"}, 50)


@pytest.mark.parametrize(
    ("texts", "asked"), [([], {1: "a"}), ([None, "-"], {1: "a"}), (["a"], {})]
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, asked):
    assert run(spark, search.build_index(create_docs_df(spark, texts)), asked, 5) == []


@pytest.fixture(scope="module")
def shard():
    texts, topics = make_topical_texts(4000)
    postings = search._build_postings(
        create_docs_table(texts).to_batches()[0], len(texts), 23 * len(texts)
    )
    return postings, topics


def test_summaries_equal_block_maxima_rounded_up(shard):
    posting_lists = pa.table(posting_blocks.build_blocked_lists(shard[0])).to_pylist()
    vectors = np.zeros((4000, 127), int)
    for row in posting_lists:
        vectors[row["doc_ids"], row["coordinate"]] = row["impacts"]
    for row in posting_lists:
        blocks = np.split(row["doc_ids"], np.cumsum(list(row["block_sizes"]))[:-1])
        maxima = np.array([vectors[block].max(axis=0) for block in blocks])
        expected = np.ceil(
            np.column_stack([maxima, maxima[:, row["coordinate"]]]) / 4096
        )
        assert list(row["summaries"]) == expected.ravel().tolist()
        assert max(map(len, blocks)) <= posting_blocks.BLOCK_DOCS


def test_clustered_blocks_prune_more_documents_than_random_blocks(shard, monkeypatch):
    postings, topics = shard
    term_ids = {
        term: term_id for term_id, term in enumerate(postings.terms.to_pylist())
    }
    query_terms = [np.array([term_ids[word] for word in topic]) for topic in topics]

    def search_and_count_scored():
        posting_lists = posting_blocks.build_blocked_lists(postings) | {
            "weight": [1000] * len(term_ids)
        }
        reader = ShardReader(pa.record_batch(posting_lists))
        scored_docs = []
        score = reader._score
        reader._score = lambda docs, weights: scored_docs.extend(docs) or score(
            docs, weights
        )
        return [
            reader.search(terms, 10, Hits()).doc_ids.tolist() for terms in query_terms
        ], len(scored_docs)

    clustered_hits, n_scored_clustered = search_and_count_scored()
    noise = np.random.default_rng(0).random((4000, 4000), np.float32)
    monkeypatch.setattr(posting_blocks, "_cosines", lambda _: noise)
    random_hits, n_scored_random = search_and_count_scored()
    assert clustered_hits == random_hits
    assert n_scored_clustered < 0.6 * n_scored_random


def test_benchmark_query_matches_reference_sql(spark, sample_dir):
    matches_df = queries.benchmark_matches(spark, sample_dir)
    assert_matches_sql(matches_df, queries.BENCHMARK_MATCHES_SQL, sample_dir)
