"""Test stripe-based collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorehall.llm import collocations, queries
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df


def count_all_ngrams(texts, langs, max_words):
    counts = defaultdict(Counter)
    for text, lang in zip(texts, langs):
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(
                word.decode() for word in re.findall(rb"[^\x20\x09]+", segment)
            )
            for size in range(max_words + 1):
                starts = range(len(words) - max(size, 1) + 1)
                counts["und" if lang is None else lang].update(
                    words[s : s + size] for s in starts
                )
    return counts


def reference_collocations(texts, langs, min_count, max_words, top_k):
    rows = []
    for lang, freq in sorted(count_all_ngrams(texts, langs, max_words).items()):
        candidates = {
            f" {' '.join(p)} ": p for p in freq if len(p) > 1 and freq[p] >= min_count
        }
        scored = []
        for padded, phrase in candidates.items():
            count = freq[phrase]
            superphrases = (
                p for other, p in candidates.items() if padded in other and p != phrase
            )
            if not any(100 * freq[p] >= 80 * count for p in superphrases):
                split_counts = [
                    (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                scored.append(
                    (
                        padded[1:-1],
                        count,
                        *weakest_split,
                        freq[()],
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return rows


def make_synthetic_corpus():
    rng = random.Random(4)
    words = [
        *"aAbcdéÉ😀\0\N{HALFWIDTH WHITE CIRCLE}",
        "no\xa0break",
        "new york",
        "New York City",
    ]
    words += ["as well as", "x x x x x x", *(f"rare{i}" for i in range(30))]
    weights = [8] * 15 + [1] * 30
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    texts = [
        "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=n)
        )[:-1]
        for n in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["one whole line that many share"] * 30,
        "to and fro " * 100_000,
    ]
    return texts, rng.choices(["en", "en", "", None, "und"], k=len(texts))


@pytest.mark.parametrize(
    ("min_count", "max_words", "top", "filter_cells"),
    [(4, 4, 2000, 1 << 20), (3, 5, 25, 1)],
)
def test_collocations_match_reference_even_with_saturated_filter(
    spark, monkeypatch, configure, min_count, max_words, top, filter_cells
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(collocations, "MAX_FILTER_CELLS", filter_cells)
    monkeypatch.setattr(collocations, "_COUNTED_ROWS", 9)
    texts, langs = make_synthetic_corpus()
    docs_df = create_docs_df(spark, texts, [None] * len(texts), langs).repartition(2)
    result_df = collocations.mine_collocations(docs_df, min_count, max_words, top=top)
    assert collect_sorted_rows(result_df) == reference_collocations(
        texts, langs, min_count, max_words, top
    )


def test_stripes_contain_totals_and_extensions_and_hot_prefix_is_split(spark):
    texts = [f"the w{n % 300} end" if n % 7 else f"the only{n}" for n in range(3000)]
    counts = count_all_ngrams(texts, ["en"] * len(texts), 2)["en"]
    stripes_df = collocations.count_phrases(
        create_docs_df(spark, texts).select("lang", "text"), 5, 2
    )
    totals = dict(collect_sorted_rows(stripes_df.groupBy("prefix").agg(F.sum("total"))))
    assert all(
        totals[" ".join(p)] == n for p, n in counts.items() if len(p) < 2 and n >= 5
    )
    assert sum(prefix.startswith("only") for prefix in totals) < 30

    shards = stripes_df.filter("prefix = 'the'").collect()
    assert max(shard.total for shard in shards if shard.extensions) < 0.2 * len(texts)
    extensions = {word: n for shard in shards for word, n in shard.extensions.items()}
    assert extensions == {f"w{n}": counts["the", f"w{n}"] for n in range(300)}
    assert max(shard.strongest for shard in shards) == max(extensions.values())


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 3 * 10**18 - 1
    left_count = 9 * 10**18
    right_count = 3 * 10**18
    candidates_df = spark.sql(
        f"SELECT 'en' AS lang, 'x y' AS phrase, {phrase_count} AS a"
    )
    counts_df = spark.sql(
        f"VALUES ('en', 'x', {left_count}), ('en', 'y', {right_count}) t(lang, phrase, total)"
    )
    assert collect_sorted_rows(
        collocations._with_weakest_split(candidates_df, counts_df), "score"
    ) == [(499_999,)]


@pytest.mark.parametrize("texts", [[], [None, "", ". ,"]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert collocations.mine_collocations(create_docs_df(spark, texts)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.language_collocations(spark, sample_dir)
    assert_matches_sql(result_df, queries.LANGUAGE_COLLOCATIONS_SQL, sample_dir)
