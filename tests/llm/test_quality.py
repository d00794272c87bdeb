"""Test the quality rules and the filter cascade. The low-quality texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest

from scorehall.llm import quality
from scorehall.llm.queries import DOCUMENT_QUALITY_SQL, document_quality
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_table,
    prose,
    read_sample,
    write_table,
)

WORDS = prose(1, 60).split()
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS + WORDS[:12]),
    "repeated_lines": "\nfooter\nlegal\n".join(
        WORDS[n] + " " + WORDS[-n] for n in range(25)
    ),
    "repeated_word": " spam ".join(WORDS),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "many_symbols": "# ".join(WORDS),
    "mostly_digits": " ".join(str(n**3) for n in range(50, 90)),
    "mostly_capitals": " ".join(WORDS).upper(),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
}


def reference_metrics(text):
    """Compute all quality metrics for a single text in pure Python."""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_digits": sum(char in "0123456789" for char in text),
        "n_capital_words": sum(word.isupper() for word in words),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + offset for i in starts for offset in range(8)}),
    }


@pytest.mark.parametrize("name", quality.DEFAULT_RULES)
def test_low_quality_text_is_rejected_only_by_matching_rule(name):
    texts = quality.Texts(pa.array([LOW_QUALITY_TEXTS[name]]))
    assert [
        rule for rule, predicate in quality.DEFAULT_RULES.items() if predicate(texts)[0]
    ] == [name]


def test_metrics_match_hand_computed_values():
    text = "a b c d e f g h é\n \n \n<#\xa0>\n<#\xa0>\na b c d e f g h é x"
    texts = quality.Texts(pa.array([text]))
    assert (*texts.n_words, *texts.word_chars, *texts.n_symbols) == (21, 27, 6)
    assert (*texts.n_dup_lines, *texts.n_repeat_words) == (1, 18)


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:-1], "a " * 7, "\x1c \x85 É A1"])
def test_metrics_match_reference_for_batch_of_duplicate_edge_case_texts(text):
    texts = quality.Texts(pa.array([text, text]))
    for name, expected in reference_metrics(text).items():
        assert getattr(texts, name).tolist() == [expected, expected]


@pytest.mark.parametrize(
    "seed, measures", [(0, []), (1, []), (2, list(reference_metrics("")))]
)
def test_cascade_matches_reference_for_any_rule_order(spark, seed, measures):
    rng = random.Random(seed)
    fragments = [
        "abc ",
        "ABC ",
        "É ",
        "12 ",
        "#",
        "\n",
        "\r\n",
        "\t",
        prose(4, 9) + " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *map(prose, range(30)),
        prose(5, 100_000),
    ]
    rng.shuffle(texts)
    rules = dict(
        rng.sample(list(quality.DEFAULT_RULES.items()), len(quality.DEFAULT_RULES))
    )
    expected = []
    for doc_id, text in enumerate(texts):
        metrics = reference_metrics(text or "")
        failed_rules = (
            name
            for name, predicate in rules.items()
            if predicate(SimpleNamespace(**metrics))
        )
        expected.append(
            (doc_id, next(failed_rules, None), *(metrics[name] for name in measures))
        )
    quality_df = quality.apply_rules(create_docs_df(spark, texts), rules, measures)
    assert (
        collect_sorted_rows(quality_df, "doc_id", "rejected_by", *measures) == expected
    )


def test_edge_case_and_low_quality_texts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        prose(2, 40_000) + " " + prose(2, 30),
    ]
    data_dir = write_table(tmp_path, "documents", create_docs_table(texts))
    assert_matches_sql(
        document_quality(spark, data_dir), DOCUMENT_QUALITY_SQL, data_dir
    )


def test_sample_quality_matches_reference_sql_and_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    assert_matches_sql(quality_df, DOCUMENT_QUALITY_SQL, sample_dir)
    labelled = (
        quality_df.where("n_words >= 20")
        .toPandas()
        .merge(read_sample(sample_dir, "labels"))
    )
    pass_rates = labelled.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def with_delay(result):
        return sum(range(2_000_000)) > 0 and result

    rules = {
        "slow_and_rare": lambda texts: with_delay(texts.n_words < 5),
        "slow_and_common": lambda texts: with_delay(texts.n_words < 90),
        "quick_and_middling": lambda texts: texts.n_words < 40,
    }
    docs_df = create_docs_df(spark, [prose(n, n) for n in range(100)])
    profiles = quality.profile_rules(docs_df, rules)
    assert [profile.name for profile in profiles] == list(reversed(rules))
    assert [p.rejection_rate for p in profiles] == pytest.approx(
        [0.4, 0.9, 0.05], abs=0.01
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    def is_dense(texts):
        if not texts.n_words.all():
            raise ZeroDivisionError
        return 1 / texts.n_words < 0.4

    rules = {"empty": lambda texts: texts.n_words == 0, "dense": is_dense}
    quality_df = quality.apply_rules(create_docs_df(spark, ["", "a b c", "a b"]), rules)
    actual = collect_sorted_rows(quality_df, "doc_id", "rejected_by", "kept")
    assert actual == [(0, "empty", False), (1, "dense", False), (2, None, True)]


def test_filter_returns_passing_rows_unchanged_and_handles_empty_input(spark):
    docs_df = create_docs_df(
        spark,
        [prose(3), prose(3), *EDGE_CASE_TEXTS],
        [None] * (len(EDGE_CASE_TEXTS) + 2),
    )
    assert quality.filter_by_quality(docs_df).collect() == docs_df.take(2)
    assert quality.filter_by_quality(create_docs_df(spark, [])).collect() == []
