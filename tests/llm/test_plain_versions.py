"""Test operators against simple, unoptimized reference implementations."""

import hashlib
import math
import re
import struct
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from scorehall.llm import queries, sharding, toxicity, warc
from scorehall.llm.hashing import mix64
from scorehall.llm.merges import MergeRules
from scorehall.llm.subwords import DropoutEncoder
from scorehall.llm.vocabularies import load_piece_vocabulary
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_table,
    prose,
    write_table,
)


def test_sharding_matches_feistel_network_with_cycle_walking(spark):
    n_rows, radix, seed = 103, 11, 9

    def permute(index):
        left, right = divmod(index, radix)
        for round_number in range(1, 7):
            # Spark's xxhash64 starts with seed 42 and uses each value's hash to seed the next.
            state = 42
            for fmt, value in (("<q", seed), ("<i", round_number), ("<q", right)):
                state = xxhash.xxh64_intdigest(struct.pack(fmt, value), state)
            left, right = right, (left + state - (state >> 63 << 64)) % radix
        return left * radix + right

    expected = []
    for row_number in range(n_rows):
        position = permute(row_number)
        while position >= n_rows:
            position = permute(position)
        expected.append((3 * row_number, position % 7, position // 7))
    assert any(permute(row_number) >= n_rows for row_number in range(n_rows))
    docs_df = create_docs_df(
        spark, [""] * n_rows, [3 * row_number for row_number in reversed(range(n_rows))]
    )
    assert (
        collect_sorted_rows(
            sharding.shard_rows(docs_df, 7, seed), "doc_id", "shard", "slot"
        )
        == expected
    )


def test_toxicity_score_matches_sigmoid_of_saturated_word_and_stem_counts(spark):
    word_weights = {"fool": 2.0, "kind": -1.5, "é": 0.25}
    stem_weights = {"fool": 1.0, "a": -0.5}
    digests = [
        xxhash.xxh3_64_intdigest(term.encode())
        for term in [*word_weights, *stem_weights]
    ]
    features = np.array(digests, np.uint64).view(np.int64)
    features[len(word_weights) :] ^= -1
    weights = np.array([*word_weights.values(), *stem_weights.values()])
    # The insults are synthetic test data.
    texts = [*EDGE_CASE_TEXTS, "Fool, foolish FOOL!", "a kind fool", "kindly 4fools"]

    def reference_score(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        logit = -1
        for term_weights, counts in (
            (word_weights, Counter(words)),
            (stem_weights, Counter(w[:4] for w in words)),
        ):
            logit += sum(
                term_weights.get(term, 0) * n / (n + 1) for term, n in counts.items()
            )
        return 1 / (1 + math.exp(-logit))

    model = toxicity.ToxicityModel(pd.Index(features), weights, bias=-1)
    actual = collect_sorted_rows(
        toxicity.score_toxicity(create_docs_df(spark, texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_quality_metrics_match_reference_counts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 30,
        "<b>\n \n<b>\n \n<b> x",
        f"{prose(1)}\n{prose(1, 20)} 5%",
    ]
    texts += [f"{prose(2, 40)} {prose(3, n)} {prose(2, 40)}" for n in (180, 190)]
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [
            line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
        starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
        n_repeated = len({i + offset for i in starts for offset in range(8)})
        counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
        is_rejected = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        expected.append(
            (doc_id, *counts, len(lines) - len(set(lines)), n_repeated, is_rejected)
        )
    docs_table = create_docs_table(texts).append_column(
        "rejected_by", pa.array(range(len(texts)))
    )
    quality_df = queries.document_quality(
        spark, write_table(tmp_path, "documents", docs_table)
    )
    assert collect_sorted_rows(quality_df.drop("kept")) == expected


def test_archived_pages_read_across_splits_match_reference_digests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "read_warc", partial(warc.read_warc, split_bytes=700))
    pages = [*EDGE_CASE_TEXTS, *(prose(n % 5, 100 * (n % 5)) for n in range(20))]
    table = create_docs_table(pages).rename_columns(["page_id", "html", "url"])
    expected = []
    for page_id, payload in enumerate((page or "").encode() for page in pages):
        last_id = max(
            other_id for other_id, page in enumerate(pages) if page == pages[page_id]
        )
        record_info = (
            ("revisit", last_id)
            if len(payload) >= 1000 and page_id < last_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_info)
        )
    assert (
        collect_sorted_rows(
            queries.archived_pages(spark, write_table(tmp_path, "pages", table))
        )
        == expected
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_bpe_dropout_applies_best_merge_not_dropped_by_hash(dropout):
    vocabulary, key = load_piece_vocabulary(), 12345
    rules = MergeRules(vocabulary)
    ids = vocabulary.ids

    def is_merge_retained(pieces, i):
        position = np.array([key + 1 + len("".join(pieces[: i + 1]))], np.uint64)
        rule = np.uint64(rules.find_one(ids[pieces[i]], ids[pieces[i + 1]]))
        return mix64(mix64(position) + rule)[0] >> 32 >= round(dropout * 2**32)

    def reference_encode(text):
        pieces = list(f" {text}")
        while True:
            pairs = enumerate(left + right for left, right in zip(pieces, pieces[1:]))
            candidates = sorted(
                (-vocabulary.scores[ids[merged]], i)
                for i, merged in pairs
                if merged in ids
            )
            i = next((i for _, i in candidates if is_merge_retained(pieces, i)), None)
            if i is None:
                return [ids[piece] for piece in pieces]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]

    texts = [prose(1, 25), prose(2, 25, "de"), "thethe" * 12, "a   b"]
    actual = DropoutEncoder(vocabulary, dropout).encode(
        pa.array(texts), np.full(len(texts), key)
    )
    assert actual.to_pylist() == list(map(reference_encode, texts))
