"""Test sequence packing against the reference tokenizer and exhaustive search."""

import json
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorehall.llm import frames, packing
from scorehall.llm.queries import packed_pieces
from scorehall.llm.tokens import WordEncoder
from scorehall.llm.vocabularies import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'1aZé日 \u0085 　\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(None, BYTE_TOKENIZER).read_text()


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_encoder_matches_reference_tokenizer(definition):
    encoder = WordEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_encoder_falls_back_to_full_texts_for_split_sensitive_tokenizer(definition):
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    assert_same_ids(
        WordEncoder(config), Tokenizer.from_str(config), ["One, two.\nThree", ""]
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_best_fit_subset_minimizes_unused_capacity(available, capacity):
    choices = product(*(range(count + 1) for count in available.values()))
    sums = (sum(map(int.__mul__, available, counts)) for counts in choices)
    subset = packing.find_best_fit_subset(available, capacity)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(available)


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned = Counter()
    for lengths, repeats in packing.plan_sequences(histogram, 30):
        assert sum(lengths.elements()) <= 30
        assigned.update({length: count * repeats for length, count in lengths.items()})
    assert assigned == +Counter(histogram)


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    counts = (
        np.random.default_rng(0).integers(10**7, 10**8, 1024)
        // np.arange(1, 1025) ** 0.5
    )
    histogram = {length: int(count) for length, count in enumerate(counts, 1)}
    plan = list(packing.plan_sequences(histogram, 1024))
    n_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 4 * 1024
    assert n_tokens / sum(1024 * repeats for _, repeats in plan) > 0.9999


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1])
def test_packs_each_token_of_edge_case_documents_exactly_once(
    spark, definition, configure, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *(prose(n, n % 9) for n in range(60))]
    pieces_df = packing.pack_documents(create_docs_df(spark, texts), capacity=32)
    sequences = packing.assemble_sequences(pieces_df, 32, pad_id=7).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    actual = []
    for sequence in sequences:
        ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end
            end += length
            actual += [
                (doc_id, start + n, token) for n, token in enumerate(ids[offset:end])
            ]
        assert ids[end:] == [7] * (32 - sequence.n_tokens)
    tokenizer = Tokenizer.from_str(definition)
    assert sorted(actual) == [
        (doc_id, position, token)
        for doc_id, text in enumerate(texts)
        for position, token in enumerate(tokenizer.encode(text or "").ids + [0])
    ]


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = packing.pack_documents(
        create_docs_df(spark, ["a"] * 3, [5, 5, None])
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {5: 2, None: 1}
    assert sorted((piece.sequence_id, piece.offset) for piece in pieces) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert packing.pack_documents(create_docs_df(spark, [])).collect() == []


def test_sample_corpus_packs_with_minimal_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    by_doc = pieces.groupby("doc_id")
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024
    assert (by_doc.length.sum() == by_doc.doc_tokens.max()).all()
