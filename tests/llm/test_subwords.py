"""Test BPE dropout for parity with SentencePiece and lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scorehall.llm import merges
from scorehall.llm.queries import document_subwords
from scorehall.llm.subwords import DropoutEncoder, decode_pieces, encode_pieces
from scorehall.llm.vocabularies import (
    PIECE_MODEL,
    load_piece_vocabulary,
    resolve_tokenizer_path,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, create_docs_df, prose

TEXTS = [prose(1, 900, language) for language in SYLLABLES] + [
    " " * 99,
    "-" * 70,
    "thethe" * 30,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(str(resolve_tokenizer_path(None, PIECE_MODEL)))


def encode(encoder, texts):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    return encoder.encode(pa.array(texts, pa.string()), keys).to_pylist()


def test_ids_match_sentencepiece_without_dropout(vocabulary, library):
    encoder = DropoutEncoder(vocabulary, 0)
    assert encode(encoder, TEXTS) == library.encode(TEXTS)

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1
        )
    )
    def assert_ids_match(texts):
        assert encode(encoder, texts) == library.encode(texts)

    assert_ids_match()


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_sentencepiece_token_count_and_is_lossless(
    vocabulary, library, dropout
):
    texts = TEXTS * 8
    actual_ids = encode(DropoutEncoder(vocabulary, dropout), texts)
    reference_ids = library.encode(texts, enable_sampling=True, alpha=dropout)
    assert sum(map(len, actual_ids)) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.01
    )
    assert library.decode(actual_ids) == texts


def test_heap_and_scan_merges_produce_same_ids(vocabulary, monkeypatch):
    encoder = DropoutEncoder(vocabulary, 0.3)
    results = []
    for max_scan_length in (1, 1000):
        monkeypatch.setattr(merges, "_LONGEST_SCANNED_WORD", max_scan_length)
        results.append(encode(encoder, TEXTS))
    assert results[0] == results[1]


def test_ids_depend_on_seed_and_document_but_not_partitioning(spark):
    docs = create_docs_df(spark, [prose(2)] * 6, [1, 1, 2, 3, None, None])
    baseline = collect_sorted_rows(encode_pieces(docs), "doc_id", "piece_ids")
    assert (
        collect_sorted_rows(encode_pieces(docs.coalesce(1)), "doc_id", "piece_ids")
        == baseline
    )
    reseeded = collect_sorted_rows(encode_pieces(docs, seed=1), "doc_id", "piece_ids")
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 8


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, prose(3, 250_000)]
    decoded = decode_pieces(encode_pieces(create_docs_df(spark, texts)))
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == list(enumerate(texts))
    assert decode_pieces(encode_pieces(create_docs_df(spark, []))).collect() == []


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, library):
    word_id, lead_byte_id = library.piece_to_id(["▁the", "<0xC3>"])
    rows = [([1, word_id, 2],), ([word_id, None, -1, 10**6, lead_byte_id],)]
    decoded = decode_pieces(spark.createDataFrame(rows, "piece_ids array<int>"))
    assert collect_sorted_rows(decoded, "decoded") == [("the",), ("the" + "�" * 4,)]


def test_rejects_model_without_byte_fallback(vocabulary):
    with pytest.raises(ValueError, match="lossless"):
        DropoutEncoder(vocabulary._replace(byte_ids=[]), 0.1)


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert set(
        collect_sorted_rows(document_subwords(spark, sample_dir), "is_lossless")
    ) == {(True,)}
