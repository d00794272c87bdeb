"""Test that BPE encoding with chunk reuse matches the tokenizer for any chunk boundaries."""

import hashlib
import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorehall.llm import bpe, queries
from scorehall.llm.batches import flatten_strings, to_binary
from scorehall.llm.chunks import ChunkCodec, Chunker
from scorehall.llm.vocabularies import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    prose,
    read_sample,
)

# Fragments that make pre-tokenization or BPE merges depend on text across a chunk boundary.
FRAGMENTS = [
    *("'", "'s", "'ll", "'re", "l", "s", "e", " ", "  ", "\n", "\n\n", "\xa0", "\t"),
    *(
        "the",
        "ing",
        "aaaa",
        "0",
        "000",
        "19",
        "!",
        "...",
        "----",
        "é",
        "😀",
        "日本語",
        "<|",
        "|>",
    ),
    *("\N{EM SPACE}", "<|endoftext|>"),
]
EMPTY_VOCAB = pa.array([], pa.binary())


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(None, BYTE_TOKENIZER).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, text):
    return packed(tokenizer.encode(text or "", add_special_tokens=False).ids)


def split_into_chunks(text):
    data, offsets = flatten_strings(pa.array([text]))
    return to_binary(data, Chunker(256).cuts(data, offsets))


@pytest.mark.parametrize("share_cut", [0.005, 0.02, 0.3])
def test_adversarial_texts_match_tokenizer_with_random_chunk_boundaries(
    definition, tokenizer, monkeypatch, share_cut
):
    rng = random.Random(share_cut)
    texts = [
        "x" * 5001,
        "ab" * 3001,
        " " * 999,
        "\n" * 1001,
        "=" * 4003,
        "0" * 777,
        "",
        "'s" * 300,
    ]
    for _ in range(1500):
        fragments = rng.sample(FRAGMENTS, rng.choice([2, 4, len(FRAGMENTS)]))
        texts.append("".join(rng.choices(fragments, k=rng.randrange(200))))

    def sample_boundaries(chunker, data, offsets):
        is_sampled = np.random.default_rng(0).random(len(data) + 1) < share_cut
        return np.union1d(
            np.flatnonzero(chunker.may_cut(data, offsets) & is_sampled), offsets
        )

    monkeypatch.setattr(Chunker, "cuts", sample_boundaries)
    encoded = ChunkCodec(definition, 256).encode(pa.array(texts), EMPTY_VOCAB)
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_trailing_spaces_merge_regardless_of_next_text(definition):
    # The synthetic token reuses the id of the removed special token.
    extended = json.loads(definition) | {"added_tokens": []}
    model, pair = extended["model"], ["Ġ", "Ġ"]
    model["vocab"]["ĠĠ"] = len(model["vocab"])
    model["merges"].append(
        " ".join(pair) if isinstance(model["merges"][0], str) else pair
    )
    tokenizer = Tokenizer.from_str(json.dumps(extended))
    texts = ["a  ", "b  ", "c"]
    encoded = ChunkCodec(json.dumps(extended), 256).encode(pa.array(texts), EMPTY_VOCAB)
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert len(encoded[0].as_py()) == 8


def test_chunking_is_position_independent_and_reuses_cached_chunks(
    definition, tokenizer
):
    passage = prose(1, 5000)
    codec = ChunkCodec(definition, 256)
    text = (
        f"An opening of its own, {replace_random_words(passage, 1, 3)} and an ending."
    )
    cached = codec.encode_chunks(split_into_chunks(passage))
    cache_misses = []
    assert 128 < len(passage) / len(cached) < 512
    assert (
        sum(map(len, cached.to_pylist())) // 2
        > len(reference_token_ids(tokenizer, passage)) // 4
    )

    encode_chunks = codec.encode_chunks
    codec.encode_chunks = lambda chunks: cache_misses.extend(chunks) or encode_chunks(
        chunks
    )
    assert (
        codec.encode(pa.array([text] * 2), cached).to_pylist()
        == [reference_token_ids(tokenizer, text)] * 2
    )
    assert 2 <= len(cache_misses) <= 8


def test_chunks_shared_across_blocks_are_encoded_once(spark, definition, monkeypatch):
    monkeypatch.setattr(bpe, "PARCEL_ROWS", 1)
    texts = [
        f"{prose(n, 100)} {prose(99, 600)} {prose(n + 50, 100)}" for n in range(12)
    ]
    codec = ChunkCodec(definition, 256)
    blocks_df = bpe.pack_text_blocks(
        create_docs_df(spark, texts).select("doc_id", "text").repartition(3)
    )
    shared_df = bpe.encode_shared_chunks(
        blocks_df, bpe.list_block_chunks(blocks_df, codec.chunker), codec
    )
    decoded = codec.decode(
        shared_df.toArrow()["ids"].combine_chunks(), np.dtype("<u2")
    ).to_pylist()
    doc_counts = Counter(
        chunk for text in texts for chunk in set(split_into_chunks(text).to_pylist())
    )
    assert (
        sorted(decoded)
        == sorted(chunk for chunk, n in doc_counts.items() if n > 1)
        != []
    )


def test_edge_case_long_and_duplicate_rows_match_tokenizer_and_round_trip(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "PARCEL_ROWS", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(prose(4, 400, "de"), n, n) for n in range(12)),
    ] * 2
    texts += [prose(5, 150_000), "日本語のテキスト" * 20_000]
    doc_ids = [i % 9 or None for i in range(len(texts))]
    encoded_df = bpe.encode_texts(
        create_docs_df(spark, texts, doc_ids).repartition(2), mean_chunk_bytes=40
    )
    actual = bpe.decode_ids(
        encoded_df.withColumn("decoded", encoded_df.n_tokens)
    ).collect()
    expected = [
        (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert Counter((row.doc_id, row.ids, row.decoded) for row in actual) == Counter(
        expected
    )
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)


def test_decoding_arbitrary_ids_matches_tokenizer(spark, tokenizer):
    rng = random.Random(7)
    sequences = [
        rng.choices([*range(90, 260), 50256, 60000, 2**32 - 1], k=n) for n in range(200)
    ]
    values = pa.array([*map(packed, sequences), packed([64]) + b"\1", None])
    df = spark.createDataFrame(pa.table({"row": range(len(values)), "ids": values}))
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["a", None]
    assert collect_sorted_rows(bpe.decode_ids(df), "row", "decoded") == list(
        enumerate(expected)
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert bpe.decode_ids(bpe.encode_texts(create_docs_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(
            create_docs_df(spark, []),
            str(resolve_tokenizer_path(None, "word_bpe_49k.json")),
        )


def test_document_tokens_digests_match_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc in read_sample(sample_dir, "documents").itertuples():
        ids = reference_token_ids(tokenizer, doc.text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids) // 4, *digests))
    assert collect_sorted_rows(queries.document_tokens(spark, sample_dir)) == sorted(
        expected
    )
