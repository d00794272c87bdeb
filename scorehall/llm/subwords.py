"""Encode and decode text with a SentencePiece BPE model, using deterministic BPE-dropout.

BPE-dropout exposes a model to many segmentations of each word. SentencePiece samples them from a
process-wide RNG, so a retried task would produce different ids. Here each dropout decision is a
hash of the seed, document id and candidate merge, so it is independent of tasks, batches and
retries.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from scorehall.llm.batches import (
    make_arrow_udf,
    flatten_lists,
    sanitize_text,
    slice_by_size,
    flatten_strings,
    to_lists,
)
from scorehall.llm.hashing import mix64
from scorehall.llm.merges import NO_SYMBOL, MergeQueue, MergeRules
from scorehall.llm.vocabularies import PieceVocabulary, load_piece_vocabulary

# Bytes of text to encode at a time. The merge queue uses about 50 bytes per character.
_CHUNK_BYTES = 1 << 20


class DropoutEncoder:
    """Encodes batches of text with BPE-dropout. Matches SentencePiece's ids when dropout is 0."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float):
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be a probability")
        if not vocabulary.keeps_text or len(vocabulary.byte_ids) != 256:
            raise ValueError(
                "only a model with byte fallback and no normalisation is lossless"
            )
        self._dropout = dropout
        self._rules = MergeRules(vocabulary)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._characters = {
            ord(piece): piece_id
            for piece, piece_id in vocabulary.ids.items()
            if len(piece) == 1
        }

    def encode(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        """Encode each text as piece ids, using its 64-bit key to seed the dropout."""
        symbols, bounds = self._spell(texts)
        base_keys = keys.view(np.uint64) - bounds[:-1].astype(np.uint64)
        position_keys = np.repeat(base_keys, np.diff(bounds)) + np.arange(
            bounds[-1], dtype=np.uint64
        )
        MergeQueue(self._rules, symbols, mix64(position_keys), self._dropout).run()
        valid_idx = np.flatnonzero(symbols != NO_SYMBOL)
        return to_lists(symbols[valid_idx], np.searchsorted(valid_idx, bounds))

    def _spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return character ids, with byte fallback, and the separator positions around texts."""
        prefixed = [f"\0 {text}" if text else "\0" for text in [*texts.to_pylist(), ""]]
        data, offsets = flatten_strings(pa.array(prefixed))
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        char_to_id = np.full(sys.maxunicode + 1, NO_SYMBOL, np.int32)
        char_to_id[list(self._characters)] = list(self._characters.values())

        is_first_byte = data & 0xC0 != 0x80
        char_ids = char_to_id[code_points][np.cumsum(is_first_byte, dtype=np.int32) - 1]
        is_symbol = is_first_byte | (char_ids == NO_SYMBOL)
        symbols = np.where(char_ids == NO_SYMBOL, self._byte_ids[data], char_ids)[
            is_symbol
        ]
        bounds = np.cumsum(is_symbol, dtype=np.int32)[offsets[:-1]] - 1
        symbols[bounds] = NO_SYMBOL
        return symbols, bounds


def encode_pieces(
    docs: DataFrame, dropout: float = 0.1, seed: int = 0, model_path: str | None = None
) -> DataFrame:
    """Encode each row's full `text` into a `piece_ids` column. Use a different seed per epoch.

    Null text yields null and empty text yields an empty array. Rows with the same `doc_id`
    (including null) and text get the same ids; duplicates with other ids are segmented differently.
    A literal "▁" is encoded as bytes so that it doesn't decode to a space. Empty input produces
    empty output, an existing `piece_ids` column is overwritten, and no shuffle is needed.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        dropout: Probability of skipping a candidate merge.
        seed: Combined with `doc_id` to determine which merges are skipped.
        model_path: Path to a SentencePiece BPE model with byte fallback and no normalisation.
    """
    encoder = DropoutEncoder(load_piece_vocabulary(model_path), dropout)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
        return pa.concat_arrays(
            [encoder.encode(texts[s], keys[s].to_numpy()) for s in slices]
        )

    key = xxhash64(lit(seed).cast("bigint"), "doc_id")
    ids = make_arrow_udf(docs.sparkSession, encode, "array<int>")(
        sanitize_text("text"), key
    )
    return docs.withColumn("piece_ids", when(col("text").isNotNull(), ids))


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `piece_ids` into a `decoded` column, overwriting it if it exists.

    A null array yields null. Control ids decode to an empty string. Null or out-of-vocabulary ids
    and invalid UTF-8 bytes become U+FFFD.
    """
    vocabulary = load_piece_vocabulary(model_path)
    id_to_bytes = [b""] * vocabulary.size + ["�".encode()]
    for piece, piece_id in vocabulary.ids.items():
        id_to_bytes[piece_id] = piece.encode()
    for byte, piece_id in enumerate(vocabulary.byte_ids):
        id_to_bytes[piece_id] = bytes([byte])
    lookup = pa.array(id_to_bytes)
    vocab_size = vocabulary.size

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        lookup_idx = np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size).astype(
            np.int32
        )
        texts = pc.binary_join(
            to_lists(lookup.take(lookup_idx), offsets), b""
        ).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts]
        )

    text = make_arrow_udf(encoded_df.sparkSession, decode, "string")("piece_ids")
    return encoded_df.withColumn("decoded", when(col("piece_ids").isNotNull(), text))
