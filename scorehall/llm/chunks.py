"""Content-defined chunking of texts, with exact merging of the per-chunk BPE encodings.

Chunks are encoded independently, so a chunk boundary may fall in the middle of a word. A window
around each boundary is therefore re-encoded, and widened until it matches the chunk encodings on
one whole token on each side.

That match guarantees an exact result. BPE merges never cross a token boundary of the final
encoding, so a token sequence is a valid encoding if and only if every adjacent pair is. After
splicing at a shared token, every pair comes from a valid encoding. The pre-tokenizer regex only
looks three bytes around a split, so a boundary affects pre-tokenization only in its close vicinity.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from scorehall.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    flatten_strings,
    to_binary,
)
from scorehall.llm.hashing import random_keys
from scorehall.llm.tokens import ID_BYTES, WordEncoder, token_byte_lengths

# The Gear rolling hash (Xia et al., 2014) shifts left by one bit and adds a random value per byte,
# so a 16-bit hash depends only on the last 16 bytes.
_GEAR_TABLE = random_keys(0, 256).astype(np.uint16)
_HASH_WINDOW = 16
# Distance in bytes from a chunk boundary at which pre-tokenization is no longer affected by it.
_MARGIN = 4
_INITIAL_RADIUS = 16
_NO_TOKEN = -1
# Chunking produces many one-off word fragments, so cache only the common words seen early on.
_CACHE_BYTES = 6 << 20
# Below this size, encoding directly is faster than going through the word cache.
_SMALL_INPUT_BYTES = 1 << 16


@dataclass(frozen=True)
class Chunker:
    """Splits text about every `mean_bytes`, never inside a character or an `unbreakable` token."""

    mean_bytes: int
    unbreakable: tuple[bytes, ...] = ()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return all chunk offsets. Identical passages split the same way at any position."""
        hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        candidates = np.flatnonzero(hashes < (1 << 16) // self.mean_bytes) + 1
        text_start = offsets[offsets.searchsorted(candidates) - 1]
        candidates = candidates[
            (candidates - text_start >= _HASH_WINDOW)
            & self.may_cut(data, offsets)[candidates]
        ]
        return np.union1d(
            candidates[np.diff(candidates, prepend=0) > self.mean_bytes // 8], offsets
        )

    def may_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of valid chunk boundaries over all byte offsets, including both ends."""
        is_allowed = np.append((data & 0xC0) != 0x80, True)
        for token in self.unbreakable:
            pattern = b"%s(?=%s)" % (re.escape(token[:1]), re.escape(token[1:]))
            for match in re.finditer(pattern, data):
                is_allowed[match.start() + 1 : match.start() + len(token)] = False
        is_allowed[offsets] = True
        return is_allowed


class ChunkCodec:
    """A byte-level BPE tokenizer, built from the JSON content of its `tokenizers` file."""

    def __init__(self, tokenizer_json: str, mean_chunk_bytes: int):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._sizes = token_byte_lengths(config)
        is_unsupported = any(
            config["model"].get(option) for option in ("dropout", "ignore_merges")
        )
        if self._sizes is None or is_unsupported:
            raise ValueError(
                "chunks can be joined exactly only for a plain byte-level BPE"
            )
        self._spellings = _spellings(config)
        self._packed_type = np.min_scalar_type(len(self._sizes))
        added_tokens = tuple(
            token["content"].encode() for token in config["added_tokens"]
        )
        self.chunker = Chunker(mean_chunk_bytes, added_tokens)

    @cached_property
    def _encoder(self) -> WordEncoder:
        return WordEncoder(self._definition, _CACHE_BYTES)

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk independently, using the smallest id type that fits the vocabulary."""
        ids, offsets = self._encoder.encode(chunks)
        return to_binary(
            ids.astype(self._packed_type), offsets * self._packed_type.itemsize
        )

    def encode(self, texts: pa.Array, cached: pa.Array) -> pa.Array:
        """Encode each text as 32-bit token ids, reusing `cached` results of `encode_chunks`.

        Cached encodings are matched on their decoded bytes, so irrelevant entries are harmless.
        """
        data, offsets = flatten_strings(texts)
        chunk_offsets = self.chunker.cuts(data, offsets)
        chunks = to_binary(data, chunk_offsets)
        cached_chunks = self.decode(cached, self._packed_type)
        new_chunks = chunks.filter(pc.invert(pc.is_in(chunks, cached_chunks))).unique()
        indices = pc.index_in(chunks, pa.concat_arrays([cached_chunks, new_chunks]))
        packed, _ = flatten_strings(
            pa.concat_arrays([cached, self.encode_chunks(new_chunks)]).take(indices)
        )
        ids = packed.view(self._packed_type)

        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        token_at[lengths_to_offsets(self._sizes[ids])[:-1]] = ids
        boundaries = np.setdiff1d(chunk_offsets, offsets)
        radius = _INITIAL_RADIUS
        can_split = self.chunker.may_cut(data, offsets)
        while len(boundaries):
            windows = _Windows(boundaries, radius, offsets, can_split)
            boundaries = boundaries[~self._repair(token_at, data, windows)]
            radius = 2 * radius
        starts = np.flatnonzero(token_at != _NO_TOKEN)
        return to_binary(token_at[starts], starts.searchsorted(offsets) * ID_BYTES)

    def decode(
        self, encodings: pa.Array, id_type: np.dtype = np.dtype("<u4")
    ) -> pa.Array:
        """Decode each encoding to bytes. Out-of-vocabulary ids decode to empty bytes."""
        packed, offsets = flatten_strings(encodings)
        ids = np.minimum(packed.view(id_type), len(self._sizes))
        data, token_offsets = flatten_strings(self._spellings.take(ids))
        return to_binary(data, token_offsets[offsets // id_type.itemsize])

    def _repair(
        self, token_at: np.ndarray, data: np.ndarray, windows: "_Windows"
    ) -> np.ndarray:
        """Splice in re-encoded windows that match on both sides; return the resolved-boundary mask."""
        low, high = windows.low, windows.high
        positions = concat_ranges(low, high)
        encode = (
            self._encoder.encode
            if len(positions) > _SMALL_INPUT_BYTES
            else self._encoder.encode_whole
        )
        ids, offsets = encode(
            to_binary(data[positions], lengths_to_offsets(high - low))
        )
        window = offsets_to_parent_indices(offsets)
        start = positions[lengths_to_offsets(self._sizes[ids])[:-1]]
        end = start + self._sizes[ids]
        is_match = token_at[start] == ids

        def matches_between(
            lower_bound: np.ndarray, upper_bound: np.ndarray
        ) -> np.ndarray:
            is_interior = (start >= lower_bound[window] + _MARGIN) & (
                end <= upper_bound[window] - _MARGIN
            )
            return is_match & is_interior

        left = np.where(windows.starts_text, low, -1)
        right = np.where(windows.ends_text, high, -1)
        left_matches = matches_between(low, windows.first_join)
        right_matches = matches_between(windows.last_join, high)
        left[window[left_matches]], right[window[right_matches]] = (
            start[left_matches],
            end[right_matches],
        )
        is_resolved = (left >= 0) & (right >= 0)
        token_at[concat_ranges(left[is_resolved], right[is_resolved])] = _NO_TOKEN
        is_spliced = (
            is_resolved[window] & (start >= left[window]) & (end <= right[window])
        )
        token_at[start[is_spliced]] = ids[is_spliced]
        return is_resolved[windows.of_join]


class _Windows:
    """Byte ranges within `radius` of a chunk boundary. Overlapping ranges are merged."""

    def __init__(
        self,
        boundaries: np.ndarray,
        radius: int,
        offsets: np.ndarray,
        can_split: np.ndarray,
    ):
        text_index = offsets.searchsorted(boundaries) - 1
        low = np.maximum(boundaries - radius, offsets[text_index])
        high = np.minimum(boundaries + radius, offsets[text_index + 1])
        while not (can_split[low] & can_split[high]).all():
            low = low - ~can_split[low]
            high = high + ~can_split[high]
        is_disjoint = low[1:] >= high[:-1]
        is_first = np.append(True, is_disjoint)
        is_last = np.append(is_disjoint, True)
        self.of_join = np.cumsum(is_first) - 1
        self.low, self.high = low[is_first], high[is_last]
        self.first_join = boundaries[is_first]
        self.last_join = boundaries[is_last]
        self.starts_text = self.low == offsets[text_index[is_first]]
        self.ends_text = self.high == offsets[text_index[is_first] + 1]


def _spellings(config: dict) -> pa.Array:
    """Build the token id to bytes lookup table, with a trailing empty entry for unknown ids.

    The tokenizer file stores printable bytes as is and maps the rest, in order, from U+0100 up.
    """
    printable = {ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 256))
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
