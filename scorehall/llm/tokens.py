"""Encode batches of text with a `tokenizers` file, calling it only once for each distinct word."""

import json
import os
import string
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorehall.llm.batches import lengths_to_offsets, flatten_strings, to_binary

ID_BYTES = 4

# No more words are remembered once they and their ids take this much. The common ones come early.
_CACHE_BYTES = 24 << 20
_WORDS_PER_RUN = 100
_TEXTS_PER_CALL = 100


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# Every white space character starts with one of these bytes in UTF-8.
_MAY_START_WHITESPACE = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_ENDS_CLAUSE = _build_byte_mask(b".,;:!?\n")


class WordEncoder:
    """Gives exactly the tokenizer's ids, several times faster than passing it whole texts.

    A byte-level tokenizer first splits a text by a pattern and never merges across those splits.
    So a text may be cut wherever the pattern surely splits, and the parts' ids be remembered.
    Texts for any other kind of tokenizer are not cut.
    """

    def __init__(self, definition: str, memo_bytes: int | None = None):
        # A task has one core, and each further thread of the tokenizer would keep its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_bytes = token_byte_lengths(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._memo_bytes = memo_bytes or _CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text in it."""
        if self._token_bytes is None:
            return self.encode_whole(texts)
        data, offsets = flatten_strings(texts)
        is_cut = _word_starts(data)
        # A space that ends a text doesn't start the next text's first word.
        is_cut[offsets[offsets > 0] - 1] = False
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        n_known = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, to_binary(data, cuts)]
        ).dictionary_encode()
        by_word = pa.concat_arrays(
            [self._known_ids, self._encode_new(words.dictionary[n_known:])]
        )
        if words.dictionary.nbytes + by_word.nbytes <= self._memo_bytes:
            self._known_words, self._known_ids = words.dictionary, by_word
        ids, bounds = flatten_strings(by_word.take(words.indices[n_known:]))
        return ids.view(np.uint32), bounds[np.searchsorted(cuts, offsets)] // ID_BYTES

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Each word's ids. Words are passed in runs wherever the pattern will part them again."""
        data, offsets = flatten_strings(words)
        may_follow = _word_starts(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        may_follow[::_WORDS_PER_RUN] = False
        ids, _ = self.encode_whole(to_binary(data, offsets[~may_follow]))
        return to_binary(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets) * ID_BYTES,
        )

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The result of `encode` without looking words up, which is quicker for little text."""
        ids, bounds = array("I"), [0]
        for some in batched(texts.cast(pa.large_string()).to_pylist(), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return np.array(ids, np.uint32), np.array(bounds)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """For each gap between bytes: does a space and a word follow, or punctuation end a word?"""
    is_start = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_start[:-2] = (before == ord(" ")) & ~_MAY_START_WHITESPACE[after]
    is_start[1:-1] |= _IS_ALPHANUMERIC[before] & _ENDS_CLAUSE[after]
    return is_start


def token_byte_lengths(definition: dict) -> np.ndarray | None:
    """How many bytes each id spells, or None if the tokenizer's texts must not be cut."""
    if not (
        _splits_at_word_starts(definition)
        and _covers_byte_alphabet(definition["model"])
    ):
        return None
    sizes = {
        number: len(token) for token, number in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _splits_at_word_starts(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and definition["normalizer"] is None
        and not any(map(_may_span_word_boundary, definition["added_tokens"]))
    )


def _covers_byte_alphabet(model: dict) -> bool:
    marks_words = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    is_plain = model.get("type") == "BPE" and not marks_words
    return is_plain and all(letter in model["vocab"] for letter in ByteLevel.alphabet())


def _may_span_word_boundary(added_token: dict) -> bool:
    content = np.frombuffer(f"{added_token['content']}a".encode(), np.uint8)
    is_sensitive = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return is_sensitive or _word_starts(content).any()
