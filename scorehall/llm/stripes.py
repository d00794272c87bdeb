"""Count phrases with the MapReduce stripes pattern: one counter of next words per prefix.

The empty string counts all other continuations: the end of a segment, and words that can't form a
frequent phrase. A stripe therefore always sums to the exact count of its prefix.

A phrase's *key* is a hash of its language and words. Keys are used only for filtering and
partitioning; prefixes are always compared by text. To handle skew, a very frequent prefix's counter
is split into *parts* by the hash of the next word, and each part is assigned to one *bucket*.

Most stripes have only a word or two, so per-row overhead would dominate. A bucket's stripes are
instead shuffled together as compressed `prefix:part,words,counts` lines, whose delimiters cannot
occur in a word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorehall.llm.batches import (
    Words,
    is_byte_in,
    lengths_to_offsets,
    run_offsets,
    split_on_separators,
    flatten_strings,
    to_binary,
    to_lists,
)
from scorehall.llm.hashing import hash_strings, mix64

MESSAGE_SCHEMA = "bucket bigint, lang string, size int, content binary"
MERGED_SCHEMA = "lang string, prefix string, total bigint, strongest bigint, extensions map<string, bigint>"

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SPACES = b" \t"


@dataclass(frozen=True)
class PrefixConfig:
    """Prefix filtering and partitioning settings for one pass. They do not affect the counts.

    Attributes:
        n_buckets: Number of buckets that the stripes are partitioned into.
        length: Number of words per prefix.
        cells: Bloom filter of all frequent prefix keys, with a few false positives.
        n_parts: Number of parts to split each hot prefix's counter into, indexed by key.
    """

    n_buckets: int
    length: int = 0
    cells: np.ndarray | None = None
    n_parts: pd.Series | None = None

    def may_be_frequent(self, keys: np.ndarray) -> np.ndarray:
        """Test keys against the Bloom filter. False means the phrase is definitely infrequent."""
        cell, bits = bloom_filter_bits(keys, len(self.cells))
        return (self.cells[cell] & bits) == bits

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of parts that each key's counter is split into."""
        if not self.length:
            return np.full(len(keys), self.n_buckets, np.uint64)
        return self.n_parts.reindex(keys, fill_value=1).to_numpy(np.uint64)


def phrase_keys(phrases: pa.RecordBatch | pa.Table, length: int) -> np.ndarray:
    """Hash each (`lang`, `phrase`) pair into a key. Every phrase must have `length` words."""
    keys = hash_strings(phrases["lang"])
    words = pc.split_pattern(phrases["phrase"], " ")
    for hashes in hash_strings(pc.list_flatten(words)).reshape(-1, length).T:
        keys = mix64(keys ^ hashes)
    return keys


def bloom_filter_bits(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell index and the mask of its three bits in that cell."""
    one = np.uint64(1)
    bits = (
        (one << (keys >> 58)) | (one << (keys >> 52 & 63)) | (one << (keys >> 46 & 63))
    )
    return (keys % np.uint64(n_cells)).view(np.int64), bits


def count_stripes(docs: pa.RecordBatch, config: PrefixConfig) -> pa.RecordBatch:
    """Build the stripes for a batch of `lang` and `text` rows, returned as `MESSAGE_SCHEMA`."""
    words, segment_to_doc = _tokenize_chunks(docs["text"])
    langs = docs["lang"].dictionary_encode()
    lang = langs.indices.to_numpy()[segment_to_doc][words.row]
    vocabulary = pa.concat_arrays([words.distinct, pa.array([""])])
    hashes = hash_strings(vocabulary)
    lang_keys = hash_strings(langs.dictionary)
    starts, keys, next_words = _find_prefix_occurrences(
        words, lang_keys[lang], hashes, config
    )

    prefix = lang[starts].astype(np.int64)
    for offset in range(config.length):
        prefix = pd.factorize(prefix * len(vocabulary) + words.code[starts + offset])[0]
    representative = np.zeros(prefix.max(initial=-1) + 1, np.int64)
    representative[prefix] = np.arange(len(starts))
    part = (hashes[next_words] % config.parts_of(keys[representative])[prefix]).view(
        np.int64
    )
    entry_keys = (part * len(representative) + prefix) * len(vocabulary) + next_words
    entry_keys, counts = np.unique(entry_keys, return_counts=True)

    stripe, word = np.divmod(entry_keys, len(vocabulary))
    bounds = run_offsets(stripe)
    part, prefix = np.divmod(stripe[bounds[:-1]], max(len(representative), 1))
    prefix_start = starts[representative[prefix]]
    prefix_words = [
        vocabulary.take(words.code[prefix_start + offset])
        for offset in range(config.length)
    ]
    prefix_text = (
        pc.binary_join_element_wise(*prefix_words, " ") if prefix_words else ""
    )
    headers = pc.binary_join_element_wise(prefix_text, pc.cast(part, pa.string()), ":")
    entries = vocabulary.take(word), pc.cast(counts, pa.string())
    fields = (pc.binary_join(to_lists(values, bounds), " ") for values in entries)
    base_bucket = (keys[representative[prefix]] % np.uint64(config.n_buckets)).view(
        np.int64
    )
    lines = pc.binary_join_element_wise(headers, *fields, ",")
    return _build_stripe_batch(
        lines,
        (base_bucket + part) % config.n_buckets,
        lang[prefix_start],
        langs.dictionary,
    )


def merge_stripes(messages: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    """Sum one bucket's stripes by word and return one `MERGED_SCHEMA` row per merged stripe.

    `total` is the prefix count within the part, `extensions` are the next words that occur at least
    `min_count` times, and `strongest` is the maximum extension count.
    """
    codec = pa.Codec("zstd")
    payload_columns = messages.select(["content", "size"]).to_pydict().values()
    texts = pa.array(
        [codec.decompress(*payload, asbytes=True) for payload in zip(*payload_columns)],
        pa.string(),
    )
    lines = pc.split_pattern(texts, "\n")
    langs = messages["lang"].dictionary_encode()
    fields = pc.split_pattern(lines.flatten(), ",")
    headers = pc.list_element(fields, 0).dictionary_encode()
    next_words, counts = (
        pc.split_pattern(pc.list_element(fields, i), " ") for i in (1, 2)
    )
    words = next_words.flatten().dictionary_encode()

    lang = langs.indices.to_numpy().astype(np.int64)[lines.value_parent_indices()]
    stripe = lang * len(headers.dictionary) + headers.indices.to_numpy()
    entry_keys = (
        stripe[next_words.value_parent_indices()] * len(words.dictionary)
        + words.indices
    )
    order = np.argsort(entry_keys)
    starts = run_offsets(entry_keys[order])[:-1]
    sums = np.add.reduceat(counts.flatten().cast(pa.int64()).to_numpy()[order], starts)
    stripe, word = np.divmod(entry_keys[order[starts]], len(words.dictionary))

    bounds = run_offsets(stripe)
    lang, header = np.divmod(stripe[bounds[:-1]], len(headers.dictionary))
    is_frequent = (sums >= min_count) & (word != words.dictionary.index("").as_py())
    extensions = words.dictionary.take(word[is_frequent]), pa.array(sums[is_frequent])
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang),
            "prefix": pc.list_element(
                pc.split_pattern(headers.dictionary.take(header), ":"), 0
            ),
            "total": np.add.reduceat(sums, bounds[:-1]),
            "strongest": np.maximum.reduceat(sums * is_frequent, bounds[:-1]),
            "extensions": pa.MapArray.from_arrays(
                lengths_to_offsets(is_frequent)[bounds], *extensions
            ),
        }
    )


def _tokenize_chunks(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words, with `row` as their segment index, and each segment's text index."""
    data, offsets = flatten_strings(texts)
    bounds = np.union1d(np.flatnonzero(is_byte_in(data, _SEGMENT_DELIMITERS)), offsets)
    words = split_on_separators(to_binary(data, bounds), _SEGMENT_DELIMITERS + _SPACES)
    return words, offsets.searchsorted(bounds[:-1], "right") - 1


def _find_prefix_occurrences(
    words: Words, keys: np.ndarray, hashes: np.ndarray, config: PrefixConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, key and next word for each occurrence of a candidate prefix."""
    length = config.length
    starts = np.arange(len(keys))
    if not length:
        return starts, keys, words.code
    segment = np.append(words.row, [-1] * length)
    starts = starts[
        segment[: len(starts)] == segment[length - 1 : len(starts) + length - 1]
    ]
    keys = keys[starts]
    for offset in range(length):
        keys = mix64(keys ^ hashes[words.code[starts + offset]])
    is_candidate = config.may_be_frequent(keys)
    starts = starts[is_candidate]
    keys = keys[is_candidate]

    # Apriori pruning: a phrase can be frequent only if its suffix starting one word later is too.
    next_words = np.full(len(starts), len(hashes) - 1, np.int32)
    can_extend = (np.diff(starts, append=-1) == 1) & (
        segment[starts] == segment[starts + length]
    )
    next_words[can_extend] = words.code[starts[can_extend] + length]
    return starts, keys, next_words


def _build_stripe_batch(
    lines: pa.Array, bucket: np.ndarray, lang: np.ndarray, langs: pa.Array
) -> pa.RecordBatch:
    group_key = bucket * len(langs) + lang
    order = np.argsort(group_key)
    bounds = run_offsets(group_key[order])
    texts = pc.binary_join(to_lists(lines.take(order), bounds), "\n").cast(pa.binary())
    codec = pa.Codec("zstd")
    first_idx = order[bounds[:-1]]
    contents = [codec.compress(text, asbytes=True) for text in texts.to_pylist()]
    return pa.record_batch(
        {
            "bucket": bucket[first_idx],
            "lang": langs.take(lang[first_idx]),
            "size": pc.binary_length(texts),
            "content": pa.array(contents, pa.binary()),
        }
    )
