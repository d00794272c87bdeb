"""Process text in size-bounded Arrow batches, with helpers for offsets, buffers and words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# A task's intermediate arrays can be up to 30 times the size of its input batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete, contiguous groups of the integer column `key`.

    The caller must bound group sizes. Unlike `applyInArrow`, per-group overhead is negligible.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. Input must be sorted by `key`."""
    for batch in _align_batches_to_groups(batches, key):
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
            yield batch.slice(start, end - start)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], schema: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF.

    It is marked nondeterministic only so that a filter on its result doesn't evaluate it twice.
    """
    _limit_batch_size(spark)
    return arrow_udf(func, schema).asNondeterministic()


def rebatch(
    batches: Batches, max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly `max_bytes` bytes and at most `max_rows` rows."""
    pending = []
    for batch in batches:
        n_rows = min(len(batch) * max_bytes // max(batch.nbytes, 1) + 1, max_rows)
        for start in range(0, len(batch), n_rows):
            pending.append(batch.slice(start, n_rows))
            n_bytes = sum(part.nbytes for part in pending)
            if len(pending) > 1 and (
                n_bytes > max_bytes or sum(map(len, pending)) > max_rows
            ):
                yield pa.concat_batches(pending[:-1])
                del pending[:-1]
    if pending:
        yield pa.concat_batches(pending)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) for each pair of `starts` and `ends`."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices of roughly `target_size`. Items are never split."""
    offsets = run_offsets(lengths_to_offsets(sizes)[1:] // target_size).tolist()
    return [slice(start, end) for start, end in pairwise(offsets)]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets of each list."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets. Inverse of `flatten_strings`.

    Offsets are in bytes, regardless of the dtype of `data`.
    """
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, `row` is the index of its source text and `code` is its index in `distinct`.
    """

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(row_indices[is_word], codes[is_word], encoded.dictionary)


def split_letter_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them into runs of letters."""
    return split_words(pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " "))


def count_words(texts: pa.Array, separators: bytes) -> np.ndarray:
    """Count the words in each text, using the same boundaries as `split_on_separators`."""
    data, offsets = flatten_strings(texts)
    _, is_start = _mark_words(data, offsets, separators)
    return np.diff(np.flatnonzero(is_start).searchsorted(offsets))


def split_on_separators(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ASCII `separators`, lowercasing only A to Z."""
    data, offsets = flatten_strings(texts)
    is_word_byte, is_start = _mark_words(data, offsets, separators)
    word_bytes = data[is_word_byte].tobytes().lower()
    word_offsets = np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    encoded = to_binary(word_bytes, word_offsets).dictionary_encode()
    row_indices = offsets_to_parent_indices(
        np.flatnonzero(is_start).searchsorted(offsets)
    )
    return Words(
        row_indices, encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
    )


def is_byte_in(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _mark_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for bytes that belong to a word and bytes that start one."""
    is_separator = is_byte_in(data, separators)
    follows_boundary = np.append(True, is_separator)
    follows_boundary[offsets] = True
    return ~is_separator, ~is_separator & follows_boundary[:-1]


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets it. Does not affect results."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[:-1].max(initial=0)
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending
