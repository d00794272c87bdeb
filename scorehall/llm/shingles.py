"""Compute TF-IDF weights for word shingles, using exact corpus-wide document frequencies.

One row per (shingle, document) would be several times the size of the corpus and need two shuffles.
Instead, each task pre-aggregates a block of documents and sends one message (a row of arrays, or
"parcel") to each shingle hash bucket. A bucket thus receives one entry per shingle per block,
however common the shingle is. It returns only the minority that occur in multiple documents.

Block and bucket counts both grow with the corpus, so messages would shrink to single postings. To
prevent this, each block's fan-out is capped. When there are more buckets than the cap, intermediate
combiners merge the messages of many blocks, forward them to the buckets and propagate the responses
back. The counts do not depend on the number of hops.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from scorehall.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
    run_offsets,
    split_words,
    to_lists,
)
from scorehall.llm.hashing import GOLDEN_GAMMA, hash_strings, mix64

# A posting packs a shingle hash (high bits) with the document's index in its block (low bits).
_PLACE_BITS = 16
_BLOCK_TEXTS = 1 << _PLACE_BITS
_N_HASHES = 1 << 64 - _PLACE_BITS
_TEXT_BYTES_PER_BUCKET = 4 << 20
_BUCKETS_PER_TASK = 8
# Maximum messages per block or combiner, at about 40 postings each. Two hops cover a petabyte.
_FAN_OUT = 1 << 14

_PARCEL_LISTS = ("postings", "tf", "df", "doc_ids", "n_shingles")
_PARCEL_COLUMNS = ["bucket", "block", *_PARCEL_LISTS]
_PARCELS = (
    "bucket bigint, block bigint, postings array<bigint>, tf array<float>, df array<float>,"
    " doc_ids array<bigint>, n_shingles array<bigint>"
)
_SETS = (
    "doc_id bigint, shingles array<bigint>, weights array<float>, commonness array<tinyint>,"
    " shared double, total double"
)


def scaled_idf(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    """Return one plus the IDF in log base `n_docs`, ranging from 2 for a unique shingle down to 1.

    Unscaled IDF would downweight the shingles that near-duplicates share so heavily that their few
    differing shingles would dominate. The largest near-duplicate clusters would then be missed.
    """
    return 2 - np.log(doc_freq) / math.log(max(n_docs, 2))


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `shingle_size` words, and the shingle count per text.

    A shorter text yields one shingle of all its words. A text without words yields none.
    """
    words = split_words(texts)
    n_words = np.bincount(words.row, minlength=len(texts))
    word_hashes = np.zeros(len(words.row) + shingle_size * len(texts), np.uint64)
    word_hashes[np.arange(len(words.row)) + shingle_size * words.row] = hash_strings(
        words.distinct
    )[words.code]
    window_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA
            + word_hashes[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    n_skipped = lengths_to_offsets(n_words + shingle_size - counts)[:-1]
    return (
        mix64(window_hashes[np.arange(counts.sum()) + np.repeat(n_skipped, counts)]),
        counts,
    )


def find_shared_shingles(
    docs: DataFrame, n_docs: int, n_bytes: int, shingle_size: int, min_shared: float
) -> DataFrame:
    """Find documents with at least `min_shared` of their weight in shingles shared with others.

    No other document can reach that weighted Jaccard similarity in any pair. Returns `doc_id`, the
    sorted hashes of the shared `shingles`, their `weights`, their `commonness` (the bit length of
    the document frequency), and the `shared` and `total` weight.

    Args:
        docs: DataFrame with a unique `doc_id` and a `text` column.
        n_docs: Number of rows in `docs`.
        n_bytes: Total text size in bytes.
        shingle_size: Number of words per shingle.
        min_shared: Minimum fraction of shared weight. Must be greater than 0.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_bytes // (_TEXT_BYTES_PER_BUCKET * _BUCKETS_PER_TASK) + 1, n_cores
    )
    bucket_widths = _bucket_widths(n_partitions * _BUCKETS_PER_TASK)

    def emit_messages(batches: Batches) -> Batches:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_TEXTS):
                block = block + 1
                block_docs = batch.slice(start, _BLOCK_TEXTS)
                yield from _pack_posting_messages(
                    block_docs, block, shingle_size, bucket_widths[0]
                )

    def compute_weights(parcels: pa.Table) -> pa.Table:
        return _compute_block_weights(parcels, n_docs, min_shared)

    # Sort so that a retried task builds the same blocks regardless of input order.
    sorted_docs = docs.withColumn("text", sanitize_text("text")).sortWithinPartitions(
        "doc_id"
    )
    counted_messages = _with_document_frequencies(
        map_batches(sorted_docs, emit_messages, _PARCELS), bucket_widths, n_partitions
    )
    return _repartition_and_group(counted_messages, "block", n_partitions).applyInArrow(
        compute_weights, _SETS
    )


def _bucket_widths(n_buckets: int) -> list[int]:
    """Return the width of the hash range that one message covers at each hop."""
    n_hops = max(math.ceil(math.log(n_buckets, _FAN_OUT)), 1)
    fan_out = math.ceil(n_buckets ** (1 / n_hops))
    min_width = -(-_N_HASHES // fan_out**n_hops)
    return [min_width * fan_out**hops_left for hops_left in reversed(range(n_hops))]


def _repartition_and_group(
    parcels: DataFrame, key: str, n_partitions: int
) -> GroupedData:
    return parcels.repartition(n_partitions, key).groupBy(key)


def _with_document_frequencies(
    parcels: DataFrame, bucket_widths: list[int], n_partitions: int
) -> DataFrame:
    """Set corpus-wide document frequencies on the messages and drop single-document shingles.

    Each hash range has as many combiners as buckets, so a combiner is no larger than a bucket.
    """
    width, *remaining_widths = bucket_widths
    if not remaining_widths:
        return _repartition_and_group(parcels, "bucket", n_partitions).applyInArrow(
            _count_bucket_shingles, _PARCELS
        )

    def combine(received: pa.Table) -> pa.Table:
        return _combine_messages(received, remaining_widths[0])

    combiner_key = xxhash64(
        "bucket", pmod(xxhash64("block"), width // remaining_widths[-1])
    )
    combiner_groups = _repartition_and_group(
        parcels.withColumn("bucket", combiner_key), "bucket", n_partitions
    )
    answers = _with_document_frequencies(
        combiner_groups.applyInArrow(combine, _PARCELS), remaining_widths, n_partitions
    )
    return combiner_groups.cogroup(
        _repartition_and_group(answers, "block", n_partitions)
    ).applyInArrow(_propagate_counts_to_senders, _PARCELS)


def _pack_posting_messages(
    docs: pa.RecordBatch, block: int, shingle_size: int, bucket_width: int
) -> Batches:
    """Yield one message per bucket, with each shingle's first posting and block-level `df`.

    The remaining postings need no counting. They go to a block-specific bucket with the doc ids.
    """
    hashes, n_shingles = shingle_hashes(docs["text"], shingle_size)
    doc_idx = np.repeat(np.arange(len(docs)), n_shingles)
    postings = hashes.view(np.int64) << _PLACE_BITS | doc_idx
    postings, tf = np.unique(postings, return_counts=True)
    bounds = run_offsets(postings >> _PLACE_BITS)
    df = np.zeros(len(postings), np.float32)
    df[bounds[:-1]] = np.diff(bounds)

    arrays = postings, tf.astype(np.float32), df
    yield _split_by_bucket(block, [values[df > 0] for values in arrays], bucket_width)
    block_arrays = [*(values[df == 0] for values in arrays), docs["doc_id"], n_shingles]
    yield _build_message_batch(
        np.array([_N_HASHES + block]),
        block,
        [to_lists(v, [0, len(v)]) for v in block_arrays],
    )


def _split_by_bucket(
    sender: int, arrays: list[np.ndarray], bucket_width: int
) -> pa.RecordBatch:
    """Split sorted postings, with their `tf` and `df`, into one message per bucket."""
    bucket = (arrays[0] >> _PLACE_BITS) // bucket_width
    bounds = run_offsets(bucket)
    null_lists = pa.nulls(len(bounds) - 1, pa.list_(pa.int64()))
    lists = [to_lists(values, bounds) for values in arrays]
    return _build_message_batch(
        bucket[bounds[:-1]], sender, [*lists, null_lists, null_lists]
    )


def _build_message_batch(
    buckets: np.ndarray, sender: int, lists: list[pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [buckets, np.full(len(buckets), sender), *lists], _PARCEL_COLUMNS
    )


def _sum_document_frequencies(postings: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Sum `df` by shingle and return the total for each posting."""
    shingle_idx, _ = pd.factorize(postings >> _PLACE_BITS)
    return np.bincount(shingle_idx, df)[shingle_idx]


def _count_bucket_shingles(parcels: pa.Table) -> pa.Table:
    """Sum document frequencies across a bucket's messages and drop single-document shingles."""
    postings, df = (flatten_lists(parcels[name])[0] for name in ("postings", "df"))
    return _drop_singleton_shingles(parcels, _sum_document_frequencies(postings, df))


def _combine_messages(received: pa.Table, bucket_width: int) -> pa.Table:
    """Build a combiner's outgoing messages, with one entry per shingle and its summed `df`."""
    postings, df = (flatten_lists(received[name])[0] for name in ("postings", "df"))
    shingles, shingle_idx = np.unique(
        postings[df > 0] >> _PLACE_BITS, return_inverse=True
    )
    sums = np.bincount(shingle_idx, df[df > 0]).astype(np.float32)
    arrays = [shingles << _PLACE_BITS, np.zeros_like(sums), sums]
    return pa.table(
        _split_by_bucket(received["bucket"][0].as_py(), arrays, bucket_width)
    )


def _propagate_counts_to_senders(received: pa.Table, answers: pa.Table) -> pa.Table:
    """Return global counts to a combiner's senders. Shingles not in `answers` are singletons."""
    postings, df = (flatten_lists(received[name])[0] for name in ("postings", "df"))
    shared_postings, counts = (
        flatten_lists(answers[name])[0] for name in ("postings", "df")
    )
    match_idx = pd.Index(shared_postings >> _PLACE_BITS).get_indexer(
        postings >> _PLACE_BITS
    )
    return _drop_singleton_shingles(
        received, np.where(df > 0, np.append(counts, 1)[match_idx], 0)
    )


def _drop_singleton_shingles(parcels: pa.Table, df: np.ndarray) -> pa.Table:
    """Replace each posting's document frequency with `df` and drop postings where it is 1."""
    (postings, offsets), (tf, _) = flatten_lists(parcels["postings"]), flatten_lists(
        parcels["tf"]
    )
    df, is_shared = df.astype(np.float32), df != 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    for name, values in {"postings": postings, "tf": tf, "df": df}.items():
        index = parcels.schema.get_field_index(name)
        parcels = parcels.set_column(index, name, to_lists(values[is_shared], offsets))
    return parcels.filter(
        (np.diff(offsets) > 0) | parcels["doc_ids"].is_valid().to_numpy()
    )


def _compute_block_weights(
    parcels: pa.Table, n_docs: int, min_shared: float
) -> pa.Table:
    postings, tf, df, doc_ids, n_shingles = (
        flatten_lists(parcels[name])[0] for name in _PARCEL_LISTS
    )
    df = _sum_document_frequencies(postings, df)
    weights = (tf * scaled_idf(df, n_docs)).astype(np.float32)
    doc_idx = postings & _BLOCK_TEXTS - 1
    shared_weight = np.bincount(doc_idx, weights, len(doc_ids)).astype(float)
    n_unique = n_shingles - np.bincount(doc_idx, tf, len(doc_ids))
    total_weight = shared_weight + n_unique * scaled_idf(1, n_docs)

    is_candidate = (shared_weight > 0) & (shared_weight >= min_shared * total_weight)
    selected = np.flatnonzero(is_candidate[doc_idx])
    selected = selected[np.lexsort((postings[selected], doc_idx[selected]))]
    bounds = run_offsets(doc_idx[selected])
    return pa.table(
        {
            "doc_id": doc_ids[is_candidate],
            "shingles": to_lists(postings[selected] >> _PLACE_BITS, bounds),
            "weights": to_lists(weights[selected], bounds),
            "commonness": to_lists(np.frexp(df[selected])[1].astype(np.int8), bounds),
            "shared": shared_weight[is_candidate],
            "total": total_weight[is_candidate],
        }
    )
