"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

A document is split into pieces only if it is longer than a sequence. The packing depends only on
the histogram of piece lengths, which has at most `capacity` entries regardless of corpus size. A
single plan is therefore computed for the whole corpus (following Gupta and Ho, 1999), and each
piece's placement is looked up by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    transform,
)

from scorehall.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
    to_binary,
)
from scorehall.llm.frames import broadcast_if_small
from scorehall.llm.tokens import ID_BYTES, WordEncoder
from scorehall.llm.vocabularies import BYTE_TOKENIZER, resolve_tokenizer_path
from scorehall.sources.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary,"
    " part int, rank_in_part bigint"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each `text`, split it into pieces, and assign every piece to a sequence.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's
    `doc_tokens` tokens, its token `ids` as little-endian unsigned 32-bit integers, and its `offset`
    in sequence `sequence_id`. Sequences are numbered from 0 and have no gaps.

    A null or empty text produces only `end_id`. Duplicate rows are packed separately, a null
    `doc_id` is preserved, other columns are ignored, and empty input gives empty output. Pieces of
    equal length are assigned in input order.

    Args:
        docs: Rows of `doc_id` and `text`.
        capacity: Maximum number of tokens per sequence.
        end_id: Token id appended to each document.
        tokenizer_path: Path to a tokenizer file for the `tokenizers` library.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = resolve_tokenizer_path(tokenizer_path, BYTE_TOKENIZER).read_text(
        encoding="utf-8"
    )
    pieces = materialize(
        _split_into_pieces(docs, tokenizer_json, capacity, end_id), compression="zstd"
    )
    counts = materialize(pieces.groupBy("length", "part").count())
    histogram = counts.groupBy("length").agg(F.sum("count"), F.count("*")).collect()

    # Pieces are already ranked within each partition, so even the most common length needs no sort.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = counts.select(
        "length", "part", (running_count - col("count")).alias("n_earlier")
    )
    rank_offsets = broadcast_if_small(
        rank_offsets, sum(n_partitions for _, _, n_partitions in histogram)
    )
    placements = _places({length: count for length, count, _ in histogram}, capacity)
    index = col("n_earlier") + col("rank_in_part") - col("first_rank")
    assigned_pieces = (
        pieces.join(rank_offsets, ["length", "part"])
        .join(broadcast(docs.sparkSession.createDataFrame(placements)), "length")
        .withColumn("index", index)
        .filter("index >= 0 AND index < n_pieces")
    )
    return assigned_pieces.selectExpr(
        *("doc_id", "start", "length", "doc_tokens", "ids"),
        "first_sequence + index DIV copies AS sequence_id",
        "first_offset + index % copies * length AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and the span of each piece."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    spans = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), spans.alias("pieces")
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences that use it.

    A pattern combines the longest remaining piece with the subset that minimises slack, and repeats
    while enough pieces remain. This at least halves the count of one length and leaves too few to
    fill a sequence, so there are at most a few patterns per length.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = find_best_fit_subset(remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        remaining.subtract(
            {length: copies * repeats for length, copies in pattern.items()}
        )
        yield pattern, repeats


def find_best_fit_subset(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding `capacity`.

    Solves subset sum with a bitset: bit s of `sums` is set if the lengths seen so far can sum to s.
    Backtracking uses as few of the later lengths as possible, so short pieces listed last are
    saved for the final gaps.
    """
    capacity_mask = (2 << capacity) - 1
    sums, history = 1, []
    for length, count in length_counts.items():
        if sums >> capacity:
            break
        if length <= capacity:
            history.append((length, sums))
            for _ in range(min(count, capacity // length)):
                sums |= (sums << length) & capacity_mask

    target, subset = sums.bit_length() - 1, Counter()
    for length, previous_sums in reversed(history):
        while not previous_sums >> target & 1:
            subset[length] += 1
            target -= length
    return subset


def _places(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one placement row per pattern and length, covering a range of that length's ranks."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            placement = (
                length,
                next_rank[length],
                copies * repeats,
                copies,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_PLACEMENT_COLUMNS, placement)))
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    def encode_and_split(batches: Batches) -> Batches:
        encoder = None
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            start = (
                np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            ) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)

            counts = np.bincount(length, minlength=capacity + 1)
            rank = (
                length.argsort(kind="stable").argsort()
                - lengths_to_offsets(counts)[length]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary(
                        ids.astype("<u4", copy=False),
                        lengths_to_offsets(length) * ID_BYTES,
                    ),
                    "part": np.full(
                        len(doc_idx), TaskContext.get().partitionId(), np.int32
                    ),
                    "rank_in_part": running_counts[length] + rank,
                }
            )
            running_counts += counts

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return map_batches(texts, encode_and_split, _PIECES_SCHEMA)
