"""Encode texts with a byte-level BPE tokenizer, tokenizing duplicate passages only once.

Content-defined chunking with a rolling hash gives identical chunks for duplicate texts and
passages, regardless of position. Texts are packed into compressed blocks of a few megabytes, keyed
by the `parcel` column, and chunks are deduplicated within each block. A chunk that occurs in
multiple blocks is encoded once, and its token IDs are joined back to all of them. The remaining
chunks are encoded per block, and tokens at chunk boundaries are repaired as described in `chunks`.

Blocks are shuffled once, and every stage that needs them reuses that shuffle. Beyond that, only
hashes and the token IDs of shared chunks are shuffled, and nothing is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    substring,
    when,
    xxhash64,
)

from scorehall.llm.batches import (
    Batches,
    make_arrow_udf,
    rebatch,
    map_batches,
    sanitize_text,
    flatten_strings,
    to_binary,
)
from scorehall.llm.chunks import ChunkCodec, Chunker
from scorehall.llm.hashing import hash_strings
from scorehall.llm.tokens import ID_BYTES
from scorehall.llm.vocabularies import BYTE_TOKENIZER, resolve_tokenizer_path
from scorehall.operators.joins import join_hot_keys

MEAN_CHUNK_BYTES = 256
PARCEL_BYTES = 2 << 20
PARCEL_ROWS = 50_000

# A block ID is the partition ID followed by a per-partition counter of this many bits.
_BITS_IN_TASK = 32


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `ids` packed as little-endian uint32.

    The IDs exactly match the tokenizer's output for the full text, at any length, without added
    special tokens, truncation or padding. Null text is treated as empty and produces no tokens.
    Duplicate rows and rows with a null `doc_id` are encoded like any other. Other columns are
    ignored, and empty input returns no rows.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        tokenizer_path: Path to a byte-level BPE `tokenizers` file. Other types raise ValueError.
        mean_chunk_bytes: Target mean chunk size. Smaller chunks deduplicate more text, but leave
            more boundaries to repair.
    """
    codec = _load_codec(tokenizer_path, mean_chunk_bytes)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    blocks = pack_text_blocks(texts)

    def encode_block(rows: pa.RecordBatch, shared_chunks: pa.Table) -> pa.Table:
        precomputed_ids = shared_chunks["ids"].cast(pa.binary()).combine_chunks()
        ids = codec.encode(rows["text"], precomputed_ids)
        n_tokens = np.diff(flatten_strings(ids)[1]) // ID_BYTES
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": n_tokens, "ids": ids})

    block_chunks = list_block_chunks(blocks, codec.chunker)
    chunk_encodings = join_hot_keys(
        block_chunks, encode_shared_chunks(blocks, block_chunks, codec), ["chunk"]
    )
    schema = f"doc_id {texts.dtypes[0][1]}, n_tokens bigint, ids binary"
    return _map_text_blocks(blocks, chunk_encodings.drop("chunk"), encode_block, schema)


def decode_ids(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing any column of that name.

    Special tokens are included, unknown IDs and a trailing partial ID are skipped, and invalid
    UTF-8 becomes U+FFFD. Null `ids` decode to null. Preserves all rows and requires no shuffle.
    """
    codec = _load_codec(tokenizer_path, MEAN_CHUNK_BYTES)
    ids = col("ids")
    decode_udf = make_arrow_udf(
        rows.sparkSession, lambda encodings: codec.decode(encodings), "binary"
    )
    complete_ids = substring(ids, lit(1), length(ids) - length(ids) % ID_BYTES)
    text = make_valid_utf8(decode_udf(coalesce(complete_ids, lit(b""))).cast("string"))
    return rows.withColumn("decoded", when(ids.isNotNull(), text))


def pack_text_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows into blocks of compressed `content`, partitioned by block ID (`parcel`).

    Sorting makes duplicates adjacent and keeps the blocks deterministic across task retries.
    """

    def pack_partition(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << _BITS_IN_TASK
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block_id, batch in enumerate(
            rebatch(batches, PARCEL_BYTES, PARCEL_ROWS), first_block_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
            yield pa.record_batch(
                {"parcel": [block_id], "content": [sink.getvalue().to_pybytes()]}
            )

    sorted_texts = texts.sortWithinPartitions(xxhash64("text"), "doc_id")
    return map_batches(
        sorted_texts, pack_partition, "parcel bigint, content binary"
    ).repartition("parcel")


def list_block_chunks(blocks: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the block ID (`parcel`) and hash (`chunk`) of each distinct chunk in each block."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, content in zip(batch["parcel"], batch["content"]):
                _, hashes = _distinct_chunks(
                    _unpack_text_block(content)["text"], chunker
                )
                yield pa.record_batch(
                    {"parcel": pa.repeat(block_id, len(hashes)), "chunk": hashes}
                )

    return map_batches(blocks, hash_chunks, "parcel bigint, chunk bigint")


def encode_shared_chunks(
    blocks: DataFrame, uses: DataFrame, codec: ChunkCodec
) -> DataFrame:
    """Return the `ids` of each `chunk` found in multiple blocks, encoded in the lowest-ID block."""

    def encode_assigned_chunks(rows: pa.RecordBatch, assigned: pa.Table) -> pa.Table:
        chunks, hashes = _distinct_chunks(rows["text"], codec.chunker)
        hashes, indices, _ = np.intersect1d(
            hashes, assigned["chunk"], return_indices=True
        )
        return pa.table(
            {"chunk": hashes, "ids": codec.encode_chunks(chunks.take(indices))}
        )

    chunk_stats = uses.groupBy("chunk").agg(
        F.min("parcel").alias("parcel"), count("*").alias("n")
    )
    shared_chunks = chunk_stats.filter("n > 1").select("parcel", "chunk")
    return _map_text_blocks(
        blocks, shared_chunks, encode_assigned_chunks, "chunk bigint, ids binary"
    )


def _load_codec(tokenizer_path: str | None, mean_chunk_bytes: int) -> ChunkCodec:
    tokenizer_json = resolve_tokenizer_path(tokenizer_path, BYTE_TOKENIZER).read_text(
        encoding="utf-8"
    )
    return ChunkCodec(tokenizer_json, mean_chunk_bytes)


def _map_text_blocks(
    blocks: DataFrame,
    block_chunks: DataFrame,
    func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each unpacked block and its `block_chunks` rows (at most one per chunk)."""
    cogrouped = blocks.groupBy("parcel").cogroup(block_chunks.groupBy("parcel"))
    return cogrouped.applyInArrow(
        lambda block, chunks: func(_unpack_text_block(block["content"][0]), chunks),
        schema,
    )


def _unpack_text_block(content: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _distinct_chunks(texts: pa.Array, chunker: Chunker) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_strings(texts)
    chunks = to_binary(data, chunker.cuts(data, offsets)).unique()
    return chunks, hash_strings(chunks).view(np.int64)
