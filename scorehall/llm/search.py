"""Top-k BM25 search with block-max pruning.

The inverted index is a regular table. Documents are split into shards of a few thousand, and each
row holds one term's posting list for one shard, which bounds row size even for frequent terms.
`posting_blocks` clusters each list and summarises its blocks. Search joins the query terms to the
posting lists, and each task scans many shards, carrying its top-k thresholds from one to the next.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores are
integers, so they don't depend on summation order. Given N documents with at least one term, total
term count L, document length n, document frequency df and term frequency tf:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    impact = 10^9 tf div (1000 tf + 20 (50 + 50 n N div L))

The score is the sum of weight * impact over a query's distinct terms: BM25 with k1 = 2 and b = 0.5.
"""

import itertools
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    length,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    row_number,
    shiftleft,
    struct,
    translate,
    xxhash64,
)

from scorehall.llm.batches import (
    Batches,
    count_words,
    iter_groups,
    rebatch,
    map_batches,
    sanitize_text,
    run_offsets,
    split_on_separators,
)
from scorehall.llm.frames import deduplicate_by_id
from scorehall.llm.posting_blocks import (
    LIST_SCHEMA,
    Hits,
    Postings,
    ShardReader,
    build_blocked_lists,
)
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import materialize, materialize_result

SHARD_DOCS = 4096
SHARD_BYTES = 12 << 20
# Approximate number of terms per query group. Each group reads a posting list only once.
GROUP_TERMS = 100_000

# BM25 parameters, scaled by 100.
_K1, _B = 200, 50
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Widths of the low bit fields in a shard id (partition id, counter) and a visit key (group, shard).
_BITS_IN_TASK, _SHARD_BITS = 16, 40


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index from `doc_id` and `text`. It can be saved like any other table.

    Long texts are not truncated. Rows with a null id or no terms, including null and empty texts,
    are ignored. Duplicate ids are resolved by keeping the longest text. Other columns are ignored,
    and empty input gives an empty index.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    texts = deduplicate_by_id(texts.dropna(subset="doc_id"), "doc_id", length("text"))
    n_documents, n_terms = _compute_corpus_stats(texts)

    def index_partition(batches: Batches) -> Batches:
        first_shard = TaskContext.get().partitionId() << _BITS_IN_TASK
        for shard, batch in enumerate(
            rebatch(batches, SHARD_BYTES, SHARD_DOCS), first_shard
        ):
            columns = build_blocked_lists(_build_postings(batch, n_documents, n_terms))
            yield pa.record_batch(
                {"shard": np.full(len(columns["term"]), shard), **columns}
            )

    lists = map_batches(texts, index_partition, f"shard bigint, {LIST_SCHEMA}")
    return materialize(
        lists.withColumn("corpus_docs", lit(n_documents).cast("bigint")), "zstd"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id"
) -> DataFrame:
    """Return the top `k` documents with a positive score for each query.

    The output columns are the query id, `rank`, `doc_id` and `score`. Results are identical to
    exhaustive scoring, with ties broken by ascending `doc_id`.

    Args:
        index: Index returned by `build_index`.
        queries: DataFrame with an id and a `text` of any length. Rows that share an id, including a
            null id, are merged into one query. Null or empty text matches nothing, and other
            columns are ignored.
        k: Maximum number of documents per query.
        id_column: Name of the query id column.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select(
        col(id_column).alias("query"), sanitize_text("text").alias("text")
    )

    def rank_documents() -> DataFrame:
        lists = index.join(materialize(_get_query_terms(index, queries)), "term").drop(
            "term"
        )
        keyed_lists = lists.withColumn(
            "visit", shiftleft("group", _SHARD_BITS) + col("shard")
        )
        sorted_lists = keyed_lists.repartition("visit").sortWithinPartitions("visit")
        schema = f"query {queries.dtypes[0][1]}, doc_id bigint, score bigint"
        candidates = map_batches(
            sorted_lists, lambda batches: _search_shards(batches, k), schema
        )
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query", "rank", "doc_id", "score"
        )

    return materialize_result(index.sparkSession, rank_documents).withColumnRenamed(
        "query", id_column
    )


def _compute_corpus_stats(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts with at least one term and the total term count."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            n_terms = count_words(batch["text"], _SEPARATORS)
            yield pa.record_batch(
                {"docs": [np.count_nonzero(n_terms)], "terms": [n_terms.sum()]}
            )

    counts = map_batches(texts.select("text"), count_terms, "docs bigint, terms bigint")
    return tuple(
        total or 0 for total in counts.agg(F.sum("docs"), F.sum("terms")).first()
    )


def _build_postings(docs: pa.RecordBatch, n_documents: int, n_terms: int) -> Postings:
    words = split_on_separators(docs["text"], _SEPARATORS)
    pairs, tf = np.unique(
        words.code.astype(np.int64) * len(docs) + words.row, return_counts=True
    )
    term, doc = (part.astype(np.int32) for part in np.divmod(pairs, len(docs)))
    lengths = np.bincount(words.row, minlength=len(docs)).astype(object)
    norms = (100 - _B + _B * lengths * n_documents // max(n_terms, 1)).astype(np.int64)
    impacts = 10**9 * tf // (1000 * tf + _K1 // 10 * norms[doc])
    doc_ids = docs["doc_id"].to_numpy()
    return Postings(
        words.distinct, doc_ids, run_offsets(term), doc, impacts.astype(np.int32)
    )


def _get_query_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the IDF `weight` and `queries` for each query `group` and positively weighted `term`."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = explode(regexp_extract_all(lowercased, lit(_TERM), 0)).alias("term")
    query_terms = materialize(queries.select("query", term).distinct())
    group = pmod(xxhash64("query"), lit(query_terms.count() // GROUP_TERMS + 1)).alias(
        "group"
    )
    groups = query_terms.groupBy(group, "term").agg(
        collect_list(struct("query")).alias("queries")
    )

    idf_ratio = (2 * F.max("corpus_docs") + 2) / (2 * F.sum("n_docs") + 1)
    per_term = index.join(query_terms.select("term"), "term", "left_semi").groupBy(
        "term"
    )
    weights = per_term.agg(floor(1000 * ln(idf_ratio)).alias("weight")).filter(
        "weight > 0"
    )
    return join_hot_keys(groups, weights, ["term"])


def _search_shards(batches: Batches, k: int) -> Batches:
    """Yield each query's top `k` documents across all shards in a partition."""
    shard_batches = iter_groups(batches, "visit")
    for _, shards in itertools.groupby(shard_batches, lambda lists: lists["group"][0]):
        top_hits = defaultdict(Hits)
        for lists in shards:
            reader = ShardReader(lists)
            id_type = lists["queries"].type.value_type[0].type
            for query, terms in _group_terms_by_query(lists["queries"]):
                top_hits[query] = reader.search(terms, k, top_hits[query])
        query_ids = pa.array(
            [query for query, hits in top_hits.items() for _ in hits.scores], id_type
        )
        doc_ids, scores = map(np.concatenate, zip(*top_hits.values()))
        yield pa.record_batch({"query": query_ids, "doc_id": doc_ids, "score": scores})


def _group_terms_by_query(queries: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Invert the posting-list-to-queries mapping into (query id, posting list indices) pairs."""
    list_indices = np.repeat(np.arange(len(queries)), queries.value_lengths())
    query_ids = (
        queries.flatten().field("query").dictionary_encode(null_encoding="encode")
    )
    order = np.argsort(query_ids.indices)
    offsets = run_offsets(query_ids.indices.to_numpy()[order])
    return zip(
        query_ids.dictionary.to_pylist(), np.split(list_indices[order], offsets[1:-1])
    )
