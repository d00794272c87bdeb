"""Build and search a shard's posting lists, each split into blocks of similar documents.

A document is a vector with one *impact* per term. Each posting list is clustered independently, so
two terms can group the same documents differently. A block's summary is the element-wise maximum of
its document vectors, which gives an upper bound on the score of any document in the block.

Full summaries would be many times larger than the corpus, so they store only the list's own term
and the shard's most frequent terms, each quantised to a byte by rounding up. Other terms fall back
to their maximum impact in the shard, which keeps the bounds valid. Search orders lists from short
to long and needs only the coordinates of longer lists, so the long lists that dominate the cost
have every coordinate they need.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorehall.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    flatten_strings,
    to_binary,
    to_lists,
)

BLOCK_DOCS = 32
LIST_SCHEMA = (
    "term string, n_docs int, doc_ids array<bigint>, impacts array<int>,"
    " coordinate int, block_sizes binary, summaries binary"
)

# Frequent terms per summary. Each takes one byte, followed by one byte for the list's own term.
_FREQUENT_TERMS = 127
# Quantisation step for summary bytes. Impacts are below one million.
_SUMMARY_STEP = 4096
_NO_BOUND = 255
_FIRST_WAVE_BLOCKS = 4


class Postings(NamedTuple):
    """A shard's concatenated posting lists. `docs` holds indices into `doc_ids`."""

    terms: pa.Array
    doc_ids: np.ndarray
    list_bounds: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


class Hits(NamedTuple):
    """Document ids and scores, sorted by descending score."""

    doc_ids: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0, np.int64)


def build_blocked_lists(postings: Postings) -> dict[str, pa.Array]:
    """Split postings into blocks and return `LIST_SCHEMA` columns. One-block lists get no summary."""
    offsets = postings.list_bounds
    lengths = np.diff(postings.list_bounds)
    top_terms = np.argsort(-lengths, kind="stable")[:_FREQUENT_TERMS]
    coordinate = np.full(len(lengths), -1, np.int32)
    coordinate[top_terms] = np.arange(len(top_terms))

    quantized = (-(-postings.impacts // _SUMMARY_STEP)).astype(np.uint8)
    vectors = np.zeros((len(postings.doc_ids), _FREQUENT_TERMS), np.uint8)
    posting_idx = concat_ranges(offsets[top_terms], offsets[top_terms + 1])
    vectors[
        postings.docs[posting_idx],
        offsets_to_parent_indices(lengths_to_offsets(lengths[top_terms])),
    ] = quantized[posting_idx]

    order, block_offsets = _cluster_postings(postings.docs, offsets, _cosines(vectors))
    docs = postings.docs[order]
    first_block = block_offsets.searchsorted(offsets)
    n_summaries = np.where(lengths > BLOCK_DOCS, np.diff(first_block), 0)
    blocks = concat_ranges(first_block[:-1], first_block[:-1] + n_summaries)
    starts = block_offsets[blocks]
    ends = block_offsets[blocks + 1]
    summaries = _compute_block_maxima(vectors, docs, quantized[order], starts, ends)
    return {
        "term": postings.terms,
        "n_docs": pa.array(lengths, pa.int32()),
        "doc_ids": to_lists(postings.doc_ids[docs], offsets),
        "impacts": to_lists(postings.impacts[order], offsets),
        "coordinate": pa.array(coordinate),
        "block_sizes": to_binary(np.diff(block_offsets).astype(np.uint8), first_block),
        "summaries": to_binary(
            summaries.ravel(), lengths_to_offsets(n_summaries) * summaries.shape[1]
        ),
    }


class ShardReader:
    """Runs top-k queries over a subset of a shard's posting lists, each with its term's `weight`."""

    def __init__(self, lists: pa.RecordBatch):
        doc_ids, list_offsets = flatten_lists(lists["doc_ids"])
        impacts, _ = flatten_lists(lists["impacts"])
        self._doc_ids, self._docs = np.unique(doc_ids, return_inverse=True)
        self._lengths = np.diff(list_offsets)
        self._peaks = np.maximum.reduceat(impacts, list_offsets[:-1]).astype(np.int64)
        self._weights = lists["weight"].to_numpy()
        self._coordinates = lists["coordinate"].to_numpy()

        sizes, self._first_block = flatten_strings(lists["block_sizes"])
        self._block_bounds, n_blocks = lengths_to_offsets(sizes), np.diff(
            self._first_block
        )
        summaries = flatten_strings(lists["summaries"])[0].reshape(
            -1, _FREQUENT_TERMS + 1
        )
        self._summaries = np.full((len(sizes), summaries.shape[1]), _NO_BOUND, np.uint8)
        self._summaries[np.repeat(n_blocks > 1, n_blocks)] = summaries

        doc_order = np.argsort(self._docs)
        self._vector_bounds = lengths_to_offsets(np.bincount(self._docs))
        self._vector_terms = offsets_to_parent_indices(list_offsets)[doc_order]
        self._vector_impacts = impacts[doc_order]

    def search(self, terms: np.ndarray, k: int, top_hits: Hits) -> Hits:
        """Return the top `k` among this shard's documents and the `top_hits` from other shards.

        Blocks are scored in descending order of upper bound. A block is pruned only if its bound is
        strictly below the current k-th score, so documents tied with that score are still considered.
        """
        blocks, upper_bounds = self.block_bounds(terms)
        weights = np.zeros_like(self._weights)
        weights[terms] = self._weights[terms]
        is_scored = np.zeros(len(self._doc_ids), bool)
        pending = np.argsort(-upper_bounds)
        n_blocks = _FIRST_WAVE_BLOCKS
        while len(
            pending := pending[upper_bounds[pending] >= _top_k_threshold(top_hits, k)]
        ):
            batch = blocks[pending[:n_blocks]]
            pending = pending[n_blocks:]
            n_blocks = 4 * n_blocks
            is_candidate = np.zeros_like(is_scored)
            is_candidate[
                self._docs[concat_ranges(*self._block_bounds[[batch, batch + 1]])]
            ] = True
            docs = np.flatnonzero(is_candidate & ~is_scored)
            is_scored[docs] = True
            top_hits = _merge_top_k(
                top_hits, Hits(self._doc_ids[docs], self._score(docs, weights)), k
            )
        return top_hits

    def block_bounds(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of the terms' posting lists and a score upper bound for each.

        Lists are ordered shortest first. A bound covers the documents that first appear in its block.
        """
        terms = terms[np.argsort(self._lengths[terms], kind="stable")]
        weights = self._weights[terms]
        max_impacts = self._peaks[terms]
        coordinates = self._coordinates[terms]
        starts = self._first_block[terms]
        ends = self._first_block[terms + 1]
        blocks = concat_ranges(starts, ends)
        offsets = lengths_to_offsets(ends - starts)

        def get_impact_bounds(
            block_ids: np.ndarray, coordinate: int, max_impact: np.ndarray
        ) -> np.ndarray:
            return np.minimum(
                self._summaries[block_ids, coordinate] * np.int64(_SUMMARY_STEP),
                max_impact,
            )

        block_term = offsets_to_parent_indices(offsets)
        rare_bounds = np.where(coordinates < 0, weights * max_impacts, 0)
        upper_bounds = (
            weights[block_term] * get_impact_bounds(blocks, -1, max_impacts[block_term])
            + (rare_bounds.sum() - rare_bounds.cumsum())[block_term]
        )
        for term_idx in np.flatnonzero(coordinates >= 0):
            prior_blocks = blocks[: offsets[term_idx]]
            impacts = get_impact_bounds(
                prior_blocks, coordinates[term_idx], max_impacts[term_idx]
            )
            upper_bounds[: len(prior_blocks)] += weights[term_idx] * impacts
        return blocks, upper_bounds

    def _score(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._vector_bounds[docs]
        ends = self._vector_bounds[docs + 1]
        entries = concat_ranges(starts, ends)
        products = weights[self._vector_terms[entries]] * self._vector_impacts[entries]
        return np.add.reduceat(products, lengths_to_offsets(ends - starts)[:-1])


def _top_k_threshold(top_hits: Hits, k: int) -> int:
    return top_hits.scores[-1] if len(top_hits.scores) == k else 1


def _merge_top_k(top_hits: Hits, new_hits: Hits, k: int) -> Hits:
    meets_threshold = new_hits.scores >= _top_k_threshold(top_hits, k)
    doc_ids, scores = (
        np.append(old, new[meets_threshold]) for old, new in zip(top_hits, new_hits)
    )
    order = np.lexsort((doc_ids, -scores))[:k]
    return Hits(doc_ids[order], scores[order])


def _cosines(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity of a shard's mean-centred document vectors."""
    centred = vectors - vectors.mean(axis=0, dtype=np.float32)
    unit_vectors = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), 1
    )
    return unit_vectors @ unit_vectors.T.copy()


def _cluster_postings(
    docs: np.ndarray, list_offsets: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster postings by repeated bisection and return their new order and the block offsets.

    Each oversized group uses two pivots: its first document and the one least similar to it. The
    group is sorted by relative similarity to the pivots and split at the median. Each round is
    vectorised across all lists.
    """
    order = np.arange(len(docs))
    split_points = [list_offsets]
    starts, ends = list_offsets[:-1], list_offsets[1:]
    while (is_oversized := ends - starts > BLOCK_DOCS).any():
        starts = starts[is_oversized]
        ends = ends[is_oversized]
        positions = concat_ranges(starts, ends)
        offsets = lengths_to_offsets(ends - starts)
        group = offsets_to_parent_indices(offsets)
        members = docs[order[positions]]
        first_sim = similarity[members[offsets[:-1]][group], members]
        least_similar = np.flatnonzero(
            first_sim == np.minimum.reduceat(first_sim, offsets[:-1])[group]
        )
        second_pivot = members[least_similar[least_similar.searchsorted(offsets[:-1])]]
        sim_diff = similarity[second_pivot[group], members] - first_sim
        # Cosine differences lie in [-2, 2], so spacing groups 5 apart sorts within each group.
        order[positions] = order[positions[np.argsort(5.0 * group + sim_diff)]]
        midpoints = (starts + ends) // 2
        split_points.append(midpoints)
        starts = np.append(starts, midpoints)
        ends = np.append(midpoints, ends)
    return order, np.sort(np.concatenate(split_points))


def _compute_block_maxima(
    vectors: np.ndarray,
    docs: np.ndarray,
    quantized: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the element-wise maximum of the quantised impacts in each block `[start, end)`."""
    summaries = np.zeros((len(starts), vectors.shape[1] + 1), np.uint8)
    for offset in range(BLOCK_DOCS):
        posting = np.minimum(starts + offset, ends - 1)
        np.maximum(
            summaries,
            np.column_stack([vectors[docs[posting]], quantized[posting]]),
            summaries,
        )
    return summaries
