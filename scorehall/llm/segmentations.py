"""Sum probabilities over all subword segmentations of each word, vectorized across words."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorehall.llm.batches import (
    offsets_to_parent_indices,
    run_offsets,
    flatten_strings,
)

# This byte never occurs in UTF-8, so no piece can match across a word boundary.
_WORD_END = 0xFF


class PieceTrie:
    """A trie of UTF-8 vocabulary pieces, with single-byte fallbacks so it covers any word."""

    def __init__(self, pieces: Iterable[str]):
        single_bytes = {bytes([byte]) for byte in range(_WORD_END)}
        self.pieces = sorted({piece.encode() for piece in pieces} | single_bytes)
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._children = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def find_all(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match in `_WORD_END`-terminated words."""
        start = np.arange(len(data), dtype=np.int32)
        node = np.zeros(len(data), np.int64)
        matches = []
        while len(start):
            node = (
                self._children.get_indexer(node * 256 + data[start + len(matches)]) + 1
            )
            start, node = start[node > 0], node[node > 0]
            piece_id = self._piece_at[node]
            match_start = start[piece_id >= 0]
            matches.append(
                (match_start, match_start + len(matches) + 1, piece_id[piece_id >= 0])
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are byte boundaries, and each piece match is an edge. A boundary that no piece spans is a
    cut point that every segmentation passes through, so a word's likelihood factorizes over the
    spans between cut points. All spans are processed together, so even a text without spaces takes
    only as many steps as its longest span has bytes.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        parts = (b" ", words.cast(pa.binary()), bytes([_WORD_END]))
        data, offsets = flatten_strings(pc.binary_join_element_wise(*parts, b""))
        start, end, self._piece = trie.find_all(data)
        n_positions = len(data) + 1
        coverage_delta = np.bincount(start + 1, minlength=n_positions) - np.bincount(
            end, minlength=n_positions
        )
        cuts = np.flatnonzero(np.cumsum(coverage_delta) == 0)
        self._word_starts = cuts.searchsorted(offsets[:-1])

        # Split each cut point into two nodes: the last of one span and the first of the next.
        bounds = cuts + np.arange(len(cuts))
        shift = offsets_to_parent_indices(cuts)[start]
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        self._stretch = offsets_to_parent_indices(bounds)
        self._start = start + shift
        self._end = end + shift

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalized over segmentations, with shape (n_words, n_models).

        Args:
            log_probs: Piece log-probabilities with shape (n_pieces, n_models).
        """
        span_log_probs = self._sweep(log_probs, self._first, self._start, self._end)[
            self._last
        ]
        return np.add.reduceat(span_log_probs, self._word_starts)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model, using forward-backward."""
        model = log_probs[:, None]
        forward = self._sweep(model, self._first, self._start, self._end)[:, 0]
        backward = self._sweep(model, self._last, self._end, self._start)[:, 0]
        span_idx = self._stretch[self._start]
        edge_log_probs = (
            forward[self._start] + log_probs[self._piece] + backward[self._end]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][span_idx])
        word_idx = offsets_to_parent_indices(
            np.append(self._word_starts, len(self._first))
        )[span_idx]
        return np.bincount(
            self._piece, posteriors * word_counts[word_idx], len(log_probs)
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        origin: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        """Compute each node's log-sum-exp over all paths from its span's origin, byte by byte."""
        n_nodes = len(self._stretch)
        distance = np.abs(np.arange(n_nodes) - origin[self._stretch])
        order = np.argsort(distance[target] * n_nodes + target, kind="stable")
        source = source[order]
        target = target[order]
        piece_id = self._piece[order]
        bounds = run_offsets(target)
        nodes = target[bounds[:-1]]
        log_sums = np.zeros((n_nodes, log_probs.shape[1]))
        for low, high in pairwise(run_offsets(distance[nodes]).tolist()):
            edges = slice(bounds[low], bounds[high])
            scores = log_sums.take(source[edges], 0) + log_probs.take(
                piece_id[edges], 0
            )
            log_sums[nodes[low:high]] = np.logaddexp.reduceat(
                scores, bounds[low:high] - edges.start
            )
        return log_sums
