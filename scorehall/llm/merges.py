"""Vectorised byte-pair merging with dropout (Provilkov et al., "BPE-Dropout", 2020).

Each word has a queue of merge candidates: adjacent symbol pairs that form a vocabulary piece. They
are popped by priority, leftmost first on ties. A candidate is either merged, which creates new
candidates, or permanently dropped, depending on a hash of its key, position and pair.
"""

import heapq

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from scorehall.llm.hashing import mix64
from scorehall.llm.vocabularies import PieceVocabulary

# Sentinel for a position that was merged into the previous symbol, or that separates texts.
NO_SYMBOL = -1

_NO_CANDIDATE = np.iinfo(np.int32).max
# Repeatedly scanning a word for its best candidate takes quadratic time, so longer words use a heap.
_LONGEST_SCANNED_WORD = 48


class MergeRules:
    """All pairs of pieces that merge into another piece, with their merge priorities."""

    def __init__(self, vocabulary: PieceVocabulary):
        ids = vocabulary.ids
        self._size = vocabulary.size + 1
        merged_id_by_pair = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        _, priority = np.unique(np.negative(vocabulary.scores), return_inverse=True)
        self._pairs = pd.Index(list(merged_id_by_pair))
        self.merged = np.array(list(merged_id_by_pair.values()), np.int32)
        self.priority = np.append(priority[self.merged], _NO_CANDIDATE).astype(np.int32)

        bigrams = {(ids[a], ids[b]) for piece in ids for a, b in zip(piece, piece[1:])}
        alphabet, pairs = np.unique(sorted(bigrams), return_inverse=True)
        self._letter = np.zeros(self._size, np.int32)
        self._letter[alphabet] = np.arange(len(alphabet)) + 1
        self._may_join = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._may_join[pairs[:, 0] + 1, pairs[:, 1] + 1] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rule index for each symbol pair, or -1 where there is none."""
        return self._pairs.get_indexer(left.astype(np.int64) * self._size + right)

    def find_one(self, left: int, right: int) -> int:
        """Return the rule index for a single symbol pair, or -1 if there is none."""
        pair_key = int(left) * self._size + int(right)
        return self._pairs.get_loc(pair_key) if pair_key in self._pairs else -1

    def word_bounds(self, characters: np.ndarray) -> np.ndarray:
        """Return offsets between characters never adjacent in a piece. No merge crosses them."""
        codes = self._letter.take(characters)
        can_merge = self._may_join.take(codes[:-1] * len(self._may_join) + codes[1:])
        return np.flatnonzero(~can_merge) + 1


class MergeQueue:
    """Applies merges in place to a symbol array, which must begin and end with `NO_SYMBOL`.

    Args:
        rules: The merge rules to apply.
        symbols: A piece id per character or byte.
        keys: A random 64-bit key per position.
        dropout: The probability that a candidate is dropped.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self._rules = rules
        self._symbols = symbols
        self._keys = keys
        self._least_draw = round(dropout * 2**32)
        self._before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self._after = self._before + 2
        self._rule = rules.find(symbols[:-1], symbols[1:]).astype(np.int32)
        self._priority = rules.priority[self._rule]

    def run(self) -> None:
        """Process every word's merge candidates until none remain."""
        bounds = self._rules.word_bounds(self._symbols)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for length in np.unique(lengths[lengths > 1]).tolist():
            if length <= _LONGEST_SCANNED_WORD:
                self._run_in_step(starts[lengths == length], length)
            else:
                for start in starts[lengths == length].tolist():
                    self._run_with_heap(start, length)

    def _run_in_step(self, starts: np.ndarray, length: int) -> None:
        """Process equal-length words together, popping each word's best candidate per iteration."""
        priority_windows = sliding_window_view(self._priority, length - 1)
        while len(starts):
            best_pos = starts + priority_windows[starts].argmin(axis=1)
            has_candidate = self._priority[best_pos] != _NO_CANDIDATE
            starts = starts[has_candidate]
            best_pos = best_pos[has_candidate]
            self._priority[best_pos] = _NO_CANDIDATE
            changed = np.concatenate(self._merge(best_pos[self._survives(best_pos)]))
            rule = self._rules.find(
                self._symbols[changed], self._symbols[self._after[changed]]
            )
            self._rule[changed], self._priority[changed] = (
                rule,
                self._rules.priority[rule],
            )

    def _run_with_heap(self, start: int, length: int) -> None:
        priorities = self._priority[start : start + length].tolist()
        heap = sorted(zip(priorities, range(start, start + length)))
        while heap[0][0] != _NO_CANDIDATE:
            priority, best_pos = heapq.heappop(heap)
            if priority != self._priority[best_pos]:
                continue
            self._priority[best_pos] = _NO_CANDIDATE
            for changed in (
                self._merge(best_pos) if self._survives([best_pos])[0] else ()
            ):
                left = self._symbols[changed]
                right = self._symbols[self._after[changed]]
                rule = self._rules.find_one(left, right)
                self._rule[changed], self._priority[changed] = (
                    rule,
                    self._rules.priority[rule],
                )
                heapq.heappush(heap, (int(self._priority[changed]), int(changed)))

    def _survives(self, left: np.ndarray) -> np.ndarray:
        hashes = mix64(
            self._keys[self._after[left]] + self._rule[left].astype(np.uint64)
        )
        return hashes >> 32 >= self._least_draw

    def _merge(self, left: np.ndarray | int) -> tuple:
        """Merge the candidates at `left`, and return the positions whose candidates change."""
        right = self._after[left]
        self._symbols[left] = self._rules.merged[self._rule[left]]
        self._symbols[right], self._priority[right] = NO_SYMBOL, _NO_CANDIDATE
        next_pos = self._after[right]
        self._after[left], self._before[next_pos] = next_pos, left
        return self._before[left], left
