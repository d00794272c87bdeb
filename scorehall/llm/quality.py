"""Filter out low-quality texts with a rule cascade that short-circuits on the first rejection.

Independent filters are cheapest when ordered by rejections per second (Hellerstein and Stonebraker,
1993). Rejection rate and cost both depend on the corpus, so they are profiled on a sample. Rule
order affects only the cost and which rule is reported, never which documents are kept. Each rule is
vectorised over a batch, and only the texts that pass go on to the next rule.

The default rules are based on Rae et al., "Scaling Language Models" (2021), excluding the
English-specific ones. They still assume a script that separates words with spaces.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from scorehall.llm.batches import (
    Batches,
    Words,
    make_arrow_udf,
    is_byte_in,
    map_batches,
    sanitize_text,
    run_offsets,
    slice_by_size,
    flatten_strings,
)
from scorehall.llm.frames import expand_struct
from scorehall.llm.hashing import GOLDEN_GAMMA, mix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Approximate bytes of text per batch, small enough for its arrays to fit in the CPU cache.
_BATCH_BYTES = 1 << 19


class Texts:
    """A batch of texts with per-text metric arrays that are computed lazily and cached.

    Words are delimited by ASCII whitespace.
    """

    def __init__(self, strings: pa.Array):
        self.strings = strings

    def __len__(self) -> int:
        return len(self.strings)

    def filter(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by `mask`, preserving any cached metrics."""
        filtered = Texts(self.strings.filter(mask))
        new_row = np.cumsum(mask) - 1
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(filtered, name, cached[mask])
            elif isinstance(cached, Words):
                word_mask = mask[cached.row]
                row = new_row[cached.row[word_mask]]
                code = cached.code[word_mask]
                setattr(filtered, name, Words(row, code, cached.distinct))
        return filtered

    @cached_property
    def words(self) -> Words:
        """The dictionary-encoded words, in order."""
        return _drop_blank_parts(pc.ascii_split_whitespace(self.strings))

    @cached_property
    def n_words(self) -> np.ndarray:
        """The number of words."""
        return self._per_text(self.words.row)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The total length of all words, in code points."""
        return self._sum_over_words(pc.utf8_length)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of characters that belong to `SYMBOLS`."""
        return self._count_bytes(SYMBOLS)

    @cached_property
    def n_digits(self) -> np.ndarray:
        """The number of ASCII digits."""
        return self._count_bytes(b"0123456789")

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """The number of words with uppercase but no lowercase ASCII letters."""
        return self._sum_over_words(pc.ascii_is_upper)

    @cached_property
    def n_top_word(self) -> np.ndarray:
        """The number of occurrences of the most frequent word."""
        max_counts = np.zeros(len(self), np.int64)
        np.maximum.at(max_counts, *_count_term_frequencies(self.words))
        return max_counts

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """The number of words that repeat the immediately preceding word."""
        return self._per_text(self.words.row[1:][np.diff(_keys(self.words)) == 0])

    @cached_property
    def lines(self) -> Words:
        """The non-blank lines, split on line feeds."""
        return _drop_blank_parts(pc.split_pattern(self.strings, "\n"))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return self._per_text(self.lines.row)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of lines that duplicate an earlier line."""
        return self.n_lines - self._per_text(_count_term_frequencies(self.lines)[0])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by duplicate n-grams of length `REPEAT_WINDOW`.

        Word hashes include the row index, so an n-gram spanning two texts matches no other.
        """
        hashes = mix64(_keys(self.words).view(np.uint64))
        ngram_hashes = np.zeros(max(len(hashes) - REPEAT_WINDOW + 1, 0), np.uint64)
        for offset in range(REPEAT_WINDOW):
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA
                + hashes[offset : offset + len(ngram_hashes)]
            )
        sorted_hashes = np.sort(ngram_hashes)
        duplicates = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        starts = np.flatnonzero(
            pc.is_in(ngram_hashes, duplicates).to_numpy(zero_copy_only=False)
        )
        gaps = np.diff(starts, append=len(hashes))
        return self._per_text(self.words.row[starts], np.minimum(gaps, REPEAT_WINDOW))

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self)).astype(np.int64)

    def _sum_over_words(self, metric_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        vocab_values = metric_fn(self.words.distinct).to_numpy(zero_copy_only=False)
        return self._per_text(self.words.row, vocab_values[self.words.code])

    def _count_bytes(self, byte_set: bytes) -> np.ndarray:
        data, offsets = flatten_strings(self.strings)
        return np.diff(np.flatnonzero(is_byte_in(data, byte_set)).searchsorted(offsets))


# Maps each rule name to a predicate that returns a boolean mask of rejected texts.
Rules = Mapping[str, Callable[[Texts], np.ndarray]]

DEFAULT_RULES: Rules = {
    "too_short": lambda texts: texts.n_words < 20,
    "repeated_passages": lambda texts: 100 * texts.n_repeat_words > 30 * texts.n_words,
    "repeated_lines": lambda texts: 2 * texts.n_dup_lines > texts.n_lines,
    "repeated_word": lambda texts: 100 * texts.n_top_word > 30 * texts.n_words,
    "stuttering": lambda texts: 100 * texts.n_stutters > 30 * texts.n_words,
    "many_symbols": lambda texts: 100 * texts.n_symbols > 25 * texts.n_words,
    "mostly_digits": lambda texts: 2 * texts.n_digits > texts.word_chars,
    "mostly_capitals": lambda texts: 2 * texts.n_capital_words > texts.n_words,
    "odd_word_length": lambda texts: (
        (texts.word_chars < 3 * texts.n_words) | (texts.word_chars > 12 * texts.n_words)
    ),
}


class RuleProfile(NamedTuple):
    """A rule's rejection rate and CPU time per text, measured on a sample."""

    name: str
    rejection_rate: float
    seconds: float


def profile_rules(
    docs: DataFrame, rules: Rules = DEFAULT_RULES, sample_size: int = 2_000
) -> list[RuleProfile]:
    """Profile each rule separately on about `sample_size` texts and sort by rejections per second.

    Rejection counts are smoothed by adding 0.5, so rules that reject nothing in the sample are
    sorted by cost. Ties, as on an empty table, preserve the input order.
    """

    def profile_batches(batches: Batches) -> Batches:
        for strings in (
            chunk for batch in batches for chunk in _split_into_batches(batch["text"])
        ):
            for name, rule in rules.items():
                start_time = time.thread_time()
                n_rejected = int(np.count_nonzero(rule(Texts(strings))))
                stats = (
                    name,
                    len(strings),
                    n_rejected,
                    time.thread_time() - start_time,
                )
                yield pa.record_batch(
                    [[x] for x in stats], ["name", "n", "rejected", "seconds"]
                )

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(sanitize_text("text").alias("text"))
    )
    batch_stats = map_batches(
        sample,
        profile_batches,
        "name string, n bigint, rejected bigint, seconds double",
    )
    totals = {
        name: stats for name, *stats in batch_stats.groupBy("name").sum().collect()
    }
    profiles = []
    for name in rules:
        n_texts, n_rejected, seconds = totals.get(name, (0, 0, 0.0))
        rate = (n_rejected + 0.5) / (n_texts + 1)
        profiles.append(RuleProfile(name, rate, seconds / max(n_texts, 1)))
    return sorted(
        profiles, key=lambda profile: profile.seconds / profile.rejection_rate
    )


def apply_rules(
    docs: DataFrame, rules: Rules, measures: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as `evaluate_quality`."""

    def evaluate_batch(strings: pa.Array) -> pa.Array:
        results = [
            _run_rule_cascade(Texts(chunk), rules, measures)
            for chunk in _split_into_batches(strings)
        ]
        return pa.concat_arrays(results)

    schema = (
        "".join(f"{name} bigint, " for name in measures)
        + "rejected_by string, kept boolean"
    )
    return expand_struct(
        docs,
        make_arrow_udf(docs.sparkSession, evaluate_batch, schema)(
            sanitize_text("text")
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Evaluate each row's full `text`, adding a `kept` flag and the `rejected_by` rule name.

    Null text is treated as empty, so it has no words and is too short. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the same names are overwritten. The
    documents are not shuffled.

    Args:
        docs: DataFrame with a `text` column.
        rules: Rules to apply, in any order.
        measures: Names of `Texts` metrics to add as columns. These are computed for every row.
        sample_size: Approximate number of texts sampled to order the rules.
    """
    order = [profile.name for profile in profile_rules(docs, rules, sample_size)]
    return apply_rules(docs, {name: rules[name] for name in order}, measures)


def filter_by_quality(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    evaluated = evaluate_quality(docs.select(struct("*").alias("row"), "text"), rules)
    return evaluated.filter("kept").select("row.*")


def _run_rule_cascade(
    texts: Texts, rules: Rules, measures: Sequence[str]
) -> pa.StructArray:
    """Return each text's `measures`, first failed rule (`rejected_by`) and `kept` flag."""
    columns = {name: getattr(texts, name) for name in measures}
    failed_rule = np.full(len(texts), len(rules))
    remaining_rows = np.arange(len(texts))
    for rule_idx, rule in enumerate(rules.values()):
        if len(texts) and (is_rejected := rule(texts)).any():
            failed_rule[remaining_rows[is_rejected]] = rule_idx
            texts, remaining_rows = (
                texts.filter(~is_rejected),
                remaining_rows[~is_rejected],
            )
    columns["rejected_by"] = pa.array([*rules, None], pa.string()).take(failed_rule)
    columns["kept"] = failed_rule == len(rules)
    return pa.record_batch(columns).to_struct_array()


def _split_into_batches(strings: pa.Array) -> list[pa.Array]:
    sizes = pc.binary_length(strings).to_numpy()
    return [strings[rows] for rows in slice_by_size(sizes, _BATCH_BYTES)] or [strings]


def _drop_blank_parts(parts: pa.Array) -> Words:
    """Dictionary-encode split texts, dropping empty and whitespace-only parts."""
    encoded = parts.flatten().dictionary_encode()
    row = pc.list_parent_indices(parts).to_numpy()
    code = encoded.indices.to_numpy()
    lengths = pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
    is_non_blank = (lengths > 0)[code]
    return Words(row[is_non_blank], code[is_non_blank], encoded.dictionary)


def _keys(words: Words) -> np.ndarray:
    """Pack each word's row index and dictionary code into one integer key."""
    return words.row << 32 | words.code


def _count_term_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term frequency of each distinct (text, word) pair."""
    keys = np.sort(_keys(words))
    offsets = run_offsets(keys)
    return keys[offsets[:-1]] >> 32, np.diff(offsets)
