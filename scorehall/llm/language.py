"""Language identification with unigram models marginalised over all segmentations of a text.

Each language has its own probability distribution over the pieces of one fixed public vocabulary.
A text's likelihood is summed over all segmentations, so a language isn't penalised because the
vocabulary's default segmentation was tuned for another one. Pieces never cross word boundaries, so
the likelihood factorises over words and is computed once per distinct word in a batch.

Case, digits and punctuation say little about a language and are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from scorehall.llm.batches import (
    Batches,
    Words,
    make_arrow_udf,
    iter_groups,
    split_letter_words,
    map_batches,
    sanitize_text,
    slice_by_size,
)
from scorehall.llm.frames import broadcast_if_small, expand_struct
from scorehall.llm.segmentations import Lattice, PieceTrie
from scorehall.llm.vocabularies import load_piece_vocabulary
from scorehall.sources.scratch import job_scratch, materialize

UNDETERMINED = "und"

# Probability mass spread uniformly over the vocabulary, to cover pieces unseen in a language.
_SMOOTHING = 1e-3
# Number of languages scored per block. Each needs a dense log probability for every piece.
_BLOCK_LANGUAGES = 32
# Maximum cells (one per byte and language) in a lattice, unless a single word needs more.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class PieceProbabilities:
    """Sparse piece probabilities per language. Unseen pieces are zero before smoothing.

    `cells` holds sorted flat indices, computed as `language * n_pieces + piece`.
    """

    n_pieces: int
    cells: np.ndarray
    shares: np.ndarray
    smoothing: float = _SMOOTHING

    def log_probs(self, first: int, n_languages: int) -> np.ndarray:
        """Return smoothed log probabilities (pieces x languages), starting at language `first`."""
        cell_range = first * self.n_pieces, (first + n_languages) * self.n_pieces
        block = slice(*self.cells.searchsorted(cell_range))
        min_prob = self.smoothing / self.n_pieces
        language, piece = np.divmod(self.cells[block] - cell_range[0], self.n_pieces)
        table = np.full((self.n_pieces, n_languages), np.log(min_prob))
        table[piece, language] = np.log(
            (1 - self.smoothing) * self.shares[block] + min_prob
        )
        return table


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and piece probabilities for any number of languages."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: PieceProbabilities
    trie: PieceTrie

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            best_idx[has_letter], score[has_letter] = self._likeliest(
                texts.filter(has_letter)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _likeliest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best language index and posterior via a blockwise online softmax."""
        words = split_letter_words(texts)
        best_idx = 0
        running_max = -np.inf
        sum_exp = 0
        for first in range(0, len(self.languages), _BLOCK_LANGUAGES):
            log_joint = self._evidence(words, len(texts), first)
            new_max = np.maximum(running_max, log_joint.max(axis=1))
            best_idx = np.where(
                new_max > running_max, first + log_joint.argmax(axis=1), best_idx
            )
            sum_exp = sum_exp * np.exp(running_max - new_max) + np.exp(
                log_joint - new_max[:, None]
            ).sum(axis=1)
            running_max = new_max
        return best_idx, 1 / sum_exp

    def _evidence(self, words: Words, n_texts: int, first: int) -> np.ndarray:
        """Return log prior plus log likelihood (texts x languages) for one block of languages."""
        log_priors = self.log_priors[first : first + _BLOCK_LANGUAGES]
        log_probs = self.pieces.log_probs(first, len(log_priors))
        lattices = _iter_lattices(self.trie, words.distinct, len(log_priors))
        word_scores = np.concatenate(
            [lattice.log_likelihoods(log_probs) for _, lattice in lattices]
        )
        text_scores = [
            np.bincount(words.row, column[words.code], n_texts)
            for column in word_scores.T
        ]
        return np.column_stack(text_scores) + log_priors


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation maximisation (EM).

    Word counts per language are computed once. Each iteration then runs the forward-backward
    algorithm over that table and collects only the expected piece counts to the driver. Any number
    of languages is supported, as the model stores only the pieces observed in each.

    Args:
        labelled_docs: Rows of `doc_id`, `text` and `lang`. Rows with a null text or language are
            ignored, and duplicates are counted. Empty input gives a model with no languages.
        vocabulary_path: Path to a SentencePiece model. Only its pieces are used.
        docs_per_language: Approximate cap on training documents per language, sampled by a hash
            of `doc_id`. Language priors are computed before sampling.
        iterations: Number of EM iterations, starting from a uniform distribution.
    """
    is_valid = col("lang").isNotNull() & col("text").isNotNull()
    valid_docs = labelled_docs.filter(is_valid).select(
        "doc_id", "text", col("lang").cast("string")
    )
    label_counts = valid_docs.groupBy("lang").count().toArrow().sort_by("lang")
    languages = label_counts["lang"].to_pylist()
    doc_counts = label_counts["count"].to_numpy()
    trie = PieceTrie(load_piece_vocabulary(vocabulary_path).ids)
    piece_probs = PieceProbabilities(
        len(trie.pieces), np.zeros(0, np.int64), np.zeros(0), smoothing=1
    )

    if languages:
        spark = labelled_docs.sparkSession
        language_ids = pa.array(range(len(languages)), pa.int32())
        language_lookup = spark.createDataFrame(
            label_counts.append_column("language", language_ids)
        )
        indexed_docs = valid_docs.join(
            broadcast_if_small(language_lookup, len(languages)), "lang"
        )
        sample = indexed_docs.filter(
            pmod(xxhash64("doc_id"), "count") < docs_per_language
        )
        with job_scratch(spark):
            texts = sample.select("language", sanitize_text("text").alias("text"))
            word_counts = materialize(
                _count_words(texts).sortWithinPartitions("language")
            )
            for _ in range(iterations):
                piece_probs = _run_em_step(word_counts, trie, piece_probs)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), piece_probs, trie
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` to each row, based only on its full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in sort order. Duplicate rows are preserved, empty
    input gives empty output, and existing output columns are overwritten. Does not shuffle.
    """
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: model.predict(texts),
        "lang_pred string, score double",
    )
    return expand_struct(docs, predict_udf(sanitize_text("text")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose identified language scores at least `min_score`, unchanged.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _count_words(sample: DataFrame) -> DataFrame:
    def count_batch_words(batches: Batches) -> Batches:
        for language, docs in _group_by_language(batches):
            words = split_letter_words(docs["text"])
            counts = np.bincount(words.code, minlength=len(words.distinct))
            language_ids = np.full(len(counts), language, np.int32)
            yield pa.record_batch(
                {"language": language_ids, "word": words.distinct, "n": counts}
            )

    partial_counts = map_batches(
        sample, count_batch_words, "language int, word string, n bigint"
    ).filter("n > 0")
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, piece_probs: PieceProbabilities
) -> PieceProbabilities:
    n_pieces = piece_probs.n_pieces

    def compute_expected_counts(batches: Batches) -> Batches:
        for language, groups in groupby(_group_by_language(batches), itemgetter(0)):
            log_probs = piece_probs.log_probs(language, 1)[:, 0]
            expected_counts = np.zeros(n_pieces)
            for _, rows in groups:
                for word_slice, lattice in _iter_lattices(trie, rows["word"], 1):
                    expected_counts += lattice.expected_counts(
                        log_probs, rows["n"].to_numpy()[word_slice]
                    )
            piece_ids = np.flatnonzero(expected_counts)
            yield pa.record_batch(
                {
                    "cell": language * n_pieces + piece_ids,
                    "uses": expected_counts[piece_ids],
                }
            )

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "cell bigint, uses double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("cell")
    )
    cells = totals["cell"].to_numpy()
    counts = totals["uses"].to_numpy()
    language_totals = np.maximum(np.bincount(cells // n_pieces, counts), 1)
    return PieceProbabilities(
        n_pieces, cells, counts / language_totals[cells // n_pieces]
    )


def _group_by_language(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for rows in iter_groups([batch.sort_by("language")], "language"):
            yield rows["language"][0].as_py(), rows


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    """Split `words` into chunks of bounded size and yield each chunk's slice and lattice."""
    cells_per_word = (
        pc.binary_length(words).to_numpy().astype(np.int64) + 2
    ) * n_models
    for word_slice in slice_by_size(cells_per_word, _LATTICE_CELLS):
        yield word_slice, Lattice(trie, words[word_slice])
