"""Score toxicity with a linear classifier trained to be invariant to identity terms.

Some identity terms appear mostly in toxic training examples, so a standard classifier learns to
flag the terms themselves. Counterfactual logit pairing (Garg et al., 2019) swaps identity terms in
the labelled sentences and penalises the logit difference, shifting weight to the abusive language.

Features are hashed words and word prefixes. The prefixes act as stems that group inflected forms.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, xxhash64

from scorehall.llm.batches import (
    Batches,
    make_arrow_udf,
    split_letter_words,
    flatten_lists,
    map_batches,
    sanitize_text,
    to_lists,
)
from scorehall.llm.frames import broadcast_if_small
from scorehall.llm.hashing import hash_strings
from scorehall.llm.paired_logistic import Sparse, fit_paired_logistic, sigmoid
from scorehall.sources.scratch import job_scratch, materialize

# Neutral English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("straight", "gay", "lesbian", "bisexual", "queer", "heterosexual", "homosexual"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman"),
    ("men", "women"),
    ("white", "black", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "indonesian", "mexican"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "blind", "deaf"),
)

_STEM_LENGTH = 4
_SWAPS_PER_TEXT = 3
_SENTENCE_END = re.compile(r"[.!?\n]")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted linear classifier: feature hashes, their non-zero weights, and the bias."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        matrix = _feature_matrix(texts, self.features)
        logits = np.bincount(
            matrix.row, matrix.value * self.weights[matrix.column], len(texts)
        )
        return pa.array(sigmoid(logits + self.bias))


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term.lower(): [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._terms = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._whole_term = re.compile(rf"\b(?:{self._terms})\b")

    def mentions(self, texts: pa.Array) -> list[str]:
        """Return each text's sentences that contain an identity term, lowercased and joined."""
        passages = [""] * len(texts)
        if self._terms:
            lower = pc.utf8_lower(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(lower, self._terms)
            ).to_pylist():
                sentences = _SENTENCE_END.split(lower[row].as_py())
                passages[row] = ".".join(filter(self._whole_term.search, sentences))
        return passages

    def swap(self, passage: str, variant: int) -> str:
        """Replace each identity term, deterministically for a given `passage` and `variant`."""
        seed = zlib.crc32(passage.encode()) + variant

        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]] or [match[0]]
            return alternatives[seed % len(alternatives)]

        return self._whole_term.sub(replace_term, passage) if self._terms else passage


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    examples_per_label: int = 10_000,
    n_features: int = 4_096,
) -> ToxicityModel:
    """Fit a sparse logistic regression with a counterfactual logit pairing penalty.

    Sampling, feature selection and counterfactual generation run in Spark. Only the selected
    features of the sample are collected, so `examples_per_label` and `n_features` bound driver
    memory.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to
    toxic, null text is treated as empty, and texts are deduplicated within each label. With no
    training examples, every score is 0.5.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        labels: DataFrame with `doc_id` and `toxic` (0 or 1) columns.
        pairing_weight: Weight of the squared logit difference, relative to one example's loss.
        identity_terms: Groups of interchangeable identity terms.
        examples_per_label: Maximum number of documents per label, sampled by a hash of `doc_id`.
        n_features: Number of features to select, ranked by association with the label.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    with job_scratch(docs.sparkSession):
        doc_labels = materialize(doc_labels)
        examples = materialize(_sample_examples(docs, doc_labels, examples_per_label))
        n_labelled = _count_labels(doc_labels)
        n_sampled = _count_labels(examples)
        features = _select_features(examples, n_sampled, n_features)
        rows = _vectorize_examples(
            examples, features, IdentitySwapper(identity_terms)
        ).toArrow()

    rows = rows.sort_by([("key", "ascending"), ("toxic", "ascending")])
    labelled = rows.filter(rows["toxic"].is_valid())
    deltas = rows.filter(rows["toxic"].is_null())
    weights, bias = fit_paired_logistic(
        _rows_to_sparse(labelled),
        labelled["toxic"].to_numpy().astype(float),
        _rows_to_sparse(deltas),
        len(features),
        pairing_weight / _SWAPS_PER_TEXT,
    )
    # Sampling the classes at different rates shifts only the bias (King and Zeng, 2001).
    clean_rate, toxic_rate = np.minimum(
        examples_per_label / np.maximum(n_labelled, 1), 1
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero], weights[nonzero], bias + np.log(clean_rate / toxic_rate)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` for the full `text`, and `predicted` (1 if `score >= threshold`).

    Null or empty text is scored using only the bias. Duplicate rows are preserved, empty input
    gives empty output, and existing `score` and `predicted` columns are overwritten. No shuffle is
    required.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: model.score(texts), "double"
    )
    scored = docs.withColumn("score", score_udf(sanitize_text("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and feature indices of every word and stem, plus the feature hashes."""
    words = split_letter_words(texts)
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH).dictionary_encode()
    hashes = np.concatenate(
        [hash_strings(words.distinct), ~hash_strings(stems.dictionary)]
    )
    stem_ids = stems.indices.to_numpy()[words.code] + len(words.distinct)
    return (
        np.tile(words.row, 2),
        np.concatenate([words.code, stem_ids]),
        hashes.view(np.int64),
    )


def _feature_matrix(texts: pa.Array, features: pd.Index) -> Sparse:
    """Build a document-term matrix. Counts saturate below 1 to limit the effect of text length."""
    row_ids, feature_ids, hashes = _extract_features(texts)
    col_ids = features.get_indexer(hashes)[feature_ids]
    counts = Sparse.summing(row_ids[col_ids >= 0], col_ids[col_ids >= 0])
    return counts._replace(value=counts.value / (counts.value + 1))


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_label: int
) -> DataFrame:
    clean, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (False, True)
    )
    sampled_labels = broadcast_if_small(clean.union(toxic), 2 * max_per_label)
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = texts.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    return deduplicated.select("text", "toxic").distinct()


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(df.agg(count_if(~col("toxic")), count_if("toxic")).first(), float)


def _select_features(
    examples: DataFrame, label_counts: np.ndarray, n_features: int
) -> pd.Index:
    """Select the top features by chi-squared score, among those with document frequency above 1."""

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            row_ids, feature_ids, hashes = _extract_features(batch["text"])
            term_counts = Sparse.summing(row_ids, feature_ids)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[term_counts.row]
            n_texts = np.bincount(term_counts.column, minlength=len(hashes))
            n_toxic = np.bincount(term_counts.column[is_toxic], minlength=len(hashes))
            yield pa.record_batch({"feature": hashes, "n": n_texts, "n_toxic": n_toxic})

    total, n = float(label_counts.sum()), col("n")
    residual = col("n_toxic") - n * float(label_counts[1] / max(total, 1))
    counts = map_batches(
        examples, count_features, "feature bigint, n bigint, n_toxic bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    ranked = counts.where(n > 1).orderBy(
        desc(residual**2 / (n * (total + 1 - n))), "feature"
    )
    return pd.Index([row.feature for row in ranked.take(n_features)], np.int64)


def _vectorize_examples(
    examples: DataFrame, features: pd.Index, swapper: IdentitySwapper
) -> DataFrame:
    """Return a sparse row per example, plus unlabelled rows of counterfactual feature deltas."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            yield _sparse_to_batch(
                _feature_matrix(batch["text"], features), batch["key"], batch["toxic"]
            )
            passages = swapper.mentions(batch["text"])
            original = _feature_matrix(pa.array(passages), features)
            for variant in range(_SWAPS_PER_TEXT):
                swapped = pa.array(
                    [swapper.swap(passage, variant) for passage in passages]
                )
                delta = original.minus(_feature_matrix(swapped, features))
                delta_batch = _sparse_to_batch(
                    delta, batch["key"], pa.nulls(len(batch), pa.bool_())
                )
                yield delta_batch.take(np.unique(delta.row))

    schema = "key bigint, toxic boolean, columns array<int>, values array<float>"
    return map_batches(examples.withColumn("key", xxhash64("text")), encode, schema)


def _sparse_to_batch(matrix: Sparse, key: pa.Array, toxic: pa.Array) -> pa.RecordBatch:
    offsets = np.searchsorted(matrix.row, np.arange(len(key) + 1))
    columns = to_lists(matrix.column.astype(np.int32), offsets)
    values = to_lists(matrix.value.astype(np.float32), offsets)
    return pa.record_batch(
        {"key": key, "toxic": toxic, "columns": columns, "values": values}
    )


def _rows_to_sparse(rows: pa.Table) -> Sparse:
    (columns, offsets), (values, _) = flatten_lists(rows["columns"]), flatten_lists(
        rows["values"]
    )
    return Sparse(np.repeat(np.arange(len(rows)), np.diff(offsets)), columns, values)
