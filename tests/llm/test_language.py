"""Test language identification against brute-force segmentation and held-out labels."""

import re

import numpy as np
import pyarrow as pa
import pytest

from scorehall.llm import language
from scorehall.llm.queries import document_languages
from scorehall.llm.segmentations import Lattice, PieceTrie
from scorehall.llm.vocabularies import load_piece_vocabulary
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    prose,
    read_sample,
)

TRIE = PieceTrie([" a", "ab", "aba", "ba", " abab", "é", "bé", "aa"])
WORDS = ["abab", "a", "", "abéba", "aaaaaaa", "zé"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)), 3).T


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 5
    texts = [prose(seed, language=lang) for seed, lang in enumerate(langs)]
    train_df = create_docs_df(
        spark, [*texts, None, "unlabelled", ""], None, [*langs, "xx", None, "en"]
    )
    return language.fit_language_model(train_df)


def test_forward_algorithm_matches_sum_over_all_segmentations(probabilities):
    expected = [
        sum(
            probabilities[pieces].prod(axis=0)
            for pieces in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    actual = Lattice(TRIE, pa.array(WORDS)).log_likelihoods(np.log(probabilities))
    np.testing.assert_allclose(actual, np.log(expected))


@pytest.mark.parametrize("letters, length", [("abéz", 50_000), ("a", 5_000)])
def test_long_word_likelihood_matches_reference_forward_algorithm(
    probabilities, letters, length
):
    word = "".join(np.random.default_rng(3).choice(list(letters), length))
    data = f" {word}".encode()
    log_probs = dict(zip(TRIE.pieces, np.log(probabilities)))
    max_piece_len = max(map(len, TRIE.pieces))
    log_alpha = [np.zeros(probabilities.shape[1])]
    for end in range(1, len(data) + 1):
        starts = (
            i
            for i in range(max(end - max_piece_len, 0), end)
            if data[i:end] in log_probs
        )
        log_alpha.append(
            np.logaddexp.reduce([log_alpha[i] + log_probs[data[i:end]] for i in starts])
        )
    actual = Lattice(TRIE, pa.array(["ab", word, ""])).log_likelihoods(
        np.log(probabilities)
    )
    np.testing.assert_allclose(actual[1], log_alpha[-1])


def test_expected_counts_weight_segmentations_by_posterior(probabilities):
    piece_probs = probabilities[:, 0]
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(piece_probs))
    for word, count in zip(WORDS, counts):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for pieces in segmentations:
            posterior = piece_probs[pieces].prod() / sum(
                piece_probs[seg].prod() for seg in segmentations
            )
            np.add.at(expected, pieces, count * posterior)
    actual = Lattice(TRIE, pa.array(WORDS)).expected_counts(np.log(piece_probs), counts)
    np.testing.assert_allclose(actual, expected)


def test_language_and_score_match_brute_force_posterior(spark, monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_LANGUAGES", 2)
    rng = np.random.default_rng(2)
    n_pieces = len(TRIE.pieces)
    piece_probs = rng.dirichlet(np.ones(n_pieces), 5)
    priors = rng.dirichlet(np.ones(5))
    pieces = language.PieceProbabilities(
        n_pieces, np.arange(piece_probs.size), piece_probs.ravel(), smoothing=0.1
    )
    model = language.LanguageModel(list("vwxyz"), np.log(priors), pieces, TRIE)
    texts = ["abab", "Ab, ba 7 ab!", "zé abéba", "aaaaaaa a", "b", "q-a"]
    docs_df = create_docs_df(spark, texts).withColumnRenamed("lang", "lang_pred")
    actual = collect_sorted_rows(
        language.identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    smoothed = 0.9 * piece_probs.T + 0.1 / n_pieces
    for (_, lang, score), text in zip(actual, texts, strict=True):
        joint = priors.copy()
        for word in re.findall("[a-zé]+", text.lower()):
            joint *= sum(
                smoothed[seg].prod(axis=0)
                for seg in enumerate_segmentations(f" {word}".encode())
            )
        assert (lang, score) == (
            "vwxyz"[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_distinguishes_two_thousand_languages(spark):
    # Each synthetic language consists of a single vocabulary word.
    words = [
        piece
        for piece in load_piece_vocabulary().ids
        if re.fullmatch(" [a-z]{6,}", piece)
    ][:2000]
    docs_df = create_docs_df(spark, [word * 3 for word in words], None, words)
    model = language.fit_language_model(docs_df, iterations=1)
    assert len(model.languages) == 2000 and len(model.pieces.cells) < 2000 * 40
    predictions_df = language.identify_languages(
        docs_df.where("doc_id % 20 = 0"), model
    )
    assert predictions_df.where("lang = lang_pred").count() == 100


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = read_sample(sample_dir, "documents")
    predictions = document_languages(spark, sample_dir).toPandas().merge(labels)
    assert len(predictions) == len(labels)
    assert 0.25 < predictions.held_out.mean() < 0.42
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = EDGE_CASE_TEXTS * 2
    predictions_df = language.identify_languages(create_docs_df(spark, texts), model)
    assert model.languages == sorted(SYLLABLES)
    for doc_id, lang, score in collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score"
    ):
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert lang in SYLLABLES and 1 / 3 - 1e-9 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert predictions_df.count() == len(texts)


def test_long_text_is_not_truncated(spark, model):
    text = f"{prose(1, 50_000, 'en')} {prose(2, 150_000, 'es')}"
    predictions_df = language.identify_languages(create_docs_df(spark, [text]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("es",)]


def test_ties_resolve_to_first_language_and_are_filtered_out(spark):
    docs_df = create_docs_df(spark, ["same words"] * 2, None, ["b", "a"])
    tied_model = language.fit_language_model(docs_df, iterations=0)
    predictions_df = language.identify_languages(docs_df, tied_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2
    assert language.filter_by_language_score(docs_df, tied_model).isEmpty()


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs_df = create_docs_df(spark, [prose(9), "42", None], [None, 1, 2])
    assert language.filter_by_language_score(docs_df, model).collect() == docs_df.take(
        1
    )


def test_training_and_inference_handle_empty_input(spark, model):
    empty_df = create_docs_df(spark, [])
    empty_model = language.fit_language_model(empty_df)
    predictions_df = language.identify_languages(
        create_docs_df(spark, ["word"]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert language.identify_languages(empty_df, model).collect() == []


def test_filter_with_empty_model_drops_only_texts_without_letters(spark):
    docs_df = create_docs_df(spark, ["é", "42", None])
    empty_model = language.fit_language_model(docs_df.limit(0))
    assert language.filter_by_language_score(
        docs_df, empty_model
    ).collect() == docs_df.take(1)
