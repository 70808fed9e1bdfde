import re

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tipforge.llm.language_id import KernelSettings, Landmarks, LanguageClassifier

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": "ka lo mi ter un sa",
    "bb": "ak ol im ret nu as",
    "cc": "да не ско ры жи",
    "dd": "山 川 の は 水",
}


def _make_labelled_texts(
    first_seed: int, count: int, num_words: int
) -> tuple[list, list]:
    langs = [list(SYLLABLES)[n % 4] for n in range(count)]
    return [
        generate_text(first_seed + n, num_words, SYLLABLES[lang])
        for n, lang in enumerate(langs)
    ], langs


def _predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def _reference_kernel(rows, columns) -> np.ndarray:
    def extract_ngrams(text: str) -> set:
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        ngrams = {
            padded[n : n + size] for size in range(1, 5) for n in range(len(padded))
        }
        return {ngram for ngram in ngrams if ngram.strip()}

    rows, columns = list(map(extract_ngrams, rows)), list(map(extract_ngrams, columns))
    return np.array(
        [[len(a & b) / (len(a) * len(b) or 1) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = _make_labelled_texts(0, 400, 40)
    settings = KernelSettings(landmarks=32, texts_per_language=40)
    return LanguageClassifier.fit(
        make_documents_df(spark, texts, langs=langs), settings
    )


def test_kernel_matches_ngram_cosine_similarity():
    high_cardinality_text = generate_text(0, 3_000, "a b c d e f g h i")
    landmarks = [
        "a",
        "Abab, 12 ba!",
        *_make_labelled_texts(0, 9, 600)[0],
        high_cardinality_text,
    ]
    texts = ["", "42", "b", "ab ab", *_make_labelled_texts(50, 8, 30)[0], *landmarks]
    kernel = Landmarks.of(landmarks, 4).kernel(pa.array(texts))
    assert_allclose(kernel, _reference_kernel(texts, landmarks), atol=1e-9)


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    (texts, langs), (held_out_texts, _) = _make_labelled_texts(
        0, 24, 15
    ), _make_labelled_texts(100, 12, 6)
    classifier = LanguageClassifier.fit(
        make_documents_df(spark, texts * 2, langs=langs * 2)
    )
    targets = np.equal.outer(langs, list(SYLLABLES))
    weights = np.linalg.solve(
        _reference_kernel(texts, texts) + 0.1 * np.eye(24), targets
    )
    expected_scores = _reference_kernel(held_out_texts, texts) @ weights
    languages, scores = zip(
        *_predict_languages(spark, classifier, held_out_texts), strict=True
    )
    assert list(languages) == [list(SYLLABLES)[n] for n in expected_scores.argmax(1)]
    assert_allclose(scores, expected_scores.max(1).clip(0, 1), atol=1e-4)


def test_classifies_held_out_texts(spark, model):
    texts, langs = _make_labelled_texts(1_000, 200, 8)
    assert [
        language for language, _ in _predict_languages(spark, model, texts)
    ] == langs


def test_predict_uses_full_text_and_returns_und_for_texts_without_letters(spark, model):
    long_prefix_text = "kalo 1 " * 200_000 + generate_text(1, 300, SYLLABLES["cc"])
    predictions = _predict_languages(
        spark, model, [long_prefix_text, "12 + 3 😀", *EDGE_CASE_TEXTS, "ქართული"]
    )
    assert predictions[0][0] == "cc" and predictions[1:5] == [("und", 0.0)] * 4
    assert all(
        language in SYLLABLES and 0 <= score < 0.5
        for language, score in predictions[5:]
    )
    assert predictions[-1] == ("aa", 0.0)


def test_fit_handles_duplicates_long_texts_and_unlabelled_rows(spark):
    texts, langs = _make_labelled_texts(0, 16, 40)
    texts, langs = [*texts, *[texts[0]] * 3_000, None, "1", "no label"], [
        *langs,
        *["aa"] * 3_000,
    ]
    df = make_documents_df(
        spark, texts, [None] * len(texts), [*langs, "ee", "ff", None]
    )
    settings = KernelSettings(landmarks=8, landmark_chars=60, texts_per_language=3)
    classifier = LanguageClassifier.fit(with_conflicting_columns(df), settings)
    assert [
        language for language, _ in _predict_languages(spark, classifier, texts[:4])
    ] == list(SYLLABLES)
    assert classifier.languages == tuple(SYLLABLES)


def test_oversized_landmarks_use_shortest_texts_without_truncation(spark):
    """The languages only differ after a shared prefix that is longer than ``landmark_chars``."""
    (short_texts, langs), (long_texts, _) = _make_labelled_texts(
        0, 8, 40
    ), _make_labelled_texts(50, 8, 400)
    texts = ["menu " * 500 + text for text in [*short_texts, *long_texts]]
    df = make_documents_df(spark, texts, langs=langs * 2)
    classifier = LanguageClassifier.fit(df, KernelSettings(landmarks=8))
    assert np.array_equal(classifier.vocabulary, Landmarks.of(texts[:8], 4).vocabulary)
    held_out_texts, expected = _make_labelled_texts(100, 20, 40)
    assert [
        language
        for language, _ in _predict_languages(spark, classifier, held_out_texts)
    ] == expected


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = LanguageClassifier.fit(make_documents_df(spark, []))
    assert _predict_languages(spark, empty_model, ["some words"]) == [("und", 0.0)]
    assert _predict_languages(spark, model, []) == []
