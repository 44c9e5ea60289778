"""Tests for language identification on unseen texts and for training data sampling."""

from collections import Counter

import pytest

from locuslake.llm.language_id import (
    MAX_NGRAM_LENGTH,
    MIN_SCORE,
    filter_by_language_score,
    ngram_spectrum,
    train_identifier,
)
from locuslake.llm.training import sample_labelled_texts
from tests.building import collect_multiset
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_pass_through,
    documents,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (seed, generate_text(seed, 60, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
    for seed in range(90)
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (90, None, "xx"),
    (91, "123", "yy"),
    (92, "kalo", None),
    (None, "kalo", "zz"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(documents(spark, TRAINING_ROWS, ["lang"]), landmarks=60)


def predict_languages(spark, identifier, texts: list) -> list[tuple]:
    predictions = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", identifier.predict("text"))
        .collect()
    )
    return [tuple(predictions[doc_id]) for doc_id in range(len(texts))]


def test_predicts_language_of_unseen_texts_of_any_length(spark, identifier):
    cases = [
        (language, n_words)
        for language in LANGUAGES
        for n_words in (3, 20, 300, 30_000)
    ]
    predictions = predict_languages(
        spark,
        identifier,
        [
            generate_text(500 + n_words, n_words, language).title()
            for language, n_words in cases
        ],
    )
    assert [language for language, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(MIN_SCORE < score <= 1 for _, score in predictions)
    assert identifier.languages == tuple(LANGUAGES)


def test_long_texts_are_not_truncated(spark, identifier):
    [(language, _)] = predict_languages(
        spark, identifier, ["kalo " * 50_000 + generate_text(1, 200, "cc")]
    )
    assert language == "cc"


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        predict_languages(spark, identifier, [None, "", " \n", "12 ² _ ?!"])
        == [("und", 0.0)] * 4
    )
    assert predict_languages(spark, identifier, []) == []
    assert predict_languages(
        spark, train_identifier(documents(spark, [], ["lang"])), ["kalo"]
    ) == [("und", 0.0)]


def test_filter_keeps_only_known_languages(spark, identifier):
    docs = documents(
        spark,
        [(1, generate_text(700, 30))] * 2
        + [(None, generate_text(701, 30, "bb")), (2, None), (3, "αβγ δεζ ηθι")],
    )
    filtered_df = filter_by_language_score(docs, identifier)
    assert collect_multiset(filtered_df, "doc_id") == Counter([1, 1, None])
    assert_columns_pass_through(filtered_df, docs)


def test_spectrum_contains_each_distinct_ngram_once():
    padded = " abab cé "
    ngrams = {
        padded[offset : offset + size]
        for size in range(1, MAX_NGRAM_LENGTH + 1)
        for offset in range(len(padded) - size + 1)
    }
    assert len(ngram_spectrum("ABab,cÉ")) == len(ngrams)


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id:050}", "rare" if doc_id < 5 else "common")
            for doc_id in range(500)
        ],
        ["label"],
    )
    texts, labels = sample_labelled_texts(docs, docs, max_rows=100, max_bytes=2000)
    assert Counter(labels) == {"rare": 5, "common": 20}
    assert sample_labelled_texts(
        docs.repartition(7), docs.coalesce(1), max_rows=100, max_bytes=2000
    ) == (texts, labels)
