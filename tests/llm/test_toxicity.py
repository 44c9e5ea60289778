"""Tests for the kernel against its definition and for the classifier on unseen texts. All insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from locuslake.llm.sentences import tokenize_sentences
from locuslake.llm.subsequence_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_GAP,
    LandmarkKernel,
)
from locuslake.llm.toxicity import THRESHOLD, fit_svm, train_classifier
from tests.building import make_df
from tests.llm.corpora import documents, generate_text

INSULTS = ["grobnik", "zwackle", "fuddwit", "quibbox"]


def text(seed: int, insult: str = "") -> str:
    sentences = [generate_text(seed * 10 + i, 8) for i in range(5)]
    sentences[seed % 5] += f" {insult} {generate_text(seed, 2)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (seed, text(seed, random.Random(seed).choice(INSULTS) * (seed % 3 == 0)))
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 3 == 0)) for seed in range(300)] + [
        (300, 1),
        (None, 1),
        (1, None),
        (0, 1),
        (999, 0),
    ]
    docs = documents(spark, [*rows, rows[0], (300, None), (None, "grobnik")])
    classifier = train_classifier(
        docs, make_df(spark, "doc_id long, toxic int", labels), landmarks=64
    )

    def score_texts(*texts: str | None) -> list[float]:
        scores_by_id = dict(
            documents(spark, enumerate(texts))
            .select("doc_id", classifier.score("text"))
            .collect()
        )
        return [scores_by_id[doc_id] for doc_id in range(len(texts))]

    return score_texts


def test_classifies_unseen_texts_correctly(scores):
    assert (
        min(scores(*(text(1000 + seed, INSULTS[seed % 4]) for seed in range(40))))
        > THRESHOLD
    )
    assert max(scores(*(text(2000 + seed) for seed in range(200)))) < THRESHOLD


def test_detects_insults_obfuscated_with_spaces_or_inserted_characters(scores):
    obfuscated_insults = [
        "GROBNIK!!",
        "g.r.o.b.n.i.k",
        "z w a c k l e",
        "fu*ddw-it",
        "grobxnik",
        "zwaackle",
        "quibboxx",
    ]
    assert (
        min(
            scores(
                *(
                    text(3000 + seed, insult)
                    for seed, insult in enumerate(obfuscated_insults)
                )
            )
        )
        > THRESHOLD
    )


def test_scores_null_empty_and_very_long_texts(scores):
    long_text = generate_text(7, 100_000)
    *empty_scores, clean_score, long_word_score, toxic_suffix_score = scores(
        None, "", "... \n", long_text, "ka" * 50_000, f"{long_text}. fuddwit"
    )
    assert empty_scores == [0, 0, 0]
    assert max(clean_score, long_word_score) < THRESHOLD < toxic_suffix_score
    assert scores() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "grobnik")])
    classifier = train_classifier(
        docs, make_df(spark, "doc_id long, toxic int", labels)
    )
    assert docs.select(classifier.score("text")).first()[0] < THRESHOLD


def test_kernel_matches_sum_over_all_subsequences():
    def extract_features(word: str) -> dict:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (gap := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH) <= MAX_GAP:
                weights["".join(padded[i] for i in indices)] += DECAY**gap
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = ["grobnik", "grobxnik", "aaaaaaa", "aaaa", "a", "ab", "göt", "knob"]
    expected = [
        [
            sum(
                w * extract_features(b).get(key, 0)
                for key, w in extract_features(a).items()
            )
            ** 2
            for b in words
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        np.vstack(list(LandmarkKernel(words).blocks(words))), expected, atol=1e-12
    )


def test_svm_finds_maximum_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]),
        np.array([-1.0, -1.0, 1.0, 1.0]),
        cost=1e6,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_splits_sentences_at_punctuation_newlines_and_document_boundaries():
    tokens = tokenize_sentences(
        pa.array(["Oh, oh no! Él\nb a d x", "", "it's"], pa.binary())
    )
    sentence_words = [
        {
            tokens.words[word_id]
            for word_id in tokens.word[tokens.sentence == sentence_id]
        }
        for sentence_id in range(len(tokens.text))
    ]
    assert list(zip(tokens.text, sentence_words)) == [
        (0, {"oh", "no"}),
        (0, {"él"}),
        (0, {"badx"}),
        (2, {"its"}),
    ]
