"""Test class-based language model scores against reference counts, and that exchange steps maximise likelihood."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from locuslake.llm.class_lm import ClassLanguageModel
from locuslake.llm.word_classes import best_class, log_likelihood
from tests.llm.corpora import documents

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "eats", "hides"],
]
END_TOKEN = None


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


TRAINING_ROWS = [(doc_id, generate_sentences(doc_id, 8)) for doc_id in range(30)] + [
    (30, None),
    (31, ""),
    (32, "Rare\x0bÉ"),
] * 2
SCORING_ROWS = [
    (1, generate_sentences(99, 20)),
    (2, " ".join(reversed(generate_sentences(99, 20).split()))),
    (3, None),
    (4, " \n"),
]
SCORING_ROWS += [
    (5, "THE unseen RARE é"),
    (5, "THE unseen RARE é"),
    (None, "a cat"),
    (6, generate_sentences(98, 30_000)),
]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    return ClassLanguageModel.train(
        documents(spark, TRAINING_ROWS), classes=5, rounds=8
    )


def get_word_class(model: ClassLanguageModel, word: bytes | None) -> int:
    return (
        0
        if word is END_TOKEN
        else model.classes[model.units.of(pa.array([word], pa.binary()))[0]]
    )


def test_words_with_different_contexts_get_different_classes(model):
    class_sets = [
        {get_word_class(model, word.encode()) for word in words}
        for words in WORD_CLASSES
    ]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))


@pytest.mark.parametrize("cached_words", [2, 1000])
def test_scores_match_reference_implementation(spark, model, cached_words):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    vocabulary = {
        token for _, text in TRAINING_ROWS + SCORING_ROWS for token in tokens(text)
    }
    classes = {word: get_word_class(model, word) for word in vocabulary}
    class_bigrams = Counter(
        (classes[a], classes[b])
        for _, text in TRAINING_ROWS
        for a, b in pairwise([END_TOKEN, *tokens(text)])
    )
    class_counts = Counter(map(classes.get, counts.elements()))
    class_vocab_sizes = Counter(map(classes.get, counts))

    def bigram_probability(previous_word: bytes | None, word: bytes | None) -> float:
        a, b = classes[previous_word], classes[word]
        transition = (
            class_bigrams[a, b] + 5 * (class_counts[b] + 1) / (counts.total() + 5)
        ) / (class_counts[a] + 5)
        return transition * (
            1
            if word is END_TOKEN
            else (counts[word] + 1) / (class_counts[b] + class_vocab_sizes[b] + 1)
        )

    rows = model.score(documents(spark, SCORING_ROWS), cached_words).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in SCORING_ROWS
    )
    for row in rows:
        doc_tokens = tokens(dict(SCORING_ROWS)[row.doc_id])
        base_score = sum(
            math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word in doc_tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *doc_tokens])
        )
        num_known_tokens = sum(word in counts for word in doc_tokens)
        assert row[1:6] == pytest.approx(
            (len(doc_tokens), num_known_tokens, counts.total(), base_score, score)
        )
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[1].score > rows_by_id[1].base_score > rows_by_id[2].score


def test_best_class_maximises_likelihood():
    rng = np.random.default_rng(0)
    unit_ids = rng.integers(0, 12, 300)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (unit_ids, np.roll(unit_ids, 1)), 1)
    assignments = np.eye(4)[[0, *rng.integers(1, 4, 11)]]
    for unit in range(1, 12):
        other_assignments = assignments * (np.arange(12) != unit)[:, None]
        candidates = [
            other_assignments + np.outer(np.eye(12)[unit], np.eye(4)[target])
            for target in range(4)
        ]
        likelihoods = [
            log_likelihood(candidate.T @ bigrams @ candidate)
            for candidate in candidates
        ]
        context_counts = (
            bigrams[:, unit] @ other_assignments,
            bigrams[unit] @ other_assignments,
            bigrams[unit, unit],
        )
        chosen_class = best_class(
            assignments.T @ bigrams @ assignments,
            assignments[unit].argmax(),
            *context_counts,
        )
        assert likelihoods[chosen_class] == pytest.approx(max(likelihoods[1:]))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = ClassLanguageModel.train(documents(spark, []), rounds=1)
    [row] = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert (*row[:5], math.isfinite(row.score)) == (1, 3, 0, 0, 0.0, True)
    assert empty_model.score(documents(spark, [])).isEmpty()
