"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nystroem landmarks.

The kernel of two sentences is the sum of `subsequence_kernel` over their word pairs, so toxic words are still detected
when obfuscated with inserted characters. Landmarks are single words: those most associated with toxic texts, and the
benign words most similar to them. A text is scored by its most toxic sentence, minus a small length penalty.

Labels may be given for sentences or for whole documents. Every sentence of a clean text is a negative example. In a
toxic text, the positive examples are the sentences containing the words that best explain the labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from locuslake.llm.arrays import counts_to_segment_ids, run_start_mask
from locuslake.llm.sentences import (
    Sentences,
    tokenize_sentences,
    tokenize_sentences_in_batches,
)
from locuslake.llm.subsequence_kernel import LandmarkKernel
from locuslake.llm.texts import text_slices, encode_utf8
from locuslake.llm.training import sample_labelled_texts, nystroem_map

THRESHOLD = 0.5

_MAX_BATCH_BYTES = 1 << 23
_WORD_CACHE_SIZE = 600_000
_EXAMPLES_PER_KIND = 3000
_MINING_ROUNDS = 3
_EM_ITERATIONS = 4
_NEWTON_STEPS = 30
_ROWS_PER_BATCH = 2048
# Word toxicity thresholds: the first makes a sentence a positive example, the second gives it full sample weight.
_SOME_BLAME, _CLEAR_BLAME = 0.15, 0.45
# More sentences make a false match more likely, so the required margin grows with the log of the sentence count.
_CHANCE_ALLOWANCE = 0.1
# Scaled so that a sentence with a margin of +1 scores 0.95.
_LOGIT_SCALE = 3.0


@dataclass(frozen=True)
class ToxicityClassifier:
    """Kernel SVM. A sentence's margin is `bias` plus the sum of its words' `kernel` values times `coefficients`."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where `THRESHOLD` or higher means toxic. Null or wordless texts score 0."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_cache = {}
            for texts in batches:
                scores = [
                    self._score(texts[batch_slice], word_cache)
                    for batch_slice in text_slices(texts, _MAX_BATCH_BYTES)
                ]
                yield pa.array(np.concatenate(scores))

        return toxicity(encode_utf8(text))

    def _score(self, texts: pa.BinaryArray, word_cache: dict[str, float]) -> np.ndarray:
        """Score a batch of texts. Each word's margin contribution is cached per task; a full cache is cleared."""
        sentences = tokenize_sentences(texts)
        max_margins = np.full(len(texts), -np.inf)
        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        uncached_words = [word for word in sentences.words if word not in word_cache]
        word_cache.update(
            zip(
                uncached_words,
                self.kernel.times(uncached_words, self.coefficients).tolist(),
            )
        )
        margins = (
            sentences.sums(np.fromiter(map(word_cache.get, sentences.words), float))
            + self.bias
        )
        np.maximum.at(max_margins, sentences.text, margins)
        max_margins -= _CHANCE_ALLOWANCE * np.log(
            np.maximum(np.bincount(sentences.text, minlength=len(texts)), 1)
        )
        return (1 + np.tanh(_LOGIT_SCALE * max_margins / 2)) / 2


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 20 << 20,
    landmarks: int = 512,
    cost: float = 6.0,
) -> ToxicityClassifier:
    """Train on a sample of at most `max_rows` texts and `max_bytes` bytes. `labels` has `doc_id` and `toxic`.

    Null labels and labels without a text are ignored. If either class has no examples, nothing is classified as toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    return fit_classifier(
        *sample_labelled_texts(docs, labels, max_rows, max_bytes), landmarks, cost
    )


def fit_classifier(
    texts: Sequence[str], is_toxic: Sequence[bool], landmarks: int, cost: float
) -> ToxicityClassifier:
    """Fit a classifier on in-memory texts."""
    sentences = tokenize_sentences_in_batches(pa.array(texts, pa.binary()))
    is_toxic = np.array(is_toxic, bool)
    negatives = np.flatnonzero(~is_toxic[sentences.text])
    if len(negatives) in (0, len(sentences.text)):
        return ToxicityClassifier(LandmarkKernel([]), np.zeros(0), -1.0)

    rng = np.random.default_rng(0)
    word_toxicity, clean_doc_freq = _estimate_word_toxicity(sentences, is_toxic)
    landmark_words = _landmarks(
        sentences.words, word_toxicity, clean_doc_freq, landmarks
    )
    kernel = LandmarkKernel(landmark_words)
    feature_map = nystroem_map(np.vstack(list(kernel.blocks(landmark_words)))).astype(
        np.float32
    )
    examples, sample_weights = _toxic_examples(sentences, is_toxic, word_toxicity, rng)
    features = _sentence_kernel_matrix(kernel, examples) @ feature_map
    labels = np.ones(len(examples))

    # Hard negative mining: there are too many clean sentences to use them all, so each round adds the highest-scoring.
    new_negatives = rng.permutation(negatives)[:_EXAMPLES_PER_KIND]
    for rounds_left in reversed(range(_MINING_ROUNDS)):
        examples = [
            [sentences.words[word_id] for word_id in word_ids]
            for word_ids in _get_sentence_words(sentences, new_negatives)
        ]
        features = np.vstack(
            [features, _sentence_kernel_matrix(kernel, examples) @ feature_map]
        )
        labels = np.append(labels, -np.ones(len(new_negatives)))
        sample_weights = np.append(sample_weights, np.ones(len(new_negatives)))
        weights, bias = fit_svm(features, labels, cost * sample_weights)
        model = ToxicityClassifier(kernel, feature_map @ weights, bias)
        if not rounds_left:
            break
        negatives = np.setdiff1d(negatives, new_negatives, assume_unique=True)
        margins = (
            sentences.sums(kernel.times(sentences.words, model.coefficients))[negatives]
            + bias
        )
        top_indices = np.argsort(-margins, kind="stable")[:_EXAMPLES_PER_KIND]
        new_negatives = negatives[top_indices[margins[top_indices] > -1]]
        if not len(new_negatives):
            break
    return model


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: np.ndarray | float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method (Chapelle, 2007) and return its weights and bias.

    `labels` are +1 or -1. `cost` is the loss weight, either a scalar or one value per example.
    """
    margins = np.sqrt(np.broadcast_to(cost, labels.shape))
    design_matrix = np.hstack([features, np.ones((len(features), 1))])
    design_matrix *= (labels * margins)[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return penalty @ weights**2 + np.sum(
            np.maximum(0, margins - design_matrix @ weights) ** 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = design_matrix @ weights < margins
        support_blocks = (
            design_matrix[indices]
            for indices in np.array_split(
                np.flatnonzero(is_support), len(design_matrix) // _ROWS_PER_BATCH + 1
            )
        )
        hessian = sum((block.T @ block for block in support_blocks), np.diag(penalty))
        step = (
            np.linalg.solve(hessian, (margins * is_support) @ design_matrix) - weights
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights + step / 2**halvings for halvings in range(5)), key=loss)
    return weights[:-1], float(weights[-1])


def _estimate_word_toxicity(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's probability of making a text toxic on its own, and its document frequency in clean texts.

    The probabilities come from a noisy-OR model fitted by expectation maximization. A rare word that merely co-occurs
    with a toxic word is explained away.
    """
    pairs = np.sort(sentences.text[sentences.sentence] << 32 | sentences.word)
    pairs = pairs[run_start_mask(pairs)]
    text_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    vocab_size = len(sentences.words)
    clean_doc_freq = np.bincount(word_ids[~is_toxic[text_ids]], minlength=vocab_size)
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    toxic_doc_freq = np.bincount(word_ids, minlength=vocab_size)
    # Weight clean texts more heavily than class balancing would, and smooth with a pseudocount of two per word.
    smoothed_counts = (
        toxic_doc_freq
        + max(1, 4 * is_toxic.sum() / (~is_toxic).sum()) * clean_doc_freq
        + 2
    )
    word_toxicity = toxic_doc_freq / smoothed_counts
    for _ in range(_EM_ITERATIONS):
        text_toxicity = 1 - np.exp(
            np.bincount(text_ids, np.log1p(-word_toxicity[word_ids]))
        )
        word_toxicity = (
            np.bincount(
                word_ids,
                word_toxicity[word_ids]
                / np.maximum(text_toxicity[text_ids], word_toxicity[word_ids]),
                vocab_size,
            )
            / smoothed_counts
        )
    return word_toxicity, clean_doc_freq


def _landmarks(
    words: Sequence[str],
    word_toxicity: np.ndarray,
    clean_doc_freq: np.ndarray,
    count: int,
) -> list[str]:
    """Select landmarks: up to half are the most toxic words, the rest similar benign words, favoring frequent ones."""
    toxic_ids = np.argsort(-word_toxicity, kind="stable")[
        : min(count // 2, np.count_nonzero(word_toxicity))
    ]
    toxic_words = [words[index] for index in toxic_ids]
    benign_ids = np.flatnonzero(clean_doc_freq)
    similarity = LandmarkKernel(toxic_words).times(
        [words[index] for index in benign_ids], word_toxicity[toxic_ids] ** 2
    )
    similarity *= clean_doc_freq[benign_ids] ** 0.25
    similar_words = [
        words[index]
        for index in benign_ids[
            np.argsort(-similarity, kind="stable")[: count - len(toxic_words)]
        ]
    ]
    return list(dict.fromkeys(toxic_words + similar_words))


def _toxic_examples(
    sentences: Sentences,
    is_toxic: np.ndarray,
    word_toxicity: np.ndarray,
    rng: np.random.Generator,
) -> tuple[list[list[str]], np.ndarray]:
    """Return the positive examples and their sample weights.

    Each sentence is augmented with a copy that has a random letter inserted into its most toxic word.
    """
    sentence_toxicity = np.zeros(len(sentences.text))
    text_toxicity = np.zeros(len(is_toxic))
    np.maximum.at(sentence_toxicity, sentences.sentence, word_toxicity[sentences.word])
    np.maximum.at(text_toxicity, sentences.text, sentence_toxicity)
    positives = np.flatnonzero(
        is_toxic[sentences.text]
        & (sentence_toxicity >= np.minimum(text_toxicity[sentences.text], _SOME_BLAME))
    )
    positives = rng.permutation(positives)[:_EXAMPLES_PER_KIND]

    examples = []
    for word_ids in _get_sentence_words(sentences, positives):
        *other_words, toxic_word = (
            sentences.words[word_id]
            for word_id in word_ids[np.argsort(word_toxicity[word_ids], kind="stable")]
        )
        position = rng.binomial(len(toxic_word), 0.5)
        letter = chr(rng.integers(ord("a"), ord("z") + 1))
        examples += [
            [*other_words, toxic_word],
            [*other_words, toxic_word[:position] + letter + toxic_word[position:]],
        ]
    return examples, np.repeat(
        np.minimum(sentence_toxicity[positives] / _CLEAR_BLAME, 1) ** 3, 2
    )


def _get_sentence_words(
    sentences: Sentences, sentence_ids: np.ndarray
) -> list[np.ndarray]:
    starts, stops = (
        np.searchsorted(sentences.sentence, sentence_ids, side)
        for side in ("left", "right")
    )
    return [sentences.word[start:stop] for start, stop in zip(starts, stops)]


def _sentence_kernel_matrix(
    kernel: LandmarkKernel, examples: Sequence[Sequence[str]]
) -> np.ndarray:
    """Compute the sentence-by-landmark kernel matrix."""
    matrix = np.zeros((len(examples), kernel.size), np.float32)
    sentence_ids = counts_to_segment_ids(list(map(len, examples)))
    for block in kernel.blocks([word for example in examples for word in example]):
        block_sentence_ids = sentence_ids[: len(block)]
        sentence_ids = sentence_ids[len(block) :]
        starts = np.flatnonzero(run_start_mask(block_sentence_ids))
        matrix[block_sentence_ids[starts]] += np.add.reduceat(block, starts)
    return matrix
