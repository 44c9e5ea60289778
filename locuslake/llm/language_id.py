"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the character n-grams of length up to `MAX_NGRAM_LENGTH` that two texts
share, normalized so that self-similarity is 1. One ridge regression per language is fitted on the kernel's Nystroem
approximation. The landmarks are then multiplied into the coefficients once, so scoring a batch of texts takes a single
product of its presence matrix with a weight matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from locuslake.llm.arrays import (
    bounded_slices,
    extend_hashes,
    counts_to_segment_ids,
    run_start_mask,
    to_struct_array,
)
from locuslake.llm.texts import (
    code_points,
    decode_utf8,
    normalize_code_points,
    text_slices,
    encode_utf8,
)
from locuslake.llm.training import sample_labelled_texts, nystroem_map

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MIN_SCORE = 0.4

_HASH_BITS = 20
_CHARACTERS_AT_ONCE = 1 << 16
_TEXTS_PER_BATCH = 32
_LANDMARKS_PER_BATCH = 128
_MAX_BATCH_BYTES = 1 << 21
# Each training text is augmented with an excerpt of one of these lengths, so short texts score with equal confidence.
_EXCERPT_LENGTHS = (20, 50, 120, 300)
# Converts regression outputs (about 1 for the true language and 0 for the rest) to logits.
_LOGIT_SCALE = 8.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over `languages`, with one row of `weights` per hashed landmark n-gram in `grams`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct of `lang_pred` and a `score` from 0 to 1.

        Returns (`und`, 0) if the text is null or has no letters, or if the model is empty. Ties go to the first
        language in code point order. Texts that resemble no known language get a low score.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = [
                self._predict(decode_utf8(texts[chunk]))
                for chunk in text_slices(texts, _MAX_BATCH_BYTES)
            ]
            return pa.concat_arrays(predictions)

        return predict_language(encode_utf8(text))

    def _predict(self, texts: Sequence[str]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            index
            for index, text in enumerate(texts)
            if self.languages and _has_letter(text)
        ]
        if valid_indices:
            outputs = _presence_product(
                [ngram_spectrum(texts[index]) for index in valid_indices],
                self.grams,
                self.weights,
            )
            odds = np.exp(_LOGIT_SCALE * outputs)
            labels[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            # The 1 in the denominator represents an implicit "unknown language" class.
            scores[valid_indices] = odds.max(axis=1) / (1 + odds.sum(axis=1))
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def train_identifier(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 1 << 24,
    landmarks: int = 512,
    ridge: float = 0.05,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` columns of a sample capped at `max_rows` documents and `max_bytes` bytes.

    Rows with no id, no language or no letters are ignored.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = [
        pair
        for pair in zip(*sample_labelled_texts(docs, labels, max_rows, max_bytes))
        if _has_letter(pair[0])
    ]
    if not sample:
        return LanguageIdentifier(
            (), np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
        )
    rng = np.random.default_rng(0)
    sample += [(_sample_excerpt(text, rng), language) for text, language in sample]
    languages, targets = np.unique(
        [language for _, language in sample], return_inverse=True
    )

    inverse_freq = 1 / np.bincount(targets)[targets]
    landmark_indices = rng.choice(
        len(sample),
        min(landmarks, len(sample)),
        replace=False,
        p=inverse_freq / inverse_freq.sum(),
    )
    spectra = [ngram_spectrum(sample[index][0]) for index in landmark_indices]
    ngrams = np.unique(np.concatenate(spectra))
    scales = np.array(list(map(len, spectra))) ** -0.5
    blocks = [
        _presence_columns(chunk, ngrams)
        for chunk in batched(spectra, _LANDMARKS_PER_BATCH)
    ]

    def compute_kernel(text_spectra: Sequence[np.ndarray]) -> np.ndarray:
        return (
            np.hstack(
                [_presence_product(text_spectra, ngrams, block) for block in blocks]
            )
            * scales
        )

    feature_map = nystroem_map(compute_kernel(spectra))
    xtx, xty = ridge * np.eye(feature_map.shape[1]), 0
    for chunk in bounded_slices([len(text) for text, _ in sample], _MAX_BATCH_BYTES):
        features = (
            compute_kernel([ngram_spectrum(text) for text, _ in sample[chunk]])
            @ feature_map
        )
        xtx += features.T @ features
        xty += features.T @ np.eye(len(languages))[targets[chunk]]

    weights = np.zeros((len(ngrams), len(languages)))
    for spectrum, scale, coefficients in zip(
        spectra, scales, feature_map @ np.linalg.solve(xtx, xty)
    ):
        weights[np.searchsorted(ngrams, spectrum)] += scale * coefficients
    return LanguageIdentifier(
        tuple(languages.tolist()), ngrams, weights.astype(np.float32)
    )


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores above `min_score` for a known language, leaving their columns unchanged."""
    return docs.filter(identifier.predict("text")["score"] > min_score)


def ngram_spectrum(text: str) -> np.ndarray:
    """Return a text's sorted, distinct n-gram hashes. Case is ignored, and punctuation is treated as a space."""
    padded = f" {text} "
    spectrum = np.zeros(0, np.uint32)
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        codes = normalize_code_points(
            code_points(
                [padded[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]]
            )[0]
        )
        codes = codes.astype(np.uint64)
        hashes = np.zeros(len(codes) + 1, np.uint64)
        parts = [spectrum]
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = extend_hashes(hashes[:-1], codes[offset:])
            parts.append((hashes >> np.uint64(64 - _HASH_BITS)).astype(np.uint32))
        spectrum = np.sort(np.concatenate(parts))
        spectrum = spectrum.compress(run_start_mask(spectrum))
    return spectrum


def _presence_product(
    spectra: Sequence[np.ndarray], ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply L2-normalized presence vectors by `matrix` in batches. `matrix` has one row per entry in `ngrams`."""
    hash_to_row = np.full(1 << _HASH_BITS, len(ngrams), np.int32)
    hash_to_row[ngrams] = np.arange(len(ngrams))
    sizes = np.array(list(map(len, spectra)))
    product = np.empty((len(spectra), matrix.shape[1]))
    for chunk in bounded_slices(np.ones(len(spectra), int), _TEXTS_PER_BATCH):
        rows = hash_to_row.take(np.concatenate(spectra[chunk])).astype(np.intp)
        is_used = np.zeros(len(ngrams) + 1, bool)
        is_used[rows] = True
        used_rows = np.flatnonzero(is_used[:-1])
        # Only n-grams in this batch get a column. The last column collects those that appear in no landmark.
        row_to_column = np.full(len(is_used), len(used_rows))
        row_to_column[used_rows] = np.arange(len(used_rows))
        presence = np.zeros((len(sizes[chunk]), len(used_rows) + 1))
        presence[counts_to_segment_ids(sizes[chunk]), row_to_column[rows]] = 1
        product[chunk] = presence[:, :-1] @ matrix[used_rows].astype(np.float64)
    return product / np.sqrt(sizes)[:, None]


def _presence_columns(spectra: Sequence[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    presence = np.zeros((len(ngrams), len(spectra)), bool)
    for column, spectrum in enumerate(spectra):
        presence[np.searchsorted(ngrams, spectrum), column] = True
    return presence


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    length = rng.choice(_EXCERPT_LENGTHS)
    start = rng.integers(max(1, len(text) - length))
    return text[start : start + length]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
