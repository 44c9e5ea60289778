"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmarks.

Two words are similar when they share subsequences of `SUBSEQUENCE_LENGTH` characters, contiguous or not. An occurrence
may skip up to `MAX_GAP` characters, and its weight is multiplied by `DECAY` for each one. Word boundaries count as
characters. The kernel is normalized to 1 for identical words and squared, which keeps chance overlaps near 0.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from locuslake.llm.arrays import (
    InvertedIndex,
    bounded_slices,
    extend_hashes,
    counts_to_segment_ids,
    run_start_mask,
)
from locuslake.llm.texts import code_points

SUBSEQUENCE_LENGTH = 4
MAX_GAP = 2
DECAY = 0.9

# Offsets of a subsequence's characters, relative to its first character.
_OFFSET_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAP), SUBSEQUENCE_LENGTH - 1
    )
]
_CHARACTERS_AT_ONCE = 4096
# Each occurrence is bit-packed into one sortable integer: word id, then subsequence hash, then gap length.
_WORD_BITS, _GAP_BITS = 16, 4


class LandmarkKernel:
    """Computes kernel values against landmark words using an inverted index of their subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.size = len(landmarks)
        self._landmarks, hashes, self._weights = _subsequence_features(landmarks)
        self._index = InvertedIndex(hashes)

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of rows."""
        for batch_slice in bounded_slices(
            np.fromiter(map(len, words), np.int64, len(words)) + 2, _CHARACTERS_AT_ONCE
        ):
            word_ids, hashes, weights = _subsequence_features(words[batch_slice])
            query_idx, match_idx = self._index.matches(hashes)
            flat_idx = word_ids[query_idx] * self.size + self._landmarks[match_idx]
            shape = (batch_slice.stop - batch_slice.start, self.size)
            cosines = np.bincount(
                flat_idx,
                weights[query_idx] * self._weights[match_idx],
                shape[0] * shape[1],
            )
            yield np.square(cosines, out=cosines).reshape(shape)

    def times(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by a vector of per-landmark coefficients."""
        return np.concatenate(
            [np.zeros(0), *(block @ coefficients for block in self.blocks(words))]
        )


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalized feature vectors as the word id, hash and weight of each distinct subsequence."""
    codes, offsets = code_points([f" {word} " for word in words])
    word_ids = counts_to_segment_ids(np.diff(offsets))
    remaining_chars = offsets[1:][word_ids] - np.arange(len(codes))
    padded = np.concatenate(
        [codes, np.zeros(SUBSEQUENCE_LENGTH + MAX_GAP, codes.dtype)]
    ).astype(np.uint64)
    word_bits = word_ids.astype(np.uint64) << np.uint64(64 - _WORD_BITS)

    occurrences = []
    for pattern in _OFFSET_PATTERNS:
        hashes = np.zeros(len(codes), np.uint64)
        for offset in pattern:
            hashes = extend_hashes(hashes, padded[offset : offset + len(codes)])
        hashes = hashes >> np.uint64(_WORD_BITS + _GAP_BITS) << np.uint64(_GAP_BITS)
        occurrences.append(
            (
                word_bits | hashes | np.uint64(pattern[-1] + 1 - SUBSEQUENCE_LENGTH)
            ).compress(remaining_chars > pattern[-1])
        )
    occurrences = np.sort(np.concatenate(occurrences))

    gaps = (occurrences & np.uint64((1 << _GAP_BITS) - 1)).astype(np.intp)
    features = occurrences >> np.uint64(_GAP_BITS)
    is_first = run_start_mask(features)
    weights = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(MAX_GAP + 1))[gaps]
    )
    features = features[is_first]
    word_ids = (features >> np.uint64(64 - _WORD_BITS - _GAP_BITS)).astype(np.intp)
    norms = np.sqrt(np.bincount(word_ids, weights**2))
    return (
        word_ids,
        features << np.uint64(_WORD_BITS + _GAP_BITS),
        weights / norms[word_ids],
    )
