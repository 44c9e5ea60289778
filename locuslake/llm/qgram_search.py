"""Approximate passage search within an edit budget, with no false negatives (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of n characters retains at least n - q + 1 - k * q of its q-grams after k edits, and they
lie on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals, and only the bands
that reach this threshold are aligned.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from locuslake.llm.arrays import (
    InvertedIndex,
    bounded_slices,
    extend_hashes,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

_CHARACTERS_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 19
_BANDS_AT_ONCE = 4096
# Padding character. It never occurs in normalized text, so it matches nothing.
GAP = 0


class PassageIndex:
    """A q-gram index over passages, each an array of at least `q` code points.

    A passage's edit budget is `error_rate` times its length, capped so that at least one q-gram stays intact.
    """

    def __init__(self, passages: Sequence[np.ndarray], q: int, error_rate: float):
        self._q = q
        self._lengths = np.array(list(map(len, passages)))
        self._budgets = np.minimum(
            (self._lengths * error_rate + 1e-9).astype(np.int64), self._lengths // q - 1
        )
        self._needed = self._lengths - q + 1 - self._budgets * q
        # Diagonals are binned into strips. A two-strip band starts at each, so any k + 1 adjacent diagonals share a band.
        self._strip = int(self._budgets.max()) + 1
        self._passages = np.zeros((len(passages), self._lengths.max()), np.uint32)
        self._passages[np.arange(self._lengths.max()) < self._lengths[:, None]] = (
            np.concatenate(passages)
        )

        gram_counts = self._lengths - q + 1
        self._gram_passage = counts_to_segment_ids(gram_counts).astype(np.int32)
        self._gram_offset = concat_ranges(
            np.zeros_like(gram_counts), gram_counts
        ).astype(np.int32)
        self._grams = InvertedIndex(
            np.concatenate([self._hashes(passage) for passage in passages])
        )

    @property
    def margin(self) -> int:
        """Number of `GAP` characters required before, between and after texts that are searched together."""
        return self._passages.shape[1] + 2 * self._strip

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return the matches as three rows: passage index, edit distance and a character position within the match."""
        passage_ids, diagonals = np.unique(
            np.hstack([np.zeros((2, 0), np.int64), *self._full_bands(text)]), axis=1
        )
        band_batches = (
            slice(start, start + _BANDS_AT_ONCE)
            for start in range(0, len(passage_ids), _BANDS_AT_ONCE)
        )
        matches = [
            self._align(text, passage_ids[batch], diagonals[batch])
            for batch in band_batches
        ]
        return np.hstack([np.zeros((3, 0), np.int64), *matches])

    def _hashes(self, text: np.ndarray) -> np.ndarray:
        code_points = text.astype(np.uint64)
        hashes = np.zeros(max(0, len(text) - self._q + 1), np.uint64)
        for offset in range(self._q):
            hashes = extend_hashes(hashes, code_points[offset : offset + len(hashes)])
        return hashes

    def _full_bands(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passage index and lowest diagonal of each band that reaches the hit threshold.

        The text is scanned in batches that overlap by more than the length of a match.
        """
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            hashes = self._hashes(
                text[start : start + _CHARACTERS_AT_ONCE + self.margin]
            )
            for batch in bounded_slices(
                self._grams.most_matches(hashes), _HITS_AT_ONCE
            ):
                positions, gram_ids = self._grams.matches(
                    hashes[batch.start : batch.stop + self.margin]
                )
                strips = (
                    start + batch.start + positions - self._gram_offset[gram_ids]
                ) // self._strip
                hits = np.sort(
                    self._gram_passage[gram_ids].astype(np.int64) << 32 | strips
                )
                first_idx = np.flatnonzero(run_start_mask(hits))
                last_idx = first_idx + self._needed[hits[first_idx] >> 32] - 1
                bands = hits[
                    first_idx[
                        (last_idx < len(hits))
                        & (hits.take(last_idx, mode="clip") <= hits[first_idx] + 1)
                    ]
                ]
                yield np.stack([bands >> 32, (bands & 0xFFFFFFFF) * self._strip])

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded semi-global alignment, vectorized across bands, and return the matches within the edit budget."""
        lengths = self._lengths[passage_ids]
        passage_chars = self._passages[passage_ids].T
        band_offsets = np.arange(2 * self._strip, dtype=np.int32)[:, None]
        text_chars = text.take(diagonals + np.arange(self.margin)[:, None], mode="clip")
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                text_chars[row : row + len(band_offsets)] != passage_chars[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        distances = costs.min(axis=0)
        midpoints = diagonals + costs.argmin(axis=0) + lengths // 2
        return np.stack([passage_ids, distances, midpoints])[
            :, distances <= self._budgets[passage_ids]
        ]
