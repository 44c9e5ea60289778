"""Split texts into phrases at content-defined cut points, so that identical windows are split the same way.

Cut points are minimizers (Schleimer, Wilkerson and Aiken, "Winnowing", 2003): the leftmost n-gram with the lowest hash
in each span of `reach` consecutive n-grams. A text's first and last n-grams are also cut points. A phrase extends from
one cut point to the end of the n-gram at the next.

A window's core extends from the minimizer of its first `reach` n-grams through the minimizer of its last `reach`.
Those cut points, and all between them, depend only on the window's bytes. Two windows are therefore equal if and only
if their cores consist of the same phrases and the flanking bytes on both sides match.

All functions operate on concatenated texts, each at least one window long, delimited by `offsets`.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from locuslake.llm.arrays import HASH_MULTIPLIER, run_start_mask

# A minimizer's position (`place`) and the start of the first n-gram span that selects it (`since`).
MINIMIZER_DTYPE = np.dtype([("place", "<i4"), ("since", "<i4")])

_GRAMS_PER_BATCH = 1 << 14
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WindowRuns(NamedTuple):
    """Runs of `count` consecutive windows from `start` that share a core: the phrases between two cut points."""

    start: np.ndarray
    count: np.ndarray
    first_cut: np.ndarray
    last_cut: np.ndarray
    core_start: np.ndarray
    core_end: np.ndarray


@dataclass(frozen=True)
class PhraseSegmenter:
    """Minimizer-based text segmenter for windows of `window` bytes."""

    window: int

    @property
    def gram(self) -> int:
        """Size in bytes of the n-grams that are hashed to select cut points."""
        return min(8, self.window // 3)

    @property
    def reach(self) -> int:
        """Maximum distance between cut points. Ensures each core covers at least a phrase and a tenth of the window."""
        return max(1, (self.window - self.gram + 1) * 9 // 20)

    def minimizers(self, text: bytes) -> np.ndarray:
        """Return the minimizers of all n-gram spans, including spans that cross text boundaries."""
        parts, overlap = [], self.reach + self.gram - 2
        for start in range(0, len(text) - overlap, _GRAMS_PER_BATCH):
            batch = text[start : start + _GRAMS_PER_BATCH + overlap]
            grams = np.ndarray(
                len(batch) - self.gram + 1, "<u8", batch + bytes(8), strides=1
            )
            hashes = (grams << np.uint64(64 - 8 * self.gram)) * HASH_MULTIPLIER
            minima = hashes & ~_LOW_32_BITS_MASK | np.arange(
                len(grams), dtype=np.uint64
            )
            span = 1
            while span < self.reach:
                step = min(span, self.reach - span)
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            run_starts = np.flatnonzero(run_start_mask(minima))
            parts.append(part := np.empty(len(run_starts), MINIMIZER_DTYPE))
            part["place"], part["since"] = (
                start + (minima[run_starts] & _LOW_32_BITS_MASK),
                start + run_starts,
            )
        combined = np.concatenate(parts)
        return combined[run_start_mask(combined["place"])]

    def phrases(
        self, minimizers: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each phrase's index, start and end. Phrases cover the texts; one index is skipped between texts."""
        cuts = self._cuts(minimizers, offsets)
        indices = np.flatnonzero(np.diff(np.searchsorted(offsets, cuts, "right")) == 0)
        return indices, cuts[indices], cuts[indices + 1] + self.gram

    def runs(self, minimizers: np.ndarray, offsets: np.ndarray) -> WindowRuns:
        """Group all windows that fit within a single text into runs by core."""
        positions, span_starts = (
            minimizers[name].astype(np.int64) for name in MINIMIZER_DTYPE.names
        )
        last_span_offset = self.window - self.gram - self.reach + 1
        starts = np.sort(
            np.concatenate(
                [
                    span_starts,
                    span_starts - last_span_offset,
                    offsets,
                    offsets[1:] - self.window + 1,
                ]
            )
        )
        starts = starts[run_start_mask(starts) & (starts >= 0)]
        in_bounds = _fits_in_text(starts[:-1], self.window, offsets)
        starts, counts = starts[:-1][in_bounds], np.diff(starts)[in_bounds]
        first, last = (
            positions[np.searchsorted(span_starts, starts + shift, "right") - 1]
            for shift in (0, last_span_offset)
        )
        cuts = self._cuts(minimizers, offsets)
        return WindowRuns(
            starts,
            counts,
            np.searchsorted(cuts, first),
            np.searchsorted(cuts, last),
            first,
            last + self.gram,
        )

    def _cuts(self, minimizers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted cut points.

        A minimizer is valid if a span within a single text selects it: either its own first span or that text's first.
        """
        span_starts = minimizers["since"]
        is_valid = _fits_in_text(span_starts, self.reach + self.gram - 1, offsets)
        is_valid[np.searchsorted(span_starts, offsets[:-1], "right") - 1] = True
        cuts = np.sort(
            np.concatenate(
                [minimizers["place"][is_valid], offsets[:-1], offsets[1:] - self.gram]
            )
        )
        return cuts[run_start_mask(cuts)]


def _fits_in_text(starts: np.ndarray, length: int, offsets: np.ndarray) -> np.ndarray:
    return starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
