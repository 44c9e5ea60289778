"""NumPy and Arrow utilities for vectorized processing within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing constant: 2**64 divided by the golden ratio. Multiplying by it mixes a value into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Expand segment lengths into one segment id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(sizes: np.ndarray | Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    return (hashes + codes) * HASH_MULTIPLIER


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets with union-find. `roots` maps elements to their set's minimum and is updated in place."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def key_change_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of rows whose key differs from the previous row's. Key columns must not contain nulls."""
    mask = np.zeros(len(batch), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return mask


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no group spans two batches. The caller must keep groups small."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(key_change_mask(combined, keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from key-sorted input. The caller must keep groups small."""
    for batch in align_batches_to_groups(batches, keys):
        bounds = [*np.flatnonzero(key_change_mask(batch, keys)).tolist(), len(batch)]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(bounds)
        )


def structs_to_numpy(structs: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert a struct array without nulls to NumPy arrays keyed by field name."""
    return {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(structs.type, structs.flatten())
    }


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | Sequence[int] | None = None
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths, or into a single list by default."""
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(values)] if counts is None else counts), values
    )


def to_binary_array(
    values: np.ndarray, counts: np.ndarray | Sequence[int] | None = None
) -> pa.BinaryArray:
    """Like `to_list_array`, but pack raw bytes to avoid per-element overhead in Spark. Decode with `np.frombuffer`."""
    offsets = (
        counts_to_offsets([len(values)] if counts is None else counts) * values.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class InvertedIndex:
    """An inverted index over 64-bit hashes with vectorized lookups."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable").astype(np.int32)
        self._hashes = hashes[self._order]
        slot_bits = (4 * len(hashes) + 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        self._sizes = np.bincount(
            self._slots(self._hashes), minlength=1 << slot_bits
        ).astype(np.int32)
        self._starts = counts_to_offsets(self._sizes).astype(np.int32)

    def most_matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of entries that each hash matches."""
        return self._sizes[self._slots(hashes)]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in `hashes` and positions of the indexed entries."""
        slots = self._slots(hashes)
        nonempty = np.flatnonzero(self._sizes[slots] > 0)
        slots = slots[nonempty]
        counts = self._sizes[slots]
        query_indices = np.repeat(nonempty, counts)
        candidate_indices = concat_ranges(self._starts[slots], counts)
        matched = np.flatnonzero(
            hashes[query_indices] == self._hashes[candidate_indices]
        )
        return query_indices[matched], self._order[candidate_indices[matched]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
