"""Exact matching at repeat boundaries: check which windows with the same core also have equal flanking bytes.

A run of `count` windows is defined by its core, the `head` bytes before the core in its first window, and its `ends`:
all of its bytes except the core. Each successive window has one byte fewer before the core and one more after it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from locuslake.llm.arrays import (
    key_change_mask,
    to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    align_batches_to_groups,
)
from locuslake.llm.steps import stored

CORE_KEYS = ["phrases", "first_rank", "last_rank"]

# Skew threshold: a core with more distinct ends than this has its windows compared via a shuffle, not in one task.
ENDS_PER_TASK = 2048


def find_unique_windows(
    runs: DataFrame, ends_per_task: int = ENDS_PER_TASK
) -> DataFrame:
    """Return the `chunk` and `starts` of the windows in `open` runs that occur in no other run.

    `runs` must also have `chunk` and `start`, and include every run that shares a core with an open one. Identical
    runs are deduplicated first. All their windows are repeated, so their `chunk` and `start` are set to null.
    """
    is_candidate = (count("*") == 1) & bool_and("open")
    location_cols = [
        when(is_candidate, F.min(name)).alias(name) for name in ("chunk", "start")
    ]
    distinct_runs = stored(
        runs.groupBy(*CORE_KEYS, "head", "count", "ends").agg(*location_cols)
    )
    skewed_cores = stored(
        distinct_runs.groupBy(*CORE_KEYS)
        .agg(count("*").alias("n"))
        .filter(col("n") > ends_per_task)
        .drop("n")
    )

    by_core = (
        distinct_runs.join(skewed_cores, CORE_KEYS, "left_anti")
        .repartition(*CORE_KEYS)
        .sortWithinPartitions(*CORE_KEYS)
    )
    unique_windows = by_core.mapInArrow(
        _compare_in_task, "chunk long, starts array<int>"
    )
    if skewed_cores.isEmpty():
        return unique_windows
    return unique_windows.unionByName(
        _compare_by_shuffle(distinct_runs.join(skewed_cores, CORE_KEYS, "left_semi"))
    )


def _compare_by_shuffle(runs: DataFrame) -> DataFrame:
    windows = runs.withColumn("step", explode(sequence(lit(0), col("count") - 1)))
    flanking_bytes = expr("substring(ends, step + 1, length(ends) - count + 1)")
    window_counts = windows.groupBy(
        *CORE_KEYS, col("head") - col("step"), flanking_bytes
    ).agg(
        count("*").alias("n"),
        F.min("chunk").alias("chunk"),
        F.min(col("start") + col("step")).alias("start"),
    )
    return window_counts.filter("n = 1 AND start IS NOT NULL").select(
        "chunk", array("start").alias("starts")
    )


def _compare_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for runs in align_batches_to_groups(batches, CORE_KEYS):
        heads = runs["head"].to_numpy()
        counts = runs["count"].to_numpy()
        lengths = pc.binary_length(runs["ends"]).to_numpy()
        core_ids = np.cumsum(key_change_mask(runs, CORE_KEYS))
        depth = max(heads.max(), (lengths - heads).max()) + 1
        padded_ends = np.frombuffer(
            b"".join([bytes(depth), *runs["ends"].to_pylist(), bytes(depth)]), np.uint8
        )
        byte_windows = sliding_window_view(padded_ends, depth)
        core_offsets = counts_to_offsets(lengths)[:-1] + heads
        head_ids = _prefix_group_ids(core_ids, byte_windows[core_offsets, ::-1])
        tail_ids = _prefix_group_ids(core_ids, byte_windows[core_offsets + depth])

        run_ids = counts_to_segment_ids(counts)
        steps = concat_ranges(np.zeros_like(counts), counts)
        head_lengths = heads[run_ids] - steps
        tail_lengths = (lengths - counts + 1)[run_ids] - head_lengths
        window_keys = (
            head_lengths * (len(runs) + 1) + head_ids[run_ids, head_lengths]
        ) * (len(runs) + 1) + tail_ids[run_ids, tail_lengths]
        order = np.argsort(window_keys)
        is_boundary = np.append(run_start_mask(window_keys[order]), True)
        unique_idx = np.sort(order[is_boundary[:-1] & is_boundary[1:]])
        starts = (
            runs["start"].fill_null(0).to_numpy()[run_ids[unique_idx]]
            + steps[unique_idx]
        ).astype(np.int32)
        unique_counts = np.bincount(run_ids[unique_idx], minlength=len(runs))
        result = pa.record_batch(
            {"chunk": runs["chunk"], "starts": to_list_array(starts, unique_counts)}
        )
        yield result.filter(unique_counts > 0).drop_null()


def _prefix_group_ids(core_ids: np.ndarray, byte_rows: np.ndarray) -> np.ndarray:
    """Return an ID per row and prefix length. Rows share an ID if and only if their cores and prefixes are equal."""
    sort_keys = np.hstack(
        [core_ids.astype(">u4").view(np.uint8).reshape(-1, 4), byte_rows]
    )
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel())
    mismatches = sort_keys[order[1:]] != sort_keys[order[:-1]]
    mismatches[:, -1] = True
    lcp_lengths = np.append(-1, mismatches.argmax(axis=1) - 4)
    group_ids = np.empty(byte_rows.shape, np.int32)
    group_ids[order] = np.cumsum(
        lcp_lengths[:, None] < np.arange(byte_rows.shape[1]), axis=0, dtype=np.int32
    )
    return group_ids
