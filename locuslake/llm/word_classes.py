"""Exchange clustering (Kneser and Ney, 1993): word classes that maximise likelihood under a class bigram model.

Bigram counts stay distributed, with one row per unit listing its left and right neighbours. Each round reassigns half
of the units in parallel to the class with the largest likelihood gain, as in Uszkoreit and Brants (2008). Only the
class assignment and transition counts are transferred between the driver and executors each round.

Unit 0 is the document boundary, and class 0 is reserved for it.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from locuslake.llm.arrays import counts_to_segment_ids, to_binary_array, run_start_mask
from locuslake.llm.steps import stored

BOUNDARY = 0
NEIGHBOURS_SCHEMA = "unit int, neighbours binary"

# A neighbour's unit id and bigram count. Left neighbours are encoded as the bitwise complement of their id.
_NEIGHBOUR_DTYPE = np.dtype([("other", "<i4"), ("n", "<i8")])
# Neighbour lists are aggregated in two stages. The first merges the output of this many tasks at a time.
_TASKS_PER_MERGE = 1024


def count_bigrams(sequence: np.ndarray) -> pa.RecordBatch:
    """Count the bigrams in a sequence of units and return a batch with schema `NEIGHBOURS_SCHEMA`."""
    bigrams, counts = np.unique(
        sequence[:-1].astype(np.int64) << 32 | sequence[1:], return_counts=True
    )
    first = (bigrams >> 32).astype(np.int32)
    second = bigrams.astype(np.int32)
    units = np.concatenate([first, second])
    entries = np.empty(2 * len(bigrams), _NEIGHBOUR_DTYPE)
    entries["other"], entries["n"] = np.concatenate([second, ~first]), np.tile(
        counts, 2
    )
    order = np.argsort(units.astype(np.min_scalar_type(units.max())), kind="stable")
    run_starts = np.flatnonzero(run_start_mask(units := units[order]))
    neighbour_lists = to_binary_array(
        entries.take(order), np.diff(run_starts, append=len(units))
    )
    return pa.record_batch({"unit": units[run_starts], "neighbours": neighbour_lists})


def exchange_classes(
    bigram_counts: DataFrame, n_units: int, n_classes: int, n_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return each unit's class and the matrix of class transition counts.

    `bigram_counts` is the output of `count_bigrams` over the whole corpus. Units that never occur stay in the last
    class. The result is independent of partitioning.
    """
    if n_classes < 2:
        raise ValueError("There must be a class for the boundary and one for words.")
    grouped = bigram_counts.withColumn(
        "group", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    neighbours = stored(
        _merge_neighbour_counts(
            _merge_neighbour_counts(
                grouped.repartition("unit", "group"), n_units
            ).repartition("unit"),
            n_units,
        )
    )
    most_frequent = (
        neighbours.filter(col("unit") != BOUNDARY)
        .orderBy(desc("total"), "unit")
        .limit(n_classes - 2)
    )
    assignment = np.full(n_units, n_classes - 1)
    seed_units = [
        BOUNDARY,
        *(row.unit for row in most_frequent.select("unit").collect()),
    ]
    assignment[seed_units] = np.arange(len(seed_units))

    rng = np.random.default_rng(0)
    best = current = assignment, _count_transitions(neighbours, assignment, n_classes)
    for round_index in range(n_rounds):
        update_mask = ~update_mask if round_index % 2 else rng.random(n_units) < 0.5
        assignment = _reassign_classes(neighbours, *current, update_mask)
        current = assignment, _count_transitions(neighbours, assignment, n_classes)
        best = max(best, current, key=lambda state: log_likelihood(state[1]))
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def best_class(
    transitions: np.ndarray,
    current_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return the class that maximises the likelihood for one unit, holding all other assignments fixed.

    `left_counts` and `right_counts` count its neighbours by class. `self_count` is how often it follows itself.
    """
    remaining = transitions.copy()
    remaining[current_class] -= right_counts
    remaining[:, current_class] -= left_counts
    remaining[current_class, current_class] -= self_count
    class_totals = transitions.sum(axis=1)
    unit_total = right_counts.sum() + self_count
    diagonal = remaining.diagonal()
    class_totals[current_class] -= unit_total

    base = _n_log_n(remaining)
    row_gains = _n_log_n(remaining + right_counts) - base
    column_gains = _n_log_n(remaining + left_counts[:, None]) - base
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    gains += (
        _n_log_n(diagonal + left_counts + right_counts + self_count) - base.diagonal()
    )
    gains -= 2 * (_n_log_n(class_totals + unit_total) - _n_log_n(class_totals))
    gains[BOUNDARY] = -np.inf
    return current_class if gains[current_class] == gains.max() else int(gains.argmax())


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _merge_neighbour_counts(neighbours: DataFrame, n_units: int) -> DataFrame:
    """Aggregate to one row per unit and partition, with its `total`. Each task accumulates one unit at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["unit"].to_pylist(), batch["neighbours"])
        )
        for chunk in batched(
            (
                sum_counts(unit, unit_rows)
                for unit, unit_rows in groupby(rows, itemgetter(0))
            ),
            256,
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["unit", "neighbours", "total"]
            )

    def sum_counts(
        unit: int, rows: Iterator[tuple[int, pa.BinaryScalar]]
    ) -> tuple[np.int32, bytes, int]:
        sums = np.zeros(2 * n_units, np.int64)
        for _, encoded in rows:
            entries = np.frombuffer(encoded.as_py(), _NEIGHBOUR_DTYPE)
            sums[entries["other"] + n_units] += entries["n"]
        nonzero = np.flatnonzero(sums)
        return (
            np.int32(unit),
            np.rec.fromarrays(
                [nonzero - n_units, sums[nonzero]], _NEIGHBOUR_DTYPE
            ).tobytes(),
            sums.sum(),
        )

    return neighbours.sortWithinPartitions("unit").mapInArrow(
        merge_partition, f"{NEIGHBOURS_SCHEMA}, total long"
    )


def _neighbour_class_counts(
    batch: pa.RecordBatch, assignment: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return a batch's units, their left and right neighbour counts by class, and their self-transition counts."""
    neighbour_lists = batch["neighbours"].to_pylist()
    units = batch["unit"].to_numpy()
    rows = counts_to_segment_ids(
        np.fromiter(map(len, neighbour_lists), int) // _NEIGHBOUR_DTYPE.itemsize
    )
    neighbour_ids, counts = itemgetter("other", "n")(
        np.frombuffer(b"".join(neighbour_lists), _NEIGHBOUR_DTYPE)
    )
    is_left = neighbour_ids < 0
    neighbour_ids = np.where(is_left, ~neighbour_ids, neighbour_ids)
    columns = np.where(
        neighbour_ids == units[rows], n_classes, assignment[neighbour_ids]
    )
    totals = np.bincount(
        (2 * rows + is_left) * (n_classes + 1) + columns,
        counts,
        len(units) * 2 * (n_classes + 1),
    )
    totals = totals.reshape(len(units), 2, n_classes + 1)
    return units, totals[:, 1, :-1], totals[:, 0, :-1], totals[:, 0, -1]


def _count_transitions(
    neighbours: DataFrame, assignment: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = np.zeros((n_classes, n_classes))
        for batch in batches:
            units, _, right_counts, self_counts = _neighbour_class_counts(
                batch, assignment, n_classes
            )
            np.add.at(transitions, assignment[units], right_counts)
            np.add.at(transitions, (assignment[units], assignment[units]), self_counts)
        yield pa.record_batch([transitions.ravel()], ["n"])

    # The number of units bounds both the size of the neighbours table and its partition count.
    partial_counts = (
        neighbours.mapInArrow(count_partition, "n double").toArrow()["n"].to_numpy()
    )
    return partial_counts.reshape(-1, n_classes, n_classes).sum(axis=0)


def _reassign_classes(
    neighbours: DataFrame,
    assignment: np.ndarray,
    transitions: np.ndarray,
    update_mask: np.ndarray,
) -> np.ndarray:
    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, *counts = _neighbour_class_counts(
                batch.filter(update_mask[batch["unit"].to_numpy()]),
                assignment,
                len(transitions),
            )
            new_classes = [
                best_class(transitions, current_class, *unit_counts)
                for current_class, *unit_counts in zip(assignment[units], *counts)
            ]
            yield pa.record_batch(
                [units, pa.array(new_classes, pa.int32())], ["unit", "class"]
            )

    updates = (
        neighbours.filter(col("unit") != BOUNDARY)
        .mapInArrow(reassign_partition, "unit int, class int")
        .toArrow()
    )
    new_assignment = assignment.copy()
    new_assignment[updates["unit"].to_numpy()] = updates["class"].to_numpy()
    return new_assignment
