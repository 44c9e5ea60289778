"""Suffix sorting by distributed prefix doubling (Manber and Myers, 1993), discarding suffixes once they are unique.

The corpus is split into chunks of symbols, each symbol a byte sequence. Level k ranks the suffixes by their first 2**k
symbols. Spark sorts pairs of a position's rank and the rank 2**k positions later, and a pair's index in that sort
order becomes its rank at the next level. The new ranks are shuffled back to their chunk as packed arrays.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from locuslake.llm.arrays import key_change_mask, to_binary_array, run_start_mask
from locuslake.llm.steps import stored

# A prefix of the suffix at `position`. Its `width` is the sum of its symbols' widths.
PREFIX_DTYPE = np.dtype([("position", "<i4"), ("width", "<i4"), ("rank", "<i8")])

# A rank packs the level, the sort partition ID and the row index within that partition, from high bits to low.
LEVEL_SHIFT, _PARTITION_SHIFT = 58, 34

_UNIQUE_RANK = -1
_PACK_BATCH_ROWS = 1 << 20
_RANKED_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "prefixes": pa.binary(),
        "key": pa.string(),
        "rank": pa.int64(),
        "repeated": pa.bool_(),
        "narrowest": pa.int32(),
    }
)


class BoundaryCorrections:
    """Rank corrections at sort partition boundaries, needed because a key can span multiple partitions."""

    def __init__(self) -> None:
        self._ranks = self._corrected = np.array([_UNIQUE_RANK])

    def add(self, boundary_rows: Sequence[tuple[str, int, bool]]) -> None:
        """Register one level's boundary rows as (`key`, `rank`, `repeated` within its partition) tuples."""
        ranks_by_key = defaultdict(set)
        for key, rank, _ in boundary_rows:
            ranks_by_key[key].add(rank)
        corrected = {
            rank: (
                min(ranks_by_key[key])
                if repeated or len(ranks_by_key[key]) > 1
                else _UNIQUE_RANK
            )
            for key, rank, repeated in sorted(boundary_rows, key=lambda row: row[1])
        }
        self._ranks = np.append(self._ranks, np.fromiter(corrected, np.int64))
        self._corrected = np.append(
            self._corrected, np.fromiter(corrected.values(), np.int64)
        )

    def prefixes(self, table: pa.Table) -> np.ndarray:
        """Unpack the `prefixes` column, correct boundary ranks and drop unique prefixes.

        Within a level, ranks preserve the prefixes' sort order and differ for distinct prefixes.
        """
        prefixes = np.frombuffer(
            bytearray().join(table["prefixes"].to_pylist()), PREFIX_DTYPE
        )
        boundary_idx = np.searchsorted(self._ranks, prefixes["rank"], "right") - 1
        is_boundary = self._ranks[boundary_idx] == prefixes["rank"]
        prefixes["rank"][is_boundary] = self._corrected[boundary_idx[is_boundary]]
        return prefixes[prefixes["rank"] != _UNIQUE_RANK]


def find_repeated_prefixes(
    symbols: DataFrame, threshold: int
) -> tuple[DataFrame, BoundaryCorrections]:
    """Find prefixes that occur more than once, doubling them until they are unique or at least `threshold` wide.

    `symbols` has `chunk`, `position`, `width` and `symbol`. No prefix crosses a position that has no symbol. The result
    can have any number of rows per `chunk`. Use the returned `BoundaryCorrections` to unpack their `prefixes`.
    """
    corrections = BoundaryCorrections()
    df = symbols
    keys = ["symbol"]
    result = None
    for level in count():
        ranked = stored(_sort_and_rank(df, keys, level))
        # Only two rows per sort partition are collected to the driver.
        boundary_rows = (
            ranked.where(isnotnull("key"))
            .select("key", "rank", "repeated", "narrowest")
            .collect()
        )
        corrections.add([row[:3] for row in boundary_rows])
        packed = ranked.where(isnotnull("chunk")).select(
            "chunk", "prefixes", "narrowest"
        )
        result = packed if result is None else result.unionByName(packed)
        if all(row.narrowest >= threshold for row in boundary_rows):
            return result.drop("narrowest"), corrections
        below_threshold = packed.where(col("narrowest") < threshold)
        df = _pair_prefixes(below_threshold, corrections, 1 << level, threshold)
        keys = ["first_rank", "next_rank"]


def _pair_prefixes(
    packed: DataFrame, corrections: BoundaryCorrections, offset: int, threshold: int
) -> DataFrame:
    """Pair each prefix with the one `offset` positions later, if both are repeated and narrower than `threshold`."""

    def pair_within_chunk(table: pa.Table) -> pa.Table:
        prefixes = corrections.prefixes(table)
        prefixes = prefixes[prefixes["width"] < threshold]
        positions = prefixes["position"]
        _, first, second = np.intersect1d(
            positions + offset, positions, assume_unique=True, return_indices=True
        )
        columns = {
            "chunk": pa.repeat(table["chunk"][0], len(first)),
            "position": positions[first],
            "width": prefixes["width"][first] + prefixes["width"][second],
            "first_rank": prefixes["rank"][first],
            "next_rank": prefixes["rank"][second],
        }
        return pa.table(columns)

    schema = "chunk long, position int, width int, first_rank long, next_rank long"
    return packed.groupBy("chunk").applyInArrow(pair_within_chunk, schema)


def _sort_and_rank(df: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Sort and rank by `keys`. Each output row holds either a chunk's `prefixes` or a partition boundary's `key`.

    Range partitioning includes the position, so a skewed key is spread across as many tasks as needed.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_rank = (
            level << LEVEL_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
        )
        buffer, boundary_rows, min_width = [], [], np.iinfo(np.int32).max
        for batch in _with_ranks(batches, keys, base_rank):
            boundary_rows += batch.filter(batch["at_end"]).to_pylist()
            candidates = batch.drop_columns(keys).filter(
                pc.or_(batch["repeated"], batch["at_end"])
            )
            min_width = candidates["width"].to_numpy().min(initial=min_width)
            buffer.append(candidates)
            if sum(map(len, buffer)) >= _PACK_BATCH_ROWS or batch["at_end"][-1].as_py():
                yield _pack_by_chunk(pa.concat_batches(buffer))
                buffer = []
        summary = {"chunk": None, "narrowest": min_width}
        output_rows = [
            row | summary | {"key": repr([row[key] for key in keys])}
            for row in boundary_rows
        ]
        yield pa.RecordBatch.from_pylist(output_rows, _RANKED_SCHEMA)

    sorted_df = df.repartitionByRange(*keys, "chunk", "position").sortWithinPartitions(
        *keys
    )
    return sorted_df.mapInArrow(rank_partition, from_arrow_schema(_RANKED_SCHEMA))


def _with_ranks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], base_rank: int
) -> Iterator[pa.RecordBatch]:
    """Add `rank` (ties share the lowest), `repeated` and `at_end` (first or last in the partition) to sorted rows."""

    def add_rank_columns(rows: pa.RecordBatch, *columns: Sequence) -> pa.RecordBatch:
        return pa.record_batch(
            [*rows.columns, *columns],
            [*rows.column_names, "rank", "repeated", "at_end"],
        )

    # Carry over each batch's last row, since the next batch is needed to tell whether it is repeated.
    pending_row = None
    row_number = base_rank
    rank = base_rank
    for batch in filter(len, batches):
        rows = batch if pending_row is None else pa.concat_batches([pending_row, batch])
        row_numbers = row_number + np.arange(len(rows))
        is_new_key = key_change_mask(rows, keys)
        is_new_key[0] = False
        ranks = np.maximum.accumulate(np.where(is_new_key, row_numbers, rank))
        if len(rows) > 1:
            yield add_rank_columns(
                rows[:-1],
                ranks[:-1],
                (ranks != row_numbers)[:-1] | ~is_new_key[1:],
                row_numbers[:-1] == base_rank,
            )
        pending_row = rows[-1:]
        row_number = int(row_numbers[-1])
        rank = int(ranks[-1])
    if pending_row is not None:
        yield add_rank_columns(pending_row, [rank], [rank != row_number], [True])


def _pack_by_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    order = np.argsort(batch["chunk"].to_numpy())
    chunks = batch["chunk"].to_numpy()[order]
    prefixes = np.empty(len(batch), PREFIX_DTYPE)
    for name in PREFIX_DTYPE.names:
        prefixes[name] = batch[name].to_numpy()[order]
    chunk_starts = np.flatnonzero(run_start_mask(chunks))
    columns = {
        "chunk": chunks[chunk_starts],
        "prefixes": to_binary_array(
            prefixes, np.diff(chunk_starts, append=len(chunks))
        ),
        "narrowest": np.minimum.reduceat(prefixes["width"], chunk_starts),
    }
    arrays = [
        columns.get(field.name, pa.nulls(len(chunk_starts), field.type))
        for field in _RANKED_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_RANKED_SCHEMA)
