"""Greedy clumping: repeatedly select the most significant unassigned hit as a lead and assign nearby hits to it."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pandas_udf,
    pmod,
    sequence,
    sort_array,
    struct,
)

from locuslake.operators.intervals import join_points_within_radius
from locuslake.operators.sizing import get_max_group_rows
from locuslake.scratch import materialize

# Tile width and overlap with adjacent tiles, in multiples of the flank. Hit positions are distinct, so a tile's row
# count is bounded by its width in bases.
TILE_FLANKS = 16
_MARGIN_FLANKS = 4

_MAX_TILE_WIDTH = 2**60

_OPEN, _LEAD, _TAKEN = 0, 1, 2


def clump(
    hits: DataFrame, keys: Sequence[str], flank: int, tile_flanks: int = TILE_FLANKS
) -> DataFrame:
    """Clump hits by p-value `p`, assigning each to a lead less than `flank` bases away.

    `hits` must be unique on (keys, `pos`). Returns one row per lead: the keys, `lead_pos`, `lead_p`, `n_hits`,
    `peak_start` and `peak_end`.

    Although the greedy algorithm looks sequential, a hit's state depends only on more significant hits nearby. Genome
    tiles are therefore processed in parallel, leaving hits unresolved if they depend on one beyond the tile's margin.
    This nearly always converges in one pass. A long run of hits with monotonic p-values needs more passes, which use
    the widest tiles that fit in a task.
    """
    hits = materialize(hits.select(*keys, "pos", "p"))
    width = tile_flanks * flank
    candidates = materialize(
        _clump_within_tiles(hits.withColumn("state", lit(_OPEN)), keys, flank, width)
    )
    while not candidates.where(col("state") == _OPEN).isEmpty():
        width = _next_tile_width(candidates, keys, width)
        candidates = materialize(_clump_within_tiles(candidates, keys, flank, width))

    # Leads are at least one flank apart, so each hit matches at most two. Assign it to the more significant one.
    leads = candidates.select(
        *keys, col("pos").alias("lead_pos"), col("p").alias("lead_p")
    )
    hit_lead_pairs = join_points_within_radius(
        hits.drop("p"), "pos", leads, "lead_pos", flank - 1, keys
    )
    assigned = hit_lead_pairs.groupBy(*keys, "pos").agg(
        F.min(struct("lead_p", "lead_pos")).alias("lead")
    )
    return assigned.groupBy(*keys, "lead.lead_pos", "lead.lead_p").agg(
        count("*").alias("n_hits"),
        F.min("pos").alias("peak_start"),
        F.max("pos").alias("peak_end"),
    )


def _tile_start(position: Column, width: int) -> Column:
    return position - pmod(position, lit(width))


def _next_tile_width(candidates: DataFrame, keys: Sequence[str], width: int) -> int:
    """Scale up the tile width as far as the per-task row limit allows, based on the largest tile's row count."""
    tile_counts = candidates.groupBy(*keys, _tile_start(col("pos"), width)).count()
    factor = (
        get_max_group_rows(candidates.sparkSession)
        // tile_counts.agg(F.max("count")).first()[0]
    )
    return min(width * max(factor, 1), _MAX_TILE_WIDTH)


def _clump_within_tiles(
    candidates: DataFrame, keys: Sequence[str], flank: int, width: int
) -> DataFrame:
    """Run one clumping pass over each tile and return the leads and unresolved hits."""
    margin = _MARGIN_FLANKS * flank
    position, tile = col("pos"), col("tile")
    tile_starts = sequence(
        _tile_start(position - margin, width),
        _tile_start(position + margin, width),
        lit(width),
    )
    tiles = (
        candidates.withColumn("tile", explode(tile_starts))
        .withColumn(
            "surrounded",
            position.between(tile - margin + flank, tile + width + margin - flank),
        )
        .groupBy(*keys, "tile")
        .agg(
            sort_array(collect_list(struct("pos", "p", "state", "surrounded"))).alias(
                "hits"
            )
        )
    )
    clumped = tiles.withColumn(
        "state",
        _make_greedy_clump_udf(flank)(
            "hits.pos", "hits.p", "hits.state", "hits.surrounded"
        ),
    )
    return (
        clumped.select(*keys, "tile", inline(arrays_zip("hits", "state")))
        .select(*keys, "tile", "hits.pos", "hits.p", "state")
        .where((_tile_start(position, width) == tile) & (col("state") != _TAKEN))
        .drop("tile")
    )


def _make_greedy_clump_udf(flank: int) -> Callable[..., Column]:
    """Build a pandas UDF that returns the new state of each hit in a tile. Hits must be sorted by position."""

    def clump_tile(
        position: np.ndarray,
        p: np.ndarray,
        prev_state: np.ndarray,
        is_interior: np.ndarray,
    ) -> np.ndarray:
        window_start = np.searchsorted(position, position - flank, side="right")
        window_end = np.searchsorted(position, position + flank, side="left")
        state = np.full(len(position), _OPEN, dtype=np.int32)
        is_uncertain = ~is_interior
        for hit in np.lexsort((position, p, prev_state != _LEAD)):
            if state[hit] == _TAKEN:
                continue
            neighbours = slice(window_start[hit], window_end[hit])
            if is_uncertain[hit] and prev_state[hit] != _LEAD:
                is_uncertain[neighbours] = True
            else:
                state[neighbours] = _TAKEN
                state[hit] = _LEAD
        return state

    @pandas_udf("array<int>")
    def greedy_clump(
        positions: pd.Series,
        pvalues: pd.Series,
        states: pd.Series,
        is_interior: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            list(map(clump_tile, positions, pvalues, states, is_interior)), dtype=object
        )

    return greedy_clump
