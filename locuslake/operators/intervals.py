"""Genomic range joins, implemented as equi-joins on bins.

Chromosome alone is a low-cardinality join key, with about two dozen values. Binning makes the key count proportional
to genome length, and each point is compared only with the intervals that overlap its bin. Interval bounds are
inclusive. The two sides must not share column names other than the join keys.

When the intervals are too large to broadcast, points in bins that overlap no interval are filtered out at the scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.sizing import (
    can_broadcast,
    materialize_for_broadcast,
    materialize_for_reuse,
)
from locuslake.scratch import materialize

CHROMOSOME_KEYS = ("chromosome",)

# Bins are 2**bits bases wide.
REGION_BIN_BITS = 16
GENE_BIN_BITS = 14
PEAK_BIN_BITS = 13

# An interval that would span more than 2**12 bins moves to the next tier, whose bins are 2**12 times wider.
_TIER_BITS = 12


def join_points_to_intervals(
    points: DataFrame,
    position_col: str,
    intervals: DataFrame,
    bounds: tuple[str, str],
    keys: Sequence[str] = CHROMOSOME_KEYS,
    bin_bits: int = REGION_BIN_BITS,
    weight: str | None = None,
    at_most: tuple[str, str] | None = None,
) -> DataFrame:
    """Join each point to the intervals that contain it. Intervals with null or reversed bounds never match.

    Intervals may be of any length. Points that differ only in `weight` are pre-aggregated before a shuffle by summing
    it. `at_most` is a (point column, interval column) pair that adds the condition point column <= interval column.
    """
    binned = _BinnedIntervals.of_any_length(intervals, bounds, keys, bin_bits)
    return binned.join(points, position_col, weight, at_most)


def join_points_within_radius(
    points: DataFrame,
    position_col: str,
    probes: DataFrame,
    centre_col: str,
    radius: int,
    keys: Sequence[str] = CHROMOSOME_KEYS,
    weight: str | None = None,
) -> DataFrame:
    """Join each point to the probes at most `radius` bases away. See `join_points_to_intervals` for `weight`."""
    # Bins are wider than the radius, so each probe's window overlaps at most three.
    bins_per_probe = 3 if radius else 1
    start = col(centre_col) - radius
    end = col(centre_col) + radius
    binned = _BinnedIntervals(
        materialize_for_broadcast(probes, bins_per_probe),
        start,
        end,
        keys,
        [radius.bit_length()],
        bins_per_probe,
    )
    return binned.join(points, position_col, weight)


def prefilter_points_by_intervals(
    points: DataFrame,
    position_col: str,
    intervals: DataFrame,
    bounds: tuple[str, str],
    keys: Sequence[str] = CHROMOSOME_KEYS,
    at_most: tuple[str, str] | None = None,
) -> DataFrame:
    """Filter to a superset of the points `join_points_to_intervals` matches, without shuffling or duplicating them."""
    return _BinnedIntervals.of_any_length(
        intervals, bounds, keys, REGION_BIN_BITS
    ).narrow(points, position_col, at_most)


def aggregate_in_intervals(
    points: DataFrame,
    position_col: str,
    intervals: DataFrame,
    bounds: tuple[str, str],
    group_cols: Sequence[str],
    agg_exprs: Mapping[str, Column],
    keys: Sequence[str] = CHROMOSOME_KEYS,
    bin_bits: int = GENE_BIN_BITS,
) -> DataFrame:
    """Aggregate the points in each interval by `group_cols`. Intervals must be distinct.

    `agg_exprs` maps each value column to an aggregate that can also merge its own partial results, such as sum or min.
    Unless the points are small enough to broadcast, each bin is pre-aggregated once for all intervals that cover it,
    and an interval is joined to individual positions only in its first and last bins.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in agg_exprs.items()]
    points = points.select(*keys, position_col, *group_cols, *agg_exprs)
    if can_broadcast(points):
        joined = join_points_to_intervals(points, position_col, intervals, bounds, keys)
        return joined.groupBy(*intervals.columns, *group_cols).agg(*aggregates)

    intervals = materialize(intervals)
    candidates = prefilter_points_by_intervals(
        points, position_col, intervals, bounds, keys
    )
    sites = materialize(
        candidates.groupBy(*keys, position_col, *group_cols).agg(*aggregates)
    )
    start, end, offset_mask = *map(col, bounds), 2**bin_bits - 1
    bins = sites.groupBy(
        *keys,
        col(position_col).bitwiseAND(~offset_mask).alias(position_col),
        *group_cols
    ).agg(*aggregates)
    head_end = start.bitwiseOR(offset_mask)
    tail_start = end.bitwiseAND(~offset_mask)
    matched_bins = join_points_to_intervals(
        materialize(bins), position_col, intervals, bounds, keys
    )
    interior_bins = matched_bins.filter(
        (col(position_col) > head_end) & (col(position_col) < tail_start)
    )

    head = struct(start.alias("_from"), least(head_end, end).alias("_to"))
    tail = struct(
        when(tail_start > head_end, tail_start).alias("_from"), end.alias("_to")
    )
    edge_ranges = intervals.filter(start <= end).select("*", inline(array(head, tail)))
    edge_sites = join_points_to_intervals(
        sites, position_col, edge_ranges, ("_from", "_to"), keys, bin_bits
    ).drop("_from", "_to")
    return (
        interior_bins.unionByName(edge_sites)
        .groupBy(*intervals.columns, *group_cols)
        .agg(*aggregates)
    )


def join_overlapping_intervals(
    spans: DataFrame,
    span_bounds: tuple[str, str],
    features: DataFrame,
    feature_bounds: tuple[str, str],
    keys: Sequence[str] = CHROMOSOME_KEYS,
) -> DataFrame:
    """Join each span to the features that overlap it by at least one base.

    Either the feature starts inside the span, or the span starts inside a feature that began earlier. The two
    cases are mutually exclusive, so the union needs no deduplication.
    """
    span_start, (feature_start, feature_end) = span_bounds[0], feature_bounds
    starts_inside = join_points_to_intervals(
        features, feature_start, spans, span_bounds, keys
    )
    starts_earlier = join_points_to_intervals(
        spans, span_start, features, feature_bounds, keys
    )
    return starts_inside.filter(col(feature_end) >= col(span_start)).unionByName(
        starts_earlier.filter(col(feature_start) < col(span_start))
    )


@dataclass(frozen=True)
class _BinnedIntervals:
    """Intervals from `start` to `end`, each binned at one of the `tiers` and spanning `bins_each` bins on average."""

    intervals: DataFrame
    start: Column
    end: Column
    keys: Sequence[str]
    tiers: Sequence[int]
    bins_each: float

    @classmethod
    def of_any_length(
        cls,
        intervals: DataFrame,
        bounds: tuple[str, str],
        keys: Sequence[str],
        bin_bits: int,
    ) -> "_BinnedIntervals":
        start, end, bits = *map(col, bounds), col("_bits")
        valid = materialize_for_reuse(intervals.filter(start <= end))
        tiered = valid.withColumn(
            "_bits", _finest_tier(start, end, range(bin_bits, 64, _TIER_BITS))
        )
        tiers, avg_bins = tiered.agg(
            collect_set(bits), avg(_bin(end, bits) - _bin(start, bits) + 1)
        ).first()
        return cls(
            materialize_for_broadcast(valid, avg_bins or 1),
            start,
            end,
            keys,
            sorted(tiers or [bin_bits]),
            avg_bins or 1,
        )

    def join(
        self,
        points: DataFrame,
        position_col: str,
        weight: str | None = None,
        at_most: tuple[str, str] | None = None,
    ) -> DataFrame:
        # A broadcast join is fastest if Spark can pack the join keys into one long. Distant bins can then collide in a
        # slot, which adds few comparisons with so few intervals. No interval is long enough to span two colliding bins.
        packed = can_broadcast(self.intervals, self.bins_each)
        join_keys = [*self.keys, "_slot"]
        slots = [
            _slot(_bin(col(position_col), lit(bits)), lit(bits), packed)
            for bits in self.tiers
        ]
        binned_points = points.withColumn(
            "_slot", explode(array(*slots)) if len(slots) > 1 else slots[0]
        )
        if not packed:
            binned_points = apply_bloom_filter(
                binned_points, self._filed(packed), join_keys, at_most
            )
        if weight and not packed:
            binned_points = materialize(
                binned_points.groupBy(*binned_points.drop(weight).columns).agg(
                    F.sum(weight).alias(weight)
                )
            )
        joined = balanced_join(
            binned_points,
            self._filed(packed),
            join_keys,
            growth=self.bins_each,
            vary_by=position_col,
        ).drop("_slot")
        matches = joined.filter(col(position_col).between(self.start, self.end))
        return (
            matches.filter(col(at_most[0]) <= col(at_most[1])) if at_most else matches
        )

    def narrow(
        self, points: DataFrame, position_col: str, at_most: tuple[str, str] | None
    ) -> DataFrame:
        """Prefilter points with a Bloom filter. All intervals use the widest tier, so each point needs one lookup."""
        bits = lit(self.tiers[-1])
        binned_points = points.withColumn(
            "_slot", _slot(_bin(col(position_col), bits), bits, packed=False)
        )
        binned_intervals = replace(self, tiers=self.tiers[-1:])._filed(packed=False)
        return apply_bloom_filter(
            binned_points, binned_intervals, [*self.keys, "_slot"], at_most
        ).drop("_slot")

    def _filed(self, packed: bool) -> DataFrame:
        """Explode each interval to one row per overlapping bin, keyed by `_slot`."""
        bits = _finest_tier(self.start, self.end, self.tiers)
        bins = sequence(_bin(self.start, bits), _bin(self.end, bits))
        exploded = self.intervals.withColumn("_slot", explode(bins))
        return exploded.withColumn("_slot", _slot(col("_slot"), bits, packed))


def _slot(bin_number: Column, bits: Column, packed: bool) -> Column:
    slot_type, mask_bits = ("int", 25) if packed else ("long", 57)
    return (bin_number.bitwiseAND(2**mask_bits - 1) * 64 + bits).cast(slot_type)


def _bin(position: Column, bits: Column) -> Column:
    return call_function("shiftright", position.cast("long"), bits)


def _finest_tier(start: Column, end: Column, tiers: Sequence[int]) -> Column:
    *finer, widest = map(lit, tiers)
    return coalesce(
        *(
            when(_bin(end, bits) - _bin(start, bits) < 2**_TIER_BITS, bits)
            for bits in finer
        ),
        widest
    )
