"""Tests that equi-joins and range joins match a brute-force comparison of all pairs, regardless of physical plan."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from locuslake.operators.intervals import (
    join_overlapping_intervals,
    join_points_to_intervals,
    join_points_within_radius,
)
from locuslake.operators.joins import balanced_join, join_group_summary
from locuslake.operators.pushdown import (
    MAX_LISTED_KEYS,
    MAX_LISTED_RANGES,
    prefilter_by_keys,
    prefilter_by_ranges,
)
from tests.building import collect_multiset, make_df, get_executed_plan

# Positions near the bin boundaries of every tier, spaced a whole number of slots apart.
BOUNDARY_POSITIONS = [
    centre + offset
    for centre in (0, 2**16, 2**28, 2**31, 2**41, 2**60)
    for offset in (-51, -50, -1, 0, 1, 50)
]


def make_skewed_df(spark):
    """Build a DataFrame with one hot key duplicated in every partition, plus unique keys and a null."""
    key = when(col("id") % 3 > 0, 7).when(col("id") > 0, col("id"))
    return spark.range(900, numPartitions=6).select(key.alias("key"))


def generate_random_intervals(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    endpoints = [*BOUNDARY_POSITIONS, None, -(2**63), 2**63 - 1]
    return [
        (rng.choice([1, 2]), rng.choice(endpoints), rng.choice(endpoints))
        for _ in range(120)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(either, how):
    skewed_df = make_skewed_df(either)
    lookup_df = make_df(
        either,
        "key int, name string",
        [(7, "hot"), (7, "twin"), (3, "cold"), (None, "none"), (1, "unused")],
    )
    assert collect_multiset(
        balanced_join(skewed_df, lookup_df, "key", how)
    ) == collect_multiset(skewed_df.join(lookup_df, "key", how))


def test_balanced_join_broadcasts_only_within_threshold(spark, strained):
    def get_join_plan(session, **options):
        return get_executed_plan(
            balanced_join(
                make_skewed_df(session), session.range(9).toDF("key"), "key", **options
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(spark, growth=10**9)
    assert "SortMergeJoin [key" in get_join_plan(strained)


def test_balanced_join_spreads_hot_key_across_partitions(strained):
    joined_df = balanced_join(
        make_skewed_df(strained), strained.range(900).toDF("key"), "key"
    )
    rows_per_partition = collect_multiset(
        joined_df.withColumn("task", spark_partition_id()).filter("key = 7"), "task"
    )
    assert len(rows_per_partition) > 1
    assert rows_per_partition.total() == 600


def test_group_summary_join_is_null_safe(either):
    df = make_df(either, "a string, b int", [(None, 1), (None, None), ("x", None)] * 30)
    assert collect_multiset(
        join_group_summary(df, df.groupBy("a", "b").count(), ["a", "b"]), "count"
    ) == {30: 90}


def test_point_in_interval_join_matches_brute_force(either):
    points = [(1, position) for position in BOUNDARY_POSITIONS] + [(2, 0)] * 50
    intervals = generate_random_intervals(0)
    joined_df = join_points_to_intervals(
        make_df(either, "chromosome int, at long", points),
        "at",
        make_df(either, "chromosome int, low long, high long", intervals),
        ("low", "high"),
    )
    assert collect_multiset(joined_df, "at", "low", "high") == Counter(
        (position, low, high)
        for point_chrom, position in points
        for interval_chrom, low, high in intervals
        if point_chrom == interval_chrom
        and None not in (low, high)
        and low <= position <= high
    )


@pytest.mark.parametrize("radius", [0, 50, 19_999])
def test_radius_join_matches_brute_force(either, radius):
    sites_df = make_df(
        either,
        "chromosome int, at long",
        [(1, position) for position in BOUNDARY_POSITIONS],
    )
    joined_df = join_points_within_radius(
        sites_df, "at", sites_df.withColumnRenamed("at", "centre"), "centre", radius
    )
    assert collect_multiset(joined_df, "at", "centre") == Counter(
        (a, b)
        for a in BOUNDARY_POSITIONS
        for b in BOUNDARY_POSITIONS
        if abs(a - b) <= radius
    )


def test_overlap_join_returns_each_pair_once(either):
    spans = [
        row
        for row in generate_random_intervals(1)
        if None not in row and row[1] <= row[2]
    ]
    features = [row for row in generate_random_intervals(2) if None not in row]
    joined_df = join_overlapping_intervals(
        make_df(either, "chromosome int, a long, b long", spans),
        ("a", "b"),
        make_df(either, "chromosome int, c long, d long", features),
        ("c", "d"),
    )
    assert collect_multiset(joined_df, "a", "b", "c", "d") == Counter(
        (a, b, c, d)
        for span_chrom, a, b in spans
        for feature_chrom, c, d in features
        if span_chrom == feature_chrom and c <= b and d >= a
    )


def test_prefilter_is_skipped_above_key_or_range_limit(spark):
    df = spark.range(2000).select(
        "id", lit(1).alias("chromosome"), col("id").alias("build_37_pos")
    )
    assert prefilter_by_keys(df, df.filter("id < 3"), "id").count() == 3
    assert (
        prefilter_by_keys(df, df.filter(col("id") <= MAX_LISTED_KEYS), "id").count()
        == 2000
    )

    bounds = col("id"), col("id") + 1
    assert prefilter_by_ranges(df, df.filter("id < 0"), *bounds).count() == 0
    assert prefilter_by_ranges(df, df.filter("id IN (5, 50)"), *bounds).count() == 4
    assert (
        prefilter_by_ranges(
            df, df.filter(col("id") <= MAX_LISTED_RANGES), *bounds
        ).count()
        == 2000
    )
