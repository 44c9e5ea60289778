"""Test ranks, quantiles and densities against NumPy on heavily skewed groups."""

import math
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from locuslake.operators.density import bandwidths, grid_points, kernel_density
from locuslake.operators.quantiles import box_statistics, count_values, exact_quantiles
from locuslake.operators.ranking import (
    assign_surrogate_keys,
    dense_ranks,
    top_n_per_group,
    number_rows_globally,
    number_rows,
    paginate,
)
from locuslake.operators.sizing import transform_by_group_size
from tests.building import collect_multiset, make_df, get_executed_plan

SCHEMA = "key string, x double"


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(0)
    return {
        "hot": [rng.lognormvariate(0, 1) for _ in range(2500)],
        "copies": [3.0] * 400,
        "mostly zero": [0.0] * 90 + [7.0, 7.0, 9.0],
        None: [round(rng.gauss(0, 2)) * 1.0 for _ in range(200)],
        "pair": [1.0, 2.0],
        "zeros": [0.0, 0.0],
        "single": [5.0],
    }


def make_groups_df(spark, groups):
    return make_df(
        spark, SCHEMA, [(key, x) for key, values in groups.items() for x in values]
    ).repartition(5)


def test_number_rows_orders_nulls_last(either, groups):
    with_nulls = {key: [None, *values] for key, values in groups.items()}
    numbered_df = number_rows(
        make_groups_df(either, with_nulls), ["key"], ["x"], "number"
    )
    assert collect_multiset(numbered_df) == Counter(
        (key, x, row_number)
        for key, values in groups.items()
        for row_number, x in enumerate([*sorted(values), None], 1)
    )


def test_number_rows_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(240_000, numPartitions=16).selectExpr(
        "id DIV 239999 AS key", "1.0d AS x"
    )
    numbered_df = number_rows(duplicates_df, ["key"], ["x"], "number")
    assert numbered_df.filter("key = 0").selectExpr(
        "count(DISTINCT number)", "max(number)"
    ).first() == (239_999, 239_999)
    assert (
        max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in numbered_df.inputFiles()
        )
        <= 60_000
    )


def test_dense_ranks_have_no_gaps(either, groups):
    expected_ranks = {
        key: {x: rank for rank, x in enumerate(sorted(set(values)), 1)}
        for key, values in groups.items()
    }
    ranked_df = dense_ranks(make_groups_df(either, groups), ["key"], {"rank": "x"})
    assert collect_multiset(ranked_df) == Counter(
        (key, x, expected_ranks[key][x])
        for key, values in groups.items()
        for x in values
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, groups):
    top_df = top_n_per_group(make_groups_df(spark, groups), ["key"], ["x"], 2, "number")
    assert collect_multiset(top_df, "key", "x") == Counter(
        (key, x) for key, values in groups.items() for x in sorted(values)[:2]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_all_rows_use_distributed_transform_when_too_many_groups_are_large(strained):
    df = strained.range(1100 * 25 + 1).select(floor(col("id") / 25).alias("key"))
    transforms = [
        lambda subset_df, name=name: subset_df.withColumn("step", lit(name))
        for name in ("ordinary", "large")
    ]
    assert collect_multiset(
        transform_by_group_size(df, ["key"], *transforms), "step"
    ) == {"large": 1100 * 25 + 1}
    assert collect_multiset(
        transform_by_group_size(df.filter("key >= 1099"), ["key"], *transforms), "step"
    ) == {"large": 25, "ordinary": 1}


def test_number_rows_globally_uses_code_point_order(either):
    names = [f"n{i}" for i in range(300)] + ["", "Z", "é", "ｚ", "𝔊"]
    numbered_df = number_rows_globally(
        make_df(either, "name string", [(name,) for name in names]),
        ["name"],
        "id",
        after=10,
    )
    assert collect_multiset(numbered_df) == Counter(enumerate(sorted(names), 11))


def test_surrogate_keys_start_after_max_existing_key(spark):
    new_df = make_df(spark, "name string", [("b",), ("a",)])
    existing_df = make_df(spark, "id long", [(2,), (9,)])
    assert collect_multiset(
        assign_surrogate_keys(new_df, existing_df, "id", ["name"])
    ) == Counter([(10, "a"), (11, "b")])
    assert collect_multiset(
        assign_surrogate_keys(new_df, existing_df.limit(0), "id", ["name"])
    ) == Counter([(1, "a"), (2, "b")])


def test_paginate_applies_offset_and_limit_in_sort_order(spark):
    assert [
        row.id
        for row in paginate(spark.range(50).repartition(4), ["id"], 3, skip=6).collect()
    ] == [6, 7, 8]


def test_quantiles_are_exact(either, groups):
    probabilities = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    quantiles_df = exact_quantiles(
        make_groups_df(either, groups), ["key"], col("x"), probabilities
    )
    actual = {row.key: row for row in quantiles_df.collect()}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key].n == len(values)
        assert [actual[key][name] for name in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_box_statistics_match_known_values(spark):
    df = make_df(
        spark, SCHEMA, [("a", x) for x in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None)]
    )
    assert list(collect_multiset(box_statistics(df, ["key"], col("x")))) == [
        ("a", 6, 2.25, 3.5, 4.75, 1, 5, (100,))
    ]


def test_box_statistics_include_all_outliers(either, groups):
    for stats in box_statistics(
        make_groups_df(either, groups), ["key"], col("x")
    ).collect():
        values = np.sort(groups[stats.key])
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inlier_mask = np.abs(values - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9
        assert (stats.whisker_low, stats.whisker_high) == (
            values[inlier_mask][0],
            values[inlier_mask][-1],
        )
        assert stats.outliers == values[~inlier_mask].tolist()


def densities(df, low, high, num_points, **options):
    counts_df = count_values(df, ["key"], col("x"))
    curves_df = bandwidths(counts_df, ["key"]).withColumns(
        {"grid_low": lit(low), "grid_high": lit(high)}
    )
    grid_df = grid_points(
        kernel_density(counts_df, ["key"], curves_df, num_points, **options)
    )
    # The kernel sum UDF appears twice: once for single-chunk curves and once for multi-chunk curves.
    assert get_executed_plan(grid_df).count("ArrowEvalPython") == 2
    return grid_df.orderBy("key", "grid_no").collect()


def test_kernel_density_matches_known_values(spark):
    curve = densities(
        make_df(spark, SCHEMA, [("a", x) for x in (2.0, 3.0, 4.0, 5.0)]), 2.0, 5.0, 3
    )
    assert curve[0].bandwidth == pytest.approx(0.763514, abs=1e-6)
    assert [point.density for point in curve] == pytest.approx(
        [0.190316, 0.248760, 0.190316], abs=1e-6
    )


@pytest.mark.parametrize(
    ("options", "tolerance"), [({}, 1e-9), ({"bins_per_bandwidth": 48}, 0.01)]
)
def test_kernel_density_matches_numpy_reference(either, groups, options, tolerance):
    points = densities(make_groups_df(either, groups), -3.0, 9.0, 25, **options)
    assert Counter(point.key for point in points) == {
        key: 25 for key in groups if key != "single"
    }
    for point in points:
        values = np.array(groups[point.key])
        sd = values.std(ddof=1)
        iqr = np.ptp(np.quantile(values, [0.25, 0.75]))
        bandwidth = (
            0.9
            * (min(sd, iqr / 1.34) or sd or abs(values[0]) or 1)
            * len(values) ** -0.2
        )
        density = np.exp(-0.5 * ((point.x - values) / bandwidth) ** 2).mean() / (
            bandwidth * math.sqrt(math.tau)
        )
        assert point.bandwidth == pytest.approx(bandwidth, rel=1e-9)
        assert point.density == pytest.approx(density, rel=tolerance, abs=1e-30)
