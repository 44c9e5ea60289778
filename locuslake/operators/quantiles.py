"""Exact quantiles and box plot statistics for groups of any size.

Quantile q is linearly interpolated at position (n - 1) * q of the sorted values. Nulls are ignored. A group that
fits in one task is sorted in an array. A larger group is aggregated to counts per value, and its quantiles are found
where the cumulative count exceeds the target positions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    sort_array,
    when,
)

from locuslake.operators.joins import join_group_summary
from locuslake.operators.ranking import running_total
from locuslake.operators.sizing import (
    transform_by_group_size,
    materialize_for_broadcast,
)
from locuslake.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to this multiple of the IQR. The tolerance keeps a value on the fence inside despite rounding error.
WHISKER_IQR_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with `n` and a column for each named quantile."""
    return transform_by_group_size(
        _non_null_values(df, keys, value),
        keys,
        ordinary=lambda groups_df: _quantiles_from_arrays(
            groups_df, keys, quantiles
        ).drop("values"),
        large=lambda groups_df: quantiles_from_counts(
            count_values(groups_df, keys, col("value")), keys, quantiles
        ),
    )


def box_statistics(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group with `n`, the quartiles, both whiskers and the outliers in ascending order."""
    fence_offset = WHISKER_IQR_FACTOR * (col("q3") - col("q1")) + FENCE_TOLERANCE

    def is_inlier(x: Column) -> Column:
        return x.between(col("q1") - fence_offset, col("q3") + fence_offset)

    def summarize_small_groups(groups_df: DataFrame) -> DataFrame:
        stats_df = _quantiles_from_arrays(groups_df, keys, QUARTILES).withColumn(
            "inside", F.filter("values", is_inlier)
        )
        return stats_df.select(
            *keys,
            "n",
            *QUARTILES,
            array_min("inside").alias("whisker_low"),
            array_max("inside").alias("whisker_high"),
            F.filter("values", lambda x: ~is_inlier(x)).alias("outliers"),
        )

    def summarize_skewed_groups(groups_df: DataFrame) -> DataFrame:
        value_col = col("value")
        counts_df = count_values(groups_df, keys, value_col)
        outliers = when(
            ~is_inlier(value_col), array_repeat(value_col, col("copies").cast("int"))
        )
        return (
            join_group_summary(
                counts_df,
                materialize_for_broadcast(
                    quantiles_from_counts(counts_df, keys, QUARTILES)
                ),
                keys,
            )
            .groupBy(*keys, "n", *QUARTILES)
            .agg(
                F.min(when(is_inlier(value_col), value_col)).alias("whisker_low"),
                F.max(when(is_inlier(value_col), value_col)).alias("whisker_high"),
                sort_array(flatten(collect_list(outliers))).alias("outliers"),
            )
        )

    return transform_by_group_size(
        _non_null_values(df, keys, value),
        keys,
        summarize_small_groups,
        summarize_skewed_groups,
    )


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return a materialized table of each group's distinct non-null values (`value`) and their counts (`copies`)."""
    return materialize(
        _non_null_values(df, keys, value)
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
    )


def quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the same result as `exact_quantiles` from the output of `count_values`."""
    cumulative_df = running_total(
        counts_df, keys, ["value"], "copies", "reached"
    ).withColumnRenamed("group_total", "n")

    def value_at(index: Column) -> Column:
        return F.min(when(col("reached") > index, col("value")))

    quantile_exprs = [
        _interpolate_quantile(value_at, fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    return cumulative_df.groupBy(*keys, "n").agg(*quantile_exprs)


def _non_null_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    return df.select(*keys, value.alias("value")).filter("value IS NOT NULL")


def _quantiles_from_arrays(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(
        count("*").alias("n"), sort_array(collect_list("value")).alias("values")
    )

    def value_at(index: Column) -> Column:
        return get("values", index.cast("int"))

    return grouped_df.withColumns(
        {
            name: _interpolate_quantile(value_at, fraction)
            for name, fraction in quantiles.items()
        }
    )


def _interpolate_quantile(
    value_at: Callable[[Column], Column], fraction: float
) -> Column:
    position = (col("n") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
