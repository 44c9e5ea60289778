"""Gaussian kernel density estimation per group, using the value counts from `count_values`."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode_outer,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from locuslake.operators.joins import join_group_summary
from locuslake.operators.quantiles import QUARTILES, quantiles_from_counts
from locuslake.operators.ranking import running_total
from locuslake.operators.sizing import materialize_for_broadcast, estimate_partitions
from locuslake.scratch import materialize

GRID_POINTS = 512
NEGLIGIBLE_DENSITY = 1e-200

_VALUES_PER_CHUNK = 1024


def bandwidths(
    counts: DataFrame, keys: Sequence[str], variance_within: Column | float = 0.0
) -> DataFrame:
    """Compute the `bandwidth` by Silverman's rule for each group with at least two observations.

    Also returns the group size `n` and distinct count `n_values`. If the interquartile range is zero, the scale falls
    back to the standard deviation, then to the absolute median, and then to 1. An input row may summarise several
    values by their mean and `variance_within`.
    """
    quartiles = materialize(
        quantiles_from_counts(counts, keys, QUARTILES).where("n >= 2")
    )
    # Centring on the median keeps the variance numerically stable for close values and exactly 0 for identical ones.
    deviation = col("value") - col("median")
    frequency = col("copies")
    n = col("n")
    sum_of_squares = F.sum(frequency * (deviation * deviation + variance_within))
    variance = (sum_of_squares - F.pow(F.sum(frequency * deviation), 2) / n) / (n - 1)
    group_stats = (
        join_group_summary(counts, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(sqrt(variance).alias("sd"), count("*").alias("n_values"))
    )

    scales = [
        expr("least(sd, (q3 - q1) / 1.34d)"),
        col("sd"),
        F.abs("median"),
        lit(1.0),
    ]
    scale = coalesce(*(when(candidate > 0, candidate) for candidate in scales))
    return group_stats.select(
        *keys, "n", "n_values", (0.9 * scale * F.pow(n, -0.2)).alias("bandwidth")
    )


def bandwidths_by_histogram(
    df: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute exact `bandwidths` from raw `value` rows, for a few large groups with high-cardinality values.

    The first scan builds a histogram with the moments of each bin. The second counts individual values only in bins
    that contain a quartile. `n_values` is the histogram's row count after expanding those bins to distinct values.
    """
    value, bin_keys = col("value"), [*keys, "_bin"]
    binned = df.select(*keys, "value", floor(value / bin_width).alias("_bin"))
    mean = least(greatest(avg(value), F.min(value)), F.max(value))
    moments = (
        count("*").alias("copies"),
        mean.alias("value"),
        var_pop(value).alias("_within"),
    )
    histogram = running_total(
        materialize(binned.groupBy(*bin_keys).agg(*moments)),
        keys,
        ["_bin"],
        "copies",
        "_reached",
    )

    quartile_ranks = [
        (col("group_total") - 1) * fraction for fraction in QUARTILES.values()
    ]
    has_quartile = [
        (col("_reached") - col("copies") <= ceil(rank))
        & (floor(rank) < col("_reached"))
        for rank in quartile_ranks
    ]
    histogram = materialize(
        histogram.withColumn("_spelled_out", reduce(or_, has_quartile))
    )
    quartile_rows = join_group_summary(
        binned, histogram.where("_spelled_out").select(*bin_keys), bin_keys
    )
    value_counts = quartile_rows.groupBy(*keys, "value").agg(
        count("*").alias("copies"), lit(0.0).alias("_within")
    )
    counts = materialize(
        value_counts.unionByName(
            histogram.where("NOT _spelled_out").select(*value_counts.columns)
        )
    )
    return bandwidths(counts, keys, variance_within=col("_within"))


def kernel_density(
    counts: DataFrame,
    keys: Sequence[str],
    curves: DataFrame,
    n_points: int = GRID_POINTS,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Evaluate each density curve on its grid as a `densities` array. Use `grid_points` to get one row per point.

    `curves` is the output of `bandwidths` plus the grid bounds `grid_low` and `grid_high`. Kernel sums are exact
    unless `bins_per_bandwidth` is set, in which case the values in each bin are approximated by their mean.

    Each curve's values are hashed into chunks of bounded size. Chunks are summed over the grid independently, and only
    curves with multiple chunks need another shuffle.
    """
    curve_cols = [*keys, "n", "bandwidth", "grid_low", "grid_high"]
    centres = join_group_summary(
        counts, materialize_for_broadcast(curves), keys
    ).withColumn("_bin", col("value"))
    if bins_per_bandwidth:
        nearest_bin = rint(col("value") / col("bandwidth") * bins_per_bandwidth).alias(
            "_bin"
        )
        bins = centres.groupBy(*curve_cols, "n_values", nearest_bin)
        centres = bins.agg(
            expr("sum(value * copies) / sum(copies) AS value"),
            F.sum("copies").alias("copies"),
        )

    n_chunks = ceil(col("n_values") / _VALUES_PER_CHUNK)
    chunk_id = pmod(xxhash64("_bin"), n_chunks).alias("_chunk")
    chunked = centres.groupBy(*curve_cols, chunk_id, (n_chunks == 1).alias("_is_whole"))
    chunks = materialize(
        chunked.agg(collect_list(struct("value", "copies")).alias("_list"))
    )
    area = col("n") * col("bandwidth") * math.sqrt(math.tau)

    def evaluate_chunks(df: DataFrame) -> DataFrame:
        sums = _make_kernel_sum_udf(n_points)(
            "_list.value", "_list.copies", "bandwidth", area, "grid_low", "grid_high"
        )
        repartitioned = df.repartition(
            estimate_partitions(df, growth=n_points), *keys, "_chunk"
        )
        return repartitioned.select(*curve_cols, sums.alias("_sums"))

    merged = (
        evaluate_chunks(chunks.where("NOT _is_whole"))
        .select(*curve_cols, _explode_grid_steps("_sums", "_sum"))
        .groupBy(*curve_cols, "_step")
        .agg(F.sum("_sum").alias("_sum"))
        .groupBy(*curve_cols)
        .agg(sort_array(collect_list(struct("_step", "_sum")))["_sum"].alias("_sums"))
    )
    return (
        evaluate_chunks(chunks.where("_is_whole"))
        .unionByName(merged)
        .withColumnRenamed("_sums", "densities")
    )


def grid_position(step: Column, n_points: Column | int) -> Column:
    """Return the coordinate of a zero-based `step` on an evenly spaced grid from `grid_low` to `grid_high`."""
    low, high = col("grid_low"), col("grid_high")
    return low + (high - low) * step / (n_points - 1)


def grid_points(curves: DataFrame) -> DataFrame:
    """Explode each curve to one row per grid point, with a one-based `grid_no`, `x` and `density` (0 if negligible).

    This multiplies the row count by hundreds, so apply it after any joins.
    """
    step, density = col("_step"), col("density")
    with_size = curves.withColumn("_points", size("densities"))
    return with_size.select("*", _explode_grid_steps("densities", "density")).select(
        *curves.drop("densities", "grid_low", "grid_high").columns,
        (step + 1).alias("grid_no"),
        grid_position(step, col("_points")).alias("x"),
        when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def _explode_grid_steps(array_col: str, output_col: str) -> Column:
    """Explode an array into `_step` and `output_col`.

    Uses an outer explode because the optimizer would otherwise add an empty-array filter, computing every array twice.
    """
    return posexplode_outer(array_col).alias("_step", output_col)


def _make_kernel_sum_udf(n_points: int) -> Callable[..., Column]:
    """Build a pandas UDF that sums a chunk's kernels at each grid point, normalised by the full curve's area."""

    @pandas_udf("array<double>")
    def sum_kernels(
        centres: pd.Series,
        weights: pd.Series,
        widths: pd.Series,
        areas: pd.Series,
        lows: pd.Series,
        highs: pd.Series,
    ) -> pd.Series:
        steps = np.arange(n_points)
        sums = []
        for centre, weight, width, area, low, high in zip(
            centres, weights, widths, areas, lows, highs
        ):
            grid = low + (high - low) * steps / (n_points - 1)
            exponent = -0.5 * np.square((grid - centre[:, None]) / width)
            # Clamp the exponent to avoid slow subnormal arithmetic. Values below exp(-700) are negligible.
            sums.append(
                np.einsum("i,ij->j", weight, np.exp(np.maximum(exponent, -700.0)))
                / area
            )
        return pd.Series(sums, dtype=object)

    return sum_kernels
