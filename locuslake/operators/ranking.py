"""Row numbers, ranks and running totals that never sort a skewed group in a single task.

All sorting is ascending with nulls last.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from locuslake.operators.joins import join_group_summary
from locuslake.operators.sizing import (
    transform_by_group_size,
    materialize_for_broadcast,
    get_shuffle_partitions,
)
from locuslake.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark also applies a small row number limit before the shuffle, so skewed groups are truncated map-side.
    """
    return df.withColumn(
        output_col, row_number().over(_ordered_window(keys, order_by))
    ).filter(col(output_col) <= n)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. Tied rows get consecutive numbers."""

    def number_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumn(
            output_col, row_number().over(_ordered_window(keys, order_by)).cast("long")
        )

    def number_skewed_groups(groups_df: DataFrame) -> DataFrame:
        return _number_across_partitions(groups_df, keys, order_by, output_col)

    return transform_by_group_size(
        df, keys, number_small_groups, number_skewed_groups, sized_like
    )


def dense_ranks(
    df: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add dense ranks within each group. `rank_cols` maps each output column to the column to rank by."""

    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumns(
            {
                name: dense_rank().over(_ordered_window(keys, [sort_col]))
                for name, sort_col in rank_cols.items()
            }
        )

    def rank_skewed_groups(groups_df: DataFrame) -> DataFrame:
        ranked_df = groups_df
        for name, sort_col in rank_cols.items():
            values_df = _number_across_partitions(
                groups_df.select(*keys, sort_col).distinct(), keys, [sort_col], name
            )
            ranked_df = join_group_summary(
                ranked_df,
                materialize_for_broadcast(
                    values_df.select(*keys, sort_col, col(name).cast("int"))
                ),
                [*keys, sort_col],
            )
        return ranked_df

    return transform_by_group_size(df, keys, rank_small_groups, rank_skewed_groups)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of `value_col` within each group, and the group's sum as `group_total`.

    Skewed groups are range-partitioned by the sort order. Each partition computes its own cumulative sum and adds
    the total of the preceding partitions as an offset.
    """
    group_window = Window.partitionBy(*keys)
    range_keys = [*keys, "_range"]

    def cumulative_sum(partition_by: Sequence[str]) -> Column:
        return F.sum(value_col).over(
            _ordered_window(partition_by, order_by).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )

    def sum_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumns(
            {
                output_col: cumulative_sum(keys),
                "group_total": F.sum(value_col).over(group_window),
            }
        )

    def sum_skewed_groups(groups_df: DataFrame) -> DataFrame:
        partitioned_df = _range_partition(
            groups_df,
            [*keys, *order_by],
            get_shuffle_partitions(groups_df.sparkSession),
        )
        tagged_df = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )
        subtotals_df = tagged_df.groupBy(*range_keys).agg(
            F.sum(value_col).alias("_sum")
        )
        offset = F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")
        offsets_df = subtotals_df.select(
            *range_keys,
            offset.alias("_earlier"),
            F.sum("_sum").over(group_window).alias("group_total")
        )
        joined_df = join_group_summary(
            tagged_df, materialize_for_broadcast(offsets_df), range_keys
        )
        return joined_df.withColumn(
            output_col, col("_earlier") + cumulative_sum(range_keys)
        ).drop("_range", "_earlier")

    return transform_by_group_size(df, keys, sum_small_groups, sum_skewed_groups)


def number_rows_globally(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers across the whole table in the given order, starting at `after` + 1."""
    tagged_df = _with_partition_serials(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        tagged_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for (partition_id, first_serial, _), first_number in zip(
        partition_stats,
        accumulate((size for *_, size in partition_stats), initial=after + 1),
    ):
        offsets[partition_id] = first_number - first_serial
    return tagged_df.select(
        (col("_serial") + lit(offsets)[col("_range")]).alias(output_col), *df.columns
    )


def assign_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign surrogate keys to new dimension rows, starting after the highest existing key. Keys are never reused."""
    return number_rows_globally(
        new_df, order_by, key, after=existing_df.agg(F.max(key)).first()[0] or 0
    )


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Globally sort a table into `num_partitions` partitions with roughly equal row counts.

    Without `num_partitions`, Spark coalesces partitions by compressed size, which merges long runs of equal rows
    back together.
    """
    return _range_partition(df, order_by, num_partitions).sortWithinPartitions(
        *_ascending(order_by)
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], page_size: int = 5, skip: int = 0
) -> DataFrame:
    """Return one page of a table. Each task keeps only its first `skip` + `page_size` rows while sorting."""
    return df.orderBy(*_ascending(order_by)).offset(skip).limit(page_size)


def _with_partition_serials(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort and materialize rows with their partition ID (`_range`) and a `_serial` that is consecutive within it.

    Range boundaries are resampled on every execution, so these columns are only stable once materialized.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(
        sort_into_partitions(df, order_by, num_partitions).withColumns(id_cols)
    )


def _number_across_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    tagged_df = _with_partition_serials(
        df, [*keys, *order_by], get_shuffle_partitions(df.sparkSession)
    )
    range_keys = [*keys, "_range"]
    stats_df = tagged_df.groupBy(*range_keys).agg(
        count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    last_number = F.sum("_size").over(_ordered_window(keys, ["_range"]))
    offsets_df = materialize_for_broadcast(
        stats_df.select(*range_keys, (last_number - col("_last")).alias("_shift"))
    )
    return join_group_summary(tagged_df, offsets_df, range_keys).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def _ascending(order_by: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(column) for column in order_by]


def _ordered_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_ascending(order_by))


def _range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Range-partition with the input partition ID as a tiebreaker, so that long runs of equal rows can be split."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sort_cols = _ascending([*order_by, "_origin"])
    return (
        tagged_df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else tagged_df.repartitionByRange(*sort_cols)
    ).drop("_origin")
