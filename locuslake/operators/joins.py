"""A skew-aware equi-join that broadcasts when possible and salts hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from locuslake.operators.sizing import (
    can_broadcast,
    get_max_group_rows,
    get_skew_sample_fraction,
    materialize_for_reuse,
    get_shuffle_partitions,
)

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Keys are hashed into this many slots and salted per slot, which bounds the salt table for any number of hot keys.
_SALT_SLOTS = 1 << 16

# Oversample the right side by this factor, since even a few matching rows multiply a key's output.
_PARTNER_OVERSAMPLING = 50


def balanced_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    growth: float = 1,
    sized_like: DataFrame | None = None,
    vary_by: str | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `other`. `how` is inner, left, left_semi or left_anti.

    Broadcasts a side if it is small enough; `growth` accounts for an explode that the size estimate misses.
    Otherwise hot keys are salted in proportion to their output size (left rows times matching right rows), and only
    the matching right rows are replicated. `sized_like` is a cheaper DataFrame to sample for hot keys. The salt is
    derived from the column `vary_by`, which defaults to the first non-key integer column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(other, growth):
        return df.join(broadcast(other), keys, how)
    if how == "inner" and can_broadcast(df, growth):
        return broadcast(df).join(other, keys)

    # Hot keys are identified by hash, which depends on the data type, so key types must match on both sides.
    other = materialize_for_reuse(other).withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    if sized_like is None:
        df = sized_like = materialize_for_reuse(df)
    salt_counts = _salts_per_slot(
        sized_like, other if how in ("inner", "left") else other.limit(0), keys
    )
    if salt_counts is None:
        # The optimizer's size estimate ignores `growth`, so it would still broadcast without the sort-merge hint.
        return df.join(other.hint("merge") if growth > 1 else other, keys, how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.join(
            broadcast(salt_counts), _slot(keys) == col("_hot_slot"), "left"
        )
        return with_counts.withColumn("_salt", salt).drop("_hot_slot", "_salts")

    n_salts = coalesce("_salts", lit(1))
    salted = with_salt(
        df, pmod(_deterministic_row_hash(df.drop(*keys), vary_by), n_salts)
    )
    replicated = with_salt(other, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's summary to its rows. The join is null-safe, matching `groupBy` semantics."""
    group_key = struct(*keys).alias("_group")
    return balanced_join(
        df.select("*", group_key), summary.select("*", group_key).drop(*keys), "_group"
    ).drop("_group")


def _slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_SALT_SLOTS))


def _salts_per_slot(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the salt count `_salts` for each `_hot_slot`, or None if no key exceeds the per-task row limit.

    Output sizes are estimated from small samples. Estimation errors affect performance but never correctness.
    """
    spark = left.sparkSession
    left_fraction = get_skew_sample_fraction(spark)
    right_fraction = min(1.0, left_fraction * _PARTNER_OVERSAMPLING)
    left_sample = (
        left.select(*keys).sample(left_fraction, seed=0).withColumn("_own", lit(True))
    )
    samples = left_sample.unionByName(
        right.select(*keys)
        .sample(right_fraction, seed=0)
        .withColumn("_own", lit(False))
    )
    # Don't extrapolate from the first sampled right row, since one match is not evidence of duplicate keys.
    fan_out = 1 + greatest(count_if(~col("_own")) - 1, lit(0)) / right_fraction
    n_tasks = count_if("_own") / left_fraction * fan_out / get_max_group_rows(spark)
    hot_keys = samples.groupBy(*keys).agg(n_tasks.alias("_tasks")).filter("_tasks > 1")
    n_salts = _SALTS_PER_TASK * least(
        ceil(F.max("_tasks")), lit(get_shuffle_partitions(spark))
    )
    salt_counts = (
        hot_keys.groupBy(_slot(keys).alias("_hot_slot"))
        .agg(n_salts.cast("int").alias("_salts"))
        .toArrow()
    )
    return spark.createDataFrame(salt_counts) if len(salt_counts) else None


def _deterministic_row_hash(df: DataFrame, vary_by: str | None) -> Column:
    """Return a hash that varies across rows and is stable across task retries.

    The input partition id separates identical rows. Doubles are excluded because a recomputed sum may differ.
    """
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(spark_partition_id(), *([vary_by] if vary_by else integer_cols[:1]))
