"""Size estimation and skew detection, used by the other operators to choose an execution strategy."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, xxhash64

from locuslake.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.locuslake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_SORT_BYTES_KEY = "spark.locuslake.maxSortBytes"

_MAX_LISTED_GROUPS = 1_000
_SAMPLES_PER_FULL_GROUP = 200
_BYTES_PER_TASK = 128 * 1024 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Excluding variable-length data, a row being sorted takes one word per column, plus five for its header and sort entry.
_WORD_BYTES = 8
_WORDS_PER_SORTED_ROW = 5

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_scan_conf_lock = RLock()

Transform = Callable[[DataFrame], DataFrame]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a stored table but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame, growth: float = 1) -> bool:
    """Whether `growth` times the rows stay within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold / growth


def materialize_for_broadcast(df: DataFrame, growth: float = 1) -> DataFrame:
    """Materialize `df` to get accurate size statistics if its current estimate rules out a broadcast join.

    Writing a derived lookup table is cheap compared with the fact table shuffle that knowing its size often avoids.
    `growth` is the factor by which the row count will increase before the join.
    """
    return df if can_broadcast(df, growth) else materialize(df)


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize `df` if reading it twice would recompute a shuffle join."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return materialize(df) if re.search("SortMergeJoin|ShuffledHashJoin", plan) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, growth: float = 1) -> int:
    """Estimate the partitions needed to use every core and to hold a stored table at `growth` times its size."""
    num_partitions = math.ceil(estimate_size_bytes(df) * growth / _BYTES_PER_TASK)
    return max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort a stored, flat table using every core.

    `MAX_SORT_BYTES_KEY` configures the approximate byte limit per task. A sort holds decoded rows, which are dozens
    of times their Parquet size, so the table is scanned to measure them.
    """
    max_sort_bytes = int(
        df.sparkSession.conf.get(MAX_SORT_BYTES_KEY, str(_BYTES_PER_TASK))
    )
    fixed_bytes = lit(_WORD_BYTES * (len(df.columns) + _WORDS_PER_SORTED_ROW)).cast(
        "long"
    )
    variable_bytes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    decoded_bytes = df.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()[0] or 0
    return max(math.ceil(decoded_bytes / max_sort_bytes), estimate_partitions(df))


@contextmanager
def scans_split_into(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Split file scans run in this context into at least `tasks` partitions, as far as their row groups allow.

    The setting is session-wide, so a lock serializes the blocks that need it. Each of them already uses every core.
    """
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _scan_conf_lock:
        previous_value = spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        spark.conf.set(_MIN_PARTITION_NUM_KEY, max(tasks, int(previous_value or 0)))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_MIN_PARTITION_NUM_KEY)
            else:
                spark.conf.set(_MIN_PARTITION_NUM_KEY, previous_value)


def ensure_min_parallelism(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Repartition compute-heavy rows if their source, `sized_like`, is too small for a scan to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if estimate_size_bytes(sized_like) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def preaggregate_if_shuffled(
    df: DataFrame, other_df: DataFrame, preaggregate: Transform
) -> DataFrame:
    """Pre-aggregate `df` for a join with `other_df`, unless `other_df` can be broadcast, which avoids the shuffle."""
    return df if can_broadcast(other_df) else materialize(preaggregate(df))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def get_skew_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect groups that are too large for one task."""
    return min(1.0, _SAMPLES_PER_FULL_GROUP / get_max_group_rows(spark))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the key hashes of the largest skewed groups to their sizes, as multiples of `get_max_group_rows`.

    Sizes are estimated from a small sample. They are only used to choose between equivalent exact strategies, so
    estimation errors affect run time but never results.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    fraction = get_skew_sample_fraction(df.sparkSession)
    counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    sizes_df = counts_df.select(
        "hash", (col("count") / (max_rows * fraction)).alias("size")
    ).filter("size > 1")
    return dict(sizes_df.orderBy(desc("size")).limit(_MAX_LISTED_GROUPS).collect())


def is_in_skewed_groups(keys: Sequence[str], group_hashes: Iterable[int]) -> Column:
    """Return whether a row belongs to one of the groups found by `find_skewed_groups`."""
    return xxhash64(*keys).isin(list(group_hashes))


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    large: Transform,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `ordinary` to groups that fit in one task and `large` to skewed groups, then union the results.

    Both transforms must be equivalent. `sized_like` is a cheaper DataFrame with the same keys and groups at least
    as large, sampled instead of `df` to detect skew. Shuffle joins in `df` are never recomputed.
    """
    if sized_like is None:
        df = sized_like = materialize_for_reuse(df)
    skewed_groups = find_skewed_groups(sized_like, keys)
    if not skewed_groups:
        return ordinary(df)
    if len(skewed_groups) == _MAX_LISTED_GROUPS:
        return large(df)
    df = materialize_for_reuse(df)
    is_skewed = is_in_skewed_groups(keys, skewed_groups)
    return ordinary(df.filter(~is_skewed)).unionByName(large(df.filter(is_skewed)))
