"""Spark helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, xxhash64

from locuslake.operators.components import component_labels
from locuslake.operators.joins import balanced_join
from locuslake.scratch import materialize, materialize_job

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_RANGE = 1 << 52


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and let Spark release its upstream shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result, cleaning up its shuffle files and intermediate tables."""
    with _shuffle_cleanup(spark):
        return materialize_job(spark, job)


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def take_sample(
    df: DataFrame, sort_key: Column, max_rows: int, *tiebreakers: str
) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest `sort_key`, a uniform random value multiplied by the row count.

    Rows that are unlikely to be selected are filtered out before the sort.
    """
    return (
        df.filter(sort_key < 2 * max_rows + 100)
        .orderBy(sort_key, *tiebreakers)
        .limit(max_rows)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark also applies the limit before the shuffle, avoiding skew from hot keys."""
    return df.withColumn(
        "nth", row_number().over(Window.partitionBy(key).orderBy(key))
    ).filter("nth = 1")


def with_component_ids(
    members: DataFrame, edges: DataFrame, node_col: str, id_col: str
) -> DataFrame:
    """Add `component_id`, the minimum `id_col` in the connected component of `node_col`, given edges (`a`, `b`).

    Also adds `component`, a representative node that distinguishes components even if ids are null or duplicated.
    `members` is read more than once. Any number of rows may share a node.
    """
    labels = component_labels(edges).select(
        col("node").alias(node_col), col("label").alias("component")
    )
    nodes = (
        members.groupBy(node_col)
        .agg(F.min(id_col).alias("lowest"))
        .join(labels, node_col, "left")
    )
    nodes = stored(nodes.withColumn("component", coalesce("component", node_col)))
    component_ids = stored(
        nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    )
    return balanced_join(
        members,
        balanced_join(nodes.drop("lowest"), component_ids, "component"),
        node_col,
        "left",
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    Otherwise shuffle files remain until the next garbage collection and accumulate over a multi-step job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
