"""SparkSession setup with default configuration tuned for the library's jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Searches and micro-batches reuse their plans, whose combined stages exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mapping produces the same gene symbols without loading the ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the master passed to spark-submit is used."""
    builder = SparkSession.builder.appName("locuslake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, writes: Sequence[Callable[[], None]]) -> None:
    """Run independent writes concurrently so small ones do not leave the cluster idle, and wait for all to finish."""
    with ThreadPoolExecutor(max(len(writes), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()
