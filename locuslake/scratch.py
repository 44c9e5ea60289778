"""Scratch storage for intermediate results that must survive executor loss.

Results are written to uniquely named directories that this module creates under the cluster's shared checkpoint
directory. The library never deletes anything outside those scratch directories.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from locuslake.sources.folders import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or enclosing scope ends."""
    parent_dir = _scope_dir.get() or _get_application_dir(
        spark.sparkContext, _get_shared_root(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Long-running applications need this to free storage.

    DataFrames built inside the block must not be used after it exits.
    """
    scratch_dir = new_scratch_path(spark, "scope")
    file_system, path = get_filesystem_and_path(spark.sparkContext, scratch_dir)
    file_system.mkdirs(path)
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet in the shared scratch directory and reading it back.

    This truncates the lineage like a checkpoint, and also gives the optimizer accurate size statistics and
    enables column pruning.
    """
    return _write_and_read_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of `job` and delete its intermediate results."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _write_and_read_parquet(job(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_dir(context: SparkContext, root: str) -> str:
    application_dir = f"{root.rstrip('/')}/locuslake-{uuid4().hex}"
    file_system, path = get_filesystem_and_path(context, application_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return application_dir
