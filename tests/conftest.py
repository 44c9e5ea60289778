"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from locuslake.operators.sizing import MAX_GROUP_ROWS_KEY
from locuslake.scratch import CHECKPOINT_DIR_KEY
from locuslake.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths by disabling broadcasts and lowering the group size limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(MAX_GROUP_ROWS_KEY, "20")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `strained` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that maps a dataset name ("realistic", "awkward" or "empty") to its directory.

    Only "realistic" requires `TEST_DATA_DIR`.
    """
    root = tmp_path_factory.mktemp("tables")
    data_dirs = {
        "awkward": write_tables(root / "awkward", generate_edge_case_tables()),
        "empty": write_tables(root / "empty", {}),
    }
    return lambda name: (
        str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
        if name == "realistic"
        else data_dirs[name]
    )
