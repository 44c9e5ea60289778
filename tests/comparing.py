"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter

from locuslake.sources.dataset import TABLE_SCHEMAS
from tests.building import get_executed_plan

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-300
PARALLEL_CHECKS = 6

# (dataset, session fixture) pairs to run each query against.
TEST_SCENARIOS = [
    ("realistic", "spark"),
    ("awkward", "spark"),
    ("awkward", "strained"),
    ("empty", "spark"),
]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected, actual = connection.sql(sql), connection.from_arrow(result.toArrow())
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        expected, actual = _sort_for_comparison(expected), _sort_for_comparison(actual)

    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatches = [
                (row, expected_row)
                for row, expected_row in row_pairs
                if row[name] != expected_row[name]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first in {mismatches[0]}"
            )


def assert_scalable_plan(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_executed_plan(result),
    )


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `inspect` on each DataFrame before it is written as Parquet, including intermediate results."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@dataclass
class JobMetrics:
    """Row counts for a job's shuffle writes, join output and intermediate tables."""

    shuffled: int = 0
    paired: int = 0
    stored: int = 0


def collect_job_metrics(job: Callable[[], DataFrame]) -> JobMetrics:
    """Run a job and sum the plan metrics of its result and of every DataFrame it writes."""
    metrics = JobMetrics()

    def record_plan_metrics(df: DataFrame) -> int:
        execution = df._jdf.queryExecution()
        row_count = execution.toRdd().count()
        for node in _iter_plan_nodes(execution.executedPlan()):
            if node.nodeName() == "Exchange":
                metrics.shuffled += (
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
            elif "Join" in node.nodeName():
                metrics.paired += node.metrics().apply("numOutputRows").value()
        return row_count

    def record_write_metrics(df: DataFrame) -> None:
        metrics.stored += record_plan_metrics(df)

    with watching_writes(record_write_metrics):
        record_plan_metrics(job())
    return metrics


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(index))


def _sort_for_comparison(relation: duckdb.DuckDBPyRelation) -> pa.Table:
    """Sort by the non-double columns first, so that floating-point error cannot change the row order."""
    double_columns = [
        f'"{name}"'
        for name, dtype in zip(relation.columns, relation.types)
        if dtype == "DOUBLE"
    ]
    exact_columns = [
        f'"{name}"' for name in relation.columns if f'"{name}"' not in double_columns
    ]
    rounded_columns = [f"printf('%.7e', {name} + 0.0)" for name in double_columns]
    return relation.order(
        ", ".join([*exact_columns, *rounded_columns, *double_columns])
    ).to_arrow_table()


def submit_parallel_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Queries on small tables mostly wait for the scheduler, so running them concurrently is several times faster. Any
    intermediate DataFrames that the checks write must also have scalable plans.
    """
    items = [item for item in request.session.items if item.module is request.module]
    with watching_writes(assert_scalable_plan), ThreadPoolExecutor(
        PARALLEL_CHECKS
    ) as pool:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in items
            if request.fixturename in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)
