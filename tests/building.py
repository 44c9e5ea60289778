"""Helpers for building small test inputs and collecting results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from locuslake import schemas
from locuslake.sources.table import Table
from locuslake.sources.warehouse import StarSchema


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, or of scalar values if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    hashable_rows = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]
    return Counter(row if len(row) > 1 else row[0] for row in hashable_rows)


def gene(
    gene_id,
    symbol,
    accession=None,
    chromosome=1,
    start=100,
    end=201,
    biotype="protein_coding",
) -> tuple:
    return (
        gene_id,
        accession or f"ENSG{gene_id}",
        symbol,
        chromosome,
        start,
        end,
        biotype,
    )


def qtl(
    gene_id=1,
    tissue_id=1,
    position=1000,
    pvalue=0.01,
    chromosome=1,
    source_id=1,
    beta=0.5,
    tstat=5.0,
) -> tuple:
    return (
        gene_id,
        tissue_id,
        chromosome,
        position,
        "A",
        "G",
        beta,
        tstat,
        pvalue,
        source_id,
    )


def star(spark: SparkSession, genes=(), tissues=(), qtls=(), levels=()) -> StarSchema:
    return StarSchema(
        make_df(spark, schemas.DIM_GENE, genes),
        make_df(spark, schemas.DIM_TISSUE, tissues),
        make_df(spark, schemas.FACT_QTL, qtls),
        make_df(spark, schemas.FACT_EXPR, levels),
    )


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, "file_name string, line_no long, line string", rows)


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_qtl_file(directory: Path, tissue: str, pvalues: dict[str, float]) -> None:
    rows = (
        f"ENSG1.2\t{variant}\t0.5\t2.0\t{pvalue}" for variant, pvalue in pvalues.items()
    )
    write_text(
        directory / f"{tissue}_Analysis_cis-eQTLs.txt", "gene\tsnp\tbeta\tt\tp", *rows
    )


@contextmanager
def stopping(table: Table, after_commits: int) -> Iterator[None]:
    """Inject a write failure once `table` has `after_commits` commits, and assert that the enclosed job raises it."""
    original_write = Table._write

    def write_or_fail(self, *args, **kwargs):
        if self.path == table.path and len(self.loads()) == after_commits:
            raise ConnectionError
        original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", write_or_fail)
        yield
