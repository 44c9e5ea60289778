"""The persisted star schema, plus the report and quarantine tables for records that loads exclude."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from locuslake import schemas
from locuslake.session import run_concurrently
from locuslake.sources.folders import exists
from locuslake.sources.sorted_copy import (
    GENE_SORT_KEYS,
    GENE_TISSUE_SORT_KEYS,
    SortedCopy,
)
from locuslake.sources.table import Table

BATCH_KEYS = ("source_id", "tissue_id")
TABLE_NAMES = ("dim_data_source", "dim_gene", "dim_tissue", "fact_qtl", "fact_expr")


class StarSchema(NamedTuple):
    """The dimension and fact DataFrames used by lookups and analyses."""

    dim_gene: DataFrame
    dim_tissue: DataFrame
    fact_qtl: DataFrame
    fact_expr: DataFrame


class Warehouse:
    """Three dimension tables and two fact tables in one directory. Facts are partitioned by source and tissue."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

        self.dim_data_source = Table(
            spark, f"{path}/dim_data_source", schemas.DIM_DATA_SOURCE, must_exist=True
        )
        self.dim_gene = Table(
            spark, f"{path}/dim_gene", schemas.DIM_GENE, must_exist=True
        )
        self.dim_tissue = Table(
            spark, f"{path}/dim_tissue", schemas.DIM_TISSUE, must_exist=True
        )
        self.fact_qtl = Table(
            spark,
            f"{path}/fact_qtl",
            schemas.FACT_QTL,
            batch_keys=BATCH_KEYS,
            sort_keys=("chromosome", "build_37_pos", "gene_id"),
            receipt_schema=schemas.LOADED_FILES,
            must_exist=True,
        )
        self.fact_expr = Table(
            spark,
            f"{path}/fact_expr",
            schemas.FACT_EXPR,
            batch_keys=BATCH_KEYS,
            sort_keys=("gene_id",),
            receipt_schema=schemas.LOADED_SAMPLES,
            must_exist=True,
        )
        self.qtls_by_gene = SortedCopy(
            self.fact_qtl, GENE_SORT_KEYS, f"{path}/by_gene/fact_qtl"
        )
        self.levels_by_gene = SortedCopy(
            self.fact_expr, GENE_TISSUE_SORT_KEYS, f"{path}/by_gene/fact_expr"
        )

        # Report tables describe the latest run. Quarantine tables accumulate rejected records across runs.
        self.file_report = Table(
            spark, f"{path}/reports/qtl_files", schemas.FILE_REPORT
        )
        self.unplaced_samples = Table(
            spark, f"{path}/reports/unplaced_samples", schemas.UNMATCHED_SAMPLES
        )
        self.rejected_qtls = Table(
            spark, f"{path}/quarantine/qtl_rows", schemas.REJECTED_QTLS
        )
        self.rejected_cells = Table(
            spark, f"{path}/quarantine/matrix_cells", schemas.REJECTED_CELLS
        )
        self.rejected_gene_lines = Table(
            spark, f"{path}/quarantine/gene_lines", schemas.REJECTED_LINES
        )
        self.unknown_matrix_genes = Table(
            spark, f"{path}/quarantine/matrix_genes", schemas.UNKNOWN_MATRIX_GENES
        )
        self.changed_matrices = Table(
            spark, f"{path}/quarantine/changed_matrices", schemas.CHANGED_MATRICES
        )
        self.set_aside_qtls = Table(
            spark, f"{path}/quarantine/fact_qtl", schemas.QUARANTINED_QTLS
        )
        self.set_aside_levels = Table(
            spark, f"{path}/quarantine/fact_expr", schemas.QUARANTINED_EXPRESSION
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped path raises `FileNotFoundError` instead of reading as empty."""
        if not any(exists(spark, f"{path}/{name}") for name in TABLE_NAMES):
            raise FileNotFoundError(f"{path} holds no warehouse")
        return cls(spark, path)

    def tables(self) -> dict[str, Table]:
        """Return the five star schema tables, keyed by name."""
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def facts(self) -> list[tuple[Table, Table]]:
        """Return each fact table paired with its quarantine table for rows removed by repairs."""
        return [
            (self.fact_qtl, self.set_aside_qtls),
            (self.fact_expr, self.set_aside_levels),
        ]

    def create(self, **table_dfs: DataFrame) -> None:
        """Create any missing star schema tables, and append each given DataFrame to the table of that name."""
        tables = self.tables().items()
        writes = [
            (
                partial(table.append, table_dfs[name])
                if name in table_dfs
                else table.create
            )
            for name, table in tables
        ]
        run_concurrently(self.spark, writes)

    def append(self, **table_dfs: DataFrame) -> None:
        """Append each DataFrame, unchanged, to the table named by its keyword."""
        run_concurrently(
            self.spark,
            [partial(self.tables()[name].append, df) for name, df in table_dfs.items()],
        )

    def star(self) -> StarSchema:
        """Read the current snapshot of the star schema."""
        return StarSchema(*(self.tables()[name].read() for name in StarSchema._fields))

    def star_by_gene(self) -> StarSchema:
        """Read the star schema, using each fact table's gene-sorted copy if it is up to date."""
        return StarSchema(
            self.dim_gene.read(),
            self.dim_tissue.read(),
            self.qtls_by_gene.read(),
            self.levels_by_gene.read(),
        )

    def sort_by_gene(self) -> None:
        """Create or refresh the gene-sorted copies of the fact tables."""
        run_concurrently(
            self.spark, [self.qtls_by_gene.refresh, self.levels_by_gene.refresh]
        )

    def copy_to(self, path: str) -> "Warehouse":
        """Copy the five tables and their receipts into an empty warehouse, for backup or restore."""
        target_warehouse = Warehouse(self.spark, path)
        if any(table.loads() for table in target_warehouse.tables().values()):
            raise FileExistsError(f"{path} already holds a warehouse")
        table_pairs = zip(self.tables().values(), target_warehouse.tables().values())
        run_concurrently(
            self.spark,
            [partial(source.copy_into, target) for source, target in table_pairs],
        )
        return target_warehouse
