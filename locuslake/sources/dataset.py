"""A read-only directory of Parquet tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locuslake import schemas
from locuslake.scratch import new_scratch_path
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.warehouse import StarSchema, Warehouse

TABLE_SCHEMAS = {
    "dim_gene": schemas.DIM_GENE,
    "dim_tissue": schemas.DIM_TISSUE,
    "fact_qtl": schemas.FACT_QTL,
    "fact_expr": schemas.FACT_EXPR,
    "legacy_qtl": schemas.LEGACY_QTL,
    "qtl_raw": schemas.QTL_RAW,
    "inbox_lines": schemas.INBOX_LINES,
    "sample_attributes": schemas.SAMPLE_ATTRIBUTES,
    "gene_annotation": schemas.GENE_ANNOTATION,
    "variant_positions": schemas.VARIANT_POSITIONS,
    "gwas_summary": schemas.GWAS_SUMMARY,
    "searches": schemas.SEARCHES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables by name, as in `dataset["dim_gene"]`. Only the requested tables need to exist."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def inbox(self, folder: str) -> DataFrame:
        """Return the numbered lines of the text files in the given inbox folder."""
        return self["inbox_lines"].filter(col("folder") == folder).drop("folder")

    def matrices(self) -> ExpressionMatrices:
        """Return the expression matrices in the inbox."""
        return ExpressionMatrices(self.inbox("expression"))

    def star(self) -> StarSchema:
        """Return the dimension and fact tables of the star schema."""
        return StarSchema(*(self[name] for name in StarSchema._fields))

    def working_copy(self, *table_names: str) -> Warehouse:
        """Copy the named tables into a new writable warehouse in the shared scratch directory."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        warehouse.create(**{name: self[name] for name in table_names})
        return warehouse
