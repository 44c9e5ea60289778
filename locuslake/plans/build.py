"""End-to-end load from a release's raw files to a validated, backed-up warehouse."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from locuslake import schemas
from locuslake.plans.data_sources import register_source
from locuslake.plans.expression_load import load_matrices
from locuslake.plans.gene_dimension import add_measured_genes
from locuslake.plans.integrity import require_integrity
from locuslake.plans.qtl_load import BYTES_PER_COMMIT, QtlDelivery
from locuslake.plans.tissue_dimension import (
    add_tissues,
    sample_metadata,
    stage_sample_metadata,
)
from locuslake.sources.delimited import read_sample_attributes
from locuslake.sources.lines import read_lines
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.warehouse import StarSchema, Warehouse


@dataclass(frozen=True)
class Release:
    """The name and raw input paths of a data release.

    `sample_attributes` is a TSV file. `matrices` is a directory of GCT files or, if it ends in '.parquet', a table
    of their numbered lines. `annotation` is a Parquet snapshot, and `qtl_files` is a directory of association files.
    """

    name: str
    sample_attributes: str
    matrices: str
    annotation: str
    qtl_files: str


def build_warehouse(
    spark: SparkSession,
    release: Release,
    path: str,
    backup_dir: str | None = None,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> Warehouse:
    """Create or extend the warehouse at `path`, loading dimensions, then expression, then associations.

    The warehouse is copied to a new directory under `backup_dir` before any associations are added. Every step is
    idempotent, so rerunning resumes an interrupted build and leaves a completed one unchanged.
    Associations are committed in batches of whole tissues, each with about `bytes_per_commit` of input files.
    """
    run_id = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    staging_dir = f"{path}/staging/{run_id}"
    backup_dir = backup_dir or f"{path}/backups"
    warehouse = Warehouse(spark, path)
    warehouse.create()
    source_id = register_source(warehouse.dim_data_source, release.name)

    attributes_df = read_sample_attributes(spark, release.sample_attributes)
    add_tissues(
        warehouse.dim_tissue,
        stage_sample_metadata(attributes_df, f"{staging_dir}/sample_metadata"),
    )

    matrices = ExpressionMatrices(read_lines(spark, release.matrices))
    annotation_df = spark.read.schema(schemas.GENE_ANNOTATION).parquet(
        release.annotation
    )
    add_measured_genes(
        warehouse.dim_gene, matrices.genes(), annotation_df, f"{staging_dir}/gene_list"
    )
    load_matrices(warehouse, matrices, sample_metadata(attributes_df), source_id)

    delivery = QtlDelivery(warehouse, release.qtl_files, source_id)
    if not warehouse.fact_qtl.loads() or delivery.pending():
        warehouse.copy_to(f"{backup_dir}/{run_id}")
        delivery.load(bytes_per_commit=bytes_per_commit)

    require_integrity(warehouse.star(), warehouse.dim_data_source.read())
    return warehouse


def summarize_tissue_inventory(star: StarSchema) -> DataFrame:
    """Count the samples, expression rows, association rows and genes with associations for each tissue."""
    expr_counts_df = star.fact_expr.groupBy("tissue_id").agg(
        count_distinct("sample_id").alias("n_samples"), count("*").alias("expr_rows")
    )
    qtl_counts_df = star.fact_qtl.groupBy("tissue_id").agg(
        count("*").alias("qtl_rows"), count_distinct("gene_id").alias("qtl_genes")
    )
    joined_df = star.dim_tissue.join(expr_counts_df, "tissue_id", "left").join(
        qtl_counts_df, "tissue_id", "left"
    )
    return joined_df.drop("tissue_id").fillna(0)


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return `n_columns` and `n_rows` per `table_name`, as of the time of the call."""

    def get_table_size(name: str, df: DataFrame) -> DataFrame:
        return df.agg(lit(name), lit(len(df.columns)), count("*")).toDF(
            "table_name", "n_columns", "n_rows"
        )

    return reduce(
        DataFrame.unionByName,
        (
            get_table_size(name, table.read())
            for name, table in warehouse.tables().items()
        ),
    )
