"""Unpivot wide expression matrices and load them into the long-format expression fact table.

Each sample column is loaded exactly once: a commit records a receipt for its columns along with their rows. Loading,
resuming after an interruption and retrying unmatched samples are therefore the same step, applied to different samples.
Non-numeric cells, lines with unknown genes and matrices that changed after being loaded are quarantined.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    upper,
    when,
    xxhash64,
)

from locuslake.functions.identifiers import strip_version
from locuslake.functions.text import is_number
from locuslake.operators.joins import balanced_join
from locuslake.plans.data_sources import FIRST_SOURCE_ID
from locuslake.plans.tissue_matching import (
    match_samples,
    remap_samples,
    get_unmatched_samples,
)
from locuslake.scratch import materialize
from locuslake.session import run_concurrently
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.warehouse import Warehouse

GENE_KEY = ["ensembl_id", "gene_symbol"]

_SAMPLE_COLUMN_KEY = ["source_id", "file_name", "sample_id"]


def resolve_genes(gene_lines_df: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Join each line to every `gene_id` that matches its unversioned accession and case-insensitive symbol."""
    return balanced_join(
        _with_gene_key(gene_lines_df), _get_gene_keys(dim_gene), GENE_KEY
    )


def load_matrices(
    warehouse: Warehouse,
    matrices: ExpressionMatrices,
    metadata_df: DataFrame,
    source_id: int = FIRST_SOURCE_ID,
    samples_df: DataFrame | None = None,
    commits: int = 1,
) -> None:
    """Append the samples (all by default) that match a tissue and are not yet loaded, and record unmatched samples.

    More `commits` reduce the work lost to an interruption, at the cost of reading the matrices once per commit.
    """
    samples_df = (
        matrices.samples()
        if samples_df is None
        else samples_df.select("sample_id").distinct()
    )
    matches_df = match_samples(samples_df, metadata_df, warehouse.dim_tissue.read())
    _load_matched_samples(warehouse, matrices, matches_df, source_id, commits)


def retry_unmatched_samples(
    warehouse: Warehouse,
    matrices: ExpressionMatrices,
    metadata_df: DataFrame,
    tissue_ids: Mapping[str, int],
    default_tissue_id: int | None = None,
    source_id: int = FIRST_SOURCE_ID,
) -> None:
    """Retry loading the source's unmatched samples using a mapping from detailed tissue name to tissue ID."""
    unmatched_df = (
        warehouse.unplaced_samples.read()
        .filter(col("source_id") == source_id)
        .drop("source_id")
    )
    matches_df = remap_samples(unmatched_df, metadata_df, tissue_ids, default_tissue_id)
    _load_matched_samples(warehouse, matrices, matches_df, source_id, commits=1)


def reconcile(
    matrices: ExpressionMatrices,
    metadata_df: DataFrame,
    dim_tissue: DataFrame,
    dim_gene: DataFrame,
) -> DataFrame:
    """Count each sample's rejected, unknown-gene and usable cells, and the fact rows that a load would write."""
    alias_counts_df = (
        _get_gene_keys(dim_gene).groupBy(*GENE_KEY).agg(count("*").alias("aliases"))
    )
    lines_df = balanced_join(
        _with_gene_key(matrices.gene_lines()), alias_counts_df, GENE_KEY, "left"
    ).fillna({"aliases": 0})
    columns_df = matrices.sample_columns().join(
        match_samples(matrices.samples(), metadata_df, dim_tissue), "sample_id"
    )
    cells_df = matrices.cells(columns_df, lines_df).withColumn(
        "numeric", is_number(col("cell"))
    )
    is_numeric = col("numeric")
    is_known_gene = col("aliases") > 0
    return cells_df.groupBy("sample_id", "tissue_id").agg(
        count("*").alias("n_cells"),
        count_if(~is_numeric).alias("n_rejected"),
        count_if(is_numeric & ~is_known_gene).alias("n_unknown_gene"),
        count_if(is_numeric & is_known_gene).alias("n_usable"),
        F.sum(
            when(is_numeric & col("tissue_id").isNotNull(), col("aliases")).otherwise(0)
        ).alias("n_fact_rows"),
    )


def _get_gene_keys(dim_gene: DataFrame) -> DataFrame:
    return dim_gene.select(
        "ensembl_id", upper("gene_symbol").alias("gene_symbol"), "gene_id"
    ).distinct()


def _with_gene_key(gene_lines_df: DataFrame) -> DataFrame:
    key_cols = {
        "ensembl_id": strip_version(col("ensembl_id")),
        "gene_symbol": upper("gene_symbol"),
    }
    return gene_lines_df.withColumns(key_cols)


def _load_matched_samples(
    warehouse: Warehouse,
    matrices: ExpressionMatrices,
    matches_df: DataFrame,
    source_id: int,
    commits: int,
) -> None:
    source_id_col = lit(source_id).cast("long")
    matches_df = materialize(matches_df)
    dim_gene = warehouse.dim_gene.read()
    valid_samples_df = (
        matches_df.filter("tissue_id IS NOT NULL")
        .drop("status")
        .withColumn("source_id", source_id_col)
    )
    columns_df = (
        matrices.sample_columns()
        .join(valid_samples_df, "sample_id")
        .join(matrices.fingerprints(), "file_name")
    )
    loaded_df = (
        warehouse.fact_expr.receipts()
        .groupBy(*_SAMPLE_COLUMN_KEY)
        .agg(F.max("fingerprint").alias("stored"))
    )
    hash_bucket = pmod(xxhash64("sample_id"), lit(commits))
    columns_df = materialize(
        columns_df.join(
            loaded_df.withColumn("is_stored", lit(True)), _SAMPLE_COLUMN_KEY, "left"
        )
    )
    if warehouse.fact_expr.loads():
        changed_df = columns_df.filter("stored <> fingerprint").select(
            "source_id", "file_name", "fingerprint"
        )
        warehouse.changed_matrices.append_missing(changed_df.distinct())

    is_numeric = is_number(col("cell"))
    gene_lines_df = (
        _with_gene_key(matrices.gene_lines())
        .drop("line")
        .withColumn("source_id", source_id_col)
    )
    unknown_genes_df = balanced_join(
        gene_lines_df, _get_gene_keys(dim_gene), GENE_KEY, "left_anti"
    )
    for batch_index in range(commits):
        batch_df = columns_df.filter(isnull("is_stored") & (hash_bucket == batch_index))
        if batch_df.isEmpty():
            continue
        batch_columns_df = batch_df.drop("fingerprint", "stored", "is_stored")
        invalid_cells_df = matrices.cells(
            batch_columns_df, matrices.flawed_lines()
        ).filter(~is_numeric)
        quarantine_writes = [
            partial(warehouse.rejected_cells.append_missing, invalid_cells_df),
            partial(warehouse.unknown_matrix_genes.append_missing, unknown_genes_df),
        ]
        run_concurrently(warehouse.spark, quarantine_writes)
        cells_df = matrices.cells(
            batch_columns_df, resolve_genes(matrices.gene_lines(), dim_gene)
        )
        warehouse.fact_expr.append(
            cells_df.filter(is_numeric).withColumn("rpkm", col("cell").cast("double")),
            batch_df,
        )

    # Retries read from `unplaced_samples`, so remove samples from it only after their rows are committed.
    processed_df = matches_df.withColumn("source_id", source_id_col)
    remaining_df = warehouse.unplaced_samples.read().join(
        processed_df, ["source_id", "sample_id"], "left_anti"
    )
    warehouse.unplaced_samples.rewrite(
        remaining_df.unionByName(
            get_unmatched_samples(matches_df).withColumn("source_id", source_id_col)
        )
    )
