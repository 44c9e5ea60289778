"""Gene dimension: one row per accession and symbol. Facts reference its surrogate keys, so they never change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from locuslake import schemas
from locuslake.functions.text import null_to_empty
from locuslake.operators.joins import balanced_join
from locuslake.operators.ranking import (
    assign_surrogate_keys,
    top_n_per_group,
    number_rows_globally,
)
from locuslake.plans.annotation import (
    annotate_accessions,
    annotate_symbols,
    filter_autosomes,
)
from locuslake.scratch import materialize
from locuslake.sources.delimited import read_csv, write_csv
from locuslake.sources.gene_lists import parse_gene_lists
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse

NATURAL_KEY = ["ensembl_id", "gene_symbol"]
ATTRIBUTE_COLUMNS = ["chromosome", "start_pos", "end_pos", "gene_biotype"]

# Variants lie near their genes, so assigning ids in genome order keeps position-sorted facts nearly sorted by gene.
GENOME_ORDER = ("chromosome", "start_pos", *NATURAL_KEY)


def locatable_genes(annotation: DataFrame) -> DataFrame:
    """Convert autosomal genes with a symbol to dimension rows, keeping the lowest coordinates per natural key."""
    genes = filter_autosomes(annotation.filter(col("hgnc_symbol") != "")).select(
        col("ensembl_gene_id").alias("ensembl_id"),
        col("hgnc_symbol").alias("gene_symbol"),
        col("chromosome_name").try_cast("int").alias("chromosome"),
        col("start_position").alias("start_pos"),
        col("end_position").alias("end_pos"),
        "gene_biotype",
    )
    return _deduplicate_by_natural_key(genes, ATTRIBUTE_COLUMNS)


def add_genes(
    dim_gene: Table, genes: DataFrame, order_by: Sequence[str] = GENOME_ORDER
) -> DataFrame:
    """Append genes missing from the dimension and return them with new ids. `genes` must be unique by natural key."""
    new_genes = _assign_new_gene_ids(genes, dim_gene.read(), order_by)
    dim_gene.append(new_genes)
    return new_genes


def add_measured_genes(
    dim_gene: Table, matrix_genes: DataFrame, annotation: DataFrame, list_path: str
) -> DataFrame:
    """Add measured genes whose symbols have annotated coordinates, and write them as a CSV gene list to `list_path`.

    Accessions come from the annotation, since those in an expression matrix may be out of date.
    """
    genes = materialize(locatable_genes(annotate_symbols(annotation, matrix_genes)))
    write_csv(genes, list_path)
    return add_genes(dim_gene, genes)


def add_listed_genes(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add new genes from curated lists, using the first valid line for each. Invalid lines are quarantined."""
    order_by = ["file_name", "line_no"]
    parsed = materialize(parse_gene_lists(lines))
    warehouse.rejected_gene_lines.append_missing(
        parsed.filter("reject_reason IS NOT NULL")
    )
    valid_rows = parsed.filter("reject_reason IS NULL").select(
        *NATURAL_KEY, *ATTRIBUTE_COLUMNS, *order_by
    )
    return add_genes(
        warehouse.dim_gene, _deduplicate_by_natural_key(valid_rows, order_by), order_by
    )


def merge_annotation(dim_gene: Table, annotation: DataFrame) -> DataFrame:
    """Upsert an annotation snapshot into the dimension and return the merged rows with an `action` column.

    Existing genes are marked updated, unchanged or retained (absent from the snapshot). New genes are inserted.
    """
    existing = dim_gene.read()
    incoming = materialize(locatable_genes(annotation))
    joined = balanced_join(
        existing,
        incoming.select(*NATURAL_KEY, struct(*ATTRIBUTE_COLUMNS).alias("new")),
        NATURAL_KEY,
        "left",
    )
    new_attrs = col("new")
    old_attrs = struct(*ATTRIBUTE_COLUMNS)
    action = (
        when(new_attrs.isNull(), "retained")
        .when(new_attrs == old_attrs, "unchanged")
        .otherwise("updated")
    )
    merged_attrs = (
        coalesce(new_attrs, old_attrs)[name].alias(name) for name in ATTRIBUTE_COLUMNS
    )
    refreshed = joined.select(
        "gene_id", *NATURAL_KEY, *merged_attrs, action.alias("action")
    )

    merged = refreshed.unionByName(
        _assign_new_gene_ids(incoming, existing, GENOME_ORDER).withColumn(
            "action", lit("inserted")
        )
    )
    dim_gene.rewrite(merged)
    return merged


def assign_shared_gene_ids(genes: DataFrame) -> DataFrame:
    """Assign each accession a consecutive `gene_id` in code point order, with its row count as `n_aliases`."""
    accessions = genes.groupBy("ensembl_id").agg(
        count("*").cast("int").alias("n_aliases")
    )
    return number_rows_globally(accessions, ["ensembl_id"], "gene_id")


def reannotate(
    dim_gene: DataFrame, annotation: DataFrame, target: Table, list_path: str
) -> None:
    """Rebuild a compact dimension with current symbols and coordinates for the existing accessions, on any contig.

    All rows for an accession share one id. The rows are staged in a CSV gene list at `list_path`.
    """
    annotated = annotate_accessions(annotation, dim_gene).select(
        col("ensembl_gene_id").alias("ensembl_id"),
        null_to_empty(col("hgnc_symbol")).alias("gene_symbol"),
        "chromosome_name",
        col("start_position").alias("start_pos"),
        col("end_position").alias("end_pos"),
    )
    genes = materialize(annotated.distinct())
    genes_with_ids = balanced_join(genes, assign_shared_gene_ids(genes), "ensembl_id")
    write_csv(genes_with_ids.select(*schemas.COMPACT_GENE.names), list_path)
    target.rewrite(read_csv(target.spark, list_path, schemas.COMPACT_GENE).fillna(""))


def _assign_new_gene_ids(
    genes: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    new_genes = genes.join(
        existing.select(*NATURAL_KEY).distinct(), NATURAL_KEY, "left_anti"
    )
    return assign_surrogate_keys(new_genes, existing, "gene_id", order_by).select(
        *schemas.DIM_GENE.names
    )


def _deduplicate_by_natural_key(genes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return top_n_per_group(genes, NATURAL_KEY, order_by, 1, "_first").drop("_first")
