"""Clustered copies of the fact tables for fast lookups, and dataset exports for download."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.evidence import STRONG_CUTOFF
from locuslake.operators.joins import balanced_join
from locuslake.plans.facts import filter_significant, with_tissue
from locuslake.schemas import DOUBLE, INT, LONG, TEXT, columns
from locuslake.sources.delimited import read_csv, write_csv
from locuslake.sources.sorted_copy import (
    GENE_SORT_KEYS,
    GENE_TISSUE_SORT_KEYS,
    POSITION_SORT_KEYS,
    write_clustered,
)

DATASET_SCHEMA = columns(
    tissue_id=LONG,
    smtsd=TEXT,
    ensembl_id=TEXT,
    gene_symbol=TEXT,
    chromosome=INT,
    build_37_pos=LONG,
    a1=TEXT,
    a2=TEXT,
    beta=DOUBLE,
    pvalue=DOUBLE,
)


class ClusteredQtlTables(NamedTuple):
    """Copies of the QTL fact table, one per access pattern."""

    by_position: DataFrame
    by_gene: DataFrame


def cluster_qtls(fact_qtl: DataFrame, path: str) -> ClusteredQtlTables:
    """Write two copies of the QTL fact table, clustered by position and by gene.

    A single sort order cannot serve both lookups, because a variant may lie far from its gene.
    """
    return ClusteredQtlTables(
        by_position=write_clustered(
            fact_qtl, POSITION_SORT_KEYS, f"{path}/by_position"
        ),
        by_gene=write_clustered(fact_qtl, GENE_SORT_KEYS, f"{path}/by_gene"),
    )


def cluster_expression(fact_expr: DataFrame, path: str) -> DataFrame:
    """Write the expression fact table clustered by gene and tissue for lookups, since it is loaded in sample order."""
    return write_clustered(fact_expr, GENE_TISSUE_SORT_KEYS, path)


def export_datasets(
    fact_qtl: DataFrame,
    dim_gene: DataFrame,
    dim_tissue: DataFrame,
    path: str,
    cutoff: float = STRONG_CUTOFF,
) -> None:
    """Export significant associations with gene and tissue names as quoted CSV, partitioned by tissue."""
    significant = filter_significant(fact_qtl, cutoff)
    enriched = balanced_join(
        significant, dim_gene.select("gene_id", "ensembl_id", "gene_symbol"), "gene_id"
    )
    enriched = with_tissue(enriched, dim_tissue, sized_like=significant)
    write_csv(
        enriched.select(*DATASET_SCHEMA.names).hint("rebalance", "tissue_id"),
        path,
        split_by=["tissue_id"],
    )


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV datasets written by `export_datasets`."""
    return read_csv(spark, path, DATASET_SCHEMA)
