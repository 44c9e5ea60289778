"""Rank tissues by association strength for each gene or variant.

Rows are aggregated to one score per tissue before ranking, so a window partition holds at most one row per tissue,
regardless of how many associations a gene has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    count,
    row_number,
    upper,
    when,
)

from locuslake.plans.facts import with_tissue

TOP_TISSUES = 4
OTHER_TISSUES_LABEL = "Other"


def compute_tissue_scores(qtls: DataFrame, key: str) -> DataFrame:
    """Compute `min_pvalue` (ignoring nulls) and `n_qtls` per key and tissue."""
    return qtls.groupBy(key, "tissue_id").agg(
        F.min("pvalue").alias("min_pvalue"), count("*").alias("n_qtls")
    )


def rank_tissues(scores: DataFrame, key: str) -> DataFrame:
    """Add a 1-based `tissue_rank` per key, ordered by p-value with nulls last. Ties go to the lower tissue id."""
    rank_window = Window.partitionBy(key).orderBy(
        asc_nulls_last("min_pvalue"), "tissue_id"
    )
    return scores.withColumn("tissue_rank", row_number().over(rank_window))


def top_tissues(qtls: DataFrame, key: str, top_n: int = TOP_TISSUES) -> DataFrame:
    """Collect the ids of the `top_n` highest-ranked tissues per key as `top_tissues`."""
    ranked = rank_tissues(compute_tissue_scores(qtls, key), key).filter(
        col("tissue_rank") <= top_n
    )
    return ranked.groupBy(key).agg(collect_list("tissue_id").alias("top_tissues"))


def tissue_label(is_top: Column) -> Column:
    """Label top tissues with their broad name and the rest as 'Other', to keep plot legends short."""
    return when(is_top, col("smts")).otherwise(OTHER_TISSUES_LABEL)


def build_labelled_results(qtls: DataFrame, key: str) -> DataFrame:
    """Build the search results from QTLs already joined to their gene, tissue and their key's `top_tissues`."""
    label = tissue_label(array_contains("top_tissues", col("tissue_id")))
    return qtls.select(
        key,
        "gene_symbol",
        "chromosome",
        "build_37_pos",
        "a1",
        "a2",
        "pvalue",
        label.alias("smts"),
        "smtsd",
    )


def rank_tissues_by_symbol(
    fact_qtl: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Return tissue scores, ranks and names for each upper-cased `symbol` in `genes`."""
    symbols = genes.select("gene_id", upper("gene_symbol").alias("symbol"))
    symbol_scores = (
        compute_tissue_scores(fact_qtl, "gene_id")
        .join(symbols, "gene_id")
        .groupBy("symbol", "tissue_id")
        .agg(F.min("min_pvalue").alias("min_pvalue"), F.sum("n_qtls").alias("n_qtls"))
    )
    return rank_tissues(
        with_tissue(symbol_scores, dim_tissue, sized_like=fact_qtl), "symbol"
    )
