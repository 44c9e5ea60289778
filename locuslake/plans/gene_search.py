"""Lookups by gene symbol: associations, expression and plot data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, explode, upper

from locuslake.functions.evidence import association, point_weight
from locuslake.functions.genome import locus_label, to_mb
from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.quantiles import box_statistics
from locuslake.operators.ranking import number_rows
from locuslake.operators.sizing import (
    preaggregate_if_shuffled,
    materialize_for_broadcast,
)
from locuslake.plans.facts import get_min_pvalues, prefilter_by_genes, with_tissue
from locuslake.plans.gene_tracks import compute_position_spans
from locuslake.plans.tissue_ranking import (
    TOP_TISSUES,
    build_labelled_results,
    compute_tissue_scores,
    top_tissues,
)

PAGE_SIZE = 25
RESULT_SORT_ORDER = ["pvalue", "chromosome", "build_37_pos", "tissue_id", "gene_id"]


def find_genes(dim_gene: DataFrame, terms: DataFrame) -> DataFrame:
    """Return dimension rows whose uppercased symbol matches a search term, with the matching `term`."""
    return materialize_for_broadcast(
        balanced_join(
            dim_gene.withColumn("term", upper("gene_symbol")),
            terms,
            "term",
            "left_semi",
        )
    )


def get_gene_qtls(
    fact_qtl: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Return associations for the matched genes in known tissues, with `term`, `gene_symbol` and tissue names."""
    gene_lookup = genes.drop(
        "ensembl_id", "chromosome", "start_pos", "end_pos", "gene_biotype"
    )
    return _join_genes_and_tissues(fact_qtl, gene_lookup, dim_tissue)


def browse_genes(
    fact_qtl: DataFrame,
    genes: DataFrame,
    dim_tissue: DataFrame,
    top_n: int = TOP_TISSUES,
) -> DataFrame:
    """Return each matched gene's associations, labelling all but its `top_n` most significant tissues 'Other'.

    The first scan reads three columns to rank tissues. The top tissues are attached to the gene lookup for the
    second scan, which avoids grouping the full fact rows by gene.
    """
    terms = genes.select("gene_id", "term")
    prefiltered = prefilter_by_genes(fact_qtl, terms)
    scores = preaggregate_if_shuffled(
        prefiltered, terms, lambda df: get_min_pvalues(df, ["gene_id", "tissue_id"])
    )
    top_tissues_by_term = top_tissues(
        _join_genes_and_tissues(scores, terms, dim_tissue), "term", top_n
    )
    gene_lookup = materialize_for_broadcast(
        balanced_join(
            genes.select("gene_id", "term", "gene_symbol"), top_tissues_by_term, "term"
        )
    )
    return build_labelled_results(
        get_gene_qtls(fact_qtl, gene_lookup, dim_tissue), "term"
    )


def compute_locus_spans(
    fact_qtl: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Compute the association span per term and chromosome, pre-aggregating to per-gene bounds before the term join."""
    bounds = explode(array(F.min("build_37_pos"), F.max("build_37_pos"))).alias(
        "build_37_pos"
    )
    qtls = with_tissue(apply_bloom_filter(fact_qtl, genes, ["gene_id"]), dim_tissue)
    gene_bounds = qtls.groupBy("gene_id", "chromosome").agg(bounds)
    return compute_position_spans(
        gene_bounds.join(genes.select("gene_id", "term"), "gene_id"),
        ["term", "chromosome"],
    )


def get_gene_expression(
    fact_expr: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Return per-sample expression for the matched genes, with tissue names."""
    enriched = _join_genes_and_tissues(
        fact_expr, genes.drop("ensembl_id", "start_pos", "end_pos"), dim_tissue
    )
    return enriched.select(
        "term",
        "gene_symbol",
        "chromosome",
        "gene_biotype",
        "rpkm",
        "tissue_id",
        "smts",
        "smtsd",
    )


def build_tissue_overview(
    fact_qtl: DataFrame, fact_expr: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Return tissue names, QTL scores and expression box plot statistics per term and tissue in either fact table."""
    terms = genes.select("gene_id", "term").distinct()
    keys = ["term", "tissue_id"]
    scores = compute_tissue_scores(
        balanced_join(prefilter_by_genes(fact_qtl, terms), terms, "gene_id"), "term"
    )
    box_stats = box_statistics(
        balanced_join(prefilter_by_genes(fact_expr, terms), terms, "gene_id"),
        keys,
        col("rpkm"),
    )
    joined = scores.join(
        box_stats.withColumnRenamed("n", "n_expr"), keys, "full"
    ).fillna(0, ["n_qtls", "n_expr"])
    enriched = with_tissue(
        joined.withColumn("outliers", coalesce("outliers", array())), dim_tissue
    )
    return enriched.select(
        *keys,
        "smts",
        "smtsd",
        "n_qtls",
        "min_pvalue",
        "n_expr",
        *box_stats.drop(*keys, "n").columns
    )


def with_locus_plot_columns(qtls: DataFrame) -> DataFrame:
    """Add the locus plot columns `position_mb`, `association`, `weight` and `title`."""
    return qtls.withColumns(
        {
            "position_mb": to_mb(col("build_37_pos")),
            "association": association(col("pvalue")),
            "weight": point_weight(col("pvalue")),
            "title": locus_label(col("gene_symbol")),
        }
    )


def paginate_results(qtls: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign a 1-based `row_no` and `page` to each term's results, ordered by ascending p-value."""
    numbered = number_rows(
        qtls.select("term", *RESULT_SORT_ORDER), ["term"], RESULT_SORT_ORDER, "row_no"
    )
    return numbered.select(
        "term",
        "row_no",
        ceil(col("row_no") / page_size).alias("page"),
        *RESULT_SORT_ORDER
    )


def _join_genes_and_tissues(
    fact: DataFrame, genes: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    prefiltered = prefilter_by_genes(fact, genes)
    return with_tissue(
        balanced_join(prefiltered, genes, "gene_id"), dim_tissue, sized_like=prefiltered
    )
