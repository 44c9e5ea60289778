"""Variant lookups: resolve rsIDs to genomic sites, then find the associated QTLs and genes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when

from locuslake.functions.genome import prefixed_autosome
from locuslake.operators.intervals import join_points_within_radius
from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.ranking import number_rows
from locuslake.operators.sizing import (
    preaggregate_if_shuffled,
    can_broadcast,
    materialize_for_broadcast,
)
from locuslake.plans.facts import (
    SITE_KEY,
    get_min_pvalues,
    get_gene_sites,
    with_symbol,
    with_tissue,
)
from locuslake.plans.gene_search import find_genes
from locuslake.plans.tissue_ranking import (
    TOP_TISSUES,
    build_labelled_results,
    rank_tissues_by_symbol,
    top_tissues,
)

# Maximum distance from a variant, in bases, at which a QTL counts as nearby.
NEARBY_RADIUS = 50


def get_catalogue_entries(rsids: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the distinct `chr` and `pos` of each rsID, with the `chromosome` number for autosomes."""
    catalogue = variants.select(col("snp").alias("rsid"), "chr", "pos")
    if not can_broadcast(rsids := materialize_for_broadcast(rsids)):
        catalogue = apply_bloom_filter(catalogue, rsids, ["rsid"])
    entries = balanced_join(catalogue, rsids, "rsid", "left_semi").distinct()
    return entries.withColumn("chromosome", prefixed_autosome(col("chr")))


def resolve(rsids: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each rsID's catalogue entries with a `status`: placed, other_contig, or unknown if it has none."""
    status = when(col("chr").isNull(), "unknown").when(
        col("chromosome").isNull(), "other_contig"
    )
    entries = materialize_for_broadcast(get_catalogue_entries(rsids, variants))
    unknown_rsids = rsids.join(entries.select("rsid").distinct(), "rsid", "left_anti")
    return entries.unionByName(unknown_rsids, allowMissingColumns=True).withColumn(
        "status", status.otherwise("placed")
    )


def find_sites(rsids: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the autosomal sites of each rsID as `rsid`, `chromosome` and `pos`."""
    return materialize_for_broadcast(
        get_catalogue_entries(rsids, variants)
        .select("rsid", "chromosome", "pos")
        .dropna()
    )


def get_qtls_at_sites(fact_qtl: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the QTLs at exactly these sites, regardless of alleles, each with its `rsid`."""
    return join_points_within_radius(
        fact_qtl, "build_37_pos", sites, "pos", radius=0
    ).select("rsid", *fact_qtl.columns)


def browse_sites(
    fact_qtl: DataFrame,
    sites: DataFrame,
    dim_gene: DataFrame,
    dim_tissue: DataFrame,
    top_n: int = TOP_TISSUES,
) -> DataFrame:
    """Return each variant's QTLs and their genes, labelling all but its `top_n` strongest tissues as 'Other'."""
    site_qtls = with_symbol(
        get_qtls_at_sites(fact_qtl.drop("beta", "tstat", "source_id"), sites), dim_gene
    )
    qtls = materialize_for_broadcast(with_tissue(site_qtls.drop("gene_id"), dim_tissue))
    return build_labelled_results(
        balanced_join(
            qtls, materialize_for_broadcast(top_tissues(qtls, "rsid", top_n)), "rsid"
        ),
        "rsid",
    )


def find_genes_near_sites(
    fact_qtl: DataFrame,
    sites: DataFrame,
    dim_gene: DataFrame,
    radius: int = NEARBY_RADIUS,
) -> DataFrame:
    """Return the distinct (`rsid`, `gene_symbol`) pairs where the gene has a QTL within `radius` bases of the variant.

    Each site is looked up once, even if several rsIDs map to it.
    """
    distinct_sites = sites.select("chromosome", "pos").distinct()
    nearby_sites = join_points_within_radius(
        get_gene_sites(fact_qtl),
        "build_37_pos",
        distinct_sites,
        "pos",
        radius,
        weight="n",
    )
    genes = with_symbol(
        nearby_sites.select("chromosome", "pos", "gene_id").distinct(), dim_gene
    )
    return (
        balanced_join(sites, genes, ["chromosome", "pos"])
        .select("rsid", "gene_symbol")
        .distinct()
    )


def drill_down(
    fact_qtl: DataFrame,
    sites: DataFrame,
    dim_gene: DataFrame,
    dim_tissue: DataFrame,
    top_n: int = TOP_TISSUES,
) -> DataFrame:
    """Return each variant's nearby genes and each gene's `top_n` tissues, ranked over all of that gene's QTLs."""
    nearby_genes = find_genes_near_sites(fact_qtl, sites, dim_gene)
    symbols = materialize_for_broadcast(
        nearby_genes.select("rsid", upper("gene_symbol").alias("symbol")).distinct()
    )
    genes = find_genes(dim_gene, symbols.select(col("symbol").alias("term")).distinct())
    qtls = apply_bloom_filter(fact_qtl, genes, ["gene_id"])
    ranking = rank_tissues_by_symbol(qtls, genes, dim_tissue).filter(
        col("tissue_rank") <= top_n
    )
    return balanced_join(symbols, materialize_for_broadcast(ranking), "symbol").select(
        "rsid", "symbol", "tissue_rank", "tissue_id", "smtsd", "min_pvalue", "n_qtls"
    )


def rank_genes_by_position(fact_qtl: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Return each symbol's `min_pvalue` across tissues and its `gene_rank` at each position."""
    qtls = preaggregate_if_shuffled(
        fact_qtl, dim_gene, lambda df: get_min_pvalues(df, ["gene_id", *SITE_KEY])
    )
    min_pvalues = (
        with_symbol(qtls, dim_gene)
        .groupBy(*SITE_KEY, "gene_symbol")
        .agg(F.min("pvalue").alias("min_pvalue"))
    )
    ranked = number_rows(
        min_pvalues,
        SITE_KEY,
        ["min_pvalue", "gene_symbol"],
        "gene_rank",
        sized_like=qtls,
    )
    return ranked.withColumn("gene_rank", col("gene_rank").cast("int"))
