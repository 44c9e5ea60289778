"""Find candidate genes for a GWAS trait: those with a QTL near a hit, or with correlated association strengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from locuslake.functions.evidence import GWAS_FLOOR, STRONG_CUTOFF, association
from locuslake.operators.intervals import join_points_within_radius
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans.facts import SITE_KEY, filter_significant, with_symbol
from locuslake.plans.gwas import find_significant_hits
from locuslake.plans.variant_search import NEARBY_RADIUS

MIN_SHARED_SITES = 5
MIN_STRENGTH_RANGE = 1e-6


def find_genes_near_hits(
    gwas: DataFrame,
    fact_qtl: DataFrame,
    dim_gene: DataFrame,
    radius: int = NEARBY_RADIUS,
) -> DataFrame:
    """Find genes with a strong QTL near each genome-wide significant variant, with tissue count and best tissue."""
    hits = materialize_for_broadcast(
        find_significant_hits(gwas).withColumnRenamed("p", "gwas_p")
    )
    strong_qtls = filter_significant(fact_qtl, STRONG_CUTOFF)
    nearby_qtls = with_symbol(
        join_points_within_radius(strong_qtls, "build_37_pos", hits, "pos", radius),
        dim_gene,
        sized_like=strong_qtls,
    )
    hit_gene_key = ["study", "chromosome", "pos", "gene_symbol", "gwas_p"]
    per_tissue = nearby_qtls.groupBy(*hit_gene_key, "tissue_id").agg(
        F.min("pvalue").alias("pvalue")
    )
    return per_tissue.groupBy(*hit_gene_key).agg(
        F.min("pvalue").alias("qtl_p"),
        count("*").alias("n_tissues"),
        F.min(struct("pvalue", "tissue_id"))["tissue_id"].alias("best_tissue_id"),
    )


def compute_concordance(
    gwas: DataFrame, fact_qtl: DataFrame, min_sites: int = MIN_SHARED_SITES
) -> DataFrame:
    """Correlate GWAS and QTL association strengths over their shared sites, per study and gene.

    The correlation is null if either side is nearly constant.
    """
    gwas_strengths = (
        gwas.filter(
            "chromosome BETWEEN 1 AND 22 AND build_37_pos IS NOT NULL AND pvalue IS NOT NULL"
        )
        .groupBy("study", *SITE_KEY)
        .agg(association(F.min("pvalue"), GWAS_FLOOR).alias("trait"))
    )
    qtl_strengths = (
        fact_qtl.filter("pvalue BETWEEN 0 AND 1")
        .groupBy("gene_id", *SITE_KEY)
        .agg(association(F.min("pvalue")).alias("expression"))
    )
    both_vary = (
        least(*(F.max(side) - F.min(side) for side in ("trait", "expression")))
        >= MIN_STRENGTH_RANGE
    )
    correlation = try_divide(
        covar_pop("trait", "expression"), stddev_pop("trait") * stddev_pop("expression")
    )
    return (
        balanced_join(qtl_strengths, gwas_strengths, SITE_KEY, sized_like=fact_qtl)
        .groupBy("study", "gene_id")
        .agg(
            count("*").alias("n_places"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("n_places") >= min_sites)
    )
