"""Test whether a GWAS signal and an expression signal share a causal variant.

The method follows Giambartolomei et al. (PLoS Genetics, 2014): each signal has at most one causal variant among
the region's GWAS variants, and each variant is weighted by Wakefield's approximate Bayes factor.

The warehouse stores only the tests that passed the load filter, so a GWAS variant without a stored test is treated
as weak evidence against an effect on expression. Dropping it would exclude the lead GWAS variant from the analysis
of every gene that it does not affect.

Bayes factors are kept in log space so that the strongest signals remain distinguishable. A p-value of 0 is treated
as the smallest positive double.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, struct, try_divide, when

from locuslake.functions.evidence import z_score
from locuslake.functions.logarithms import log_add_exp, log_diff_exp, log_sum_exp
from locuslake.operators.intervals import prefilter_points_by_intervals
from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans.facts import SITE_KEY, with_symbol, with_tissue
from locuslake.plans.gwas import (
    STUDY_CHROMOSOME_KEY,
    STUDY_REGION_KEY,
    aggregate_by_region,
)
from locuslake.plans.requests import BOUNDS
from locuslake.scratch import materialize

HYPOTHESES = [
    "p_neither",
    "p_trait_only",
    "p_expression_only",
    "p_distinct",
    "p_shared",
]


@dataclass(frozen=True)
class ModelParameters:
    """Model priors and default values for missing inputs."""

    # From the paper: the prior probabilities that a variant is causal for the trait, for expression and for both,
    # and the prior variance of a standardised effect.
    prior_trait: float = 1e-4
    prior_expression: float = 1e-4
    prior_shared: float = 1e-5
    effect_variance: float = 0.15**2

    # Defaults: the genotype variance at an allele frequency of 0.25, the study sample size, the sampling variance
    # of an expression effect, and the median z-score of tests too weak to be stored.
    genotype_variance: float = 0.375
    sample_size: int = 5_000
    qtl_variance: float = 0.01
    unstored_z: float = 0.6

    def log_bayes_factor(self, z: Column, variance: Column) -> Column:
        """Return the log Bayes factor for an effect versus the null, given the z-score and sampling variance."""
        total_variance = self.effect_variance + variance
        return (
            log(variance)
            - log(total_variance)
            + self.effect_variance / total_variance * F.pow(z, 2)
        ) / 2


def colocalise(
    gwas_df: DataFrame,
    fact_qtl: DataFrame,
    dim_gene: DataFrame,
    dim_tissue: DataFrame,
    regions_df: DataFrame,
    params: ModelParameters = ModelParameters(),
) -> DataFrame:
    """Compute the posterior probabilities of the five colocalisation hypotheses per search, gene and tissue.

    `p_shared` is the probability that one variant drives both signals, and `p_distinct` that two different variants
    do. The other three cover only one signal, or neither, being real. `best_pos` is the position of the most likely
    shared variant among the `n_variants` GWAS variants with a stored association. Each Bayes factor is computed
    once, however many regions contain its variant.
    """
    trait_df = materialize(_compute_trait_bayes_factors(gwas_df, regions_df, params))
    totals_df = aggregate_by_region(
        trait_df.withColumns(
            {"n_sites": lit(1).cast("long"), "all_trait": col("trait")}
        ),
        regions_df,
        n_sites=F.sum("n_sites"),
        all_trait=log_sum_exp("all_trait"),
    )
    searches_df = materialize_for_broadcast(
        balanced_join(
            regions_df.select("search_id", *STUDY_REGION_KEY),
            totals_df,
            STUDY_REGION_KEY,
        )
    )

    joint_log_bf = col("trait") + col("expression")
    sort_key = struct((-joint_log_bf).alias("weakness"), "build_37_pos")
    variant_cols = {
        "both": joint_log_bf,
        "best": sort_key,
        "n_variants": lit(1).cast("long"),
    }
    variants_df = materialize(
        balanced_join(
            _compute_expression_bayes_factors(fact_qtl, trait_df, params),
            trait_df,
            SITE_KEY,
        ).withColumns(variant_cols)
    )
    log_bf_sums = {name: log_sum_exp(name) for name in ("trait", "expression", "both")}
    group_keys = ("gene_id", "tissue_id")
    agg_exprs = {
        "n_variants": F.sum("n_variants"),
        "best": F.min("best"),
        **log_bf_sums,
    }
    sums_df = materialize(
        aggregate_by_region(variants_df, regions_df, group_keys, **agg_exprs)
    )

    enriched_df = with_tissue(
        with_symbol(sums_df, dim_gene), dim_tissue, sized_like=sums_df
    )
    posteriors_df = _with_posteriors(
        balanced_join(enriched_df, searches_df, STUDY_REGION_KEY, sized_like=sums_df),
        params,
    )
    best_pos = col("best.build_37_pos").alias("best_pos")
    return posteriors_df.select(
        "search_id",
        "gene_id",
        "gene_symbol",
        "tissue_id",
        "smtsd",
        "n_variants",
        best_pos,
        *HYPOTHESES,
    )


def _compute_trait_bayes_factors(
    gwas_df: DataFrame, regions_df: DataFrame, params: ModelParameters
) -> DataFrame:
    """Compute the `trait` log Bayes factor per study and site, for sites in or near the regions."""
    sample_size = when(col("sample_size") > 0, col("sample_size")).otherwise(
        params.sample_size
    )
    log_bf = params.log_bayes_factor(
        z_score(col("pvalue")), 1 / (params.genotype_variance * sample_size)
    )
    valid_df = gwas_df.dropna(subset=[*SITE_KEY, "pvalue"])
    candidates_df = prefilter_points_by_intervals(
        valid_df,
        "build_37_pos",
        regions_df.select(*STUDY_REGION_KEY),
        BOUNDS,
        STUDY_CHROMOSOME_KEY,
    )
    return candidates_df.groupBy("study", *SITE_KEY).agg(F.max(log_bf).alias("trait"))


def _compute_expression_bayes_factors(
    fact_qtl: DataFrame, trait_df: DataFrame, params: ModelParameters
) -> DataFrame:
    """Compute the `expression` log Bayes factor per gene, tissue and site.

    Sites are Bloom-filtered against `trait_df`, so a few without a trait Bayes factor may remain.
    """
    se_squared = F.pow(try_divide("beta", "tstat"), 2)
    variance = when((se_squared > 0) & (se_squared < math.inf), se_squared).otherwise(
        params.qtl_variance
    )
    log_bf = params.log_bayes_factor(z_score(col("pvalue")), variance)
    candidates_df = apply_bloom_filter(
        fact_qtl.filter("pvalue BETWEEN 0 AND 1"), trait_df, SITE_KEY
    )
    return materialize(
        candidates_df.groupBy("gene_id", "tissue_id", *SITE_KEY).agg(
            F.max(log_bf).alias("expression")
        )
    )


def _with_posteriors(sums_df: DataFrame, params: ModelParameters) -> DataFrame:
    default_log_bf = params.log_bayes_factor(
        lit(params.unstored_z), lit(params.qtl_variance)
    )
    trait = col("all_trait")
    expression = col("expression")
    joint = col("both")
    imputed_sums = {
        "expression": log_add_exp(
            expression, default_log_bf + log(col("n_sites") - col("n_variants"))
        ),
        "both": log_add_exp(joint, default_log_bf + log_diff_exp(trait, col("trait"))),
    }
    log_odds = [
        lit(0.0),
        math.log(params.prior_trait) + trait,
        math.log(params.prior_expression) + expression,
        math.log(params.prior_trait * params.prior_expression)
        + log_diff_exp(trait + expression, joint),
        math.log(params.prior_shared) + joint,
    ]
    log_odds_df = sums_df.withColumns(imputed_sums).withColumns(
        dict(zip(HYPOTHESES, log_odds, strict=True))
    )
    log_odds_df = log_odds_df.withColumn("total", log_add_exp(*map(col, HYPOTHESES)))
    posteriors = {
        name: coalesce(exp(col(name) - col("total")), lit(0.0)) for name in HYPOTHESES
    }
    return log_odds_df.withColumns(posteriors)
