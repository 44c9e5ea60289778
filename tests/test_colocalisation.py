"""Tests for colocalisation on known signals and against a brute-force sum over all causal variant pairs."""

import math
from functools import reduce
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from locuslake import schemas
from locuslake.plans.colocalisation import HYPOTHESES, ModelParameters, colocalise
from locuslake.plans.gwas import normalize
from locuslake.queries.peaks import gwas_qtl_colocalisation
from tests.building import make_df, gene, qtl, star

SAMPLE_SIZE = 4000
DEFAULT_ASSUMPTIONS = ModelParameters()

# Maps each chromosome to (trait p-values, p-values per gene), with p-values keyed by position.
LOCI = {
    1: (
        {100: 0.4, 200: 1e-12, 300: 1e-4, 400: 0.7, 500: 0.2},
        {
            "SHARED": {200: 1e-10, 300: 1e-3},
            "DISTINCT": {400: 1e-11},
            "WEAK": {100: 0.05, 500: 0.08},
        },
    ),
    2: ({100: 1e-250, 50_000: 1e-150}, {"STRONG": {100: 1e-150, 50_000: 1e-250}}),
    3: ({100: 0.0, 50_000: 1e-300}, {"ZERO": {100: 0.0}}),
}
CHROMOSOME_BY_GENE = {
    name: chromosome for chromosome, (_, genes) in LOCI.items() for name in genes
}


@pytest.fixture(scope="module", params=["spark", "strained"])
def posteriors(request) -> dict:
    spark = request.getfixturevalue(request.param)
    gwas_rows = [
        ("s", None, f"chr{chrom}", *association, None, SAMPLE_SIZE)
        for chrom in LOCI
        for association in LOCI[chrom][0].items()
    ]
    gwas_rows += [
        gwas_rows[1],
        ("s", None, "1", 250, math.nan, None, None),
        ("s", None, "1", 10**6, 0.0, None, None),
    ]
    indexed_genes = list(enumerate(CHROMOSOME_BY_GENE.items(), 1))
    qtl_rows = [
        qtl(gene_id, 1, *association, chrom)
        for gene_id, (name, chrom) in indexed_genes
        for association in LOCI[chrom][1][name].items()
    ]
    qtl_rows += [
        qtl_rows[0],
        qtl(1, 1, 201, 1e-30),
        qtl(1, 1, 100, None),
        qtl(9, 1, 200, 1e-9),
        qtl(1, 9, 200, 1e-9),
    ]
    tables = star(
        spark,
        [gene(gene_id, name) for gene_id, (name, _) in indexed_genes],
        [(1, "Fat", "Fat")],
        qtl_rows,
    )
    schema = (
        "search_id long, study string, chromosome int, start_pos long, end_pos long"
    )
    regions = make_df(
        spark, schema, [(chrom, "s", chrom, 0, 100_000) for chrom in LOCI]
    )
    gwas = normalize(make_df(spark, schemas.GWAS_SUMMARY, gwas_rows))
    rows = colocalise(
        gwas, tables.fact_qtl, tables.dim_gene, tables.dim_tissue, regions
    ).collect()
    assert len(rows) == len(CHROMOSOME_BY_GENE)
    return {row.gene_symbol: row for row in rows}


def test_each_signal_supports_the_expected_hypothesis(posteriors):
    assert posteriors["SHARED"].p_shared > 0.99
    assert (posteriors["SHARED"].best_pos, posteriors["SHARED"].n_variants) == (200, 2)
    assert posteriors["DISTINCT"].p_distinct > 0.9
    assert posteriors["WEAK"].p_trait_only > 0.9
    assert posteriors["STRONG"].p_distinct > 0.99
    assert posteriors["ZERO"].p_shared > 0.99


@pytest.mark.parametrize("name", CHROMOSOME_BY_GENE)
def test_posteriors_match_sum_over_all_configurations(posteriors, name):
    def log_bayes_factor(p, variance):
        z = (
            DEFAULT_ASSUMPTIONS.unstored_z
            if p is None
            else NormalDist().inv_cdf(max(p / 2, math.ulp(0.0)))
        )
        effect = z * math.sqrt(variance)
        marginal_variance = variance + DEFAULT_ASSUMPTIONS.effect_variance
        return (
            math.log(variance / marginal_variance)
            + effect**2 / variance
            - effect**2 / marginal_variance
        ) / 2

    def log_sum_exp(log_values):
        return reduce(np.logaddexp, log_values)

    trait_pvalues, pvalues_by_gene = LOCI[CHROMOSOME_BY_GENE[name]]
    trait_log_bfs = {
        position: log_bayes_factor(
            p, 1 / (DEFAULT_ASSUMPTIONS.genotype_variance * SAMPLE_SIZE)
        )
        for position, p in trait_pvalues.items()
    }
    expression_log_bfs = {
        position: log_bayes_factor(pvalues_by_gene[name].get(position), 0.01)
        for position in trait_log_bfs
    }
    pairs = [
        (a == b, trait_log_bfs[a] + expression_log_bfs[b])
        for a, b in product(trait_log_bfs, trait_log_bfs)
    ]
    log_odds = [
        0,
        math.log(DEFAULT_ASSUMPTIONS.prior_trait) + log_sum_exp(trait_log_bfs.values()),
        math.log(DEFAULT_ASSUMPTIONS.prior_expression)
        + log_sum_exp(expression_log_bfs.values()),
        math.log(DEFAULT_ASSUMPTIONS.prior_trait * DEFAULT_ASSUMPTIONS.prior_expression)
        + log_sum_exp(
            joint_log_bf for is_shared, joint_log_bf in pairs if not is_shared
        ),
        math.log(DEFAULT_ASSUMPTIONS.prior_shared)
        + log_sum_exp(joint_log_bf for is_shared, joint_log_bf in pairs if is_shared),
    ]
    actual = [posteriors[name][hypothesis] for hypothesis in HYPOTHESES]
    assert actual == pytest.approx(
        [math.exp(value - log_sum_exp(log_odds)) for value in log_odds], rel=0.01
    )


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_posteriors_sum_to_one_per_search_gene_and_tissue(spark, folder_of, tables):
    result_df = gwas_qtl_colocalisation(spark, folder_of(tables)).toPandas()
    assert not result_df.duplicated(["search_id", "gene_id", "tissue_id"]).any()
    assert (result_df[HYPOTHESES] >= 0).all(axis=None)
    assert result_df[HYPOTHESES].sum(axis=1).to_numpy() == pytest.approx(1)
