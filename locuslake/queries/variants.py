"""Variant search queries. An rsID is matched exactly and may map to multiple positions."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import requests, variant_search
from locuslake.queries.shared_sql import (
    AUTOSOMES,
    NEARBY_GENES_CTE,
    VARIANT_POSITIONS_CTE,
)
from locuslake.sources.dataset import Dataset


def _get_searched_variant_positions(dataset: Dataset) -> DataFrame:
    return variant_search.find_sites(
        requests.rsids(dataset["searches"]), dataset["variant_positions"]
    )


def resolve_rsids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each searched rsID to its positions, flagging unknown and non-autosomal variants."""
    dataset = Dataset(spark, data_dir)
    return variant_search.resolve(
        requests.rsids(dataset["searches"]), dataset["variant_positions"]
    )


RESOLVE_RSIDS_SQL = f"""
SELECT DISTINCT term AS rsid, chr, pos, CASE WHEN is_placed THEN chr[4:]::INT END AS chromosome,
    CASE WHEN chr IS NULL THEN 'unknown' WHEN is_placed THEN 'placed' ELSE 'other_contig' END AS status
FROM searches
LEFT JOIN (SELECT *, chr[:3] = 'chr' AND chr[4:] IN {AUTOSOMES} AS is_placed FROM variant_positions) ON snp = term
WHERE kind = 'rsid' AND term IS NOT NULL
"""


def qtls_at_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified QTL fact rows at the positions of each searched rsID."""
    dataset = Dataset(spark, data_dir)
    return variant_search.get_qtls_at_sites(
        dataset["fact_qtl"], _get_searched_variant_positions(dataset)
    )


QTLS_AT_VARIANTS_SQL = f"""
WITH {VARIANT_POSITIONS_CTE}
SELECT rsid, f.* FROM places p JOIN fact_qtl f ON f.chromosome = p.chromosome AND f.build_37_pos = p.pos
"""


def browse_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each searched variant's associated genes. Tissues outside its top four by p-value are labelled 'Other'."""
    dataset = Dataset(spark, data_dir)
    return variant_search.browse_sites(
        dataset["fact_qtl"],
        _get_searched_variant_positions(dataset),
        dataset["dim_gene"],
        dataset["dim_tissue"],
    )


BROWSE_RSID_SQL = f"""
WITH found AS (
    SELECT f.*, gene_symbol, smts, smtsd
    FROM ({QTLS_AT_VARIANTS_SQL}) f JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
),
ranks AS (
    SELECT rsid, tissue_id, row_number() OVER (PARTITION BY rsid ORDER BY min(pvalue), tissue_id) AS tissue_rank
    FROM found GROUP BY rsid, tissue_id
)
SELECT rsid, gene_symbol, chromosome, build_37_pos, a1, a2, pvalue, if(tissue_rank <= 4, smts, 'Other') AS smts, smtsd
FROM found JOIN ranks USING (rsid, tissue_id)
"""


def search_variant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes with a QTL within 50 bases of each searched variant."""
    dataset = Dataset(spark, data_dir)
    return variant_search.find_genes_near_sites(
        dataset["fact_qtl"],
        _get_searched_variant_positions(dataset),
        dataset["dim_gene"],
    )


SEARCH_VARIANT_GENES_SQL = (
    f"WITH {VARIANT_POSITIONS_CTE}, {NEARBY_GENES_CTE} SELECT * FROM nearby_genes"
)


def variant_gene_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four tissues by p-value for each gene with a QTL near a searched variant."""
    dataset = Dataset(spark, data_dir)
    return variant_search.drill_down(
        dataset["fact_qtl"],
        _get_searched_variant_positions(dataset),
        dataset["dim_gene"],
        dataset["dim_tissue"],
    )


VARIANT_GENE_DRILLDOWN_SQL = f"""
WITH {VARIANT_POSITIONS_CTE}, {NEARBY_GENES_CTE},
ranking AS (
    SELECT upper(gene_symbol) AS symbol,
        row_number() OVER (PARTITION BY symbol ORDER BY min(pvalue), tissue_id)::INT AS tissue_rank,
        tissue_id, smtsd, min(pvalue) AS min_pvalue, count(*) AS n_qtls
    FROM fact_qtl JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
    GROUP BY symbol, tissue_id, smtsd
)
SELECT DISTINCT rsid, ranking.* FROM nearby_genes JOIN ranking ON symbol = upper(gene_symbol) WHERE tissue_rank <= 4
"""


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genes at each position in the warehouse by their minimum p-value across tissues."""
    dataset = Dataset(spark, data_dir)
    return variant_search.rank_genes_by_position(
        dataset["fact_qtl"], dataset["dim_gene"]
    )


VARIANT_SUMMARY_SQL = """
SELECT f.chromosome, build_37_pos, gene_symbol, min(pvalue) AS min_pvalue,
    row_number() OVER (PARTITION BY f.chromosome, build_37_pos ORDER BY min_pvalue, gene_symbol)::INT AS gene_rank
FROM fact_qtl f JOIN dim_gene USING (gene_id)
GROUP BY f.chromosome, build_37_pos, gene_symbol
"""
