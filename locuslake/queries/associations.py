"""Analytical queries over the full QTL fact table."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import network, qtl_summaries
from locuslake.queries.shared_sql import CONNECTED_COMPONENTS_CTE
from locuslake.sources.dataset import Dataset


def top_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five associations with the lowest p-values in each batch (source and tissue)."""
    data = Dataset(spark, data_dir)
    return qtl_summaries.get_top_qtls_per_batch(data["fact_qtl"], data["dim_gene"])


TOP_ASSOCIATIONS_SQL = """
SELECT source_id, tissue_id, row_number() OVER batch::INT AS row_no,
    pvalue, f.chromosome, build_37_pos, gene_id, gene_symbol
FROM fact_qtl f LEFT JOIN dim_gene USING (gene_id)
WHERE pvalue IS NOT NULL
WINDOW batch AS (PARTITION BY source_id, tissue_id ORDER BY pvalue, f.chromosome, build_37_pos, gene_id)
QUALIFY row_no <= 5
"""


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct genes, variants and gene-variant pairs in each loaded batch."""
    return qtl_summaries.estimate_batch_cardinality(
        Dataset(spark, data_dir)["fact_qtl"]
    )


def approx_association_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of association strength per tissue, to within 1% of the maximum density."""
    return qtl_summaries.estimate_tissue_densities(Dataset(spark, data_dir)["fact_qtl"])


def tissue_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strong gene-variant associations shared by each pair of tissues."""
    data = Dataset(spark, data_dir)
    return qtl_summaries.compute_tissue_overlap(data["fact_qtl"], data["dim_tissue"])


TISSUE_SHARING_SQL = """
WITH sets AS (
    SELECT tissue_id, list(DISTINCT (gene_id, chromosome, build_37_pos)) AS members
    FROM fact_qtl JOIN dim_tissue USING (tissue_id) WHERE pvalue < 1e-4 GROUP BY tissue_id
)
SELECT a.tissue_id AS tissue_a, b.tissue_id AS tissue_b, len(a.members) AS n_a, len(b.members) AS n_b,
    len(list_intersect(a.members, b.members)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM sets a JOIN sets b ON a.tissue_id < b.tissue_id
"""


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare releases 1 and 2 per tissue by association overlap and agreement in effect direction."""
    return qtl_summaries.compute_release_agreement(Dataset(spark, data_dir)["fact_qtl"])


COMPARE_RELEASES_SQL = """
WITH tests AS (
    SELECT tissue_id, bool_or(source_id = 1) AS in_first, bool_or(source_id = 2) AS in_second,
        (list(beta ORDER BY pvalue, beta) FILTER (source_id = 1))[1] AS first_beta,
        (list(beta ORDER BY pvalue, beta) FILTER (source_id = 2))[1] AS second_beta
    FROM fact_qtl WHERE source_id IN (1, 2) AND pvalue < 1e-1
    GROUP BY tissue_id, gene_id, chromosome, build_37_pos, a1, a2
)
SELECT tissue_id, count(*) FILTER (NOT in_second) AS n_only_first, count(*) FILTER (NOT in_first) AS n_only_second,
    count(*) FILTER (in_first AND in_second) AS n_both,
    count(*) FILTER (sign(first_beta) * sign(second_beta) > 0) AS n_same_sign
FROM tests GROUP BY tissue_id
"""


def qtl_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate association strength by tissue and distance from the gene, in 50 kb bins."""
    data = Dataset(spark, data_dir)
    return qtl_summaries.compute_distance_profile(data["fact_qtl"], data["dim_gene"])


QTL_DISTANCE_PROFILE_SQL = """
SELECT tissue_id,
    CASE
        WHEN f.chromosome <> g.chromosome THEN -1
        ELSE least(floor(abs(build_37_pos - (start_pos + end_pos) / 2) / 50000), 20)::INT
    END AS distance_bin,
    count(*) AS n_rows, count(*) FILTER (pvalue < 1e-4) AS n_strong, avg(-log10(pvalue + 1e-20)) AS mean_association
FROM fact_qtl f JOIN dim_gene g USING (gene_id)
WHERE pvalue BETWEEN 0 AND 1
GROUP BY tissue_id, distance_bin
"""


def distal_target_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes containing variants strongly associated with another gene, so the nearest gene is not the target."""
    data = Dataset(spark, data_dir)
    return network.find_distal_targets(data["fact_qtl"], data["dim_gene"])


DISTAL_TARGET_GENES_SQL = """
SELECT h.gene_id AS host_gene_id, t.gene_id AS target_gene_id, h.gene_symbol AS host_symbol,
    t.gene_symbol AS target_symbol, count(DISTINCT build_37_pos) AS n_variants, count(DISTINCT tissue_id) AS n_tissues,
    min(pvalue) AS min_pvalue
FROM fact_qtl f
JOIN dim_gene t ON t.gene_id = f.gene_id
JOIN dim_gene h ON h.chromosome = f.chromosome AND build_37_pos BETWEEN h.start_pos AND h.end_pos
WHERE pvalue < 1e-4 AND h.gene_biotype = 'protein_coding' AND h.ensembl_id <> t.ensembl_id
    AND NOT (t.chromosome = f.chromosome AND build_37_pos BETWEEN t.start_pos AND t.end_pos)
GROUP BY ALL
"""


def qtl_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of genes linked by strong associations with shared variants."""
    data = Dataset(spark, data_dir)
    return network.find_gene_components(data["fact_qtl"], data["dim_gene"])


QTL_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT gene_id AS member, f.chromosome || ':' || build_37_pos AS connector
    FROM fact_qtl f JOIN dim_gene USING (gene_id) WHERE pvalue < 1e-4
),
{CONNECTED_COMPONENTS_CTE}
SELECT * FROM linked_groups t(gene_id, component_id, n_genes, n_variants)
"""
