"""Region search queries: the GWAS points, gene-to-variant edges and genes shown in region plots."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import gene_tracks, gwas, network
from locuslake.plans.requests import regions
from locuslake.queries.shared_sql import REGION_GWAS_CTE, REGION_QTLS_CTE, REGIONS_CTE
from locuslake.sources.dataset import Dataset


def gwas_region_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's GWAS plot points. Rows with an invalid p-value are kept with a null `association`."""
    dataset = Dataset(spark, data_dir)
    points_df = gwas.get_region_points(
        gwas.normalize(dataset["gwas_summary"]), regions(dataset["searches"])
    )
    return points_df.select(
        "search_id",
        "chromosome",
        "snp",
        "build_37_pos",
        "position_mb",
        "pvalue",
        "association",
    )


GWAS_REGION_POINTS_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}
SELECT search_id, chromosome, snp, pos AS build_37_pos, pos / 1e6 AS position_mb, p AS pvalue,
    -log10(p + 1e-50) AS association
FROM region_gwas
"""


def gwas_gene_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and protein-coding gene track for each region's GWAS plot."""
    dataset = Dataset(spark, data_dir)
    return gwas.build_gene_track(
        gwas.normalize(dataset["gwas_summary"]),
        regions(dataset["searches"]),
        dataset["gene_annotation"],
    )


GWAS_GENE_TRACK_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE},
spans AS (
    SELECT search_id, chromosome, min(pos) AS span_start, max(pos) AS span_end,
        [rtrim(rtrim((e::DECIMAL(19, 0) * 0.000001)::VARCHAR, '0'), '.') FOR e IN [min(pos), max(pos)]] AS ends
    FROM region_gwas GROUP BY search_id, chromosome
)
SELECT DISTINCT search_id, span_start, span_end,
    'Chromosome ' || chromosome || ' : ' || ends[1] || ' MB - ' || ends[2] || ' MB' AS title,
    ensembl_gene_id, external_gene_name, start_position, end_position
FROM spans
LEFT JOIN gene_annotation ON chromosome_name = chromosome::VARCHAR AND gene_biotype = 'protein_coding'
    AND start_position <= span_end AND end_position >= span_start
"""


def genes_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotated genes of any biotype that overlap each region."""
    dataset = Dataset(spark, data_dir)
    return gene_tracks.find_genes_in_regions(
        regions(dataset["searches"]), dataset["gene_annotation"]
    )


GENES_IN_REGIONS_SQL = f"""
WITH {REGIONS_CTE}
SELECT DISTINCT search_id, ensembl_gene_id, external_gene_name, start_position, end_position, gene_biotype
FROM regions JOIN gene_annotation ON chromosome_name = chromosome::VARCHAR
WHERE start_position <= end_pos AND end_position >= start_pos
"""


def region_qtl_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gene-to-variant links whose variant is in a region, regardless of p-value or gene distance."""
    dataset = Dataset(spark, data_dir)
    links_df = network.get_region_links(
        dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
    )
    return links_df.select(
        "search_id",
        "gene_symbol",
        "gene_midpoint",
        "chromosome",
        "build_37_pos",
        "pvalue",
    )


REGION_QTL_NETWORK_SQL = f"""
WITH {REGIONS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, gene_symbol, gene_midpoint, chromosome, build_37_pos, pvalue FROM region_qtls
"""


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that pass each region's significance threshold as weighted edges."""
    dataset = Dataset(spark, data_dir)
    return network.links_to_edges(
        network.get_significant_links(
            dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
        )
    )


NETWORK_EDGES_SQL = f"""
WITH {REGIONS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, gene_symbol, build_37_pos, gene_midpoint / 1e6 AS gene_mb, build_37_pos / 1e6 AS variant_mb,
    -log10(pvalue + 1e-20) AS association, 1 / (pvalue + 1e-20) AS weight
FROM region_qtls WHERE is_strong
"""


def brushed_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges within a user-selected window of the region, typically around a GWAS peak."""
    dataset = Dataset(spark, data_dir)
    return network.links_to_edges(
        network.get_selected_links(
            dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
        )
    )


BRUSHED_NETWORK_EDGES_SQL = f"{NETWORK_EDGES_SQL} AND build_37_pos > min_mb * 1e6 AND build_37_pos < max_mb * 1e6"


def network_gene_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gene nodes to label in each region's network, with their edge and variant counts."""
    dataset = Dataset(spark, data_dir)
    return network.build_gene_nodes(
        dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
    )


NETWORK_GENE_NODES_SQL = f"""
WITH {REGIONS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, gene_symbol, gene_midpoint, count(*) AS n_edges, count(DISTINCT build_37_pos) AS n_variants
FROM region_qtls WHERE is_strong GROUP BY ALL
"""


def gwas_qtl_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each region's GWAS points and significant edges as two tracks on one axis to relate peaks to genes."""
    dataset = Dataset(spark, data_dir)
    gwas_df = gwas.normalize(dataset["gwas_summary"])
    return network.overlay(
        gwas_df, dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
    )


GWAS_QTL_OVERLAY_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, 'qtl' AS track, build_37_pos / 1e6 AS position_mb, -log10(pvalue + 1e-20) AS association,
    gene_symbol, gene_midpoint / 1e6 AS gene_mb, 1 / (pvalue + 1e-20) AS weight
FROM region_qtls WHERE is_strong AND gene_midpoint BETWEEN start_pos AND end_pos
UNION ALL
SELECT search_id, 'gwas', pos / 1e6, -log10(p + 1e-50), NULL, NULL, NULL FROM region_gwas WHERE p IS NOT NULL
"""


def arc_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's links with p < 0.001, with nodes ranked by position for an arc diagram."""
    dataset = Dataset(spark, data_dir)
    return network.build_arcs(
        dataset["fact_qtl"], dataset["dim_gene"], regions(dataset["searches"])
    )


ARC_EDGES_SQL = f"""
WITH {REGIONS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, gene_symbol, floor(gene_midpoint + 0.5)::BIGINT AS gene_node, build_37_pos AS variant_node, pvalue,
    dense_rank() OVER (PARTITION BY search_id ORDER BY gene_node)::INT AS gene_order,
    dense_rank() OVER (PARTITION BY search_id ORDER BY variant_node)::INT AS variant_order
FROM region_qtls WHERE pvalue < 1e-3
"""
