"""Queries for the GWAS peak in each search region and the QTLs within it."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import gwas, peaks
from locuslake.plans.colocalisation import colocalise
from locuslake.plans.requests import regions
from locuslake.queries.shared_sql import (
    KDE_BANDWIDTH_EXPR,
    REGION_GWAS_CTE,
    REGION_QTLS_CTE,
    REGIONS_CTE,
)
from locuslake.sources.dataset import Dataset

_LEADS_CTE = """
leads AS (
    SELECT search_id, pos AS lead_pos, p AS lead_p FROM region_gwas WHERE p IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY p, pos) = 1
)"""

_PEAKS_CTE = f"""{_LEADS_CTE},
peaks AS (
    SELECT search_id, chromosome, lead_pos, lead_p, min(pos) AS peak_start, max(pos) AS peak_end, count(*) AS n_variants
    FROM region_gwas JOIN leads USING (search_id) WHERE abs(pos - lead_pos) < 20000 GROUP BY ALL
),
under_peaks AS (
    SELECT p.*, gene_symbol, tissue_id, build_37_pos, pvalue
    FROM peaks p
    JOIN fact_qtl f ON f.chromosome = p.chromosome AND build_37_pos > peak_start AND build_37_pos < peak_end
    JOIN dim_gene USING (gene_id)
)"""

_GENE_COUNTS_SQL = """
SELECT search_id, gene_symbol, lead_pos, peak_start, peak_end, count(*) AS n_qtls FROM under_peaks GROUP BY ALL
"""


def _get_peaks(data: Dataset) -> DataFrame:
    return peaks.find_peaks(
        gwas.normalize(data["gwas_summary"]), regions(data["searches"])
    )


def _get_lead_windows(data: Dataset) -> DataFrame:
    return peaks.find_lead_windows(
        gwas.normalize(data["gwas_summary"]), regions(data["searches"])
    )


def peak_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's lead GWAS variant and the position range of variants less than 20 kb from it."""
    return _get_peaks(Dataset(spark, data_dir)).select(
        "search_id",
        "chromosome",
        "lead_pos",
        "lead_p",
        "peak_start",
        "peak_end",
        "n_variants",
    )


PEAK_BOUNDARIES_SQL = (
    f"WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {_PEAKS_CTE} SELECT * FROM peaks"
)


def peak_qtls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the QTLs within each region's peak, excluding the boundaries."""
    data = Dataset(spark, data_dir)
    qtls = peaks.get_qtls_in_peaks(data["fact_qtl"], data["dim_gene"], _get_peaks(data))
    return qtls.select(
        "search_id", "gene_symbol", "tissue_id", "build_37_pos", "pvalue"
    )


PEAK_QTLS_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {_PEAKS_CTE}
SELECT search_id, gene_symbol, tissue_id, build_37_pos, pvalue FROM under_peaks
"""


def peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count QTLs per gene within each region's peak."""
    data = Dataset(spark, data_dir)
    return peaks.count_qtls_per_gene(
        data["fact_qtl"], data["dim_gene"], _get_peaks(data)
    )


PEAK_PROFILE_SQL = (
    f"WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {_PEAKS_CTE} {_GENE_COUNTS_SQL}"
)


def rsid_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `peak_profile` counts for rsID-only studies, looking up coordinates in the variant catalogue."""
    data = Dataset(spark, data_dir)
    resolved = gwas.resolve_sites_by_rsid(
        data["gwas_summary"], data["variant_positions"]
    )
    return peaks.count_qtls_per_gene(
        data["fact_qtl"],
        data["dim_gene"],
        peaks.find_peaks(resolved, regions(data["searches"])),
    )


RSID_PEAK_PROFILE_SQL = f"""
WITH {REGIONS_CTE},
region_gwas AS (
    SELECT search_id, chromosome, v.pos, CASE WHEN p BETWEEN 0 AND 1 AND NOT isnan(p) THEN p END AS p
    FROM gwas_summary w
    JOIN variant_positions v USING (snp)
    JOIN regions r ON r.study = w.study AND v.chr = 'chr' || chromosome AND v.pos BETWEEN start_pos AND end_pos
),
{_PEAKS_CTE} {_GENE_COUNTS_SQL}
"""


def peak_gene_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's fold enrichment: its share of QTLs in the peak divided by its share in the region."""
    data = Dataset(spark, data_dir)
    return peaks.compute_gene_enrichment(
        data["fact_qtl"], data["dim_gene"], _get_peaks(data)
    )


PEAK_GENE_ENRICHMENT_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {REGION_QTLS_CTE}, {_PEAKS_CTE},
counts AS (
    SELECT search_id, gene_symbol, count(*) AS n_region,
        count(*) FILTER (build_37_pos > peak_start AND build_37_pos < peak_end) AS n_peak
    FROM region_qtls JOIN peaks USING (search_id) GROUP BY search_id, gene_symbol
)
SELECT *, (n_peak / sum(n_peak) OVER search) / (n_region / sum(n_region) OVER search) AS enrichment
FROM counts
WINDOW search AS (PARTITION BY search_id)
QUALIFY sum(n_peak) OVER search > 0
"""


def peak_association_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of association strength per peak and gene on a 512-point grid."""
    data = Dataset(spark, data_dir)
    return peaks.compute_gene_densities(
        data["fact_qtl"], data["dim_gene"], _get_peaks(data)
    ).drop("is_null")


PEAK_ASSOCIATION_DENSITY_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {_PEAKS_CTE},
strengths AS (SELECT search_id, gene_symbol, -log10(pvalue) AS value FROM under_peaks WHERE pvalue > 0),
grids AS (
    SELECT search_id, step::INT + 1 AS grid_no, low + (high - low) * step / 511 AS x
    FROM (SELECT search_id, min(value) AS low, max(value) AS high FROM strengths GROUP BY ALL), range(512) t(step)
),
curves AS (
    SELECT search_id, gene_symbol, {KDE_BANDWIDTH_EXPR} AS bandwidth
    FROM strengths GROUP BY search_id, gene_symbol HAVING count(*) >= 2
),
densities AS (
    SELECT search_id, gene_symbol, grid_no, x, bandwidth,
        avg(exp(-0.5 * pow((x - value) / bandwidth, 2))) / (bandwidth * sqrt(2 * pi())) AS density
    FROM strengths JOIN curves USING (search_id, gene_symbol) JOIN grids USING (search_id)
    GROUP BY search_id, gene_symbol, grid_no, x, bandwidth
)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density) FROM densities
"""


def peak_density_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peak's gene densities along with the null distribution (p-values uniform below 0.01)."""
    data = Dataset(spark, data_dir)
    return peaks.compute_gene_densities(
        data["fact_qtl"], data["dim_gene"], _get_peaks(data), with_null=True
    )


PEAK_DENSITY_WITH_NULL_SQL = f"""
WITH genes AS MATERIALIZED ({PEAK_ASSOCIATION_DENSITY_SQL})
SELECT search_id, gene_symbol, false AS is_null, grid_no, x, bandwidth, density FROM genes
UNION ALL
SELECT search_id, 'the null', true, grid_no, x, NULL, if(x >= 2 - 1e-12 AND chance >= 1e-200, chance, 0)
FROM (SELECT DISTINCT search_id, grid_no, x, ln(10) * pow(10, -x) / 1e-2 AS chance FROM genes)
"""


def peak_nearest_variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize association strength for the 100 GWAS variants nearest to each region's lead variant."""
    return _get_lead_windows(Dataset(spark, data_dir)).select(
        "search_id",
        "lead_pos",
        "n_variants",
        "window_start",
        "window_end",
        "n_strong",
        "median_association",
    )


PEAK_NEAREST_VARIANTS_SQL = f"""
WITH {REGIONS_CTE}, {REGION_GWAS_CTE}, {_LEADS_CTE},
nearest AS (
    SELECT search_id, lead_pos, pos, min(p) AS p
    FROM region_gwas JOIN leads USING (search_id) WHERE p IS NOT NULL
    GROUP BY search_id, lead_pos, pos
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY abs(pos - lead_pos), pos) <= 100
)
SELECT search_id, lead_pos, count(*)::INT AS n_variants, min(pos) AS window_start, max(pos) AS window_end,
    (count(*) FILTER (p < 1e-5))::INT AS n_strong, median(-log10(p + 1e-50)) AS median_association
FROM nearest GROUP BY search_id, lead_pos
"""


def lead_window_gene_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize QTL strength per gene in the window spanned by the 100 GWAS variants nearest to each lead variant."""
    data = Dataset(spark, data_dir)
    return peaks.summarize_genes_in_windows(
        data["fact_qtl"], data["dim_gene"], _get_lead_windows(data)
    )


LEAD_WINDOW_GENE_STRENGTH_SQL = f"""
WITH {REGIONS_CTE}, {REGION_QTLS_CTE}
SELECT search_id, gene_symbol, count(*) AS n_qtls, count(*) FILTER (pvalue < 1e-5) AS n_strong,
    median(-log10(pvalue + 1e-20)) AS median_association
FROM region_qtls JOIN ({PEAK_NEAREST_VARIANTS_SQL}) USING (search_id)
WHERE build_37_pos BETWEEN window_start AND window_end AND pvalue BETWEEN 0 AND 1
GROUP BY search_id, gene_symbol
"""


def gwas_qtl_colocalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability (`p_shared`) of a shared GWAS and QTL causal variant per region, gene and tissue."""
    data = Dataset(spark, data_dir)
    gwas_results = gwas.normalize(data["gwas_summary"])
    return colocalise(
        gwas_results,
        data["fact_qtl"],
        data["dim_gene"],
        data["dim_tissue"],
        regions(data["searches"]),
    )
