"""Gene search queries. Terms match gene symbols case-insensitively; unmatched terms return no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locuslake.operators.quantiles import box_statistics
from locuslake.plans import gene_search, gene_tracks, requests
from locuslake.plans.tissue_ranking import (
    TOP_TISSUES,
    rank_tissues_by_symbol,
    tissue_label,
)
from locuslake.queries.shared_sql import BOXPLOT_STATS_CTE
from locuslake.sources.dataset import Dataset

_MATCHED_GENES_CTE = """
found_genes AS (
    SELECT upper(gene_symbol) AS term, * FROM dim_gene
    WHERE upper(gene_symbol) IN (SELECT upper(s.term) FROM searches s WHERE kind = 'gene')
)"""

_MATCHED_QTLS_CTE = f"""{_MATCHED_GENES_CTE},
found_qtls AS (
    SELECT term, gene_symbol, f.*, smts, smtsd
    FROM found_genes JOIN fact_qtl f USING (gene_id) JOIN dim_tissue USING (tissue_id)
)"""


def _get_matched_genes(data: Dataset) -> DataFrame:
    return gene_search.find_genes(
        data["dim_gene"], requests.get_gene_terms(data["searches"])
    )


def _get_matched_qtls(data: Dataset) -> DataFrame:
    return gene_search.get_gene_qtls(
        data["fact_qtl"], _get_matched_genes(data), data["dim_tissue"]
    )


def browse_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the QTLs for each matched gene, labelling tissues outside its top four as 'Other'."""
    data = Dataset(spark, data_dir)
    return gene_search.browse_genes(
        data["fact_qtl"], _get_matched_genes(data), data["dim_tissue"]
    )


BROWSE_GENE_SQL = f"""
WITH {_MATCHED_QTLS_CTE},
ranks AS (
    SELECT term, tissue_id, row_number() OVER (PARTITION BY term ORDER BY min(pvalue), tissue_id) AS tissue_rank
    FROM found_qtls GROUP BY term, tissue_id
)
SELECT term, gene_symbol, chromosome, build_37_pos, a1, a2, pvalue, if(tissue_rank <= 4, smts, 'Other') AS smts, smtsd
FROM found_qtls JOIN ranks USING (term, tissue_id)
"""


def gene_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each matched gene's associations by ascending p-value and paginate them at 25 rows per page."""
    return gene_search.paginate_results(_get_matched_qtls(Dataset(spark, data_dir)))


GENE_RESULT_PAGES_SQL = f"""
WITH {_MATCHED_QTLS_CTE}
SELECT term,
    row_number() OVER (PARTITION BY term ORDER BY pvalue, chromosome, build_37_pos, tissue_id, gene_id) AS row_no,
    (row_no - 1) // 25 + 1 AS page, pvalue, chromosome, build_37_pos, tissue_id, gene_id
FROM found_qtls
"""


def locus_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, association strength and display weight of each matched gene's locus plot points."""
    return gene_search.with_locus_plot_columns(
        _get_matched_qtls(Dataset(spark, data_dir))
    ).select(
        "term",
        "chromosome",
        "build_37_pos",
        "tissue_id",
        "position_mb",
        "association",
        "weight",
        "title",
    )


LOCUS_POINTS_SQL = f"""
WITH {_MATCHED_QTLS_CTE}
SELECT term, chromosome, build_37_pos, tissue_id, build_37_pos / 1e6 AS position_mb,
    CASE WHEN pvalue >= 0 THEN -log10(pvalue + 1e-20) END AS association,
    CASE WHEN pvalue >= 0 THEN sqrt(1 / (pvalue + 1e-50)) END AS weight,
    gene_symbol || ' locus' AS title
FROM found_qtls
"""


def locus_gene_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gene track for each locus plot: the protein-coding genes that overlap its position range."""
    data = Dataset(spark, data_dir)
    spans = gene_search.compute_locus_spans(
        data["fact_qtl"], _get_matched_genes(data), data["dim_tissue"]
    )
    return gene_tracks.find_coding_genes_in_spans(spans, data["gene_annotation"])


LOCUS_GENE_TRACK_SQL = f"""
WITH {_MATCHED_QTLS_CTE},
spans AS (
    SELECT term, chromosome, min(build_37_pos) AS span_start, max(build_37_pos) AS span_end
    FROM found_qtls GROUP BY ALL
)
SELECT DISTINCT spans.*, ensembl_gene_id, external_gene_name, start_position, end_position
FROM spans
JOIN gene_annotation ON chromosome_name = chromosome::VARCHAR
WHERE gene_biotype = 'protein_coding' AND start_position <= span_end AND end_position >= span_start
"""


def browse_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample expression for each matched gene, with tissue names."""
    data = Dataset(spark, data_dir)
    return gene_search.get_gene_expression(
        data["fact_expr"], _get_matched_genes(data), data["dim_tissue"]
    )


BROWSE_EXPRESSION_SQL = f"""
WITH {_MATCHED_GENES_CTE}
SELECT term, gene_symbol, chromosome, gene_biotype, rpkm, tissue_id, smts, smtsd
FROM found_genes JOIN fact_expr USING (gene_id) JOIN dim_tissue USING (tissue_id)
"""


def expression_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact expression quartiles, whiskers and outliers per matched gene and detailed tissue."""
    return box_statistics(
        browse_expression(spark, data_dir), ["term", "smtsd"], col("rpkm")
    )


EXPRESSION_BOXPLOT_SQL = f"""
WITH levels AS (SELECT term AS subject, smtsd AS tissue, rpkm FROM ({BROWSE_EXPRESSION_SQL})), {BOXPLOT_STATS_CTE}
SELECT * RENAME (subject AS term, tissue AS smtsd) FROM boxes
"""


def rank_tissues_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tissues by minimum p-value for every gene symbol in the warehouse, as in search results."""
    data = Dataset(spark, data_dir)
    return rank_tissues_by_symbol(
        data["fact_qtl"], data["dim_gene"], data["dim_tissue"]
    ).select(
        "symbol",
        "tissue_id",
        col("min_pvalue").alias("tissue_score"),
        "tissue_rank",
        tissue_label(col("tissue_rank") <= TOP_TISSUES).alias("label"),
    )


RANK_TISSUES_PER_GENE_SQL = """
SELECT upper(gene_symbol) AS symbol, tissue_id, min(pvalue) AS tissue_score,
    row_number() OVER (PARTITION BY symbol ORDER BY tissue_score, tissue_id)::INT AS tissue_rank,
    if(tissue_rank <= 4, smts, 'Other') AS label
FROM fact_qtl JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
GROUP BY symbol, tissue_id, smts
"""
