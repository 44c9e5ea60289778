"""Analytical queries over the full expression fact table."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import (
    expression_structure,
    expression_summaries,
    tissue_prediction,
)
from locuslake.plans.tissue_dimension import sample_metadata
from locuslake.queries.shared_sql import BOXPLOT_STATS_CTE
from locuslake.scratch import new_scratch_path
from locuslake.sources.dataset import Dataset
from locuslake.sources.table import Table


def broad_tissue_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact expression quartiles, whiskers and outliers per gene and broad tissue."""
    data = Dataset(spark, data_dir)
    return expression_summaries.compute_gene_boxplot_stats(
        data["fact_expr"], data["dim_gene"], data["dim_tissue"]
    )


BROAD_TISSUE_BOXPLOT_SQL = f"""
WITH levels AS (
    SELECT gene_id AS subject, smts AS tissue, rpkm
    FROM fact_expr JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
),
{BOXPLOT_STATS_CTE}
SELECT * RENAME (subject AS gene_id, tissue AS smts) FROM boxes
"""


def gene_tissue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a summary of QTL statistics and median expression per gene and tissue."""
    summary = expression_summaries.summarize_qtls_and_expression(
        Dataset(spark, data_dir).star()
    )
    table = Table(
        spark,
        new_scratch_path(spark, "summary"),
        summary.schema,
        sort_keys=("gene_id", "tissue_id"),
    )
    table.rewrite(summary)
    return table.read()


GENE_TISSUE_SUMMARY_SQL = """
WITH both_facts AS (
    SELECT gene_id, tissue_id, true AS is_qtl, pvalue, NULL AS rpkm FROM fact_qtl
    UNION ALL
    SELECT gene_id, tissue_id, false, NULL, rpkm FROM fact_expr
)
SELECT gene_id, tissue_id, gene_symbol, smtsd, count(*) FILTER (is_qtl) AS n_qtls,
    count(*) FILTER (pvalue < 1e-4) AS n_strong, min(pvalue) AS min_pvalue, count(rpkm) AS n_expr,
    median(rpkm) AS median_rpkm
FROM both_facts JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
GROUP BY gene_id, tissue_id, gene_symbol, smtsd
"""


def sample_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and duplicate counts per sample, since partial or repeated loads distort the box plots."""
    return expression_summaries.compute_sample_completeness(
        Dataset(spark, data_dir)["fact_expr"]
    )


SAMPLE_LOAD_COMPLETENESS_SQL = """
WITH named AS (SELECT * FROM fact_expr WHERE sample_id IS NOT NULL)
SELECT source_id, sample_id, count(DISTINCT gene_id) AS n_genes, count(*) - n_genes AS n_repeated,
    n_genes / (SELECT count(DISTINCT gene_id) FROM named s WHERE s.source_id = f.source_id) AS completeness
FROM named f GROUP BY source_id, sample_id
"""


def gene_tissue_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's tissue specificity index (tau) and the tissue with its highest expression."""
    data = Dataset(spark, data_dir)
    return expression_summaries.compute_tissue_specificity(
        data["fact_expr"], data["dim_gene"], data["dim_tissue"]
    )


GENE_TISSUE_SPECIFICITY_SQL = """
WITH means AS (
    SELECT gene_id, gene_symbol, tissue_id, round(avg(log2(1 + rpkm)), 12) AS level,
        level / nullif(max(level) OVER (PARTITION BY gene_id), 0) AS relative_level
    FROM fact_expr JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
    WHERE rpkm >= 0 GROUP BY gene_id, gene_symbol, tissue_id
)
SELECT gene_id, gene_symbol, count(*) AS n_tissues, first(tissue_id ORDER BY level DESC, tissue_id) AS top_tissue_id,
    sum(1 - relative_level) / nullif(n_tissues - 1, 0) AS tau
FROM means GROUP BY gene_id, gene_symbol
"""


def approx_expression_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expression quartiles per release and tissue to help detect anomalous batches."""
    return expression_summaries.estimate_batch_quartiles(
        Dataset(spark, data_dir)["fact_expr"]
    )


def predict_sample_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored samples and return the stated and predicted broad tissue for each input sample."""
    data = Dataset(spark, data_dir)
    signatures = tissue_prediction.train_signatures(
        data["fact_expr"], data["dim_gene"], data["dim_tissue"]
    )
    stated_tissues = tissue_prediction.get_stated_tissues(
        sample_metadata(data["sample_attributes"])
    )
    predictions = tissue_prediction.predict_tissues(signatures, data.matrices())
    return predictions.join(stated_tissues, "sample_id", "left").select(
        "sample_id", "stated_smts", "predicted_smts"
    )


def cluster_genes_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group genes into at most eight clusters by their expression profiles across tissues."""
    data = Dataset(spark, data_dir)
    profiles = expression_structure.build_tissue_profiles(
        data["fact_expr"], data["dim_gene"], data["dim_tissue"]
    )
    return expression_structure.cluster_profiles(profiles)


def sample_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project stored samples onto the first three principal components to reveal batch effects and mislabelling."""
    return expression_structure.compute_principal_components(
        Dataset(spark, data_dir)["fact_expr"]
    )
