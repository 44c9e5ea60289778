"""Pre-load validation queries that report how input data will be matched, parsed, accepted or rejected."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.plans import (
    expression_load,
    qtl_load,
    qtl_summaries,
    significance,
    tissue_matching,
)
from locuslake.plans.tissue_dimension import sample_metadata
from locuslake.queries.curated import FILE_OVERRIDES
from locuslake.queries.shared_sql import (
    FILE_MATCHES_CTE,
    MATRICES_CTE,
    PARSED_QTLS_CTE,
    SAMPLE_TISSUES_CTE,
)
from locuslake.sources.dataset import Dataset


def match_files_to_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status and tissue, if any, for each input QTL file."""
    data = Dataset(spark, data_dir)
    return tissue_matching.match_files(
        data["qtl_raw"], data["dim_tissue"], FILE_OVERRIDES
    )


MATCH_FILES_TO_TISSUES_SQL = f"""
WITH {FILE_MATCHES_CTE}
SELECT file_name, file_key, n_matches,
    CASE
        WHEN file_key IS NULL THEN 'ignored'
        WHEN file_name = 'Brain_Ridge_deep_nuclei_Analysis_cis-eQTLs.txt' THEN 'override'
        WHEN n_matches = 0 THEN 'unmatched'
        WHEN n_matches = 1 THEN 'matched'
        ELSE 'ambiguous'
    END AS status,
    CASE status WHEN 'override' THEN 38 WHEN 'matched' THEN tissue_id END AS tissue_id
FROM (SELECT DISTINCT file_name FROM qtl_raw) LEFT JOIN file_matches USING (file_name)
"""


def parse_qtl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw QTL rows into the staging schema, with a reject reason for malformed rows."""
    return qtl_load.parse_qtls(
        qtl_load.replace_nan_with_null(Dataset(spark, data_dir)["qtl_raw"])
    )


PARSE_QTL_ROWS_SQL = f"""
WITH {PARSED_QTLS_CTE}
SELECT * REPLACE (if(isnan(beta), NULL, beta) AS beta, if(isnan(tstat), NULL, tstat) AS tstat) FROM parsed_qtls
"""


def qtl_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's raw rows by load outcome: filtered, rejected, unknown gene or kept."""
    data = Dataset(spark, data_dir)
    return qtl_load.reconcile(data["qtl_raw"], data["dim_gene"])


QTL_LOAD_RECONCILIATION_SQL = f"""
WITH {PARSED_QTLS_CTE},
fates AS (
    SELECT file_name, aliases,
        CASE
            WHEN pvalue IS NULL OR pvalue >= 1e-1 THEN 'filtered'
            WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN aliases IS NULL THEN 'unknown'
            ELSE 'kept'
        END AS fate
    FROM parsed_qtls LEFT JOIN (SELECT ensembl_id, count(*) AS aliases FROM dim_gene GROUP BY ALL) USING (ensembl_id)
)
SELECT file_name, count(*) AS n_rows, count(*) FILTER (fate = 'filtered') AS n_filtered,
    count(*) FILTER (fate = 'rejected') AS n_rejected, count(*) FILTER (fate = 'unknown') AS n_unknown_gene,
    count(*) FILTER (fate = 'kept') AS n_kept, sum(if(fate = 'kept', aliases, 0))::BIGINT AS n_fact_rows
FROM fates GROUP BY file_name
"""


def resolve_qtls_shared_gene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key significant raw rows by one ID per Ensembl accession, so gene aliases do not duplicate rows."""
    data = Dataset(spark, data_dir)
    return qtl_load.resolve_shared_genes(data["qtl_raw"], data["dim_gene"])


RESOLVE_QTLS_SHARED_GENE_IDS_SQL = """
WITH accessions AS (
    SELECT ensembl_id, row_number() OVER (ORDER BY ensembl_id) AS shared_gene_id, count(*)::INT AS n_aliases
    FROM dim_gene GROUP BY ensembl_id
)
SELECT shared_gene_id, n_aliases, file_name, snp_id, pvalue
FROM qtl_raw r JOIN accessions a ON a.ensembl_id = string_split(r.ensembl_id, '.')[1]
WHERE pvalue < 1e-1 AND NOT isnan(pvalue)
"""


def pvalue_null_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's test count below each p-value threshold with the count expected under the null."""
    return qtl_summaries.compare_pvalues_to_null(Dataset(spark, data_dir)["qtl_raw"])


PVALUE_NULL_COMPARISON_SQL = """
SELECT file_name, level, count(*) AS n_tests, count(*) FILTER (pvalue < cutoff) AS n_observed,
    n_tests * cutoff AS n_expected, n_observed / n_expected AS excess
FROM qtl_raw, (VALUES (1, 1e-1), (2, 1e-2), (3, 1e-3), (4, 1e-4)) levels(level, cutoff)
WHERE pvalue BETWEEN 0 AND 1 AND NOT isnan(pvalue)
GROUP BY file_name, level, cutoff
"""


def significant_genes_per_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag significant genes per tissue at a 5% false discovery rate, using the unfiltered files."""
    data = Dataset(spark, data_dir)
    return significance.with_q_values(
        significance.compute_gene_pvalues(data["qtl_raw"], data["dim_tissue"])
    )


SIGNIFICANT_GENES_PER_TISSUE_SQL = f"""
WITH {FILE_MATCHES_CTE},
tests AS (
    SELECT tissue_id, string_split(ensembl_id, '.')[1] AS accession, snp_id,
        first(pvalue ORDER BY written_at DESC, pvalue) AS p
    FROM qtl_raw JOIN file_matches USING (file_name)
    WHERE n_matches = 1 AND ensembl_id IS NOT NULL AND snp_id IS NOT NULL
        AND pvalue BETWEEN 0 AND 1 AND NOT isnan(pvalue)
    GROUP BY ALL
),
genes AS (
    SELECT tissue_id, accession AS ensembl_id, count(*) AS n_tests, min(p) AS min_pvalue,
        first(snp_id ORDER BY p, snp_id) AS lead_snp, least(1, count(*) * min(p)) AS gene_p
    FROM tests GROUP BY ALL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY tissue_id) AS m,
        row_number() OVER (PARTITION BY tissue_id ORDER BY gene_p) AS number
    FROM genes
)
SELECT * EXCLUDE (m, number), min(m * gene_p / number) OVER (PARTITION BY tissue_id ORDER BY number DESC) AS q_value,
    q_value <= 5e-2 + 1e-12 AS is_significant
FROM ranked
"""


def unpivot_expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the input matrices to long format, with one row per gene line and sample."""
    return Dataset(spark, data_dir).matrices().unpivot()


UNPIVOT_EXPRESSION_MATRIX_SQL = f"WITH {MATRICES_CTE} SELECT * FROM cells"


def match_samples_to_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status and tissue, if any, for each sample in the matrices."""
    data = Dataset(spark, data_dir)
    metadata = sample_metadata(data["sample_attributes"])
    return tissue_matching.match_samples(
        data.matrices().samples(), metadata, data["dim_tissue"]
    )


MATCH_SAMPLES_TO_TISSUES_SQL = f"""
WITH {MATRICES_CTE}, {SAMPLE_TISSUES_CTE}
SELECT DISTINCT c.sample_id,
    CASE WHEN t.sample_id IS NULL THEN 'no_attributes' WHEN tissue_id IS NULL THEN 'no_tissue' ELSE 'matched' END
        AS status,
    tissue_id
FROM sample_columns c LEFT JOIN sample_tissues t ON t.sample_id = c.sample_id
"""


def expression_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's matrix cells by load outcome: rejected, unknown gene or usable."""
    data = Dataset(spark, data_dir)
    metadata = sample_metadata(data["sample_attributes"])
    return expression_load.reconcile(
        data.matrices(), metadata, data["dim_tissue"], data["dim_gene"]
    )


EXPRESSION_LOAD_RECONCILIATION_SQL = f"""
WITH {MATRICES_CTE}, {SAMPLE_TISSUES_CTE},
genes AS (SELECT ensembl_id AS accession, upper(gene_symbol) AS symbol, count(*) AS aliases FROM dim_gene GROUP BY ALL)
SELECT sample_id, tissue_id, count(*) AS n_cells, count(*) - count(rpkm) AS n_rejected,
    count(rpkm) FILTER (aliases IS NULL) AS n_unknown_gene, count(rpkm) FILTER (aliases > 0) AS n_usable,
    coalesce(sum(aliases) FILTER (rpkm IS NOT NULL AND tissue_id IS NOT NULL), 0)::BIGINT AS n_fact_rows
FROM cells
LEFT JOIN sample_tissues USING (sample_id)
LEFT JOIN genes ON accession = string_split(ensembl_id, '.')[1] AND symbol = upper(gene_symbol)
GROUP BY sample_id, tissue_id
"""
