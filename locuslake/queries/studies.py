"""Study-level GWAS queries: ingestion, coordinate resolution and mapping signals to genes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locuslake.functions.evidence import valid_pvalue
from locuslake.functions.genome import strip_chr
from locuslake.plans import gwas, peaks, trait_genes, uploads
from locuslake.queries.shared_sql import GWAS_SITES_CTE, UPLOADS_CTE
from locuslake.scratch import new_scratch_path
from locuslake.sources.dataset import Dataset

_HIT_GENES_SQL = f"""
WITH {GWAS_SITES_CTE}
SELECT study, h.chromosome, pos, gene_symbol, p AS gwas_p, min(pvalue) AS qtl_p, count(DISTINCT tissue_id) AS n_tissues,
    first(tissue_id ORDER BY pvalue, tissue_id) AS best_tissue_id
FROM gwas_sites h
JOIN fact_qtl f ON f.chromosome = h.chromosome AND build_37_pos BETWEEN pos - 50 AND pos + 50
JOIN dim_gene USING (gene_id)
WHERE p < 5e-8 AND pvalue < 1e-4
GROUP BY ALL
"""


def ingest_gwas_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded GWAS files with varying delimiters and column orders into one validated table."""
    upload_store = uploads.UploadStore(spark, new_scratch_path(spark, "uploads"))
    upload_store.ingest(Dataset(spark, data_dir).inbox("gwas"))
    return upload_store.results.read()


INGEST_GWAS_UPLOADS_SQL = f"""
WITH {UPLOADS_CTE}
SELECT file_name, line_no, chromosome, try_cast(pos AS BIGINT) AS build_37_pos, try_cast(p AS DOUBLE) AS pvalue,
    [names[i] || '=' || fields[i] FOR i IN range(1, len(names) + 1) IF NOT list_contains(places, i)] AS extras
FROM judged WHERE verdict = 'valid'
"""


def gwas_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation report per uploaded file, with missing columns and rejected line counts by reason."""
    return uploads.build_upload_report(Dataset(spark, data_dir).inbox("gwas"))


GWAS_UPLOAD_REPORT_SQL = f"""
WITH {UPLOADS_CTE}
SELECT file_name, l.delimiter, l.missing_columns, count(line_no) AS n_lines,
    count(*) FILTER (verdict = 'valid') AS n_valid, count(*) FILTER (verdict = 'fields') AS n_wrong_field_count,
    count(*) FILTER (verdict = 'CHR') AS n_bad_chromosome, count(*) FILTER (verdict = 'POS') AS n_bad_position,
    count(*) FILTER (verdict = 'P') AS n_bad_pvalue
FROM layouts l LEFT JOIN judged USING (file_name)
GROUP BY ALL
"""


def uploaded_gwas_hit_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate target genes for the genome-wide significant variants in each uploaded file."""
    dataset = Dataset(spark, data_dir)
    gwas_df = uploads.normalize_uploads(
        uploads.get_valid_upload_lines(dataset.inbox("gwas"))
    )
    genes_df = trait_genes.find_genes_near_hits(
        gwas_df, dataset["fact_qtl"], dataset["dim_gene"]
    )
    return genes_df.withColumnRenamed("study", "file_name")


UPLOADED_GWAS_HIT_GENES_SQL = f"""
WITH gwas_summary AS (
    SELECT file_name AS study, 'chr' || chromosome AS chr, build_37_pos AS pos, pvalue AS p
    FROM ({INGEST_GWAS_UPLOADS_SQL})
)
SELECT * RENAME (study AS file_name) FROM ({_HIT_GENES_SQL})
"""


def locate_gwas_by_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GWAS results with coordinates looked up by rsID in the variant catalogue."""
    dataset = Dataset(spark, data_dir)
    return gwas.resolve_coordinates(
        dataset["gwas_summary"], dataset["variant_positions"]
    ).select(
        "study",
        "snp",
        strip_chr(col("chr")).alias("chromosome"),
        col("pos").alias("build_37_pos"),
        valid_pvalue(col("p")).alias("pvalue"),
        "effect",
        "sample_size",
    )


LOCATE_GWAS_BY_RSID_SQL = """
SELECT study, snp, regexp_replace(v.chr, '^chr', '') AS chromosome, v.pos AS build_37_pos,
    CASE WHEN p BETWEEN 0 AND 1 AND NOT isnan(p) THEN p END AS pvalue, effect, sample_size
FROM gwas_summary JOIN (SELECT DISTINCT snp, chr, pos FROM variant_positions) v USING (snp)
"""


def gwas_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coordinates against the variant catalogue, counting unknown, matching and mismatched results per study."""
    dataset = Dataset(spark, data_dir)
    return gwas.check_coordinates(dataset["gwas_summary"], dataset["variant_positions"])


GWAS_COORDINATE_CHECK_SQL = """
WITH catalogue AS (
    SELECT snp, list(DISTINCT pos || ' ' || regexp_replace(chr, '^chr', '')) AS places
    FROM variant_positions GROUP BY snp
),
checked AS (
    SELECT study, places, list_contains(places, pos || ' ' || regexp_replace(chr, '^chr', '')) AS confirmed
    FROM gwas_summary LEFT JOIN catalogue USING (snp)
)
SELECT study, count(*) AS n_rows, count(*) - count(places) AS n_unknown,
    count(places) - count(confirmed) AS n_rsid_only, count(*) FILTER (confirmed) AS n_confirmed,
    count(*) FILTER (NOT confirmed) AS n_moved, count(*) FILTER (len(places) > 1) AS n_ambiguous
FROM checked GROUP BY study
"""


def genome_wide_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all peaks in each study by greedily clumping the most significant remaining hit with its neighbours."""
    return peaks.find_all_peaks(
        gwas.normalize(Dataset(spark, data_dir)["gwas_summary"])
    )


def gwas_hit_qtl_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate target genes for each genome-wide significant variant, with the most significant tissue."""
    dataset = Dataset(spark, data_dir)
    return trait_genes.find_genes_near_hits(
        gwas.normalize(dataset["gwas_summary"]),
        dataset["fact_qtl"],
        dataset["dim_gene"],
    )


GWAS_HIT_QTL_GENES_SQL = _HIT_GENES_SQL


def gwas_qtl_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate GWAS and QTL -log10 p-values at shared positions for each study and gene."""
    dataset = Dataset(spark, data_dir)
    return trait_genes.compute_concordance(
        gwas.normalize(dataset["gwas_summary"]), dataset["fact_qtl"]
    )


GWAS_QTL_CONCORDANCE_SQL = f"""
WITH {GWAS_SITES_CTE},
shared AS (
    SELECT study, gene_id, -log10(p + 1e-50) AS x, -log10(min(pvalue) + 1e-20) AS y
    FROM gwas_sites s JOIN fact_qtl f ON f.chromosome = s.chromosome AND build_37_pos = pos
    WHERE pvalue BETWEEN 0 AND 1
    GROUP BY study, gene_id, s.chromosome, pos, p
)
SELECT study, gene_id, count(*) AS n_places,
    CASE WHEN max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6 THEN corr(x, y) END AS correlation
FROM shared GROUP BY study, gene_id HAVING count(*) >= 5
"""
