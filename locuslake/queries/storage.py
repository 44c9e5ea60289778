"""Warehouse maintenance queries: restore, integrity checks, migration, repair, clustering and export."""

from pyspark.sql import DataFrame, SparkSession

from locuslake import schemas
from locuslake.plans import layout, maintenance, repairs
from locuslake.plans.build import get_table_sizes
from locuslake.plans.data_sources import register_source
from locuslake.plans.expression_summaries import compute_gene_tissue_ranges
from locuslake.plans.integrity import count_violations, find_orphan_keys
from locuslake.plans.qtl_summaries import compute_gene_extents
from locuslake.queries.curated import (
    FIRST_SOURCE_NAME,
    REGISTERED_SOURCE_IDS,
    RETIRED_TISSUES,
)
from locuslake.scratch import new_scratch_path
from locuslake.sources.dataset import Dataset
from locuslake.sources.literals import create_single_column_df
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five empty tables, load the input tables into them, and return row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create()
    initial_counts_df = get_table_sizes(warehouse).withColumnRenamed(
        "n_rows", "rows_created"
    )
    register_source(warehouse.dim_data_source, FIRST_SOURCE_NAME)
    warehouse.append(**dataset.star()._asdict())
    loaded_counts_df = get_table_sizes(warehouse).withColumnRenamed(
        "n_rows", "rows_stored"
    )
    return initial_counts_df.join(loaded_counts_df, ["table_name", "n_columns"])


CREATE_WAREHOUSE_SQL = """
SELECT 'dim_data_source' AS table_name, 3 AS n_columns, 0::BIGINT AS rows_created, 1 AS rows_stored
UNION ALL SELECT 'dim_gene', 7, 0, count(*) FROM dim_gene
UNION ALL SELECT 'dim_tissue', 3, 0, count(*) FROM dim_tissue
UNION ALL SELECT 'fact_qtl', 10, 0, count(*) FROM fact_qtl
UNION ALL SELECT 'fact_expr', 5, 0, count(*) FROM fact_expr
"""


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, foreign key and not-null constraint."""
    source_ids_df = create_single_column_df(
        spark, "source_id", schemas.LONG, REGISTERED_SOURCE_IDS
    )
    return count_violations(Dataset(spark, data_dir).star(), source_ids_df)


CHECK_WAREHOUSE_INTEGRITY_SQL = """
WITH dimensions AS (
    SELECT 'dim_gene' AS table_name, count(*) - count(DISTINCT gene_id) AS duplicate_key,
        count(*) - count(DISTINCT (ensembl_id, gene_symbol)) AS duplicate_name,
        count(*) - count(ensembl_id || gene_symbol || gene_id || chromosome || start_pos || end_pos) AS null_required
    FROM dim_gene
    UNION ALL
    SELECT 'dim_tissue', count(*) - count(DISTINCT tissue_id), count(*) - count(DISTINCT (smts, smtsd)),
        count(*) - count(tissue_id)
    FROM dim_tissue
),
fact_rows AS (
    SELECT 'fact_qtl' AS table_name, gene_id, tissue_id, source_id, chromosome + build_37_pos AS rest FROM fact_qtl
    UNION ALL
    SELECT 'fact_expr', gene_id, tissue_id, source_id, rpkm FROM fact_expr
),
facts AS (
    SELECT t.table_name,
        count(f.table_name) FILTER (gene_id NOT IN (SELECT gene_id FROM dim_gene)) AS orphan_gene,
        count(f.table_name) FILTER (tissue_id NOT IN (SELECT tissue_id FROM dim_tissue)) AS orphan_tissue,
        count(f.table_name) FILTER (source_id NOT IN (1, 2)) AS orphan_source,
        count(f.table_name) - count(rest + gene_id + tissue_id + source_id) AS null_required
    FROM (VALUES ('fact_qtl'), ('fact_expr')) t(table_name) LEFT JOIN fact_rows f ON f.table_name = t.table_name
    GROUP BY t.table_name
)
SELECT * FROM dimensions UNPIVOT (violations FOR rule IN (duplicate_key, duplicate_name, null_required))
UNION ALL
SELECT * FROM facts UNPIVOT (violations FOR rule IN (orphan_gene, orphan_tissue, orphan_source, null_required))
"""


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys, which must be added to a dimension for their fact rows to join."""
    return find_orphan_keys(Dataset(spark, data_dir).star())


ORPHAN_FACT_KEYS_SQL = """
WITH used AS (
    SELECT 'fact_qtl' AS table_name, gene_id, tissue_id FROM fact_qtl
    UNION ALL
    SELECT 'fact_expr', gene_id, tissue_id FROM fact_expr
),
known(column_name, missing_id) AS (
    SELECT 'gene_id', gene_id FROM dim_gene UNION ALL SELECT 'tissue_id', tissue_id FROM dim_tissue
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM (FROM used UNPIVOT (missing_id FOR column_name IN (gene_id, tissue_id)))
ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL
"""


def migrate_legacy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy fact table to a much smaller one with integer gene keys and only significant rows."""
    dataset = Dataset(spark, data_dir)
    migration = maintenance.Migration(spark, new_scratch_path(spark, "compact"))
    migration.run(dataset["legacy_qtl"], dataset["dim_gene"])
    return migration.fact.read()


MIGRATE_LEGACY_FACT_SQL = """
SELECT gene_id, tissue, chromosome, build_37_pos, beta, tstat, pvalue, source_name
FROM legacy_qtl JOIN dim_gene USING (ensembl_id)
WHERE pvalue < 1e-1 AND tissue IS NOT NULL AND build_37_pos IS NOT NULL AND source_name IS NOT NULL
"""


def prune_legacy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the legacy fact table, delete rows with p > 0.1 from the copy, and return the remaining rows."""
    legacy_table = Table(spark, new_scratch_path(spark, "legacy"), schemas.LEGACY_QTL)
    legacy_table.append(Dataset(spark, data_dir)["legacy_qtl"])
    maintenance.prune_pvalues(legacy_table)
    return legacy_table.read()


PRUNE_LEGACY_FACT_SQL = (
    "SELECT * FROM legacy_qtl WHERE pvalue <= 1e-1 OR pvalue IS NULL"
)


def deduplicate_qtl_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the QTL fact table after a load was appended twice, recording each row's occurrence count."""
    deduplicated_table = Table(
        spark, new_scratch_path(spark, "repaired"), maintenance.COUNTED_QTL_SCHEMA
    )
    maintenance.remove_repeats(Dataset(spark, data_dir)["fact_qtl"], deduplicated_table)
    return deduplicated_table.read()


REMOVE_REPEATED_QTLS_SQL = "SELECT *, count(*) AS copies FROM fact_qtl GROUP BY ALL"


def cluster_qtl_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the QTL fact table for lookups by position and by gene, and summarise the written data."""
    clustered_qtls = layout.cluster_qtls(
        Dataset(spark, data_dir)["fact_qtl"], new_scratch_path(spark, "clustered")
    )
    return compute_gene_extents(clustered_qtls.by_gene)


CLUSTER_QTL_FACT_SQL = """
SELECT gene_id, chromosome, count(*) AS n_rows, min(build_37_pos) AS min_pos, max(build_37_pos) AS max_pos,
    min(pvalue) AS min_pvalue
FROM fact_qtl GROUP BY ALL
"""


def cluster_expression_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the expression fact table for lookups by gene and tissue, and summarise the written data."""
    clustered_df = layout.cluster_expression(
        Dataset(spark, data_dir)["fact_expr"], new_scratch_path(spark, "clustered")
    )
    return compute_gene_tissue_ranges(clustered_df)


CLUSTER_EXPRESSION_FACT_SQL = """
SELECT gene_id, tissue_id, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples, min(rpkm) AS min_rpkm,
    max(rpkm) AS max_rpkm
FROM fact_expr GROUP BY ALL
"""


def export_qtl_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tissue's significant QTLs as a CSV dataset for download, and read the files back."""
    dataset = Dataset(spark, data_dir)
    export_dir = new_scratch_path(spark, "datasets")
    layout.export_datasets(
        dataset["fact_qtl"], dataset["dim_gene"], dataset["dim_tissue"], export_dir
    )
    return layout.read_datasets(spark, export_dir)


EXPORT_QTL_DATASETS_SQL = """
SELECT tissue_id, nullif(smtsd, '') AS smtsd, nullif(ensembl_id, '') AS ensembl_id,
    nullif(gene_symbol, '') AS gene_symbol, f.chromosome, build_37_pos, nullif(a1, '') AS a1, nullif(a2, '') AS a2,
    beta, pvalue
FROM fact_qtl f JOIN dim_gene USING (gene_id) JOIN dim_tissue USING (tissue_id)
WHERE pvalue < 1e-4
"""


def retire_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate and obsolete tissues, and return stored and quarantined row counts per tissue."""
    warehouse = Dataset(spark, data_dir).working_copy(
        "dim_tissue", "fact_qtl", "fact_expr"
    )
    initial_audit_df = repairs.audit_tissue_rows(warehouse, warehouse.dim_tissue.read())
    repairs.retire_tissues(warehouse, RETIRED_TISSUES)
    return repairs.audit_tissue_rows(warehouse, initial_audit_df)


RETIRE_TISSUES_SQL = """
WITH stored AS (
    SELECT 'listing' AS kind, tissue_id FROM dim_tissue
    UNION ALL SELECT 'qtl', tissue_id FROM fact_qtl
    UNION ALL SELECT 'expr', tissue_id FROM fact_expr
),
moved AS (
    SELECT kind, CASE tissue_id WHEN 54 THEN 23 WHEN 55 THEN 20 WHEN 58 THEN 29 ELSE tissue_id END AS tissue_id
    FROM stored WHERE kind <> 'listing'
)
SELECT tissue_id,
    tissue_id IN (SELECT tissue_id FROM dim_tissue) AND tissue_id NOT IN (54, 55, 56, 58) AS in_dimension,
    count(*) FILTER (kind = 'qtl' AND tissue_id <> 56) AS qtl_rows,
    count(*) FILTER (kind = 'expr' AND tissue_id <> 56) AS expr_rows,
    count(*) FILTER (kind = 'qtl' AND tissue_id = 56) AS qtl_set_aside,
    count(*) FILTER (kind = 'expr' AND tissue_id = 56) AS expr_set_aside
FROM moved FULL JOIN (SELECT DISTINCT tissue_id FROM stored) USING (tissue_id)
GROUP BY tissue_id
"""
