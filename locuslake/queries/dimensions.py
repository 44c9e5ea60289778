"""Queries that build and update dimension tables. Each query writes a dimension and reads it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from locuslake import schemas
from locuslake.plans import data_sources, gene_dimension, tissue_dimension
from locuslake.plans.annotation import count_by_key
from locuslake.queries.curated import FIRST_SOURCE_NAME
from locuslake.queries.shared_sql import (
    LOCATABLE_GENES_CTE,
    MATRICES_CTE,
    REPAIRED_TISSUES_CTE,
)
from locuslake.scratch import new_scratch_path
from locuslake.sources.dataset import Dataset
from locuslake.sources.table import Table


def _with_is_new(dimension: Table, inserted: DataFrame, join_key: str) -> DataFrame:
    new_keys = inserted.select(join_key, lit(True).alias("is_new"))
    return dimension.read().join(new_keys, join_key, "left").fillna({"is_new": False})


def build_gene_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new gene dimension from the measured gene symbols annotated on chromosomes 1 to 22."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy()
    staging_path = f"{warehouse.path}/staging/gene_list"
    gene_dimension.add_measured_genes(
        warehouse.dim_gene,
        data.matrices().genes(),
        data["gene_annotation"],
        staging_path,
    )
    return warehouse.dim_gene.read()


BUILD_GENE_DIMENSION_SQL = f"""
WITH {MATRICES_CTE}, {LOCATABLE_GENES_CTE}
SELECT row_number() OVER (ORDER BY chromosome, start_pos, ensembl_id, gene_symbol) AS gene_id, *
FROM locatable_genes WHERE gene_symbol IN (SELECT fields[2] FROM gene_lines)
"""


def load_gene_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new genes from the curated CSV lists and return the gene dimension with an `is_new` flag."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("dim_gene")
    inserted = gene_dimension.add_listed_genes(warehouse, data.inbox("genes"))
    return _with_is_new(warehouse.dim_gene, inserted, "gene_id")


LOAD_GENE_LISTS_SQL = """
WITH split AS (
    SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written,
        [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NA') FOR f IN written] AS v
    FROM inbox_lines WHERE folder = 'genes' AND line_no > 1
),
new AS (
    SELECT * FROM split ANTI JOIN dim_gene ON ensembl_id = v[1] AND gene_symbol = v[2]
    WHERE len(v) = 6 AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND regexp_full_match(v[3], '[0-9]{1,2}')
        AND regexp_full_match(v[4], '[0-9]{1,18}') AND regexp_full_match(v[5], '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY v[1], v[2] ORDER BY file_name, line_no) = 1
)
SELECT *, false AS is_new FROM dim_gene
UNION ALL
SELECT (SELECT coalesce(max(gene_id), 0) FROM dim_gene) + row_number() OVER (ORDER BY file_name, line_no),
    v[1], v[2], v[3]::INT, v[4]::BIGINT, v[5]::BIGINT, v[6], true
FROM new
"""


def merge_gene_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the annotation snapshot and return the gene dimension with each row's merge action."""
    data = Dataset(spark, data_dir)
    dim_gene = data.working_copy("dim_gene").dim_gene
    actions = gene_dimension.merge_annotation(dim_gene, data["gene_annotation"]).select(
        "gene_id", "action"
    )
    return dim_gene.read().join(actions, "gene_id")


MERGE_GENE_ANNOTATION_SQL = f"""
WITH {LOCATABLE_GENES_CTE}
SELECT g.gene_id, c.*,
    if(
        (c.chromosome, c.start_pos, c.end_pos) = (g.chromosome, g.start_pos, g.end_pos)
            AND c.gene_biotype IS NOT DISTINCT FROM g.gene_biotype,
        'unchanged', 'updated'
    ) AS action
FROM dim_gene g JOIN locatable_genes c USING (ensembl_id, gene_symbol)
UNION ALL
SELECT *, 'retained' FROM dim_gene ANTI JOIN locatable_genes USING (ensembl_id, gene_symbol)
UNION ALL
SELECT (SELECT coalesce(max(gene_id), 0) FROM dim_gene)
    + row_number() OVER (ORDER BY chromosome, start_pos, ensembl_id, gene_symbol), *, 'inserted'
FROM locatable_genes ANTI JOIN dim_gene USING (ensembl_id, gene_symbol)
"""


def reannotate_gene_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate, compact gene dimension with current symbols and one sequential ID per accession."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "compact")
    compact_dim = Table(spark, f"{scratch_dir}/dim_gene", schemas.COMPACT_GENE)
    gene_dimension.reannotate(
        data["dim_gene"],
        data["gene_annotation"],
        compact_dim,
        f"{scratch_dir}/gene_list",
    )
    return compact_dim.read()


REANNOTATE_GENE_DIMENSION_SQL = """
SELECT DISTINCT dense_rank() OVER (ORDER BY ensembl_gene_id) AS gene_id, ensembl_gene_id AS ensembl_id,
    coalesce(hgnc_symbol, '') AS gene_symbol, chromosome_name, start_position AS start_pos, end_position AS end_pos
FROM gene_annotation WHERE ensembl_gene_id IN (SELECT g.ensembl_id FROM dim_gene g)
"""


def merge_new_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a release's new tissues and return the tissue dimension with an `is_new` flag."""
    data = Dataset(spark, data_dir)
    dim_tissue = data.working_copy("dim_tissue").dim_tissue
    inserted = tissue_dimension.add_tissues(dim_tissue, data["sample_attributes"])
    return _with_is_new(dim_tissue, inserted, "tissue_id")


MERGE_NEW_TISSUES_SQL = f"""
WITH {REPAIRED_TISSUES_CTE}
SELECT *, false AS is_new FROM dim_tissue
UNION ALL
SELECT (SELECT coalesce(max(tissue_id), 0) FROM dim_tissue) + row_number() OVER (ORDER BY smtsd, smts), r.*, true
FROM repaired_tissues r ANTI JOIN dim_tissue t ON r.smts = coalesce(t.smts, '') AND r.smtsd = coalesce(t.smtsd, '')
"""


def register_data_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every release in the legacy fact table and return the source dimension with legacy row counts."""
    data = Dataset(spark, data_dir)
    dim_source = data.working_copy().dim_data_source
    row_counts = count_by_key(data["legacy_qtl"], "source_name")
    data_sources.register_source(dim_source, FIRST_SOURCE_NAME)
    data_sources.register_named_sources(
        dim_source, row_counts, "Named in the legacy fact"
    )
    sources_with_counts = (
        dim_source.read().join(row_counts, "source_name", "left").fillna({"n_rows": 0})
    )
    return sources_with_counts.select(*schemas.DIM_DATA_SOURCE.names, "n_rows")


REGISTER_DATA_SOURCES_SQL = f"""
SELECT 1 AS source_id, '{FIRST_SOURCE_NAME}' AS source_name, NULL AS source_description, count(*) AS n_rows
FROM legacy_qtl l WHERE l.source_name = '{FIRST_SOURCE_NAME}'
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY source_name), source_name, 'Named in the legacy fact', count(*)
FROM legacy_qtl WHERE source_name <> '{FIRST_SOURCE_NAME}' GROUP BY source_name
"""
