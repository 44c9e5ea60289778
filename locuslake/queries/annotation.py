"""Audit the gene annotation for missing genes and identifier mappings that are not one-to-one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locuslake.functions.genome import is_primary_contig
from locuslake.plans import annotation
from locuslake.queries.shared_sql import (
    AUTOSOMES,
    CONNECTED_COMPONENTS_CTE,
    MATRICES_CTE,
)
from locuslake.sources.dataset import Dataset


def annotation_for_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all annotation rows for the searched symbols, flagging those on a primary contig."""
    data = Dataset(spark, data_dir)
    annotated = annotation.annotate_symbols(
        data["gene_annotation"], data["searches"].filter("kind = 'gene'"), "term"
    )
    is_primary = is_primary_contig(col("chromosome_name")).alias("is_primary")
    return annotated.select(
        "hgnc_symbol",
        "ensembl_gene_id",
        *annotation.LOCATION_COLUMNS,
        "gene_biotype",
        is_primary,
    )


ANNOTATION_FOR_SYMBOLS_SQL = """
SELECT hgnc_symbol, ensembl_gene_id, chromosome_name, start_position, end_position, gene_biotype,
    length(chromosome_name) < 3 AS is_primary
FROM gene_annotation WHERE hgnc_symbol IN (SELECT term FROM searches WHERE kind = 'gene' AND term <> '')
"""


def unannotated_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured genes that the warehouse drops because their symbol is missing from the annotation."""
    data = Dataset(spark, data_dir)
    return annotation.find_unannotated_genes(
        data.matrices().genes(), data["gene_annotation"]
    )


UNANNOTATED_GENES_SQL = f"""
WITH {MATRICES_CTE}
SELECT DISTINCT fields[1] AS matrix_id, coalesce(fields[2], '') AS gene_symbol FROM gene_lines
WHERE gene_symbol NOT IN (SELECT hgnc_symbol FROM gene_annotation WHERE hgnc_symbol <> '')
"""


def gene_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genes remaining at each stage, from the expression matrices to the autosome filter."""
    data = Dataset(spark, data_dir)
    return annotation.count_genes_by_stage(
        data.matrices().genes(), data["gene_annotation"]
    )


GENE_CARDINALITY_SQL = f"""
WITH {MATRICES_CTE},
genes AS (SELECT fields[1] AS id, coalesce(fields[2], '') AS symbol FROM gene_lines)
SELECT
    (SELECT count(*) FROM genes) AS n_lines,
    (SELECT count(DISTINCT (id, symbol)) FROM genes) AS n_pairs,
    (SELECT count(DISTINCT symbol) FROM genes) AS n_symbols,
    count(*) AS n_annotated,
    count(*) FILTER (length(chromosome_name) < 3) AS n_primary,
    count(*) FILTER (chromosome_name IN {AUTOSOMES}) AS n_autosomal
FROM gene_annotation WHERE hgnc_symbol <> '' AND hgnc_symbol IN (SELECT symbol FROM genes)
"""


def duplicate_gene_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotation rows with a duplicate accession, which would fan out fact rows if used as a join key."""
    duplicates = annotation.find_duplicate_mappings(
        Dataset(spark, data_dir)["gene_annotation"]
    )
    return duplicates.select(
        "ensembl_gene_id",
        "hgnc_symbol",
        *annotation.LOCATION_COLUMNS,
        "n_rows",
        "same_place",
    )


DUPLICATE_GENE_MAPPINGS_SQL = """
SELECT ensembl_gene_id, hgnc_symbol, chromosome_name, start_position, end_position, count(*) OVER gene AS n_rows,
    count(DISTINCT (chromosome_name, start_position, end_position)) OVER gene = 1 AS same_place
FROM gene_annotation
WINDOW gene AS (PARTITION BY ensembl_gene_id)
QUALIFY n_rows > 1
"""


def top_duplicated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most duplicated symbols with their contigs, which are usually patches and haplotypes."""
    return annotation.rank_duplicated_symbols(
        Dataset(spark, data_dir)["gene_annotation"]
    )


TOP_DUPLICATED_SYMBOLS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, hgnc_symbol)::INT AS symbol_rank, hgnc_symbol, count(*) AS n_rows,
    count(*) FILTER (chromosome_name IN {AUTOSOMES}) AS n_autosomal,
    list_sort(list(DISTINCT chromosome_name)) AS contigs
FROM gene_annotation WHERE hgnc_symbol <> ''
GROUP BY hgnc_symbol
QUALIFY symbol_rank <= 50
"""


def gene_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accessions that share current or former symbols and may therefore be the same gene."""
    data = Dataset(spark, data_dir)
    return annotation.find_identity_groups(data["dim_gene"], data["gene_annotation"])


GENE_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT ensembl_id AS member, upper(nullif(gene_symbol, '')) AS connector
    FROM (
        SELECT ensembl_id, gene_symbol FROM dim_gene UNION ALL SELECT ensembl_gene_id, hgnc_symbol FROM gene_annotation
    )
),
{CONNECTED_COMPONENTS_CTE}
SELECT * FROM linked_groups t(ensembl_id, group_id, n_ids, n_symbols)
"""
