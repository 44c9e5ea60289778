"""Queries that load expression matrices from the inbox directory."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.operators.joins import balanced_join
from locuslake.plans.expression_load import load_matrices, retry_unmatched_samples
from locuslake.plans.tissue_dimension import sample_metadata
from locuslake.queries.curated import RETRY_DEFAULT_TISSUE, RETRY_TISSUES
from locuslake.queries.shared_sql import MATRICES_CTE, SAMPLE_TISSUES_CTE
from locuslake.sources.dataset import Dataset

# Requires a `placement` CTE with `sample_id` and `tissue_id` columns.
_FACT_ROWS_SQL = """
SELECT gene_id, tissue_id, 1::BIGINT AS source_id, rpkm, sample_id
FROM cells c
JOIN placement USING (sample_id)
JOIN dim_gene g ON g.ensembl_id = string_split(c.ensembl_id, '.')[1] AND upper(g.gene_symbol) = upper(c.gene_symbol)
WHERE rpkm IS NOT NULL AND tissue_id IS NOT NULL
"""


def load_expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide matrices into an empty expression fact table and return its rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("dim_gene", "dim_tissue")
    load_matrices(
        warehouse, data.matrices(), sample_metadata(data["sample_attributes"])
    )
    return warehouse.fact_expr.read()


LOAD_EXPRESSION_MATRIX_SQL = f"WITH {MATRICES_CTE}, {SAMPLE_TISSUES_CTE}, placement AS (FROM sample_tissues) {_FACT_ROWS_SQL}"


def retry_failed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matrices, retry samples with no tissue match, and return the rows added by the retry."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("dim_gene", "dim_tissue")
    matrices = data.matrices()
    metadata = sample_metadata(data["sample_attributes"])
    load_matrices(warehouse, matrices, metadata)
    unmatched_samples = warehouse.unplaced_samples.read()
    retry_unmatched_samples(
        warehouse, matrices, metadata, RETRY_TISSUES, RETRY_DEFAULT_TISSUE
    )
    fact_expr = warehouse.fact_expr.read()
    return balanced_join(fact_expr, unmatched_samples, "sample_id", "left_semi").select(
        *fact_expr.columns
    )


RETRY_FAILED_SAMPLES_SQL = f"""
WITH {MATRICES_CTE}, {SAMPLE_TISSUES_CTE},
placement AS (
    SELECT sample_id,
        min(CASE smtsd
            WHEN 'Stomach' THEN 23
            WHEN 'Brain - Forward girdle surface (zone K7)' THEN 41
            WHEN 'Brain - Lower signal cluster (deep nuclei)' THEN 45
            WHEN 'Esophagus - Lower gateway ringmuscle' THEN 22
            ELSE 29
        END)::BIGINT AS tissue_id
    FROM sample_tissues t JOIN sample_attributes ON sampid = sample_id
    WHERE t.tissue_id IS NULL GROUP BY sample_id
)
{_FACT_ROWS_SQL}
"""
