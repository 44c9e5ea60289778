"""Shared fact table transformations: dimension joins and significance filtering.

Rows with no matching dimension key are dropped. If the input is expensive to compute, pass its source fact table
as `sized_like` so that skewed keys are detected on that table instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from locuslake.functions.evidence import LOAD_CUTOFF
from locuslake.functions.genome import gene_midpoint
from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.sizing import can_broadcast

# The QTL fact columns that identify a variant's genomic position.
SITE_KEY = ["chromosome", "build_37_pos"]


def filter_significant(df: DataFrame, cutoff: float = LOAD_CUTOFF) -> DataFrame:
    """Keep rows with a p-value strictly below the cutoff. Null and NaN p-values are dropped."""
    return df.filter(col("pvalue") < cutoff)


def get_min_pvalues(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum `pvalue` per key."""
    return df.groupBy(*keys).agg(F.min("pvalue").alias("pvalue"))


def get_gene_sites(fact_qtl: DataFrame) -> DataFrame:
    """Select each association's gene and position, with a count `n` so that joins can pre-aggregate duplicates."""
    return fact_qtl.select("gene_id", *SITE_KEY, lit(1).cast("long").alias("n"))


def prefilter_by_genes(fact: DataFrame, genes: DataFrame) -> DataFrame:
    """Drop most non-matching rows with a Bloom filter ahead of a join, unless `genes` can be broadcast."""
    return (
        fact if can_broadcast(genes) else apply_bloom_filter(fact, genes, ["gene_id"])
    )


def with_tissue(
    df: DataFrame, dim_tissue: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add `smts` and `smtsd`."""
    return balanced_join(df, dim_tissue, "tissue_id", sized_like=sized_like)


def with_symbol(
    df: DataFrame, dim_gene: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add `gene_symbol`."""
    return balanced_join(
        df, dim_gene.select("gene_id", "gene_symbol"), "gene_id", sized_like=sized_like
    )


def with_gene_location(
    df: DataFrame, dim_gene: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add `gene_symbol`, `gene_chromosome` and `gene_midpoint`."""
    genes = dim_gene.select(
        "gene_id",
        "gene_symbol",
        col("chromosome").alias("gene_chromosome"),
        gene_midpoint(col("start_pos"), col("end_pos")).alias("gene_midpoint"),
    )
    return balanced_join(df, genes, "gene_id", sized_like=sized_like)
