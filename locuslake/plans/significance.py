"""Identify genes with a significant association in each tissue, correcting for multiple testing.

Each gene's minimum p-value is Bonferroni-corrected for its number of tests, then the false discovery rate is controlled
per tissue (Benjamini and Hochberg, 1995). This requires the unfiltered rows, which the fact table does not store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    struct,
    unix_micros,
)

from locuslake.functions.identifiers import strip_version
from locuslake.operators.joins import balanced_join
from locuslake.operators.ranking import running_total
from locuslake.operators.sizing import get_max_group_rows, materialize_for_broadcast
from locuslake.plans.tissue_matching import match_files
from locuslake.scratch import materialize

FALSE_DISCOVERY_RATE = 0.05

# Floating-point tolerance, so that a q-value equal to the FDR threshold counts as significant.
_FDR_TOLERANCE = 1e-12
_TISSUE_GENE_KEY = ["tissue_id", "ensembl_id"]


def compute_gene_pvalues(raw_qtls: DataFrame, dim_tissue: DataFrame) -> DataFrame:
    """Compute `n_tests`, `min_pvalue`, `lead_snp` and `gene_p` per tissue and accession.

    Only the latest version of each test is used.
    """
    file_tissues = materialize_for_broadcast(
        match_files(raw_qtls, dim_tissue)
        .filter("tissue_id IS NOT NULL")
        .select("file_name", "tissue_id")
    )
    valid_qtls = raw_qtls.filter("pvalue BETWEEN 0 AND 1").dropna(
        subset=["ensembl_id", "snp_id"]
    )
    latest_pvalue = F.min(struct(-unix_micros("written_at"), "pvalue"))["pvalue"]
    return (
        balanced_join(valid_qtls, file_tissues, "file_name")
        .withColumn("ensembl_id", strip_version(col("ensembl_id")))
        .groupBy(*_TISSUE_GENE_KEY, "snp_id")
        .agg(latest_pvalue.alias("pvalue"))
        .groupBy(*_TISSUE_GENE_KEY)
        .agg(
            count("*").alias("n_tests"),
            F.min("pvalue").alias("min_pvalue"),
            F.min(struct("pvalue", "snp_id"))["snp_id"].alias("lead_snp"),
        )
        .withColumn("gene_p", least(lit(1.0), col("n_tests") * col("min_pvalue")))
    )


def with_q_values(genes: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add each gene's `q_value` within its tissue and an `is_significant` flag.

    A q-value is the minimum adjusted p-value over the gene and all less significant genes. The minimum is computed
    within blocks of ranks, then combined with that of the later blocks.
    """
    ranked = running_total(
        materialize(genes).withColumn("one", lit(1)),
        ["tissue_id"],
        ["gene_p"],
        "one",
        "rank",
    )
    block = floor(col("rank") / get_max_group_rows(genes.sparkSession))
    ranked = materialize(
        ranked.withColumns(
            {"block": block, "adjusted": expr("group_total * gene_p / rank")}
        )
    )

    block_key = ["tissue_id", "block"]
    later_blocks = (
        Window.partitionBy("tissue_id")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_minima = ranked.groupBy(*block_key).agg(F.min("adjusted").alias("adjusted"))
    later_minima = materialize_for_broadcast(
        block_minima.select(
            *block_key, F.min("adjusted").over(later_blocks).alias("beyond")
        )
    )
    q_value = least(
        "beyond",
        F.min("adjusted").over(Window.partitionBy(*block_key).orderBy(desc("rank"))),
    )
    q_values = balanced_join(ranked, later_minima, block_key).select(
        *genes.columns, q_value.alias("q_value")
    )
    return q_values.withColumn("is_significant", col("q_value") <= fdr + _FDR_TOLERANCE)
