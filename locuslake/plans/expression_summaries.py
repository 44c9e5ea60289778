"""Warehouse-wide summary statistics for gene expression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    struct,
    try_divide,
)

from locuslake.functions.evidence import STRONG_CUTOFF, log_expression
from locuslake.operators.quantiles import QUARTILES, box_statistics, exact_quantiles
from locuslake.plans.facts import with_tissue
from locuslake.sources.warehouse import BATCH_KEYS, StarSchema

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_gene_boxplot_stats(
    fact_expr: DataFrame,
    dim_gene: DataFrame,
    dim_tissue: DataFrame,
    tissue_col: str = "smts",
) -> DataFrame:
    """Compute box plot statistics for each known gene by broad (`smts`) or detailed (`smtsd`) tissue name."""
    box_stats = box_statistics(
        with_tissue(fact_expr, dim_tissue), ["gene_id", tissue_col], col("rpkm")
    )
    return box_stats.join(dim_gene.select("gene_id"), "gene_id")


def compute_sample_totals(fact_expr: DataFrame) -> DataFrame:
    """Compute `n_rows` and `sum_rpkm` per sample and tissue."""
    grouped = fact_expr.groupBy("sample_id", "tissue_id")
    return grouped.agg(count("*").alias("n_rows"), F.sum("rpkm").alias("sum_rpkm"))


def compute_sample_completeness(fact_expr: DataFrame) -> DataFrame:
    """Compute gene count, duplicate count and share of the source's genes for each source and non-null sample.

    Low `completeness` indicates an interrupted load; `n_repeated` rows indicate a rerun that reloaded existing data.
    """
    sample_rows = fact_expr.filter("sample_id IS NOT NULL")
    n_genes = count_distinct("gene_id")
    sample_counts = sample_rows.groupBy("source_id", "sample_id").agg(
        n_genes.alias("n_genes"), (count("*") - n_genes).alias("n_repeated")
    )
    source_counts = sample_rows.groupBy("source_id").agg(
        n_genes.alias("measured_genes")
    )
    completeness = (col("n_genes") / col("measured_genes")).alias("completeness")
    return sample_counts.join(source_counts, "source_id").select(
        *sample_counts.columns, completeness
    )


def compute_tissue_specificity(
    fact_expr: DataFrame, dim_gene: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Compute each gene's top tissue by expression and its specificity index `tau` (Yanai et al., 2005).

    `tau` ranges from 0 (uniform across tissues) to 1 (specific to one tissue). It is null for genes that are not
    expressed in any tissue or were measured in only one.
    """
    # Round so that floating-point summation order cannot break ties between tissues.
    mean_level = F.round(avg(log_expression(col("rpkm"))), 12).alias("level")
    means = (
        fact_expr.filter("rpkm >= 0").groupBy("gene_id", "tissue_id").agg(mean_level)
    )
    n_tissues = count("*")
    specificity = (
        with_tissue(means, dim_tissue, sized_like=fact_expr)
        .groupBy("gene_id")
        .agg(
            n_tissues.alias("n_tissues"),
            F.min(struct(-col("level"), "tissue_id"))["tissue_id"].alias(
                "top_tissue_id"
            ),
            try_divide(
                n_tissues - try_divide(F.sum("level"), F.max("level")), n_tissues - 1
            ).alias("tau"),
        )
    )
    return dim_gene.select("gene_id", "gene_symbol").join(specificity, "gene_id")


def compute_gene_tissue_ranges(fact_expr: DataFrame) -> DataFrame:
    """Compute the row count, distinct non-null sample count and min/max RPKM per gene and tissue."""
    return fact_expr.groupBy("gene_id", "tissue_id").agg(
        count("*").alias("n_rows"),
        count_distinct("sample_id").alias("n_samples"),
        F.min("rpkm").alias("min_rpkm"),
        F.max("rpkm").alias("max_rpkm"),
    )


def estimate_batch_quartiles(fact_expr: DataFrame) -> DataFrame:
    """Estimate RPKM quartiles per source and tissue with a bounded-size sketch. Count, min and max are exact."""
    estimates = percentile_approx("rpkm", list(QUARTILES.values()), _QUANTILE_ACCURACY)
    return fact_expr.groupBy(*BATCH_KEYS).agg(
        count("*").alias("n"),
        F.min("rpkm").alias("min_rpkm"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("rpkm").alias("max_rpkm"),
    )


def summarize_qtls_and_expression(star: StarSchema) -> DataFrame:
    """Summarize both fact tables per gene and tissue, aggregating each before the join to avoid fan-out."""
    keys = ["gene_id", "tissue_id"]
    qtl_stats = star.fact_qtl.groupBy(*keys).agg(
        count("*").alias("n_qtls"),
        count_if(col("pvalue") < STRONG_CUTOFF).alias("n_strong"),
        F.min("pvalue").alias("min_pvalue"),
    )
    medians = exact_quantiles(star.fact_expr, keys, col("rpkm"), {"median_rpkm": 0.5})
    joined = qtl_stats.join(medians.withColumnRenamed("n", "n_expr"), keys, "full")
    joined = joined.fillna(0, ["n_qtls", "n_strong", "n_expr"])
    enriched = with_tissue(
        joined.join(star.dim_gene, "gene_id"),
        star.dim_tissue,
        sized_like=star.fact_expr,
    )
    return enriched.select(
        *keys,
        "gene_symbol",
        "smtsd",
        "n_qtls",
        "n_strong",
        "min_pvalue",
        "n_expr",
        "median_rpkm",
    )
