"""Predict a sample's broad tissue from its expression, for samples with missing or unreliable metadata.

The model is a nearest-centroid classifier. It has a row per gene, so it is kept as a table and applied with a join,
without assembling samples into feature vectors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from locuslake.functions.evidence import log_expression
from locuslake.functions.identifiers import strip_version
from locuslake.functions.text import to_number
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.scratch import materialize
from locuslake.sources.matrices import ExpressionMatrices

# Added to each gene's within-tissue variance, so that near-constant genes cannot dominate the weights.
_VARIANCE_FLOOR = 0.1


def train_signatures(
    fact_expr: DataFrame, dim_gene: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Train on rows with a `sample_id`, labelling each sample with the broad name of its lowest tissue id.

    Returns the gene's overall `mean` and its `weight` per `ensembl_id` and `label`. The weight is the label mean minus
    the overall mean, scaled by the gene's within-label variance. Each label's signature is normalized to unit length.
    """
    sample_rows = fact_expr.filter("sample_id IS NOT NULL")
    samples = (
        sample_rows.groupBy("sample_id")
        .agg(F.min("tissue_id").alias("tissue_id"))
        .join(dim_tissue, "tissue_id")
    )
    labels = materialize_for_broadcast(
        samples.select("sample_id", col("smts").alias("label")).filter(
            col("label") != ""
        )
    )

    log_rpkm = log_expression(greatest("rpkm", lit(0.0)))
    sums = (
        balanced_join(sample_rows, labels, "sample_id")
        .groupBy("gene_id", "label")
        .agg(
            count("*").alias("n"),
            F.sum(log_rpkm).alias("total"),
            F.sum(log_rpkm * log_rpkm).alias("squares"),
        )
        .join(dim_gene.select("gene_id", "ensembl_id"), "gene_id")
        .groupBy("ensembl_id", "label")
        .agg(*(F.sum(name).alias(name) for name in ("n", "total", "squares")))
    )
    # Each window partition holds only one row per label.
    gene_window = Window.partitionBy("ensembl_id")
    n, total = col("n"), col("total")
    mean = F.sum(total).over(gene_window) / F.sum(n).over(gene_window)
    variance = (
        F.sum(col("squares") - total * total / n).over(gene_window)
        / F.sum(n).over(gene_window)
        + _VARIANCE_FLOOR
    )
    shifts = materialize(
        sums.withColumns(
            {"mean": mean, "shift": total / n - mean, "variance": variance}
        )
    )

    norms = shifts.groupBy("label").agg(
        sqrt(F.sum(expr("shift * shift / variance"))).alias("length")
    )
    weight = coalesce(
        try_divide(col("shift") / col("variance"), "length"), lit(0.0)
    ).alias("weight")
    return balanced_join(shifts, materialize_for_broadcast(norms), "label").select(
        "ensembl_id", "label", "mean", weight
    )


def predict_tissues(signatures: DataFrame, matrices: ExpressionMatrices) -> DataFrame:
    """Return `predicted_smts` per matrix sample: the label whose signature best matches its mean-centred expression."""
    # Safe to collect: there is only one label per broad tissue.
    labels = sorted(
        row.label for row in signatures.select("label").distinct().collect()
    )
    if not labels:
        return matrices.samples().withColumn("predicted_smts", lit(None).cast("string"))
    weights = array(
        *(
            F.sum(when(col("label") == label, col("weight")).otherwise(0.0))
            for label in labels
        )
    )
    model = materialize(
        signatures.groupBy("ensembl_id", "mean").agg(weights.alias("weights"))
    )

    lines = matrices.gene_lines().withColumn(
        "ensembl_id", strip_version(col("ensembl_id"))
    )
    cells = matrices.cells(
        matrices.sample_columns(), balanced_join(lines, model, "ensembl_id")
    )
    cells = cells.withColumn(
        "deviation", log_expression(to_number(col("cell"))) - col("mean")
    )
    scores = array(
        *(
            F.round(F.sum(col("deviation") * col("weights")[index]), 9)
            for index in range(len(labels))
        )
    )
    scored = matrices.samples().join(
        cells.groupBy("sample_id").agg(scores.alias("fits")), "sample_id", "left"
    )
    best_index = coalesce(array_position("fits", array_max("fits")), lit(1)).cast("int")
    return scored.select(
        "sample_id", element_at(lit(labels), best_index).alias("predicted_smts")
    )


def get_stated_tissues(metadata: DataFrame) -> DataFrame:
    """Return `stated_smts` per sample: the broad tissue in its metadata, or null if the values conflict."""
    by_sample = metadata.filter(col("smts") != "").groupBy("sample_id")
    return by_sample.agg(
        when(F.min("smts") == F.max("smts"), F.min("smts")).alias("stated_smts")
    )
