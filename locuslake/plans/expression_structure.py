"""Gene clustering (k-means) and sample PCA on the expression data.

The number of genes grows with the data, while tissues and samples are few. Both matrices are therefore
distributed with one row per gene, and each row vector has one element per tissue or sample.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from locuslake.functions.evidence import log_expression
from locuslake.operators.joins import balanced_join
from locuslake.operators.ranking import number_rows_globally
from locuslake.operators.vectors import build_centred_vectors
from locuslake.schemas import DOUBLE, INT, LONG, TEXT, columns
from locuslake.scratch import cached, materialize
from locuslake.sources.literals import create_empty_df

GENE_CLUSTERS_SCHEMA = columns(
    gene_id=LONG, n_tissues=INT, cluster=INT, distance=DOUBLE
)
SAMPLE_SCORES_SCHEMA = columns(
    sample_id=TEXT, component=INT, score=DOUBLE, variance_share=DOUBLE
)

# Up to this many samples, the Gram matrix (32 MB) is computed in one pass and decomposed on the driver.
# Larger inputs use an iterative SVD over the distributed rows.
MAX_LOCAL_SAMPLES = 2048

# Floating-point sums depend on summation order. Rounding keeps the clusters reproducible across runs.
_ROUNDING_DIGITS = 10

# Initial centroids are selected from the genes with the lowest hashes.
_NUM_INIT_CANDIDATES = 512
_MAX_KMEANS_ITERATIONS = 100

_MIN_VARIANCE_RATIO = 1e-12


def build_tissue_profiles(
    fact_expr: DataFrame, dim_gene: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Build a `vector` of mean log expression by tissue for each known gene, centred over its `n_cells` tissues."""
    tissues = number_rows_globally(
        dim_tissue.select("tissue_id"), ["tissue_id"], "index", after=-1
    )
    mean_level = F.round(avg(log_expression(col("rpkm"))), _ROUNDING_DIGITS).alias(
        "level"
    )
    means = (
        balanced_join(fact_expr.filter("rpkm >= 0"), tissues, "tissue_id")
        .groupBy("gene_id", "index")
        .agg(mean_level)
    )
    return build_centred_vectors(means, "gene_id", "level", tissues.count()).join(
        dim_gene.select("gene_id"), "gene_id"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster genes with k-means. `distance` is the squared distance to the centroid of the gene's `cluster`.

    Initialization is determined by the gene ids and the seed, and all distributed sums are exact, so the result is
    independent of partitioning and Spark cluster size.
    """
    profiles = materialize(profiles)
    candidates = (
        profiles.orderBy(xxhash64(lit(seed), "gene_id"), "gene_id")
        .limit(_NUM_INIT_CANDIDATES)
        .collect()
    )
    if not candidates:
        return create_empty_df(profiles.sparkSession, GENE_CLUSTERS_SCHEMA)

    centroids = _init_centroids(
        np.array([gene.vector for gene in candidates]), num_clusters
    )
    for _ in range(_MAX_KMEANS_ITERATIONS):
        prev_centroids = centroids
        distances = transform(
            _matrix_literal(prev_centroids),
            lambda centroid, index: struct(
                _squared_distance(centroid), index.alias("index")
            ),
        )
        assignments = profiles.withColumn("nearest", array_min(distances)["index"])
        centroids = _update_centroids(assignments, prev_centroids)
        if np.array_equal(centroids, prev_centroids):
            break

    distance = F.round(
        _squared_distance(_matrix_literal(centroids)[col("nearest")]), _ROUNDING_DIGITS
    )
    return assignments.select("gene_id", "n_cells", col("nearest") + 1, distance).toDF(
        *GENE_CLUSTERS_SCHEMA.names
    )


def compute_principal_components(
    fact_expr: DataFrame, count: int = 3, max_local_samples: int = MAX_LOCAL_SAMPLES
) -> DataFrame:
    """Return each sample's `score` on the first `count` principal components, with their `variance_share`.

    Null sample ids are excluded. Each gene is centred over its observed samples, then missing values are set to 0.
    """
    spark = fact_expr.sparkSession
    valid_rows = fact_expr.filter("sample_id IS NOT NULL AND rpkm >= 0")
    samples = number_rows_globally(
        valid_rows.select("sample_id").distinct(), ["sample_id"], "index", after=-1
    )
    n_samples = samples.count()
    if n_samples < 2:
        return create_empty_df(spark, SAMPLE_SCORES_SCHEMA)

    indexed = balanced_join(valid_rows, samples, "sample_id")
    entries = indexed.groupBy("gene_id", "index").agg(
        avg(log_expression(col("rpkm"))).alias("level")
    )
    run_pca = _pca_from_gram_matrix if n_samples <= max_local_samples else _pca_from_svd
    variances, eigenvectors, total_variance = run_pca(
        build_centred_vectors(entries, "gene_id", "level", n_samples), n_samples, count
    )

    components = [
        {
            "component": number,
            "variance_share": variance / total_variance,
            "scores": _normalize_sign(eigenvector) * np.sqrt(variance),
        }
        for number, (variance, eigenvector) in enumerate(
            zip(variances, eigenvectors.T), 1
        )
        if variance > _MIN_VARIANCE_RATIO * max(total_variance, _MIN_VARIANCE_RATIO)
    ]
    if not components:
        return create_empty_df(spark, SAMPLE_SCORES_SCHEMA)
    scores = spark.createDataFrame(pa.Table.from_pylist(components)).select(
        col("component").cast("int"),
        "variance_share",
        posexplode("scores").alias("index", "score"),
    )
    return samples.join(scores, "index").select(*SAMPLE_SCORES_SCHEMA.names)


def _init_centroids(candidates: np.ndarray, num_clusters: int) -> np.ndarray:
    """Greedily select centroids that minimize the candidates' total squared distance to their nearest centroid."""
    distances = np.array(
        [np.square(candidates - candidate).sum(axis=1) for candidate in candidates]
    )
    selected_indices = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected_indices) < num_clusters and min_distances.any():
        selected_indices.append(
            np.minimum(distances, min_distances).sum(axis=1).argmin()
        )
        min_distances = np.minimum(min_distances, distances[selected_indices[-1]])
    return candidates[selected_indices]


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute centroids using decimal sums, which are order-independent. Empty clusters keep their centroid."""
    entries = assignments.select(
        "nearest", posexplode("vector").alias("index", "value")
    )
    decimal_sum = F.sum(col("value").cast(f"decimal(18, {_ROUNDING_DIGITS + 2})"))
    new_centroids = centroids.copy()
    for cluster, index, total, n_genes in (
        entries.groupBy("nearest", "index").agg(decimal_sum, F.count("*")).collect()
    ):
        new_centroids[cluster, index] = total / n_genes
    return new_centroids


def _matrix_literal(vectors: np.ndarray) -> Column:
    return from_json(lit(json.dumps(vectors.tolist())), "array<array<double>>")


def _squared_distance(centroid: Column) -> Column:
    return _sum_of_squares(zip_with("vector", centroid, lambda x, y: x - y))


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def _to_row_matrix(genes: DataFrame, width: int) -> RowMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(
        genes.select(array_to_vector("vector").alias("vector"))
    )
    return RowMatrix(vectors, numCols=width)


def _pca_from_gram_matrix(
    genes: DataFrame, width: int, count: int
) -> tuple[np.ndarray, np.ndarray, float]:
    gram_matrix = _to_row_matrix(genes, width).computeGramianMatrix().toArray()
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    return (
        eigenvalues[::-1][:count],
        eigenvectors[:, ::-1][:, :count],
        float(np.trace(gram_matrix)),
    )


def _pca_from_svd(
    genes: DataFrame, width: int, count: int
) -> tuple[np.ndarray, np.ndarray, float]:
    with cached(genes):
        total_variance = genes.agg(F.sum(_sum_of_squares(col("vector")))).first()[0]
        if total_variance == 0:
            return np.empty(0), np.empty((width, 0)), total_variance
        svd = _to_row_matrix(genes, width).computeSVD(min(count, width - 1))
        return svd.s.toArray() ** 2, svd.V.toArray(), total_variance


def _normalize_sign(eigenvector: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude element positive for reproducibility, since an eigenvector's sign is arbitrary."""
    return eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
