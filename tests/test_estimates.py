"""Tests for sketches and models. Their results are approximate, so they are checked against stated accuracy bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from locuslake.plans.expression_structure import compute_principal_components
from locuslake.plans.qtl_summaries import estimate_batch_cardinality
from locuslake.plans.tissue_prediction import predict_tissues, train_signatures
from locuslake.queries import associations, expression
from locuslake.sources.dataset import Dataset
from locuslake.sources.matrices import ExpressionMatrices
from tests.building import collect_multiset, gene, make_lines_df, star


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, folder_of) -> str:
    return folder_of(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    batches = table(data_dir, "fact_expr").groupby(["source_id", "tissue_id"]).rpkm
    estimates = expression.approx_expression_quartiles(spark, data_dir).collect()
    assert len(estimates) == batches.ngroups
    for row in estimates:
        values = np.sort(batches.get_group((row.source_id, row.tissue_id)))
        assert (row.n, row.min_rpkm, row.max_rpkm) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, q in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            min_rank = max(math.floor((q - 0.01) * row.n), 1)
            max_rank = min(math.ceil((q + 0.01) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_cardinality_estimate_is_exact_for_small_batches(spark, data_dir):
    keys = (
        ["gene_id"],
        ["chromosome", "build_37_pos"],
        ["gene_id", "chromosome", "build_37_pos"],
    )
    assert set(
        collect_multiset(associations.approx_batch_cardinality(spark, data_dir))
    ) == {
        (*batch_key, len(rows), *(len(rows.drop_duplicates(key)) for key in keys))
        for batch_key, rows in table(data_dir, "fact_qtl").groupby(
            ["source_id", "tissue_id"]
        )
    }


def test_large_batch_cardinality_is_accurate_and_ignores_duplicates_and_order(spark):
    fact_df = spark.range(400_000, numPartitions=1).selectExpr(
        "1 AS source_id",
        "1 AS tissue_id",
        "id % 20000 AS gene_id",
        "1 AS chromosome",
        "id DIV 3 AS build_37_pos",
    )
    baseline = estimate_batch_cardinality(fact_df).first()
    assert baseline[3:] == pytest.approx((20_000, 133_334, 400_000), rel=0.03)
    assert (
        estimate_batch_cardinality(fact_df.union(fact_df).repartition(7)).first()[3:]
        == baseline[3:]
    )


def test_tissue_density_error_is_within_one_percent_of_peak(either, data_dir):
    pvalues = (
        table(data_dir, "fact_qtl")
        .query("0 <= pvalue <= 1")
        .groupby("tissue_id")
        .pvalue
    )
    neg_log_pvalues = {
        tissue: -np.log10(p.to_numpy() + 1e-20) for tissue, p in pvalues if len(p) > 1
    }
    curves = (
        associations.approx_association_density(either, data_dir)
        .toPandas()
        .sort_values("grid_no")
    )
    assert set(curves.tissue_id) == set(neg_log_pvalues)
    for tissue, curve in curves.groupby("tissue_id"):
        values = neg_log_pvalues[tissue]
        grid = np.linspace(0, 20, 512)
        sd = values.std(ddof=1)
        iqr = np.ptp(np.quantile(values, [0.25, 0.75]))
        bandwidth = (
            0.9
            * (min(sd, iqr / 1.34) or sd or abs(values[0]) or 1)
            * len(values) ** -0.2
        )
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(math.tau))
        assert set(curve.n) == {len(values)}
        np.testing.assert_allclose(curve.x, grid)
        np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact, rtol=0, atol=0.01 * exact.max()
        )


def test_tissue_prediction_meets_accuracy_threshold_on_held_out_samples(
    spark, folder_of
):
    data_dir = folder_of("realistic")
    training_tissues = table(data_dir, "fact_expr").groupby("sample_id").tissue_id.min()
    label_counts = training_tissues.map(
        table(data_dir, "dim_tissue").set_index("tissue_id").smts
    ).value_counts()
    predictions = expression.predict_sample_tissue(spark, data_dir).toPandas()

    assert predictions.sample_id.is_unique
    assert predictions.predicted_smts.isin(label_counts.index).all()
    held_out = predictions[
        ~predictions.sample_id.isin(training_tissues.index)
        & (predictions.stated_smts.map(label_counts) >= 5)
    ]
    assert (held_out.predicted_smts == held_out.stated_smts).mean() >= 0.85


def test_tissue_prediction_labels_samples_without_usable_values(spark):
    levels = [
        (1, 1, 1, 90.0, "a"),
        (2, 1, 1, 0.0, "a"),
        (1, 2, 1, 0.0, "b"),
        (2, 2, 1, 70.0, "b"),
        (1, 3, 1, 9.0, "c"),
    ]
    tissues = [(1, "Blood", "x"), (2, "Brain", "y"), (3, "", "z")]
    tables = star(spark, [gene(1, "A"), gene(2, "B")], tissues, levels=levels)
    matrix = [
        "Name\tDescription\tp\tq\tr",
        "ENSG1.4\tA\t50\tNA\tNA",
        "ENSG2\tB\t1\t99",
        "ENSG9\tC\t5\t5\t5",
    ]
    signatures = train_signatures(tables.fact_expr, tables.dim_gene, tables.dim_tissue)
    predicted = dict(
        predict_tissues(
            signatures, ExpressionMatrices(make_lines_df(spark, matrix=matrix))
        ).collect()
    )
    assert (predicted["p"], predicted["q"]) == ("Blood", "Brain")
    assert predicted["r"] in ("Blood", "Brain")


def test_gene_clusters_are_compact_and_deterministic_with_correct_centroid_distances(
    spark, data_dir
):
    rows = (
        table(data_dir, "fact_expr")
        .query("rpkm >= 0")
        .merge(table(data_dir, "dim_tissue"))
    )
    rows = rows[rows.gene_id.isin(table(data_dir, "dim_gene").gene_id)]
    means = rows.assign(level=np.log2(1 + rows.rpkm)).pivot_table(
        "level", "gene_id", "tissue_id"
    )
    profiles = means.sub(means.mean(axis=1), axis=0).fillna(0)

    def run_clustering(num_partitions: int) -> pd.DataFrame:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for conf_key in (
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        ):
            session.conf.set(conf_key, num_partitions)
        return (
            expression.cluster_genes_by_expression(session, data_dir)
            .toPandas()
            .set_index("gene_id")
            .sort_index()
        )

    result, *reruns = map(run_clustering, (2, 4, 8))
    for rerun in reruns:
        pd.testing.assert_frame_equal(result, rerun)
    assert result.n_tissues.to_dict() == means.count(axis=1).to_dict()
    assert set(result.cluster) <= set(range(1, 9))

    centroids = profiles.groupby(result.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result.cluster)
    ]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-8)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("max_local_samples", [2048, 1])
def test_principal_components_match_exact_svd(spark, data_dir, max_local_samples):
    rows = table(data_dir, "fact_expr").query("rpkm >= 0")
    matrix = rows.assign(level=np.log2(1 + rows.rpkm)).pivot_table(
        "level", "sample_id", "gene_id"
    )
    u, singular_values, _ = np.linalg.svd(
        (matrix - matrix.mean()).fillna(0), full_matrices=False
    )

    result = compute_principal_components(
        Dataset(spark, data_dir)["fact_expr"], 3, max_local_samples
    ).toPandas()
    assert len(result) == 3 * len(matrix)
    for k, component in result.groupby("component"):
        scores = component.set_index("sample_id").score[matrix.index]
        exact = u[:, k - 1] * singular_values[k - 1]
        np.testing.assert_allclose(scores * np.sign(scores @ exact), exact, atol=1e-6)
        np.testing.assert_allclose(
            component.variance_share,
            singular_values[k - 1] ** 2 / (singular_values**2).sum(),
        )


def test_zero_variance_components_are_dropped(spark):
    fact_df = star(
        spark, levels=[(1, 1, 1, 3.0, "a"), (1, 1, 1, 0.0, "b"), (2, 1, 1, 7.0, "a")]
    ).fact_expr
    scores_df = compute_principal_components(fact_df).select(
        "component", F.round(F.abs("score"), 9), F.round("variance_share", 9)
    )
    assert collect_multiset(scores_df) == {(1, 1.0, 1.0): 2}
    assert compute_principal_components(fact_df.withColumn("rpkm", lit(0.7))).isEmpty()
