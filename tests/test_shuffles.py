"""Test shuffle and join output row counts when the request tables are too large to broadcast."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from locuslake.operators.intervals import aggregate_in_intervals
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import MAX_GROUP_ROWS_KEY
from locuslake.plans import gene_search, network, qtl_summaries, variant_search
from locuslake.scratch import materialize
from tests.building import collect_multiset, make_df, gene, qtl, star
from tests.comparing import collect_job_metrics

FACT_ROW_COUNT = 40_000
REGION_SCHEMA = "search_id long, chromosome int, start_pos long, end_pos long, threshold int, min_mb double, max_mb double"


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_GROUP_ROWS_KEY, "10000")
    return session


@pytest.fixture(scope="module")
def tables(session):
    """Build 400 genes with 100 associations each, spaced 1,000 bases apart. One in 50 is highly significant."""
    fact_df = session.range(FACT_ROW_COUNT).selectExpr(
        "id div 100 AS gene_id",
        "1L AS tissue_id",
        "1 AS chromosome",
        "id * 1000 AS build_37_pos",
        "'A' AS a1",
        "'G' AS a2",
        "if(id % 50 = 0, 1e-9, pow(10, -1 - id / 2e4)) AS pvalue",
    )
    genes = [gene(i, f"G{i}") for i in range(400)]
    return star(session, genes, [(1, "Fat", "Fat")])._replace(
        fact_qtl=materialize(fact_df)
    )


def test_variant_lookups_limit_shuffled_rows(session, tables):
    rows = [(f"rs{i}", 1, i * 200_000) for i in range(200)]
    sites_df = make_df(session, "rsid string, chromosome int, pos long", rows)
    assert (
        collect_job_metrics(
            lambda: variant_search.get_qtls_at_sites(tables.fact_qtl, sites_df)
        ).shuffled
        < FACT_ROW_COUNT / 40
    )
    nearby_metrics = collect_job_metrics(
        lambda: variant_search.find_genes_near_sites(
            tables.fact_qtl, sites_df, tables.dim_gene
        )
    )
    assert nearby_metrics.shuffled < FACT_ROW_COUNT / 10


def test_gene_lookups_limit_shuffled_and_materialized_rows(session, tables):
    terms_df = make_df(session, "term string", [(f"G{i}",) for i in range(5)])
    genes_df = gene_search.find_genes(tables.dim_gene, terms_df)
    metrics = collect_job_metrics(
        lambda: gene_search.browse_genes(tables.fact_qtl, genes_df, tables.dim_tissue)
    )
    assert metrics.shuffled + metrics.stored < FACT_ROW_COUNT / 10


def test_threshold_and_window_filters_apply_before_shuffle(session, tables):
    rows = [(1, 1, 0, 10**8, None, 1.0, 1.5), (2, 1, 0, 10**5, 0, None, None)]
    significant_metrics = collect_job_metrics(
        lambda: network.get_significant_links(
            tables.fact_qtl, tables.dim_gene, make_df(session, REGION_SCHEMA, rows)
        )
    )
    full_region_df = make_df(session, REGION_SCHEMA, [(1, 1, 0, 10**8, 0, 1.0, 1.5)])
    selected_metrics = collect_job_metrics(
        lambda: network.get_selected_links(
            tables.fact_qtl, tables.dim_gene, full_region_df
        )
    )
    assert (
        max(significant_metrics.shuffled, selected_metrics.shuffled)
        < FACT_ROW_COUNT / 4
    )


def test_threshold_applies_per_region(either):
    tables = star(
        either,
        [gene(1, "A")],
        qtls=[qtl(pvalue=p) for p in (0.0, 1e-5, 1e-4, 0.5, 1.0, -1.0, None)],
    )
    rows = [
        (search_id, 1, 0, 2000, threshold, None, None)
        for search_id, threshold in enumerate([0, None, 400])
    ]
    regions_df = make_df(either, REGION_SCHEMA, rows)
    links_df = network.get_significant_links(
        tables.fact_qtl, tables.dim_gene, regions_df
    )
    expected = [(0, 0.0), (0, 1e-5), (0, 1e-4), (0, 0.5), (1, 0.0), (1, 1e-5), (2, 0.0)]
    assert collect_multiset(links_df, "search_id", "pvalue") == Counter(expected)


def test_aggregating_overlapping_intervals_avoids_join_explosion(session):
    rng = random.Random(0)
    regions = list(
        {
            (1, rng.randrange(500_000), rng.randrange(1_500_000, 2_000_000))
            for _ in range(2000)
        }
    )
    points_df = session.range(0, 2_000_000, 100).select(
        lit(1).alias("chromosome"), "id", lit(1).alias("n")
    )

    def count_points():
        intervals_df = make_df(session, "chromosome int, low long, high long", regions)
        return aggregate_in_intervals(
            points_df, "id", intervals_df, ("low", "high"), [], {"n": F.sum("n")}
        )

    expected = [
        (1, low, high, high // 100 - (low - 1) // 100) for _, low, high in regions
    ]
    assert collect_multiset(count_points()) == Counter(expected)
    assert (
        collect_job_metrics(count_points).paired < sum(row[-1] for row in expected) / 20
    )


def test_balanced_join_splits_many_high_fanout_keys_across_tasks(strained):
    left_df, right_df = (
        strained.range(1500 * n).selectExpr("id % 1500 AS key", f"id AS n{n}")
        for n in (12, 3)
    )
    joined_df = balanced_join(left_df, right_df, "key").withColumn(
        "task", spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("key").agg(
        count("*").alias("pairs"), count_distinct("task").alias("tasks")
    )
    key_counts = collect_multiset(key_stats_df.select("pairs", col("tasks") > 1))
    assert key_counts[36, True] > 1450
    assert key_counts[36, True] + key_counts[36, False] == 1500


def test_density_of_distinct_values_materializes_only_a_histogram(spark, tables):
    fact_df = spark.read.parquet(*tables.fact_qtl.inputFiles())
    assert (
        collect_job_metrics(
            lambda: qtl_summaries.estimate_tissue_densities(fact_df)
        ).stored
        < FACT_ROW_COUNT / 10
    )
