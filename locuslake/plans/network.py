"""Build gene-variant association networks, per search region and genome-wide.

Edges are assigned to regions by variant position, regardless of where the gene is located.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least, lit

from locuslake.functions.evidence import (
    ARC_CUTOFF,
    DEFAULT_THRESHOLD,
    STRONG_CUTOFF,
    association,
    edge_weight,
    highest_threshold,
    threshold_cutoff,
)
from locuslake.functions.genome import from_mb, round_half_up, to_mb
from locuslake.operators.components import linked_groups
from locuslake.operators.intervals import (
    GENE_BIN_BITS,
    aggregate_in_intervals,
    join_points_to_intervals,
    prefilter_points_by_intervals,
)
from locuslake.operators.joins import balanced_join
from locuslake.operators.ranking import dense_ranks
from locuslake.plans.annotation import filter_biotype
from locuslake.plans.facts import (
    SITE_KEY,
    filter_significant,
    with_gene_location,
    with_symbol,
)
from locuslake.plans.gwas import get_region_points
from locuslake.plans.requests import BOUNDS
from locuslake.scratch import materialize

REGION_KEY = ["chromosome", *BOUNDS]
NODE_KEY = ["gene_symbol", "gene_midpoint"]
EDGE_COLUMNS = [
    "search_id",
    "gene_symbol",
    "build_37_pos",
    "gene_mb",
    "variant_mb",
    "association",
    "weight",
]

_LINK_COLUMNS = ["gene_id", *SITE_KEY, "pvalue"]
_PVALUE_CUTOFF_COLUMNS = ("pvalue", "cutoff")


def get_region_links(
    fact_qtl: DataFrame, dim_gene: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return one row per region and association within it, including the gene symbol and midpoint."""
    return with_gene_location(
        join_points_to_intervals(
            fact_qtl.select(*_LINK_COLUMNS), "build_37_pos", regions, BOUNDS
        ),
        dim_gene,
    )


def get_significant_links(
    fact_qtl: DataFrame, dim_gene: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return links whose -log10(p) exceeds their region's `threshold`. A p-value of 0 always passes."""
    valid_qtls = fact_qtl.filter("pvalue >= 0").select(*_LINK_COLUMNS)
    links = join_points_to_intervals(
        valid_qtls,
        "build_37_pos",
        _with_cutoff(regions),
        BOUNDS,
        at_most=_PVALUE_CUTOFF_COLUMNS,
    )
    return with_gene_location(
        links.filter("pvalue < cutoff OR pvalue = 0").drop("cutoff"), dim_gene
    )


def get_selected_links(
    fact_qtl: DataFrame, dim_gene: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return significant links whose variant is in the region's selected window, `min_mb` to `max_mb` (exclusive)."""
    min_pos = from_mb(col("min_mb"))
    max_pos = from_mb(col("max_mb"))
    position = col("build_37_pos")
    clipped_bounds = {
        "start_pos": greatest("start_pos", min_pos.try_cast("long")),
        "end_pos": least("end_pos", max_pos.try_cast("long")),
    }
    links = get_significant_links(
        fact_qtl,
        dim_gene,
        regions.filter(min_pos < max_pos).withColumns(clipped_bounds),
    )
    return links.filter((position > min_pos) & (position < max_pos))


def clip_to_region(links: DataFrame) -> DataFrame:
    """Keep links whose gene midpoint is also within the region, so they can be plotted on its axis."""
    return links.filter(col("gene_midpoint").between(*map(col, BOUNDS)))


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert links to weighted edges between gene and variant positions, in megabases."""
    derived_columns = {
        "gene_mb": to_mb(col("gene_midpoint")),
        "variant_mb": to_mb(col("build_37_pos")),
        "association": association(col("pvalue")),
        "weight": edge_weight(col("pvalue")),
    }
    return links.withColumns(derived_columns).select(*EDGE_COLUMNS)


def build_gene_nodes(
    fact_qtl: DataFrame, dim_gene: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build gene nodes from each search's significant links, with `n_edges` and distinct `n_variants`.

    Edges are bucketed by the highest threshold they pass, and each variant is counted in the bucket of its most
    significant edge. The counts are additive across positions, so regions can share partial aggregates.
    """
    request_key = [*REGION_KEY, "threshold"]
    regions = regions.fillna({"threshold": DEFAULT_THRESHOLD}).select(
        "search_id", *request_key
    )
    distinct_regions = materialize(regions.select(*request_key).distinct())
    valid_qtls = fact_qtl.filter("pvalue >= 0").select(*_LINK_COLUMNS)
    candidates = prefilter_points_by_intervals(
        valid_qtls,
        "build_37_pos",
        _with_cutoff(distinct_regions),
        BOUNDS,
        at_most=_PVALUE_CUTOFF_COLUMNS,
    )

    by_level = with_gene_location(candidates, dim_gene).groupBy(
        *NODE_KEY, *SITE_KEY, highest_threshold(col("pvalue")).alias("level")
    )
    is_max_level = col("level") == F.max("level").over(
        Window.partitionBy(*NODE_KEY, *SITE_KEY)
    )
    counts = materialize(
        by_level.agg(count("*").alias("n_edges")).withColumn(
            "n_variants", is_max_level.cast("long")
        )
    )
    aggregations = {name: F.sum(name) for name in ("n_edges", "n_variants")}
    nodes = (
        aggregate_in_intervals(
            counts,
            "build_37_pos",
            distinct_regions,
            BOUNDS,
            [*NODE_KEY, "level"],
            aggregations,
        )
        .filter("level >= threshold")
        .groupBy(*request_key, *NODE_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return balanced_join(regions, nodes, request_key).select(
        "search_id", *NODE_KEY, *aggregations
    )


def build_arcs(
    fact_qtl: DataFrame,
    dim_gene: DataFrame,
    regions: DataFrame,
    cutoff: float = ARC_CUTOFF,
) -> DataFrame:
    """Build each search's arc diagram edges, with integer node positions and each node's rank along the axis."""
    links = get_region_links(filter_significant(fact_qtl, cutoff), dim_gene, regions)
    edges = links.select(
        "search_id",
        "gene_symbol",
        round_half_up(col("gene_midpoint")).alias("gene_node"),
        col("build_37_pos").alias("variant_node"),
        "pvalue",
    )
    rank_columns = {"gene_order": "gene_node", "variant_order": "variant_node"}
    return dense_ranks(materialize(edges), ["search_id"], rank_columns).select(
        *edges.columns, *rank_columns
    )


def overlay(
    gwas: DataFrame, fact_qtl: DataFrame, dim_gene: DataFrame, regions: DataFrame
) -> DataFrame:
    """Union each search's GWAS points (`track` 'gwas') and significant edges ('qtl') on one axis, without joining them."""
    points = get_region_points(gwas.filter("pvalue IS NOT NULL"), regions).select(
        "search_id", lit("gwas").alias("track"), "position_mb", "association"
    )
    edges = links_to_edges(
        clip_to_region(get_significant_links(fact_qtl, dim_gene, regions))
    ).select(
        "search_id",
        lit("qtl").alias("track"),
        col("variant_mb").alias("position_mb"),
        "association",
        "gene_symbol",
        "gene_mb",
        "weight",
    )
    return edges.unionByName(points, allowMissingColumns=True)


def find_gene_components(
    fact_qtl: DataFrame, dim_gene: DataFrame, cutoff: float = STRONG_CUTOFF
) -> DataFrame:
    """Find connected components of genes linked by significant associations with shared variants."""
    links = with_symbol(filter_significant(fact_qtl, cutoff), dim_gene)
    return linked_groups(links, "gene_id", SITE_KEY).toDF(
        "gene_id", "component_id", "n_genes", "n_variants"
    )


def find_distal_targets(
    fact_qtl: DataFrame, dim_gene: DataFrame, cutoff: float = STRONG_CUTOFF
) -> DataFrame:
    """Pair each protein-coding host gene with other genes significantly associated with variants inside the host."""

    def with_role_prefix(genes: DataFrame, role: str) -> DataFrame:
        return genes.select(
            col("gene_id").alias(f"{role}_gene_id"),
            col("ensembl_id").alias(f"{role}_accession"),
            col("gene_symbol").alias(f"{role}_symbol"),
            col("chromosome").alias(f"{role}_chromosome"),
            col("start_pos").alias(f"{role}_start"),
            col("end_pos").alias(f"{role}_end"),
        )

    significant_qtls = filter_significant(fact_qtl, cutoff).withColumnRenamed(
        "gene_id", "target_gene_id"
    )
    distal_qtls = balanced_join(
        significant_qtls, with_role_prefix(dim_gene, "target"), "target_gene_id"
    ).filter(
        "chromosome <> target_chromosome OR build_37_pos NOT BETWEEN target_start AND target_end"
    )
    host_genes = with_role_prefix(filter_biotype(dim_gene), "host").withColumnRenamed(
        "host_chromosome", "chromosome"
    )
    return (
        join_points_to_intervals(
            distal_qtls,
            "build_37_pos",
            host_genes,
            ("host_start", "host_end"),
            bin_bits=GENE_BIN_BITS,
        )
        .filter("host_accession <> target_accession")
        .groupBy("host_gene_id", "target_gene_id", "host_symbol", "target_symbol")
        .agg(
            count_distinct("build_37_pos").alias("n_variants"),
            count_distinct("tissue_id").alias("n_tissues"),
            F.min("pvalue").alias("min_pvalue"),
        )
    )


def _with_cutoff(regions: DataFrame) -> DataFrame:
    return regions.withColumn("cutoff", threshold_cutoff(col("threshold")))
