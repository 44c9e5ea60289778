"""Coordinate lookup, coordinate validation and region queries for GWAS results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from locuslake.functions.evidence import (
    GENOME_WIDE_CUTOFF,
    GWAS_FLOOR,
    association,
    valid_pvalue,
)
from locuslake.functions.genome import chromosome_number, region_label, strip_chr, to_mb
from locuslake.operators.intervals import (
    aggregate_in_intervals,
    join_points_to_intervals,
)
from locuslake.operators.joins import balanced_join
from locuslake.plans.gene_tracks import (
    SPAN_BOUNDS,
    TRACK_COLUMNS,
    find_coding_genes_in_spans,
)
from locuslake.plans.requests import BOUNDS
from locuslake.scratch import materialize

STUDY_CHROMOSOME_KEY = ["study", "chromosome"]

# Searches with the same key match the same GWAS rows, so each distinct region is computed only once.
STUDY_REGION_KEY = [*STUDY_CHROMOSOME_KEY, *BOUNDS]


def normalize(gwas_summary: DataFrame) -> DataFrame:
    """Convert results to warehouse columns: numeric `chromosome`, `build_37_pos` and `pvalue` (null if invalid)."""
    normalized_cols = {
        "chromosome": chromosome_number(strip_chr(col("chr"))),
        "build_37_pos": col("pos"),
        "pvalue": valid_pvalue(col("p")),
    }
    return gwas_summary.withColumns(normalized_cols).drop("chr", "pos", "p")


def resolve_coordinates(gwas_summary: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace `chr` and `pos` by rsID lookup, returning one row per catalogue position. Unmatched rows are dropped."""
    rsid_rows = gwas_summary.drop("chr", "pos").filter("snp IS NOT NULL")
    return balanced_join(
        rsid_rows, variants.select("snp", "chr", "pos").distinct(), "snp"
    )


def resolve_sites_by_rsid(gwas_summary: DataFrame, variants: DataFrame) -> DataFrame:
    """Resolve rsID-only results to study, position and p-value, materialized so the lookup runs only once."""
    resolved = normalize(
        resolve_coordinates(gwas_summary, variants.filter(col("chr").startswith("chr")))
    )
    return materialize(resolved.select(*STUDY_CHROMOSOME_KEY, "build_37_pos", "pvalue"))


def check_coordinates(gwas_summary: DataFrame, variants: DataFrame) -> DataFrame:
    """Validate each study's coordinates against the catalogue. A high `n_moved` indicates a different genome build.

    Each result is counted under one status: unknown (rsID not in the catalogue), rsid_only (no coordinates),
    confirmed (matches one of the rsID's positions) or moved (matches none). `n_ambiguous` separately counts
    results whose rsID has multiple positions.
    """
    stripped_chr = strip_chr(col("chr")).alias("chr")
    positions = materialize(variants.select("snp", stripped_chr, "pos").distinct())
    result_counts = gwas_summary.groupBy("study", "snp", stripped_chr, "pos").agg(
        count("*").alias("n")
    )
    joined = balanced_join(
        result_counts,
        positions.groupBy("snp").count(),
        "snp",
        "left",
        sized_like=gwas_summary,
    )
    checked = joined.join(
        positions.withColumn("confirmed", lit(True)), ["snp", "chr", "pos"], "left"
    )

    status = (
        when(col("count").isNull(), "unknown")
        .when(col("chr").isNull() | col("pos").isNull(), "rsid_only")
        .when(col("confirmed"), "confirmed")
        .otherwise("moved")
    )
    conditions = {
        name: status == name for name in ("unknown", "rsid_only", "confirmed", "moved")
    }
    conditions["ambiguous"] = col("count") > 1
    counts = [
        F.sum(when(condition, col("n")).otherwise(0)).alias(f"n_{name}")
        for name, condition in conditions.items()
    ]
    return checked.groupBy("study").agg(F.sum("n").alias("n_rows"), *counts)


def join_regions(gwas: DataFrame, regions: DataFrame) -> DataFrame:
    """Range join normalized results to the regions that contain them, matching on study and chromosome."""
    return join_points_to_intervals(
        gwas, "build_37_pos", regions, BOUNDS, STUDY_CHROMOSOME_KEY
    )


def aggregate_by_region(
    gwas: DataFrame,
    regions: DataFrame,
    by: tuple[str, ...] = (),
    **aggregations: Column,
) -> DataFrame:
    """Aggregate rows over each distinct region, matching on study and position. See `aggregate_in_intervals`."""
    distinct_regions = regions.select(*STUDY_REGION_KEY).distinct()
    return aggregate_in_intervals(
        gwas,
        "build_37_pos",
        distinct_regions,
        BOUNDS,
        by,
        aggregations,
        STUDY_CHROMOSOME_KEY,
    )


def get_region_points(gwas: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the results within each search region, with `position_mb` and `association`."""
    plot_cols = {
        "position_mb": to_mb(col("build_37_pos")),
        "association": association(col("pvalue"), GWAS_FLOOR),
    }
    return join_regions(
        gwas, regions.select("search_id", *STUDY_REGION_KEY)
    ).withColumns(plot_cols)


def build_gene_track(
    gwas: DataFrame, regions: DataFrame, annotation: DataFrame
) -> DataFrame:
    """Return each search's result span, `title` and overlapping protein-coding genes (null gene columns if none)."""
    point_intervals = gwas.withColumns(dict.fromkeys(SPAN_BOUNDS, col("build_37_pos")))
    spans = materialize(
        aggregate_by_region(
            point_intervals,
            regions,
            span_start=F.min("span_start"),
            span_end=F.max("span_end"),
        )
    )
    genes = materialize(find_coding_genes_in_spans(spans, annotation))
    unmatched_spans = spans.join(
        genes.select(*STUDY_REGION_KEY).distinct(), STUDY_REGION_KEY, "left_anti"
    )
    tracks = genes.unionByName(unmatched_spans, allowMissingColumns=True)
    title = region_label(col("chromosome"), *map(col, SPAN_BOUNDS)).alias("title")
    return balanced_join(regions, tracks, STUDY_REGION_KEY).select(
        "search_id", *SPAN_BOUNDS, title, *TRACK_COLUMNS
    )


def find_significant_hits(
    gwas: DataFrame, cutoff: float = GENOME_WIDE_CUTOFF
) -> DataFrame:
    """Return the minimum p-value `p` per `study`, `chromosome` and `pos` for autosomal results below the cutoff."""
    significant = gwas.filter(
        (col("pvalue") < cutoff) & col("chromosome").between(1, 22)
    )
    sites = significant.filter("build_37_pos IS NOT NULL").groupBy(
        *STUDY_CHROMOSOME_KEY, col("build_37_pos").alias("pos")
    )
    return sites.agg(F.min("pvalue").alias("p"))
