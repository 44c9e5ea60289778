"""Detect GWAS peaks and summarize the QTL associations within them by gene.

Multiple searches can request the same region, and overlapping regions can share peaks. Each step therefore runs once
per distinct region or peak, and the results are joined back to the searches at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    median,
    sequence,
    struct,
    transform,
)

from locuslake.functions.evidence import (
    GWAS_FLOOR,
    NULL_CURVE_CUTOFF,
    SUGGESTIVE_CUTOFF,
    association,
    chance_density,
)
from locuslake.operators.clumping import clump
from locuslake.operators.density import (
    GRID_POINTS,
    bandwidths,
    grid_points,
    grid_position,
    kernel_density,
)
from locuslake.operators.intervals import (
    PEAK_BIN_BITS,
    aggregate_in_intervals,
    join_points_to_intervals,
    prefilter_points_by_intervals,
    join_points_within_radius,
)
from locuslake.operators.joins import balanced_join
from locuslake.operators.quantiles import count_values, exact_quantiles
from locuslake.operators.ranking import top_n_per_group, number_rows_globally
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans.facts import SITE_KEY, get_min_pvalues, get_gene_sites, with_symbol
from locuslake.plans.gwas import (
    STUDY_CHROMOSOME_KEY,
    STUDY_REGION_KEY,
    aggregate_by_region,
    find_significant_hits,
)
from locuslake.plans.requests import BOUNDS
from locuslake.scratch import materialize

# A peak includes GWAS results less than this many bases from its lead variant.
PEAK_FLANK = 20_000
NEAREST_VARIANTS = 100
NULL_CURVE_NAME = "the null"

PEAK_BOUNDS = ("peak_start", "peak_end")
PEAK_KEY = ["chromosome", *PEAK_BOUNDS]
WINDOW_BOUNDS = ("window_start", "window_end")
WINDOW_KEY = ["chromosome", *WINDOW_BOUNDS]

_IN_PEAK_PREDICATE = "build_37_pos > peak_start AND build_37_pos < peak_end"


def find_lead_variants(gwas: DataFrame, regions: DataFrame) -> DataFrame:
    """Return `lead_p` and `lead_pos` of each distinct region's smallest valid p-value, breaking ties by lowest position."""
    lead = struct(col("pvalue").alias("lead_p"), col("build_37_pos").alias("lead_pos"))
    leads = aggregate_by_region(
        gwas.filter("pvalue IS NOT NULL").withColumn("lead", lead),
        regions,
        lead=F.min("lead"),
    )
    return materialize(leads.select(*STUDY_REGION_KEY, "lead.*"))


def find_peaks(
    gwas: DataFrame, regions: DataFrame, flank: int = PEAK_FLANK
) -> DataFrame:
    """Return the region, lead variant, `peak_start`, `peak_end` and `n_variants` for each search that has a lead.

    The peak spans all of the region's GWAS results near the lead variant, regardless of p-value.
    """
    sites = gwas.select("study", *SITE_KEY)
    nearby_sites = join_points_within_radius(
        sites,
        "build_37_pos",
        find_lead_variants(gwas, regions),
        "lead_pos",
        flank - 1,
        STUDY_CHROMOSOME_KEY,
    )
    position = col("build_37_pos")
    peaks = (
        nearby_sites.filter(position.between(*map(col, BOUNDS)))
        .groupBy(*STUDY_REGION_KEY, "lead_pos", "lead_p")
        .agg(
            F.min(position).alias("peak_start"),
            F.max(position).alias("peak_end"),
            count("*").alias("n_variants"),
        )
    )
    return materialize(
        balanced_join(
            regions.select("search_id", *STUDY_REGION_KEY), peaks, STUDY_REGION_KEY
        )
    )


def find_chromosome_peaks(
    gwas: DataFrame, study_columns: list[str], flank: int = PEAK_FLANK
) -> DataFrame:
    """Find the top peak per chromosome and study, as identified by `study_columns`. Expects non-null p-values."""
    group_key = [*study_columns, "chromosome"]
    position = col("build_37_pos")
    lead = F.min(struct(col("pvalue").alias("lead_p"), position.alias("lead_pos")))
    leads = materialize(
        gwas.groupBy(*group_key).agg(lead.alias("lead")).select(*group_key, "lead.*")
    )
    nearby_sites = join_points_within_radius(
        gwas.select(*group_key, position),
        "build_37_pos",
        leads,
        "lead_pos",
        flank - 1,
        group_key,
    )
    bound_exprs = F.min(position).alias("peak_start"), F.max(position).alias("peak_end")
    return materialize(nearby_sites.groupBy(*leads.columns).agg(*bound_exprs))


def get_qtls_in_peaks(
    fact_qtl: DataFrame, dim_gene: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Return one row per peak and association strictly within its bounds, including `gene_symbol`."""
    return with_symbol(_join_peaks(fact_qtl, peaks), dim_gene)


def count_qtls_per_gene(
    fact_qtl: DataFrame, dim_gene: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Count associations per gene in each search's peak, across all tissues and including duplicates."""
    counts = _count_qtls_in_peaks(fact_qtl, dim_gene, peaks, "n_qtls")
    return balanced_join(peaks, counts, PEAK_KEY).select(
        "search_id", "gene_symbol", "lead_pos", *PEAK_BOUNDS, "n_qtls"
    )


def with_gene_counts(
    fact_qtl: DataFrame, dim_gene: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Left join per-gene association counts to any peaks DataFrame. Unmatched peaks keep one row with a count of 0."""
    counts = materialize_for_broadcast(
        _count_qtls_in_peaks(fact_qtl, dim_gene, peaks, "n_qtls")
    )
    return balanced_join(peaks, counts, PEAK_KEY, "left").fillna({"n_qtls": 0})


def compute_gene_enrichment(
    fact_qtl: DataFrame, dim_gene: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Compute each gene's share of the associations in a search's peak, divided by its share in the whole region."""
    request_key = [*PEAK_KEY, *BOUNDS]
    region_key = ["chromosome", *BOUNDS]
    regions = peaks.select(*region_key).distinct()
    gene_counts = aggregate_in_intervals(
        get_gene_sites(fact_qtl),
        "build_37_pos",
        regions,
        BOUNDS,
        ["gene_id"],
        {"n": F.sum("n")},
    )
    region_counts = materialize(
        _count_per_symbol(gene_counts, dim_gene, region_key, "n_region")
    )
    peak_counts = materialize(_count_qtls_in_peaks(fact_qtl, dim_gene, peaks, "n_peak"))
    counts = balanced_join(
        region_counts, peaks.select(*request_key).distinct(), region_key
    )
    counts = materialize(
        balanced_join(counts, peak_counts, [*PEAK_KEY, "gene_symbol"], "left").fillna(
            {"n_peak": 0}
        )
    )
    totals = counts.groupBy(*request_key).agg(
        F.sum("n_region").alias("all_region"), F.sum("n_peak").alias("all_peak")
    )
    searches = materialize_for_broadcast(
        balanced_join(
            peaks.select("search_id", *request_key),
            totals.filter("all_peak > 0"),
            request_key,
        )
    )
    enrichment = (col("n_peak") / col("all_peak")) / (
        col("n_region") / col("all_region")
    )
    return balanced_join(counts, searches, request_key).select(
        "search_id", "gene_symbol", "n_region", "n_peak", enrichment.alias("enrichment")
    )


def compute_gene_densities(
    fact_qtl: DataFrame,
    dim_gene: DataFrame,
    peaks: DataFrame,
    with_null: bool = False,
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate the density of -log10(p) for each gene with at least two associations in a search's peak.

    All curves for a peak share one grid, spanning its minimum to maximum value. `with_null` adds the curve expected
    under the null hypothesis, flagged by `is_null`.
    """
    curve_key = [*PEAK_KEY, "gene_symbol"]
    valid_qtls = fact_qtl.filter("pvalue > 0").select("gene_id", *SITE_KEY, "pvalue")
    peak_qtls = get_qtls_in_peaks(
        valid_qtls, dim_gene, peaks.select(*PEAK_KEY).distinct()
    )
    value_counts = count_values(
        peak_qtls, curve_key, association(col("pvalue"), floor=0.0)
    )
    grids = value_counts.groupBy(*PEAK_KEY).agg(
        F.min("value").alias("grid_low"), F.max("value").alias("grid_high")
    )
    curves = materialize(
        balanced_join(
            bandwidths(value_counts, curve_key),
            grids,
            PEAK_KEY,
            sized_like=value_counts,
        )
    )

    densities = kernel_density(value_counts, curve_key, curves, num_points).withColumn(
        "is_null", lit(False)
    )
    if with_null:
        densities = densities.unionByName(
            compute_null_curves(curves, num_points), allowMissingColumns=True
        )
    search_densities = balanced_join(
        densities, peaks.select("search_id", *PEAK_KEY), PEAK_KEY, sized_like=curves
    )
    return grid_points(search_densities).select(
        "search_id", "gene_symbol", "is_null", "grid_no", "x", "bandwidth", "density"
    )


def compute_null_curves(
    curves: DataFrame, num_points: int = GRID_POINTS, cutoff: float = NULL_CURVE_CUTOFF
) -> DataFrame:
    """Compute the exact density of -log10(p) on each peak's grid, assuming uniform p-values below the cutoff."""
    grid_indices = sequence(lit(0), lit(num_points - 1))
    densities = transform(
        grid_indices,
        lambda index: chance_density(grid_position(index, num_points), cutoff),
    )
    grids = curves.select(*PEAK_KEY, "grid_low", "grid_high").distinct()
    return grids.withColumns(
        {
            "gene_symbol": lit(NULL_CURVE_NAME),
            "is_null": lit(True),
            "densities": densities,
        }
    )


def find_lead_windows(
    gwas: DataFrame, regions: DataFrame, num_variants: int = NEAREST_VARIANTS
) -> DataFrame:
    """Return the bounds and association statistics of the `num_variants` variants nearest each search's lead.

    Variants are numbered in genomic order, so each region joins to at most `num_variants` on either side of its lead.
    """
    leads = find_lead_variants(gwas, regions)
    study_site_key = ["study", *SITE_KEY]
    position = col("build_37_pos")
    valid_gwas = gwas.dropna(subset=[*SITE_KEY, "pvalue"])
    prefiltered_gwas = prefilter_points_by_intervals(
        valid_gwas, "build_37_pos", leads, BOUNDS, STUDY_CHROMOSOME_KEY
    )
    sites = number_rows_globally(
        get_min_pvalues(prefiltered_gwas, study_site_key), study_site_key, "serial"
    )
    row_numbers = sites.select(
        *STUDY_CHROMOSOME_KEY,
        position.alias("lead_pos"),
        col("serial").alias("lead_serial"),
    )
    numbered_leads = balanced_join(
        leads, row_numbers, [*STUDY_CHROMOSOME_KEY, "lead_pos"]
    )
    nearby_sites = join_points_within_radius(
        sites,
        "serial",
        numbered_leads,
        "lead_serial",
        num_variants - 1,
        STUDY_CHROMOSOME_KEY,
    )
    candidates = nearby_sites.filter(position.between(*map(col, BOUNDS))).withColumn(
        "distance", F.abs(position - col("lead_pos"))
    )
    windows = (
        top_n_per_group(
            candidates,
            STUDY_REGION_KEY,
            ["distance", "build_37_pos"],
            num_variants,
            "nearness",
        )
        .groupBy(*STUDY_REGION_KEY, "lead_pos")
        .agg(
            count("*").cast("int").alias("n_variants"),
            F.min(position).alias("window_start"),
            F.max(position).alias("window_end"),
            count_if(col("pvalue") < SUGGESTIVE_CUTOFF).cast("int").alias("n_strong"),
            median(association(col("pvalue"), GWAS_FLOOR)).alias("median_association"),
        )
    )
    return materialize(
        balanced_join(
            regions.select("search_id", *STUDY_REGION_KEY), windows, STUDY_REGION_KEY
        )
    )


def summarize_genes_in_windows(
    fact_qtl: DataFrame, dim_gene: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute `n_qtls`, `n_strong` and `median_association` per gene in each search's lead window."""
    distinct_windows = windows.select(*WINDOW_KEY).distinct()
    valid_qtls = fact_qtl.filter("pvalue BETWEEN 0 AND 1").select(
        "gene_id", *SITE_KEY, "pvalue"
    )
    window_qtls = join_points_to_intervals(
        valid_qtls, "build_37_pos", distinct_windows, WINDOW_BOUNDS
    )
    group_key = [*WINDOW_KEY, "gene_symbol"]
    gene_pvalues = materialize(
        with_symbol(window_qtls, dim_gene).select(*group_key, "pvalue")
    )
    strong_counts = gene_pvalues.groupBy(*group_key).agg(
        count_if(col("pvalue") < SUGGESTIVE_CUTOFF).alias("n_strong")
    )
    medians = exact_quantiles(
        gene_pvalues, group_key, association(col("pvalue")), {"median_association": 0.5}
    )
    gene_stats = medians.join(strong_counts, group_key)
    return balanced_join(
        windows.select("search_id", *WINDOW_KEY), gene_stats, WINDOW_KEY
    ).select(
        "search_id",
        "gene_symbol",
        col("n").alias("n_qtls"),
        "n_strong",
        "median_association",
    )


def find_all_peaks(gwas: DataFrame, flank: int = PEAK_FLANK) -> DataFrame:
    """Find all peaks per study, independent of searches. Each genome-wide significant hit is assigned to exactly one lead."""
    return clump(find_significant_hits(gwas), STUDY_CHROMOSOME_KEY, flank)


def _join_peaks(
    df: DataFrame, peaks: DataFrame, weight: str | None = None
) -> DataFrame:
    joined = join_points_to_intervals(
        df, "build_37_pos", peaks, PEAK_BOUNDS, bin_bits=PEAK_BIN_BITS, weight=weight
    )
    return joined.filter(_IN_PEAK_PREDICATE)


def _count_qtls_in_peaks(
    fact_qtl: DataFrame, dim_gene: DataFrame, peaks: DataFrame, output_column: str
) -> DataFrame:
    peak_sites = _join_peaks(
        get_gene_sites(fact_qtl), peaks.select(*PEAK_KEY).distinct(), weight="n"
    )
    return _count_per_symbol(
        peak_sites.groupBy(*PEAK_KEY, "gene_id").agg(F.sum("n").alias("n")),
        dim_gene,
        PEAK_KEY,
        output_column,
    )


def _count_per_symbol(
    gene_counts: DataFrame,
    dim_gene: DataFrame,
    group_key: list[str],
    output_column: str,
) -> DataFrame:
    """Roll up counts from gene ID to symbol. Only pre-aggregated rows are joined to the gene dimension."""
    counts_with_symbol = gene_counts.join(
        dim_gene.select("gene_id", "gene_symbol"), "gene_id"
    )
    return counts_with_symbol.groupBy(*group_key, "gene_symbol").agg(
        F.sum("n").alias(output_column)
    )
