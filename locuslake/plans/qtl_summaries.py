"""Summary statistics over all associations, for validating loads and comparing tissues and releases."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    signum,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from locuslake.functions.evidence import (
    ARC_CUTOFF,
    LOAD_CUTOFF,
    NULL_CURVE_CUTOFF,
    STRONG_CUTOFF,
    association,
)
from locuslake.operators.density import (
    GRID_POINTS,
    bandwidths_by_histogram,
    grid_points,
    kernel_density,
)
from locuslake.operators.joins import balanced_join
from locuslake.operators.ranking import top_n_per_group
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans.facts import (
    SITE_KEY,
    get_min_pvalues,
    filter_significant,
    with_gene_location,
)
from locuslake.schemas import DOUBLE, LONG, columns
from locuslake.scratch import materialize
from locuslake.sources.literals import create_empty_df
from locuslake.sources.warehouse import BATCH_KEYS

DEFAULT_CUTOFFS = (LOAD_CUTOFF, NULL_CURVE_CUTOFF, ARC_CUTOFF, STRONG_CUTOFF)
MAX_ASSOCIATION_STRENGTH = 20.0

DISTANCE_BIN_WIDTH = 50_000
LONG_RANGE_BIN = 20
OTHER_CHROMOSOME_BIN = -1

TISSUE_OVERLAP_SCHEMA = columns(
    tissue_a=LONG, tissue_b=LONG, n_a=LONG, n_b=LONG, n_shared=LONG, jaccard=DOUBLE
)

# Binning at this resolution keeps the kernel error under 1% within 13 bandwidths of its centre.
_BINS_PER_BANDWIDTH = 48

# Each tissue's histogram has at most 5,121 bins, and the bins containing its quartiles hold about 1% of its rows.
_HISTOGRAM_BIN_WIDTH = 1 / 256

# A theta sketch of 2**14 hashes is exact up to that cardinality and has a standard error of 0.8% above it.
_SKETCH_BITS = 14

_TISSUES_PER_WORD = 63


def compute_tissue_totals(fact_qtl: DataFrame) -> DataFrame:
    """Compute `n_rows`, distinct `n_genes` and `min_pvalue` per tissue."""
    return fact_qtl.groupBy("tissue_id").agg(
        count("*").alias("n_rows"),
        count_distinct("gene_id").alias("n_genes"),
        F.min("pvalue").alias("min_pvalue"),
    )


def compute_gene_extents(fact_qtl: DataFrame) -> DataFrame:
    """Compute the association count, position range and minimum p-value per gene and chromosome."""
    return fact_qtl.groupBy("gene_id", "chromosome").agg(
        count("*").alias("n_rows"),
        F.min("build_37_pos").alias("min_pos"),
        F.max("build_37_pos").alias("max_pos"),
        F.min("pvalue").alias("min_pvalue"),
    )


def get_top_qtls_per_batch(
    fact_qtl: DataFrame, dim_gene: DataFrame, n: int = 5
) -> DataFrame:
    """Return the `n` most significant associations per source and tissue. Unknown genes have a null symbol.

    A batch's `n`-th smallest per-chromosome minimum p-value is an upper bound, used to prune rows before sorting.
    """
    valid_qtls = fact_qtl.filter("pvalue IS NOT NULL")
    sort_columns = ["pvalue", *SITE_KEY, "gene_id"]
    top_chromosomes = top_n_per_group(
        get_min_pvalues(valid_qtls, [*BATCH_KEYS, "chromosome"]),
        BATCH_KEYS,
        ["pvalue"],
        n,
        "place",
    )
    bounds = top_chromosomes.filter(col("place") == n).select(
        *BATCH_KEYS, col("pvalue").alias("bound")
    )
    candidates = balanced_join(
        valid_qtls, materialize_for_broadcast(bounds), BATCH_KEYS, "left"
    ).filter("bound IS NULL OR pvalue <= bound")
    top_qtls = top_n_per_group(candidates, BATCH_KEYS, sort_columns, n, "row_no")
    qtls_with_symbol = top_qtls.join(
        dim_gene.select("gene_id", "gene_symbol"), "gene_id", "left"
    )
    return qtls_with_symbol.select(*BATCH_KEYS, "row_no", *sort_columns, "gene_symbol")


def estimate_batch_cardinality(fact_qtl: DataFrame) -> DataFrame:
    """Return the exact `n_rows` and approximate distinct gene, variant and gene-variant counts per source and tissue.

    The estimates use theta sketches, which retain the smallest hashes and are unaffected by duplicates or row order.
    """

    def approx_distinct(*column_names: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*column_names), _SKETCH_BITS)
        )

    return fact_qtl.groupBy(*BATCH_KEYS).agg(
        count("*").alias("n_rows"),
        approx_distinct("gene_id").alias("n_genes"),
        approx_distinct(*SITE_KEY).alias("n_variants"),
        approx_distinct("gene_id", *SITE_KEY).alias("n_pairs"),
    )


def estimate_tissue_densities(
    fact_qtl: DataFrame, num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate the density of association strength per tissue from 0 to 20, to within 1% of the maximum density."""
    valid_qtls = fact_qtl.filter("pvalue BETWEEN 0 AND 1")
    values = valid_qtls.select(
        "tissue_id", association(col("pvalue")).alias("value"), lit(1).alias("copies")
    )
    grid_bounds = {"grid_low": lit(0.0), "grid_high": lit(MAX_ASSOCIATION_STRENGTH)}
    curves = materialize(
        bandwidths_by_histogram(
            values, ["tissue_id"], _HISTOGRAM_BIN_WIDTH
        ).withColumns(grid_bounds)
    )
    densities = kernel_density(
        values, ["tissue_id"], curves, num_points, _BINS_PER_BANDWIDTH
    )
    return grid_points(densities).select(
        "tissue_id", "grid_no", "x", "n", "bandwidth", "density"
    )


def compute_tissue_overlap(
    fact_qtl: DataFrame, dim_tissue: DataFrame, cutoff: float = STRONG_CUTOFF
) -> DataFrame:
    """Compute individual and shared counts for each pair of tissues with significant gene-variant associations.

    Each association's tissues are encoded as a bitmask, and identical bitmasks are aggregated. Summing the bitmasks
    that contain a tissue gives its overlap with all other tissues at once, avoiding a self-join of the associations.
    """
    # The tissue dimension is small and fixed, so it is safe to collect and give each tissue a bit and a column.
    tissue_ids = sorted(
        row.tissue_id for row in dim_tissue.select("tissue_id").collect()
    )
    if not tissue_ids:
        return create_empty_df(fact_qtl.sparkSession, TISSUE_OVERLAP_SCHEMA)
    tissues_by_word = {
        f"word_{index}": list(ids)
        for index, ids in enumerate(batched(tissue_ids, _TISSUES_PER_WORD))
    }
    bit_exprs = {
        tissue_id: f"getbit({word}, {bit})"
        for word, ids in tissues_by_word.items()
        for bit, tissue_id in enumerate(ids)
    }

    def encode_tissue_bit(ids: list[int]) -> Column:
        cases = " ".join(
            f"WHEN {tissue_id} THEN {1 << bit}L" for bit, tissue_id in enumerate(ids)
        )
        return expr(f"CASE tissue_id {cases} ELSE 0 END")

    bitmask_counts = (
        filter_significant(fact_qtl, cutoff)
        .groupBy("gene_id", *SITE_KEY)
        .agg(
            *(
                bit_or(encode_tissue_bit(ids)).alias(word)
                for word, ids in tissues_by_word.items()
            )
        )
        .groupBy(*tissues_by_word)
        .count()
    )
    tissues_in_bitmask = array_compact(
        array(
            *(
                expr(f"if({bit} = 1, {tissue_id}L, NULL)")
                for tissue_id, bit in bit_exprs.items()
            )
        )
    )
    overlaps = materialize(
        bitmask_counts.withColumn("tissue_a", explode(tissues_in_bitmask))
        .groupBy("tissue_a")
        .agg(
            *(
                expr(f"sum({bit} * count) AS `{tissue_id}`")
                for tissue_id, bit in bit_exprs.items()
            )
        )
        .unpivot("tissue_a", None, "tissue_b", "n_shared")
        .withColumn("tissue_b", col("tissue_b").cast("long"))
    )
    tissue_totals = overlaps.filter("tissue_a = tissue_b")
    return (
        overlaps.filter("tissue_a < tissue_b")
        .join(
            tissue_totals.select("tissue_a", col("n_shared").alias("n_a")), "tissue_a"
        )
        .join(
            tissue_totals.select("tissue_b", col("n_shared").alias("n_b")), "tissue_b"
        )
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
        .select(*TISSUE_OVERLAP_SCHEMA.names)
    )


def compute_release_agreement(
    fact_qtl: DataFrame, first_source_id: int = 1, second_source_id: int = 2
) -> DataFrame:
    """Count significant tests per tissue that are unique to each release, present in both, and concordant in sign.

    If a release has multiple rows for a test, the effect size comes from the row with the smallest p-value.
    """
    sort_key = struct("pvalue", col("beta").isNull().alias("no_beta"), "beta")
    tests = (
        filter_significant(
            fact_qtl.filter(col("source_id").isin(first_source_id, second_source_id))
        )
        .groupBy("tissue_id", "gene_id", *SITE_KEY, "a1", "a2")
        .agg(
            F.min(when(col("source_id") == first_source_id, sort_key)).alias("first"),
            F.min(when(col("source_id") == second_source_id, sort_key)).alias("second"),
        )
    )
    in_first = col("first").isNotNull()
    in_second = col("second").isNotNull()
    return tests.groupBy("tissue_id").agg(
        count_if(~in_second).alias("n_only_first"),
        count_if(~in_first).alias("n_only_second"),
        count_if(in_first & in_second).alias("n_both"),
        count_if(signum("first.beta") * signum("second.beta") > 0).alias("n_same_sign"),
    )


def compute_distance_profile(fact_qtl: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Compute association counts and mean strength per tissue, binned by distance from variant to gene midpoint."""
    bin_index = floor(
        F.abs(col("build_37_pos") - col("gene_midpoint")) / DISTANCE_BIN_WIDTH
    )
    same_chromosome = col("chromosome") == col("gene_chromosome")
    distance_bin = when(
        same_chromosome, least(bin_index, lit(LONG_RANGE_BIN))
    ).otherwise(OTHER_CHROMOSOME_BIN)
    return (
        with_gene_location(fact_qtl.filter("pvalue BETWEEN 0 AND 1"), dim_gene)
        .groupBy("tissue_id", distance_bin.cast("int").alias("distance_bin"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("pvalue") < STRONG_CUTOFF).alias("n_strong"),
            avg(association(col("pvalue"))).alias("mean_association"),
        )
    )


def compare_pvalues_to_null(
    raw: DataFrame, cutoffs: Sequence[float] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compare significant test counts to those expected under the null, per unfiltered file and cutoff `level`."""

    def build_level_stats(level: int, cutoff: float) -> Column:
        return struct(
            lit(level).alias("level"),
            count("*").alias("n_tests"),
            count_if(col("pvalue") < cutoff).alias("n_observed"),
            (count("*") * cutoff).alias("n_expected"),
        )

    return (
        raw.filter("pvalue BETWEEN 0 AND 1")
        .groupBy("file_name")
        .agg(
            array(
                *(
                    build_level_stats(level, cutoff)
                    for level, cutoff in enumerate(cutoffs, 1)
                )
            ).alias("levels")
        )
        .select("file_name", inline("levels"))
        .withColumn("excess", col("n_observed") / col("n_expected"))
    )
