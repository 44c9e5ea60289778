"""Find annotated genes that overlap a region or the span of a plot's points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from locuslake.functions.genome import chromosome_number
from locuslake.operators.intervals import join_overlapping_intervals
from locuslake.plans.annotation import filter_biotype
from locuslake.plans.requests import BOUNDS
from locuslake.scratch import materialize

SPAN_BOUNDS = ("span_start", "span_end")
GENE_BOUNDS = ("start_position", "end_position")
TRACK_COLUMNS = ["ensembl_gene_id", "external_gene_name", *GENE_BOUNDS]


def compute_position_spans(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the min and max position per key as `span_start` and `span_end`. `keys` must include the chromosome."""
    bounds = F.min("build_37_pos").alias("span_start"), F.max("build_37_pos").alias(
        "span_end"
    )
    return materialize(points.groupBy(*keys).agg(*bounds))


def find_coding_genes_in_spans(spans: DataFrame, annotation: DataFrame) -> DataFrame:
    """Return one row per span and overlapping protein-coding gene."""
    genes = _select_located_genes(filter_biotype(annotation), TRACK_COLUMNS)
    return join_overlapping_intervals(spans, SPAN_BOUNDS, genes, GENE_BOUNDS).select(
        *spans.columns, *TRACK_COLUMNS
    )


def find_genes_in_regions(regions: DataFrame, annotation: DataFrame) -> DataFrame:
    """Return one row per `search_id` and gene overlapping its region, regardless of biotype."""
    columns = [*TRACK_COLUMNS, "gene_biotype"]
    spans = regions.select("search_id", "chromosome", *BOUNDS)
    return join_overlapping_intervals(
        spans, BOUNDS, _select_located_genes(annotation, columns), GENE_BOUNDS
    ).select("search_id", *columns)


def _select_located_genes(annotation: DataFrame, columns: Sequence[str]) -> DataFrame:
    genes = annotation.select(
        chromosome_number(col("chromosome_name")).alias("chromosome"), *columns
    )
    return genes.filter("chromosome IS NOT NULL").distinct()
