"""Split the search log into three request tables. Lookups process a whole request table in one fact table scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

BOUNDS = ("start_pos", "end_pos")


def get_gene_terms(searches: DataFrame) -> DataFrame:
    """Return the distinct searched gene symbols, upper-cased, as `term`."""
    return (
        searches.filter("kind = 'gene'")
        .select(upper("term").alias("term"))
        .dropna()
        .distinct()
    )


def get_rsid_searches(searches: DataFrame) -> DataFrame:
    """Return the `search_id` and `rsid` of every variant search."""
    return searches.filter("kind = 'rsid'").select(
        "search_id", col("term").alias("rsid")
    )


def rsids(searches: DataFrame) -> DataFrame:
    """Return the distinct searched variants as `rsid`."""
    return get_rsid_searches(searches).select("rsid").dropna().distinct()


def regions(searches: DataFrame) -> DataFrame:
    """Return the searched regions, dropping those with missing or reversed coordinates. Bounds are inclusive."""
    valid_regions = searches.filter(
        "kind = 'region' AND chromosome IS NOT NULL AND start_pos <= end_pos"
    )
    return valid_regions.select(
        "search_id", "study", "chromosome", *BOUNDS, "threshold", "min_mb", "max_mb"
    )
