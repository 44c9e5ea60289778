"""The tissue dimension: one row per pair of broad (`smts`) and detailed (`smtsd`) name in the sample metadata."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from locuslake import schemas
from locuslake.functions.text import lookup_in_mapping, null_to_empty
from locuslake.operators.ranking import assign_surrogate_keys
from locuslake.sources.delimited import read_csv, write_csv
from locuslake.sources.table import Table

NATURAL_KEY = ["smts", "smtsd"]

# Maps detailed name to broad name for tissues whose broad name is unreliable in the metadata.
BROAD_NAME_OVERRIDES = {
    "Stomach": "Stomach",
    "Esophagus - Mucosa": "Esophagus",
    "Skin - Sun Exposed (Lower leg)": "Skin",
}


def sample_metadata(attributes: DataFrame) -> DataFrame:
    """Select the sample attributes that the warehouse uses: `sample_id`, `smts` and `smtsd`."""
    return attributes.select(col("sampid").alias("sample_id"), *NATURAL_KEY)


def stage_sample_metadata(attributes: DataFrame, path: str) -> DataFrame:
    """Write the sample metadata as quoted CSV for curators to review, and read it back."""
    write_csv(sample_metadata(attributes), path)
    return read_csv(attributes.sparkSession, path, schemas.SAMPLE_METADATA)


def get_distinct_tissues(df: DataFrame) -> DataFrame:
    """Return the distinct (`smts`, `smtsd`) pairs, replacing nulls with empty strings."""
    return df.select(
        *(null_to_empty(col(name)).alias(name) for name in NATURAL_KEY)
    ).distinct()


def patch_tissues(
    tissues: DataFrame, overrides: Mapping[str, str] = BROAD_NAME_OVERRIDES
) -> DataFrame:
    """Overwrite the broad name of each detailed tissue in `overrides`, even if it is already set."""
    return tissues.withColumn(
        "smts", coalesce(lookup_in_mapping(col("smtsd"), overrides), "smts")
    )


def drop_tissues(
    dim_tissue: DataFrame, tissue_ids: Collection[int] | None = None
) -> DataFrame:
    """Drop the given tissues or, by default, deduplicate on the natural key, keeping the lowest id."""
    if tissue_ids is not None:
        return dim_tissue.filter(~col("tissue_id").isin(list(tissue_ids)))
    return (
        dim_tissue.groupBy(*NATURAL_KEY)
        .agg(F.min("tissue_id").alias("tissue_id"))
        .select(*schemas.DIM_TISSUE.names)
    )


def add_tissues(
    dim_tissue: Table,
    metadata: DataFrame,
    overrides: Mapping[str, str] = BROAD_NAME_OVERRIDES,
) -> DataFrame:
    """Apply `overrides`, then append and return the tissues missing from the dimension. Existing rows never change.

    New ids are assigned in order of detailed name, then broad name.
    """
    existing = dim_tissue.read()
    new_tissues = get_distinct_tissues(patch_tissues(metadata, overrides)).join(
        get_distinct_tissues(existing), NATURAL_KEY, "left_anti"
    )
    added = assign_surrogate_keys(new_tissues, existing, "tissue_id", ["smtsd", "smts"])
    dim_tissue.append(added)
    return added
