"""Match input files and samples to tissues. Unresolved matches are reported rather than guessed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from locuslake.functions.identifiers import (
    FILE_KEY_LENGTH,
    QTL_FILE_MARKER,
    file_key,
    substrings,
    tissue_stub,
)
from locuslake.functions.text import lookup_in_mapping, null_to_empty


def match_files(
    files: DataFrame, dim_tissue: DataFrame, overrides: Mapping[str, int] | None = None
) -> DataFrame:
    """Return `file_key`, `n_matches`, `status` and, if loadable, `tissue_id` for each distinct `file_name`.

    A file matches a tissue whose stub contains its key. Stubs are short, so exploding their substrings turns that check
    into an equi-join. The status is ignored, override, matched, unmatched or ambiguous.
    """
    tissue_keys = dim_tissue.select(
        explode(substrings(tissue_stub(col("smtsd")), FILE_KEY_LENGTH)).alias(
            "file_key"
        ),
        "tissue_id",
    )
    matches = tissue_keys.groupBy("file_key").agg(
        count("*").cast("int").alias("n"), F.min("tissue_id").alias("first_id")
    )

    file_name = col("file_name")
    n_matches = col("n")
    is_qtl_file = file_name.contains(QTL_FILE_MARKER)
    override = lookup_in_mapping(file_name, overrides or {})
    status = (
        when(~is_qtl_file, "ignored")
        .when(override.isNotNull(), "override")
        .when(n_matches == 1, "matched")
        .when(n_matches > 1, "ambiguous")
        .otherwise("unmatched")
    )
    keyed_files = (
        files.select("file_name")
        .distinct()
        .withColumn("file_key", when(is_qtl_file, file_key(file_name)))
    )
    return keyed_files.join(matches, "file_key", "left").select(
        "file_name",
        "file_key",
        when(is_qtl_file, coalesce(n_matches, lit(0))).alias("n_matches"),
        status.alias("status"),
        when(
            is_qtl_file, coalesce(override, when(n_matches == 1, col("first_id")))
        ).alias("tissue_id"),
    )


def match_samples(
    samples: DataFrame, metadata: DataFrame, dim_tissue: DataFrame
) -> DataFrame:
    """Return the `status` (matched, no_attributes or no_tissue) and lowest matching `tissue_id` per `sample_id`.

    Metadata with a detailed name must match on both names. Otherwise, any tissue with the same broad name matches.
    """
    detailed_or_wildcard = explode(array("smtsd", lit(""))).alias("smtsd")
    sample_tissues = (
        metadata.withColumn("smtsd", null_to_empty(col("smtsd")))
        .join(
            dim_tissue.select("smts", detailed_or_wildcard, "tissue_id"),
            ["smts", "smtsd"],
            "left",
        )
        .groupBy("sample_id")
        .agg(F.min("tissue_id").alias("tissue_id"))
    )
    return _with_status(samples, sample_tissues)


def get_unmatched_samples(sample_matches: DataFrame) -> DataFrame:
    """Return the samples that were not matched to a tissue."""
    return sample_matches.filter(col("tissue_id").isNull()).select(
        "sample_id", "status"
    )


def remap_samples(
    samples: DataFrame,
    metadata: DataFrame,
    tissue_ids: Mapping[str, int],
    default: int | None = None,
) -> DataFrame:
    """Match samples like `match_samples`, but using an explicit mapping from detailed name to tissue id."""
    mapped_id = coalesce(
        lookup_in_mapping(col("smtsd"), tissue_ids), lit(default)
    ).cast("long")
    return _with_status(
        samples, metadata.groupBy("sample_id").agg(F.min(mapped_id).alias("tissue_id"))
    )


def _with_status(samples: DataFrame, sample_tissues: DataFrame) -> DataFrame:
    statuses = sample_tissues.withColumn(
        "status", when(col("tissue_id").isNull(), "no_tissue").otherwise("matched")
    )
    joined = samples.select("sample_id").join(statuses, "sample_id", "left")
    return joined.select(
        "sample_id",
        coalesce("status", lit("no_attributes")).alias("status"),
        "tissue_id",
    )
