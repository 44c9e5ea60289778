"""The data source dimension: one row per data release, referenced by every fact row for lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from locuslake.operators.ranking import assign_surrogate_keys
from locuslake.sources.literals import create_single_row_df
from locuslake.sources.table import Table

FIRST_SOURCE_ID = 1


def register_source(
    dim_data_source: Table, name: str, description: str | None = None
) -> int:
    """Return a release's source ID, registering it under the next available ID if it is new."""
    existing_id = F.min(when(col("source_name") == name, col("source_id")))
    source_id, max_id = (
        dim_data_source.read().agg(existing_id, F.max("source_id")).first()
    )
    if source_id is None:
        source_id = (max_id or 0) + 1
        source_df = create_single_row_df(
            dim_data_source.spark,
            source_id=source_id,
            source_name=name,
            source_description=description,
        )
        dim_data_source.append(source_df)
    return source_id


def register_named_sources(
    dim_data_source: Table, df: DataFrame, description: str | None = None
) -> None:
    """Register every `source_name` in `df` that is not yet in the dimension."""
    existing_df = dim_data_source.read()
    new_names_df = (
        df.select("source_name")
        .dropna()
        .distinct()
        .join(existing_df, "source_name", "left_anti")
    )
    new_sources_df = assign_surrogate_keys(
        new_names_df, existing_df, "source_id", ["source_name"]
    )
    dim_data_source.append(
        new_sources_df.withColumn("source_description", lit(description))
    )
