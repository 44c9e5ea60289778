"""Build small DataFrames from literals. Unlike `createDataFrame`, these start no Python worker and have a known size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame with one column per keyword argument."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def create_single_column_df(
    spark: SparkSession, name: str, data_type: DataType, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame with one row per value."""
    return create_single_row_df(
        spark, values=lit(list(values)).cast(ArrayType(data_type))
    ).select(explode("values").alias(name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_single_row_df(
        spark, **{field.name: lit(None).cast(field.dataType) for field in schema}
    ).limit(0)
