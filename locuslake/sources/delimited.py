"""Quoted CSV I/O for staging files, exports and the sample attribute file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType, StructType

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
QUOTED_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Write quoted CSV with a header to a new directory, partitioned by the `split_by` columns."""
    writer = df.write.options(**QUOTED_CSV).partitionBy(*split_by)
    writer.csv(path, header=True, quoteAll=True, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read quoted CSV with a header, matching columns to `schema` by position. Empty strings are read as null."""
    df = spark.read.options(**QUOTED_CSV).csv(path, schema, header=True, multiLine=True)
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: nullif(name, lit("")) for name in string_columns}
    ).select(*schema.names)


def read_sample_attributes(
    spark: SparkSession, path: str, delimiter: str = "\t"
) -> DataFrame:
    """Read `sampid`, `smts` and `smtsd` by case-insensitive header name, ignoring any other columns.

    An unquoted empty field is read as null, while a quoted empty field is read as an empty string.
    """
    df = spark.read.options(**QUOTED_CSV).csv(
        path, sep=delimiter, header=True, multiLine=True, nullValue="\0"
    )
    return df.toDF(*(name.lower() for name in df.columns)).select(
        "sampid", "smts", "smtsd"
    )
