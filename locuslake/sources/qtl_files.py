"""Read and write per-tissue association files: TSV with one header line and five positional columns.

Each is either a plain file or, if written by Spark, a partition directory `file_name=<name>` whose part files
each have a header.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    substring_index,
    unix_millis,
    upper,
    when,
)

from locuslake import schemas
from locuslake.sources.folders import (
    exists,
    escape_glob,
    glob_relative_paths,
    percent_decode,
)
from locuslake.sources.literals import create_empty_df

# Markers for a missing statistic, in addition to an empty field or NaN.
NULL_MARKERS = ["NA", "N/A", "NULL", "."]

_PARTITION_PREFIX = "file_name="
_COLUMNS = ["file_name", *schemas.QTL_FILE.names]
_UNQUOTED_TSV = {
    "sep": "\t",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# All fields are read as strings, so the reader only flags a record as corrupt if its field count is wrong.
_RAW_TEXT_SCHEMA = schemas.columns(
    **dict.fromkeys([*schemas.QTL_FILE.names, "misshapen"], schemas.TEXT)
)
_READ_OPTIONS = dict(
    _UNQUOTED_TSV,
    recursiveFileLookup=True,
    columnNameOfCorruptRecord="misshapen",
    columnPruning=False,
)


def list_qtl_files(
    spark: SparkSession, directory: str, hidden: bool = False
) -> dict[str, str]:
    """Map file names to paths in a delivery directory. With `hidden`, list the files that Spark ignores instead."""
    if not exists(spark, directory):
        raise FileNotFoundError(f"{directory} does not exist")
    entries = glob_relative_paths(spark, directory, "[_.]*" if hidden else "[^_.]*")
    return {_parse_file_name(entry): f"{directory}/{entry}" for entry in entries}


def read_qtl_lines(
    spark: SparkSession, paths: Collection[str], header: bool = True
) -> DataFrame:
    """Read the non-blank data lines of the given files into the `schemas.QTL_LINES` schema.

    A line is malformed if it does not have five fields, or if its p-value is neither numeric nor marked as missing.
    Malformed lines have a `line_fault` and the raw `line`, and no statistics. Other non-numeric statistics become null.
    """
    if not paths:
        return create_empty_df(spark, schemas.QTL_LINES)
    return _parse_qtl_fields(
        spark.read.options(**_READ_OPTIONS, header=header).csv(
            [escape_glob(path) for path in paths], _RAW_TEXT_SCHEMA
        )
    )


def read_qtl_files(
    spark: SparkSession, paths: Collection[str], header: bool = True
) -> DataFrame:
    """Read the same lines as `read_qtl_lines`, keeping only `file_name` and the five data columns."""
    return read_qtl_lines(spark, paths, header).select(*_COLUMNS)


def stream_qtl_files(
    spark: SparkSession, directory: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream parsed lines from files as they arrive in a directory."""
    reader = spark.readStream.options(**_READ_OPTIONS, header=True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _parse_qtl_fields(reader.csv(directory, _RAW_TEXT_SCHEMA))


def to_qtl_lines(raw_df: DataFrame) -> DataFrame:
    """Conform raw rows from any source to `schemas.QTL_LINES`, filling missing text-file columns with nulls."""
    missing_fields = [
        field for field in schemas.QTL_LINES if field.name not in raw_df.columns
    ]
    null_cols = {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    return raw_df.withColumns(null_cols).select(*schemas.QTL_LINES.names)


def write_qtl_files(df: DataFrame, directory: str) -> None:
    """Write rows to a new directory as TSV, partitioned by `file_name`."""
    writer = df.select(*_COLUMNS).write.options(
        **_UNQUOTED_TSV, header=True, emptyValue=""
    )
    writer.partitionBy("file_name").csv(directory)


def _parse_file_name(entry: str) -> str:
    return (
        unquote(entry.removeprefix(_PARTITION_PREFIX))
        if entry.startswith(_PARTITION_PREFIX)
        else entry
    )


def _parse_qtl_fields(raw_df: DataFrame) -> DataFrame:
    is_well_formed = isnull("misshapen")
    raw_pvalue = col("pvalue")
    is_invalid_pvalue = raw_pvalue.try_cast("double").isNull() & ~upper(
        raw_pvalue
    ).isin(NULL_MARKERS)
    parse_error = when(~is_well_formed, "wrong_field_count").when(
        is_invalid_pvalue, "bad_pvalue"
    )
    rebuilt_line = concat_ws(
        "\t", *(coalesce(name, lit("")) for name in schemas.QTL_FILE.names)
    )
    typed_cols = {
        field.name: when(is_well_formed, col(field.name).try_cast(field.dataType))
        for field in schemas.QTL_FILE
    }
    error_cols = {
        "line_fault": parse_error,
        "line": when(parse_error.isNotNull(), coalesce("misshapen", rebuilt_line)),
    }
    return (
        _with_file_metadata(raw_df)
        .withColumns(typed_cols | error_cols)
        .select(*schemas.QTL_LINES.names)
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the decoded `file_name` and `modified_at` from the file metadata.

    Partition directory names are decoded twice, as they are escaped as a partition value and again as part of a URI.
    """
    parent = col("parent")
    file_name = col("file_name")
    is_partitioned = parent.startswith(_PARTITION_PREFIX)
    encoded_name = when(is_partitioned, substring_index(parent, "=", -1)).otherwise(
        col("_metadata.file_name")
    )
    return (
        df.withColumn(
            "parent",
            substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1),
        )
        .withColumns(
            {
                "file_name": encoded_name,
                "modified_at": unix_millis("_metadata.file_modification_time"),
            }
        )
        .withColumn("file_name", percent_decode(file_name))
        .withColumn(
            "file_name",
            when(is_partitioned, percent_decode(file_name)).otherwise(file_name),
        )
    )
