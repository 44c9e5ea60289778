"""Parse wide gene-by-sample expression matrices (GCT) from numbered lines.

A matrix has thousands of columns and the sample order varies by file. Each line is therefore split into an
array rather than into columns, and joined to its file's header before it is exploded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    split,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from locuslake.functions.text import (
    NUMBER_PATTERN,
    fingerprint,
    null_to_empty,
    to_number,
)
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast, ensure_min_parallelism

HEADER_START = "Name\t"
FIRST_SAMPLE_COLUMN = 3


class ExpressionMatrices:
    """Parser for expression matrices. Skips any lines before a file's header, and files without a header."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines
        headers = (
            lines.filter(col("line").startswith(HEADER_START))
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("header_no"),
                min_by("line", "line_no").alias("header"),
            )
        )
        self._headers = materialize_for_broadcast(headers)

    def sample_columns(self) -> DataFrame:
        """Return the `file_name`, `column_no` and `sample_id` of each sample column."""
        fields = self._headers.select(
            "file_name", posexplode(split("header", "\t")).alias("index", "sample_id")
        )
        numbered_fields = fields.select(
            "file_name", (col("index") + 1).alias("column_no"), "sample_id"
        )
        return numbered_fields.filter(col("column_no") >= FIRST_SAMPLE_COLUMN)

    def samples(self) -> DataFrame:
        """Return the distinct `sample_id` values."""
        return self.sample_columns().select("sample_id").distinct()

    def gene_lines(self) -> DataFrame:
        """Return the data lines with their raw `ensembl_id` and `gene_symbol`."""
        joined_df = balanced_join(
            self._lines.filter(col("line") != ""),
            self._headers.drop("header"),
            "file_name",
        )
        return joined_df.filter(col("line_no") > col("header_no")).select(
            "file_name",
            "line_no",
            "line",
            _extract_id_field(0).alias("ensembl_id"),
            _extract_id_field(1).alias("gene_symbol"),
        )

    def flawed_lines(self) -> DataFrame:
        """Return data lines with fewer fields than their header or a non-numeric cell, without splitting them."""
        header_tab_counts = self._headers.select(
            "file_name", _tabs(col("header")).alias("_tabs")
        )
        cells = substring(
            "line",
            length(substring_index("line", "\t", FIRST_SAMPLE_COLUMN - 1)) + 1,
            2**31 - 1,
        )
        is_malformed = (_tabs(col("line")) < col("_tabs")) | cells.rlike(
            rf"\t(?!{NUMBER_PATTERN}(?:\t|\z))"
        )
        return (
            balanced_join(self.gene_lines(), header_tab_counts, "file_name")
            .filter(is_malformed)
            .drop("_tabs")
        )

    def fingerprints(self) -> DataFrame:
        """Compute a content `fingerprint` for each `file_name`."""
        return self._lines.groupBy("file_name").agg(
            fingerprint(xxhash64("line_no", "line")).alias("fingerprint")
        )

    def genes(self) -> DataFrame:
        """Return the `matrix_id` and `gene_symbol` of each data line. A missing symbol becomes an empty string."""
        return self.gene_lines().select(
            col("ensembl_id").alias("matrix_id"),
            null_to_empty(col("gene_symbol")).alias("gene_symbol"),
        )

    def cells(
        self, sample_columns: DataFrame, gene_lines: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per data line and selected column, with the raw `cell` text (null if the line is too short).

        `sample_columns` and `gene_lines` are any subsets of the output of the methods with those names. Extra
        columns on either input are passed through, which avoids a join at cell level.
        """
        lines = self.gene_lines() if gene_lines is None else gene_lines
        sample_struct = struct(
            *(name for name in sample_columns.columns if name != "file_name")
        )
        # Each collected list is bounded by the number of columns in one header.
        columns_by_file = materialize_for_broadcast(
            sample_columns.groupBy("file_name").agg(
                collect_list(sample_struct).alias("_columns")
            )
        )
        lines = ensure_min_parallelism(
            lines, ["file_name", "line_no"], sized_like=self._lines
        )
        split_df = (
            balanced_join(lines, columns_by_file, "file_name")
            .withColumn("_fields", split("line", "\t"))
            .drop("line")
        )
        exploded_df = split_df.select("*", inline("_columns"))
        return exploded_df.withColumn(
            "cell", get("_fields", col("column_no") - 1)
        ).drop("_fields", "_columns")

    def unpivot(self) -> DataFrame:
        """Unpivot to long format: one row per data line and sample, with a null `rpkm` for non-numeric cells."""
        return self.cells(self.sample_columns()).select(
            "file_name",
            "line_no",
            "column_no",
            "sample_id",
            "ensembl_id",
            "gene_symbol",
            to_number(col("cell")).alias("rpkm"),
        )


def _tabs(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit("\t")))


def _extract_id_field(index: int) -> Column:
    """Extract one of the two leading identifier fields without splitting the rest of the line."""
    return get(
        split(substring_index("line", "\t", FIRST_SAMPLE_COLUMN - 1), "\t"), index
    )
