"""Parse user-uploaded GWAS files from numbered lines. The delimiter and column order vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    nullif,
    size,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from locuslake.functions.evidence import valid_pvalue
from locuslake.functions.genome import strip_chr
from locuslake.functions.identifiers import POSITION_DIGITS
from locuslake.functions.text import is_digits, to_number
from locuslake.operators.joins import balanced_join

# Required header columns, the rsID column that can replace CHR and POS, and delimiters in priority order.
REQUIRED_COLUMNS = ["CHR", "POS", "P"]
RSID_COLUMN = "SNP"
DELIMITERS = ["\t", ",", ";"]
FALLBACK_DELIMITER = " "

# Reject reasons in priority order. A line gets the first one that applies.
LINE_REJECT_REASONS = [
    "wrong_field_count",
    "bad_chromosome",
    "bad_position",
    "bad_pvalue",
]


def detect_upload_layouts(lines: DataFrame, accept_rsids: bool = False) -> DataFrame:
    """Detect each file's `delimiter`, header `names`, required column indices (`places`) and `missing_columns`.

    With `accept_rsids`, a file that lacks coordinates but has SNP and P columns reports no missing columns, and
    `rsid_place` holds the index of its SNP column.
    """
    header = col("line")
    delimiter = coalesce(
        *(when(header.contains(sep), sep) for sep in DELIMITERS),
        lit(FALLBACK_DELIMITER)
    )
    headers = lines.filter("line_no = 1").select(
        "file_name",
        delimiter.alias("delimiter"),
        split(header, delimiter).alias("names"),
    )
    upper_names = transform("names", lambda name: upper(name))
    required_indices = [
        (array_position(upper_names, name) - 1).cast("int") for name in REQUIRED_COLUMNS
    ]
    missing = array_except(lit(REQUIRED_COLUMNS), upper_names)
    rsid_column_no = array_position(upper_names, RSID_COLUMN)
    uses_rsids = (
        lit(accept_rsids)
        & (rsid_column_no > 0)
        & (size(missing) > 0)
        & ~array_contains(missing, "P")
    )
    return headers.withColumns(
        {
            "places": array(*required_indices),
            "rsid_place": when(uses_rsids, (rsid_column_no - 1).cast("int")),
            "missing_columns": when(uses_rsids, array()).otherwise(missing),
        }
    )


def parse_uploads(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the data lines of files with a valid layout into typed columns, `extras` and any `reject_reason`.

    For files accepted by rsID, `snp` is populated and coordinates are not required.
    """
    valid_layouts = layouts.filter(size("missing_columns") == 0)
    data_lines = balanced_join(lines.filter("line_no > 1"), valid_layouts, "file_name")
    data_lines = data_lines.withColumn("fields", split("line", col("delimiter")))

    chromosome, position, pvalue = (
        get("fields", col("places")[index]) for index in range(len(REQUIRED_COLUMNS))
    )
    typed_df = data_lines.withColumns(
        {
            "chromosome": nullif(strip_chr(chromosome), lit("")),
            "build_37_pos": when(
                is_digits(position, POSITION_DIGITS), position.cast("long")
            ),
            "pvalue": valid_pvalue(to_number(pvalue)),
        }
    )
    coordinate_failures = [
        isnull("rsid_place") & isnull(name) for name in ("chromosome", "build_37_pos")
    ]
    failures = [size("fields") != size("names"), *coordinate_failures, isnull("pvalue")]
    reject_reason = coalesce(
        *(
            when(failure, reason)
            for failure, reason in zip(failures, LINE_REJECT_REASONS, strict=True)
        )
    )
    return typed_df.select(
        "file_name",
        "line_no",
        "line",
        "chromosome",
        "build_37_pos",
        "pvalue",
        get("fields", col("rsid_place")).alias("snp"),
        _format_extra_fields().alias("extras"),
        reject_reason.alias("reject_reason"),
    )


def _format_extra_fields() -> Column:
    """Format the optional fields as an array of 'name=value' strings."""
    pairs = zip_with(
        "names", "fields", lambda name, field: concat(name, lit("="), field)
    )
    return F.filter(pairs, lambda _, index: ~array_contains("places", index))
