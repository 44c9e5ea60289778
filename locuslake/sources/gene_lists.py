"""Parse curated gene lists from numbered lines. The format is quoted CSV with a header and six positional columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, when

from locuslake import schemas
from locuslake.functions.identifiers import CHROMOSOME_DIGITS, POSITION_DIGITS
from locuslake.functions.text import is_digits
from locuslake.sources.delimited import QUOTED_CSV

# Null markers used by curators, whether quoted or unquoted.
MISSING_VALUES = ["", "NA"]


def parse_gene_lists(lines: DataFrame) -> DataFrame:
    """Return one row per data line, with the raw line and either the typed gene columns or a `reject_reason`."""
    raw_schema = ", ".join(
        f"{name} string" for name in [*schemas.GENE_LIST.names, "misshapen"]
    )
    options = {**QUOTED_CSV, "columnNameOfCorruptRecord": "misshapen"}
    parsed_df = lines.filter("line_no > 1").withColumn(
        "fields", from_csv("line", raw_schema, options)
    )

    raw_values = {name: col("fields")[name] for name in schemas.GENE_LIST.names}
    values = {
        name: when(~field.isin(MISSING_VALUES), field)
        for name, field in raw_values.items()
    }
    has_positions = is_digits(values["start_pos"], POSITION_DIGITS) & is_digits(
        values["end_pos"], POSITION_DIGITS
    )
    reject_reason = (
        when(
            col("fields.misshapen").isNotNull() | (col("line") == ""),
            "wrong_field_count",
        )
        .when(values["ensembl_id"].isNull() | values["gene_symbol"].isNull(), "unnamed")
        .when(~is_digits(values["chromosome"], CHROMOSOME_DIGITS), "bad_chromosome")
        .when(~has_positions, "bad_position")
    )
    is_valid = col("reject_reason").isNull()
    typed_cols = [
        when(is_valid, values[field.name].cast(field.dataType)).alias(field.name)
        for field in schemas.GENE_LIST
    ]
    return parsed_df.withColumn("reject_reason", reject_reason).select(
        "file_name", "line_no", "line", *typed_cols, "reject_reason"
    )
