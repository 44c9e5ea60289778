"""Strict numeric parsing and small lookups for raw text columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Decimal or scientific notation with no extra characters. A plain cast would also accept 'NaN', ' 1' and '1d'.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_number(text: Column) -> Column:
    """Check whether the text is a number. False for null."""
    return text.isNotNull() & text.rlike(rf"\A{NUMBER_PATTERN}\z")


def to_number(text: Column) -> Column:
    """Parse the text as a double, or return null if it is not a number."""
    return when(is_number(text), text.cast("double"))


def is_digits(text: Column, max_digits: int) -> Column:
    """Check whether the text consists of 1 to `max_digits` ASCII digits. False for null."""
    return text.isNotNull() & text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lookup_in_mapping(text: Column, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up the text in a small literal mapping. Null if no key matches."""
    return coalesce(
        *(when(text == key, value) for key, value in mapping.items()), lit(None)
    )


def fingerprint(line_hash: Column) -> Column:
    """Sum 64-bit line hashes into a checksum for change detection. It is additive across file splits."""
    return F.sum(line_hash.cast("decimal(38, 0)"))
