"""Parse gene accessions and variant ids, and derive the keys that match input files to tissues."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    flatten,
    left,
    lit,
    replace,
    sequence,
    size,
    split,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from locuslake.functions.text import is_digits

# Upstream naming convention for association files, and the prefix lengths used to match file and tissue names.
QTL_FILE_MARKER = "eQTLs.txt"
QTL_FILE_SUFFIX = "_Analysis_cis-eQTLs.txt"
FILE_KEY_LENGTH = 16
TISSUE_STUB_LENGTH = 18

# Variant id format: <chromosome>_<position>_<a1>_<a2>_<genome build>.
VARIANT_ID_TOKENS = 5
CHROMOSOME_DIGITS = 2
POSITION_DIGITS = 18


class VariantParts(NamedTuple):
    """The fields of a variant id as string columns."""

    chromosome: Column
    position: Column
    a1: Column
    a2: Column


def strip_version(accession: Column) -> Column:
    """Remove an accession's version suffix: 'ENSG01.12' becomes 'ENSG01'."""
    return substring_index(accession, ".", 1)


def variant_tokens(snp_id: Column) -> Column:
    """Split a variant id on underscores, keeping empty tokens."""
    return split(snp_id, "_")


def variant_parts(tokens: Column) -> VariantParts:
    """Map tokens to fields. All but the chromosome are indexed from the end, as contig names may have underscores."""
    return VariantParts(
        *(try_element_at(tokens, lit(index)) for index in (1, -4, -3, -2))
    )


def variant_id_error(tokens: Column) -> Column:
    """Return the first validation error for a tokenized variant id, or null if it is valid."""
    parts = variant_parts(tokens)
    return (
        when(tokens.isNull() | (size(tokens) < VARIANT_ID_TOKENS), "too_few_tokens")
        .when(~is_digits(parts.chromosome, CHROMOSOME_DIGITS), "bad_chromosome")
        .when(~is_digits(parts.position, POSITION_DIGITS), "bad_position")
    )


def tissue_from_file_name(file_name: Column, suffix: str = QTL_FILE_SUFFIX) -> Column:
    """Drop the last `len(suffix)` characters of the file name, without checking that they match the suffix."""
    return left(file_name, F.length(file_name) - len(suffix))


def file_key(file_name: Column) -> Column:
    """Derive the file name key used for substring matching against tissue names."""
    return substring(
        translate(tissue_from_file_name(file_name), "_", " "), 1, FILE_KEY_LENGTH
    )


def tissue_stub(smtsd: Column) -> Column:
    """Return the prefix of a detailed tissue name, normalized to match file keys."""
    return replace(substring(smtsd, 1, TISSUE_STUB_LENGTH), lit(" - "), lit(" "))


def substrings(text: Column, max_length: int) -> Column:
    """Return the distinct substrings of a short string up to `max_length` characters, including the empty string."""
    starts = sequence(lit(1), F.length(text) + 1)
    lengths = sequence(lit(0), lit(max_length))
    by_start = transform(
        starts,
        lambda start: transform(lengths, lambda length: text.substr(start, length)),
    )
    return array_distinct(flatten(by_start))
