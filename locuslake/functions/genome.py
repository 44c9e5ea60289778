"""Column expressions for chromosome names, genomic coordinates and plot labels."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_replace,
    substr,
    when,
)

BASES_PER_MB = 1_000_000
AUTOSOME_PATTERN = r"\A(?:[1-9]|1[0-9]|2[0-2])\z"
CHROMOSOME_BUCKETS = 10
PROTEIN_CODING = "protein_coding"


def strip_chr(name: Column) -> Column:
    """Remove the 'chr' prefix if present: 'chr16' becomes '16'."""
    return when(name.startswith("chr"), substr(name, lit(4))).otherwise(name)


def add_chr_prefix(chromosome: Column) -> Column:
    """Add the 'chr' prefix: 16 becomes 'chr16'."""
    return concat(lit("chr"), chromosome.cast("string"))


def chromosome_number(name: Column) -> Column:
    """Strictly parse an unprefixed chromosome name as an integer. Null for 'X', '06' or a patch contig."""
    return when(name.rlike(r"\A(?:0|-?[1-9][0-9]*)\z"), name.try_cast("int"))


def is_autosome(name: Column) -> Column:
    """Check whether an unprefixed chromosome name is one of '1' to '22'."""
    return name.rlike(AUTOSOME_PATTERN)


def prefixed_autosome(name: Column) -> Column:
    """Parse the chromosome number from 'chr1' to 'chr22'. Null for any other name."""
    unprefixed = strip_chr(name)
    return when(
        (name == add_chr_prefix(unprefixed)) & is_autosome(unprefixed),
        unprefixed.cast("int"),
    )


def is_primary_contig(name: Column) -> Column:
    """Check whether an unprefixed name is a primary chromosome (including X, Y and MT), not a patch or haplotype."""
    return length(name) < 3


def chromosome_bucket(
    chromosome: Column, num_buckets: int = CHROMOSOME_BUCKETS
) -> Column:
    """Assign a chromosome to a migration bucket."""
    return pmod(chromosome, lit(num_buckets))


def gene_midpoint(start: Column, end: Column) -> Column:
    """Compute a gene's midpoint, which may end in .5."""
    return (start + end) / 2


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return floor(value + 0.5)


def to_mb(position: Column) -> Column:
    """Convert bases to megabases."""
    return position / BASES_PER_MB


def from_mb(megabases: Column) -> Column:
    """Convert megabases to bases without rounding."""
    return megabases * BASES_PER_MB


def locus_label(symbol: Column) -> Column:
    """Format the caption of a gene's plot, such as 'FTO locus'."""
    return concat(symbol, lit(" locus"))


def region_label(chromosome: Column, start: Column, end: Column) -> Column:
    """Format the caption of a region's plot, such as 'Chromosome 6 : 1.25 MB - 2 MB'."""
    return format_string(
        "Chromosome %s : %s MB - %s MB", chromosome, _format_mb(start), _format_mb(end)
    )


def _format_mb(position: Column) -> Column:
    megabases = position.cast("decimal(19, 0)") * lit(Decimal(1) / BASES_PER_MB)
    return regexp_replace(megabases.cast("string"), r"\.?0{1,6}\z", "")
