"""Significance cutoffs and scale transforms for p-values and expression levels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    isnan,
    lit,
    log,
    log10,
    log2,
    sqrt,
    try_divide,
    when,
)

# Cutoffs are exclusive: a p-value passes if p < cutoff.
LOAD_CUTOFF = 0.1
NULL_CURVE_CUTOFF = 0.01
ARC_CUTOFF = 0.001
STRONG_CUTOFF = 0.0001
SUGGESTIVE_CUTOFF = 1e-5
GENOME_WIDE_CUTOFF = 5e-8

# The -log10(p) threshold used when a region does not specify one.
DEFAULT_THRESHOLD = 4

# Added to a p-value before taking a logarithm or reciprocal, so that p = 0 plots as a finite value.
QTL_FLOOR = 1e-20
GWAS_FLOOR = 1e-50
POINT_WEIGHT_FLOOR = 1e-50


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def valid_pvalue(pvalue: Column) -> Column:
    """Return the p-value if it is in [0, 1]. Null for NaN and sentinel values such as -9."""
    return when(pvalue.between(0, 1), pvalue)


def association(pvalue: Column, floor: float = QTL_FLOOR) -> Column:
    """Compute association strength as -log10(p + floor). Null for a missing or negative p-value."""
    return when(pvalue >= 0, 0.0 - log10(pvalue + floor))


def point_weight(pvalue: Column) -> Column:
    """Compute a point's plot weight, 1 / sqrt(p + POINT_WEIGHT_FLOOR). Null for a missing or negative p-value."""
    return sqrt(edge_weight(pvalue, POINT_WEIGHT_FLOOR))


def edge_weight(pvalue: Column, floor: float = QTL_FLOOR) -> Column:
    """Compute an edge's plot weight, 1 / (p + floor). Null for a missing or negative p-value."""
    return when(pvalue >= 0, try_divide(lit(1.0), pvalue + floor))


def threshold_cutoff(threshold: Column) -> Column:
    """Convert an integer -log10(p) threshold to the p-value cutoff 10 ** -threshold.

    The value is parsed from a string because `pow` can be off by one ULP, letting a p-value equal to the cutoff pass.
    """
    exponent = -coalesce(threshold, lit(DEFAULT_THRESHOLD)).cast("long")
    return concat(lit("1e"), exponent.cast("string")).cast("double")


def highest_threshold(pvalue: Column) -> Column:
    """Return the highest integer threshold that a non-negative p-value passes, or the maximum int32 for p = 0."""
    nearest = F.round(-log10(pvalue)).cast("int")
    return (
        when(pvalue == 0, 2**31 - 1)
        .when(pvalue < threshold_cutoff(nearest), nearest)
        .otherwise(nearest - 1)
    )


def chance_density(strength: Column, cutoff: float = NULL_CURVE_CUTOFF) -> Column:
    """Compute the density of -log10(p) under the null hypothesis, where p is uniform below the cutoff."""
    in_support = strength >= -math.log10(cutoff) - 1e-12
    return when(in_support, math.log(10) * F.pow(10.0, -strength) / cutoff).otherwise(
        0.0
    )


def z_score(pvalue: Column, floor: float = math.ulp(0.0)) -> Column:
    """Approximate the absolute z-score of a two-sided p-value to within 0.00045. The default `floor` only clamps 0.

    The coefficients are from formula 26.2.23 in Abramowitz and Stegun's Handbook of Mathematical Functions.
    """
    t = sqrt(2 * (math.log(2) - log(greatest(pvalue, lit(floor)))))
    correction = (2.515517 + t * (0.802853 + t * 0.010328)) / (
        1 + t * (1.432788 + t * (0.189269 + t * 0.001308))
    )
    return when(pvalue.between(0, 1), F.abs(t - correction))


def log_expression(rpkm: Column) -> Column:
    """Log-transform expression for modeling: log2(1 + rpkm). Null for a negative value."""
    return when(rpkm >= 0, log2(1 + rpkm))
