"""Sums and differences of positive numbers in natural log space. Null represents log(0)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expm1, greatest, lit, log, when

# The product of two Bayes factors is at most about exp(1490). Subtracting one of these shifts avoids double overflow.
_SHIFTS = (1200, 600)


def log_sum_exp(log_value: Column | str) -> Column:
    """Compute log(sum(exp(x))) as a single-pass aggregate. Inputs must be below 1800."""
    log_value = col(log_value) if isinstance(log_value, str) else log_value
    shifted = [
        when(F.max(log_value) > shift, shift + log(F.sum(exp(log_value - shift))))
        for shift in _SHIFTS
    ]
    return coalesce(*shifted, log(F.sum(exp(log_value))))


def log_add_exp(*log_values: Column) -> Column:
    """Compute log(sum(exp(x))) row-wise across the given columns."""
    max_log = greatest(*log_values)
    return max_log + log(
        sum(coalesce(exp(log_value - max_log), lit(0.0)) for log_value in log_values)
    )


def log_diff_exp(log_total: Column, log_part: Column) -> Column:
    """Compute log(exp(log_total) - exp(log_part)), where log_part <= log_total."""
    return log_total + log(-expm1(log_part - log_total))
