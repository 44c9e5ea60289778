"""Filters that prune a fact table at scan time, before a lookup join. They only remove rows that the join would drop.

Join keys are not pushed down to the Parquet reader, but a literal filter is, provided the keys are few enough to
list. A Bloom filter handles any number of keys; it does not reduce I/O but keeps unmatched rows out of the shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_LISTED_KEYS = 1024
MAX_LISTED_RANGES = 64

# A Bloom filter has at most 2**21 64-bit words. With 20 million keys, its false positive rate is about 5%.
_FILTER_WORD_BITS = 21
_BITS_PER_KEY = 3


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose key occurs in `lookup_df`, or return `df` unchanged if there are too many keys to list."""
    keys = [row[key] for row in lookup_df.select(key).take(MAX_LISTED_KEYS + 1)]
    return df.filter(col(key).isin(keys)) if len(keys) <= MAX_LISTED_KEYS else df


def prefilter_by_ranges(
    df: DataFrame, ranges_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Filter to rows whose `chromosome` and `build_37_pos` may fall in one of the closed ranges in `ranges_df`."""
    ranges = ranges_df.select("chromosome", start, end).take(MAX_LISTED_RANGES + 1)
    if len(ranges) > MAX_LISTED_RANGES:
        return df
    chromosome = col("chromosome")
    position = col("build_37_pos")
    predicates = [
        (chromosome == chrom) & position.between(low, high)
        for chrom, low, high in ranges
    ]
    return df.filter(reduce(or_, predicates, lit(False)))


def apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    upper_bound_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Filter to rows whose key may occur in `lookup_df`, using a Bloom filter broadcast as a table of non-zero words.

    `upper_bound_cols` names a value column in `df` and an upper bound column in `lookup_df`. If given, a row is also
    dropped when its value exceeds the bounds of all lookup rows that hash to the same word.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )

    agg_exprs = [bit_or(mask).alias("_set_bits")]
    may_match = col("_set_bits").bitwiseAND(mask) == mask
    if upper_bound_cols:
        agg_exprs.append(F.max(upper_bound_cols[1]).alias("_ceiling"))
        may_match &= col(upper_bound_cols[0]) <= col("_ceiling")
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(*agg_exprs)
    return df.join(
        broadcast(bloom_df), (word_index == col("_word")) & may_match, "left_semi"
    )
