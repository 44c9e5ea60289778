"""Mix sources to target weights by systematic sampling (Madow, 1949), using only DataFrame functions.

Within a source, the cumulative sum of expected copies, shifted by one random offset, gives each document an interval.
A document is sampled once for every integer in its interval, so it gets its expected copies rounded up or down.
Because documents are sorted by size, a source misses its target by less than the size of its longest document.

Sizes are in words. Null and empty texts have size 0 and are sampled like the rest of their source, but a source with
only such texts is not sampled. Null is a separate source. Duplicate rows are counted and sampled separately. IDs may be
null or non-unique. The result depends only on the rows and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from locuslake.llm.steps import deduplicate_by_key, stored
from locuslake.llm.texts import WORD_PATTERN
from locuslake.operators.joins import balanced_join, join_group_summary
from locuslake.operators.ranking import number_rows_globally

MAX_EPOCHS = 3

# Fixed-point sums are exact, so prefix sums do not depend on partition boundaries.
_FIXED_POINT_TYPE = "decimal(24, 15)"
_OFFSET_STEPS = 10**9


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order with null last."""
    sources = number_rows_globally(
        docs.select("source").distinct(), ["source"], "number"
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def source_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add each source's `target` by allocating `fraction` of the total `source_size` in proportion to `weight`.

    Targets are capped at `max_epochs` times the source size. The excess is redistributed until none exceeds its cap.
    """
    cap = (max_epochs * col("source_size")).cast("double")
    scale = 0.0
    while True:
        is_capped = scale * col("weight") >= cap
        remaining = fraction * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, scale * col("weight")))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (words sampled) for each row.

    `weights` needs `source` and `weight`; other columns are ignored. Sources without a positive weight are not sampled.
    """
    return _build_mix_plan(docs, weights, fraction, max_epochs, seed).drop("text_hash")


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to `plan_mix`, numbering them from 1 in `copy`, which is overwritten if it exists.

    Rows with the same ID, source and text are collapsed to one representative row that receives all their copies.
    """
    plan = _build_mix_plan(docs, weights, fraction, max_epochs, seed).filter(
        "copies > 0"
    )
    plan_key = struct("doc_id", "source", "text_hash").alias("identity")
    copy_counts = plan.groupBy(plan_key).agg(F.sum("copies").alias("copies"))
    doc_key = struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    keyed_docs = docs.drop("copy").select(
        doc_key.alias("identity"), struct("*").alias("row")
    )
    unique_docs = deduplicate_by_key(keyed_docs, "identity")
    return unique_docs.join(copy_counts, "identity").select(
        "row.*", explode(sequence(lit(1), "copies")).alias("copy")
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, fraction: float, max_epochs: float, seed: int
) -> DataFrame:
    text_stats = xxhash64("text").alias("text_hash"), word_count("text").alias("size")
    doc_sizes = stored(docs.select("doc_id", "source", *text_stats))
    source_key = struct("source").alias("named")
    source_sizes = doc_sizes.groupBy(source_key).agg(F.sum("size").alias("source_size"))
    source_weights = stored(
        weights.groupBy(source_key).agg(F.sum("weight").alias("weight"))
    )
    weighted = balanced_join(source_sizes, source_weights, "named", "left")
    sources = stored(
        weighted.select(
            "named.source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )

    expected = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _FIXED_POINT_TYPE
    )
    offset = (
        pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_FIXED_POINT_TYPE)
    targets = source_targets(sources, fraction, max_epochs).withColumns(
        {"expected": expected, "offset": offset}
    )
    with_targets = join_group_summary(doc_sizes, targets, ["source"]).withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "text_hash")
    )

    intervals = _with_prefix_sums(with_targets, ["size", "draw", "doc_id"])
    copies = (floor("end") - floor(col("end") - col("expected"))).cast("long")
    plan = intervals.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def _with_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `end`: the source's offset plus its running total of expected copies, including the current row.

    Rows are range-partitioned. Each partition computes a running sum per source and adds the preceding partitions' sums.
    """
    partitioned = stored(
        df.repartitionByRange("source", *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    group_keys = ["source", "range"]
    sum_type = "decimal(32, 15)"
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_sums = partitioned.groupBy(*group_keys).agg(
        F.sum("expected").alias("sum")
    )
    preceding_sum = coalesce(F.sum("sum").over(preceding_window), lit(0)).cast(sum_type)
    partition_offsets = stored(
        partition_sums.select(*group_keys, preceding_sum.alias("earlier"))
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = (
        col("offset")
        + col("earlier")
        + F.sum("expected").over(running_window).cast(sum_type)
    )
    return join_group_summary(partitioned, partition_offsets, group_keys).withColumn(
        "end", end
    )
