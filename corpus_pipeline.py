"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Handling of nulls, duplicate
rows and empty tables is defined by the stage's operator, and extra columns pass through.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from locuslake.llm import (
    decontamination,
    language_id,
    mixing,
    repeated_passages,
    simhash,
)
from locuslake.llm.queries import SOURCE_WEIGHTS, read_table
from locuslake.llm.steps import materialize_result

# Low enough to catch any passage of over 50 words, even if the words are short.
MIN_REPEAT_BYTES = 250

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it, since executors hold several batches off-heap at once."""
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop documents that match no known language."""
    _limit_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_identifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicated passages, recompute `n_chars` and drop documents that end up empty."""
    _limit_arrow_batch_size(spark)
    deduplicated = repeated_passages.remove_repeats(docs, MIN_REPEAT_BYTES)
    return deduplicated.withColumn("n_chars", length("text").cast("long")).filter(
        "n_chars > 0"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    _limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights. The `copy` column numbers the copies of each document."""
    return mixing.mix_corpus(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs
