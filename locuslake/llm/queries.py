"""Queries that run the corpus operators with production settings on a directory of `<table>.parquet` files.

Queries that can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
)

from locuslake.llm import (
    decontamination,
    embedding_dedup,
    mixing,
    repeated_passages,
    simhash,
    toxicity,
    url_rules,
)
from locuslake.llm.class_lm import ClassLanguageModel
from locuslake.llm.language_id import train_identifier

# Assigned round-robin to sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Report repeats of at least this length, since a passage of just over 50 words is usually too short to be removed.
MIN_REPORTED_BYTES = 250

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC-32 of its ID. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = ClassLanguageModel.train(docs.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    classifier = toxicity.train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = train_identifier(docs.filter(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rule_table = (
        spark.range(1, numPartitions=1)
        .select(inline(rules))
        .toDF("host", "path", "verdict")
    )
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rule_table)


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, row_number() OVER () AS nth,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY nth ORDER BY length(rule) DESC) = 1
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its links to near duplicates with the same label."""
    return embedding_dedup.find_similar_groups(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and which benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of the same total size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return per-document removal stats and a hash of the remaining text.

    `has_repeats` and `n_repeated` (in bytes) also include shorter repeated passages, which are not removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    repeats = repeated_passages.find_repeats(docs, report_bytes=MIN_REPORTED_BYTES)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("repeats") > 0).alias("has_repeats"),
        aggregate(
            "repeats",
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_repeated"),
    )
