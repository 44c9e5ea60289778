"""Helpers for building small test corpora. All words, languages and offensive terms are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sha", "pol", "ne"],
    "bb": ["zür", "ach", "ein", "göt", "wer", "ung", "pf", "ie"],
    "cc": ["до", "ра", "ми", "сть", "но", "ве", "лу", "ко"],
}

# Column names that the operators use internally, included to test for collisions.
CONFLICTING_COLUMNS = [
    "row",
    "identity",
    "nth",
    "id",
    "bytes",
    "text_hash",
    "size",
    "score",
    "matches",
    "digest",
    "rank",
    "a.b",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and the string `extra_columns`, then append `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return with_conflicting_columns(make_df(spark, schema, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_pass_through(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert all(
        row[name] == name for row in result_df.take(3) for name in CONFLICTING_COLUMNS
    )
