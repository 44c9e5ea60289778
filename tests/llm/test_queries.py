"""Tests for the built-in corpus queries on the realistic dataset."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from locuslake.llm import queries
from tests.comparing import assert_scalable_plan, watching_writes
from tests.llm.corpora import documents, generate_text

QUERIES = [
    queries.repeated_passage_removal,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def table(folder_of):
    return lambda name: pd.read_parquet(f"{folder_of('realistic')}/{name}.parquet")


@pytest.fixture(scope="module")
def results(spark, folder_of, table) -> dict:
    """Join each query's output to the documents table, asserting exactly one row per document."""

    def run_query(query) -> pd.DataFrame:
        result_df = query(spark.newSession(), folder_of("realistic"))
        assert_scalable_plan(result_df)
        joined_df = (
            table("documents")
            .drop(columns="source")
            .merge(result_df.toPandas(), validate="1:1")
        )
        assert len(joined_df) == len(table("documents"))
        return joined_df

    with watching_writes(assert_scalable_plan), ThreadPoolExecutor(4) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES)))


def test_exact_duplicates_share_a_group_and_have_all_bytes_removed(results):
    groups = results[queries.simhash_groups]
    removals = results[queries.repeated_passage_removal]
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.groupby("text").component_id.nunique() == 1).all()
    duplicates = removals[
        removals.text.duplicated(keep=False) & (removals.n_bytes >= 400)
    ]
    assert (
        len(duplicates)
        and (duplicates.n_removed == duplicates.n_bytes).all()
        and (duplicates.n_spans == 1).all()
    )
    unchanged_df = removals[removals.n_removed == 0]
    assert list(unchanged_df.kept_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in unchanged_df.text
    ]


def test_shared_51_word_passage_is_reported_but_too_short_to_remove(spark, tmp_path):
    passage = generate_text(0, 51)
    assert len(passage) < 400
    texts = [
        f"{generate_text(1, 80)}({passage})",
        f"[{passage}]{generate_text(2, 80)}",
        generate_text(3, 200),
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.repeated_passage_removal(spark, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.has_repeats, row.n_repeated) for row in rows] == [
        (True, len(passage))
    ] * 2 + [(False, 0)] * 2
    encoded_texts = [(text or "").encode() for text in texts]
    assert [row[1:5] for row in rows] == [
        (len(data), 0, 0, hashlib.sha256(data).hexdigest()) for data in encoded_texts
    ]


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(results):
    scores = results[queries.language_model_scores]
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_classifiers_are_accurate_on_held_out_documents(results, table):
    language_predictions = results[queries.language_predictions].query("held_out")
    assert (language_predictions.lang_pred == language_predictions.lang).mean() > 0.98
    labelled_df = (
        results[queries.toxicity_scores].query("held_out").merge(table("labels"))
    )
    assert (labelled_df.predicted == labelled_df.toxic).mean() > (
        labelled_df.toxic == 0
    ).mean()


def test_detects_every_verbatim_benchmark_item(results, table):
    contamination_df = results[queries.benchmark_contamination]
    benchmark_items = list(table("benchmark").text)
    has_exact_match = contamination_df.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert (
        has_exact_match.any() and contamination_df.contaminated[has_exact_match].all()
    )
    assert contamination_df.contaminated[~has_exact_match].mean() < 0.01


def test_mix_meets_source_targets(results):
    source_stats = (
        results[queries.source_mix]
        .groupby("source")
        .agg({"taken": "sum", "target": "max", "size": "max"})
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()
