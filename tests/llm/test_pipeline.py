"""End-to-end tests of the five pipeline stages on a synthetic corpus with a test case for each."""

from collections import Counter

import pytest

import corpus_pipeline
from locuslake.llm.steps import stored
from tests.building import collect_multiset, make_df
from tests.llm.corpora import (
    assert_columns_pass_through,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(900, 90)
ITEM = generate_text(901, 40)
CLEAN_DOC_IDS = list(range(30))


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows_with_length)
    ).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    rows = [
        (doc_id, generate_text(doc_id, 400, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in zip(CLEAN_DOC_IDS, ["aa", "bb"] * 15)
    ]
    injected_texts = {
        40: None,
        41: "404",
        42: rows[0][1].upper(),
        43: f"{generate_text(43, 100)} 1{PASSAGE}",
        44: f"{PASSAGE}2 {generate_text(44, 100)}",
        45: PASSAGE,
        46: f"{generate_text(46, 100)} {ITEM}",
        None: generate_text(47, 20_000),
    }
    rows += [
        rows[1],
        *((doc_id, text, None, None) for doc_id, text in injected_texts.items()),
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_drops_only_the_expected_documents(stages):
    ids_by_stage = [collect_multiset(docs, "doc_id") for docs in stages[:5]]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == list(map(Counter, ([40, 41], [42, 1], [45], [46])))
    for docs in stages[1:]:
        assert_columns_pass_through(docs, stages[0])


def test_removes_repeated_passage_and_leaves_clean_texts_unchanged(stages):
    before, after = (
        {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
        for docs in stages[2:4]
    )
    assert all(after[doc_id] == before[doc_id] for doc_id in [*CLEAN_DOC_IDS, None])
    assert [after[43], after[44]] == [
        (text, len(text))
        for text in (f"{generate_text(43, 100)} 1", f"2 {generate_text(44, 100)}")
    ]


def test_mix_upsamples_the_highest_weighted_source(stages):
    copies_by_id = collect_multiset(stages[-1], "doc_id")
    assert set(copies_by_id) <= set(collect_multiset(stages[-2], "doc_id"))
    assert {copies_by_id[doc_id] for doc_id in CLEAN_DOC_IDS[::3]} == {3}


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
