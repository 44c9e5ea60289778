"""Tests for corpus mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
import random
import re
from collections import Counter

import pytest

from locuslake.llm.mixing import cyclic_weights, mix_corpus, plan_mix, source_targets
from tests.building import collect_multiset, make_df, get_executed_plan
from tests.llm.corpora import assert_columns_pass_through, documents

SOURCES = ["hot"] * 400 + ["B"] * 10 + ["é"] * 100 + [None] * 100
ROWS = [
    (doc_id, "w\x0b" * random.Random(doc_id).randint(0, 60), source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [
    ROWS[400],
    (None, "a\u00a0b", "B"),
    (700, None, "hot"),
    (701, "", "void"),
    (702, "w " * 5000, "hot"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, ["source"])


@pytest.fixture(scope="module")
def weights(docs):
    return cyclic_weights(docs, (5, 2, 1))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(weights):
    assert dict(weights.collect()) == {"B": 5, "hot": 2, "void": 1, "é": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [("a", 10, 5.0), ("b", 100, 3.0), ("c", 800, 1.0), ("d", 90, 0.25)]
    targets = source_targets(
        make_df(spark, "source string, source_size long, weight double", rows)
    )
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        {"a": 30, "b": 300, "c": 536, "d": 134}
    )


def test_every_source_is_within_one_document_of_its_target(plan):
    rows = plan.collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        expected_copies = target / max(source_rows[0].source_size, 1)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(expected_copies), math.ceil(expected_copies)}
            <= {0, 1, 2, 3}
        )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(plan))


def test_sampling_is_independent_of_row_order_and_partitioning(strained, plan):
    shuffled_df = documents(strained, ROWS[::-1], ["source"]).repartition(5)
    assert collect_multiset(
        plan_mix(shuffled_df, cyclic_weights(shuffled_df, (5, 2, 1)))
    ) == collect_multiset(plan)


def test_mix_contains_planned_copies_of_each_document(docs, weights, plan):
    mixed_df = mix_corpus(docs, weights)
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert set(collect_multiset(mixed_df, "doc_id", "copy").values()) == {1}
    assert_columns_pass_through(mixed_df, docs)


def test_plan_skips_sources_without_valid_weights_and_handles_empty_input(spark, docs):
    invalid_weights = make_df(
        spark, "source string, weight double", [("hot", None), ("B", -1.0)]
    )
    assert set(collect_multiset(plan_mix(docs, invalid_weights), "copies")) == {0}
    assert plan_mix(docs.limit(0), invalid_weights).isEmpty()
