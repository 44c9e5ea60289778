"""Tests for SimHash fingerprints against Spark's xxhash64, and for the index against an all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import transform, xxhash64

from locuslake.llm.gray_index import connecting_edges, with_gray_rank
from locuslake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.building import collect_multiset, make_df
from tests.llm.corpora import assert_columns_pass_through, documents, generate_text
from tests.llm.graphs import reference_connected_components

LONG_TEXT = generate_text(1, 40_000)
ROWS = [
    (5, LONG_TEXT),
    (3, LONG_TEXT + " more"),
    (4, LONG_TEXT.upper()),
    (9, None),
    (8, ""),
    (7, " \t\n"),
    (6, "a b"),
]
ROWS += [
    (6, "a b"),
    (None, "a\x0bB"),
    (None, "only this"),
    (10, generate_text(2, 50)),
    (10, generate_text(3, 50)),
]


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles_by_text = {
        "A b\x0bc\x0cD ": ["a b c", "b c d"],
        "x y x y x y": ["x y x", "y x y", "x y x", "y x y"],
        "É a\u00a0b c d e": ["É a\u00a0b c", "a\u00a0b c d", "c d e"],
        "One\r\nTwo": ["one two"],
        " ": [],
    }
    df = make_df(spark, "text string, shingles array<string>", shingles_by_text.items())
    hashes_col = transform("shingles", lambda shingle: xxhash64(shingle))
    for actual, hashes in df.select(fingerprint("text"), hashes_col).collect():
        majority_bits = [
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            for bit in range(64)
        ]
        assert actual == signed(
            sum(is_set << bit for bit, is_set in enumerate(majority_bits))
        )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = make_df(spark, "code long", [(signed(i << 58),) for i in range(64)])
    sorted_codes = [
        row.code % 2**64 for row in with_gray_rank(codes).orderBy("rank").collect()
    ]
    assert {(a ^ b).bit_count() for a, b in zip(sorted_codes, sorted_codes[1:])} == {1}


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 4096), (3, 7), (6, 50), (0, 50)]
)
def test_index_matches_all_pairs_connected_components(spark, distance, page_size):
    rng = random.Random(distance)
    codes = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(12):
            codes.add(
                code := code
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, distance + 1))
                )
            )
    pairs = [
        (signed(a), signed(b))
        for a in codes
        for b in codes
        if (a ^ b).bit_count() <= distance
    ]
    nodes = list(map(signed, codes))
    edges = connecting_edges(
        make_df(spark, "code long", [(code,) for code in nodes]), distance, page_size
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)


def test_dense_cluster_produces_few_edges(spark):
    edges = connecting_edges(spark.range(2048).toDF("code"), 3).collect()
    assert set(reference_connected_components(range(2048), edges).values()) == {0}
    assert len(edges) < 8 * 2048


def test_component_id_is_minimum_doc_id_in_group(spark):
    groups = near_duplicate_groups(documents(spark, ROWS))
    expected = [
        (5, 3),
        (3, 3),
        (4, 3),
        (9, 7),
        (8, 7),
        (7, 7),
        (6, 6),
        (6, 6),
        (None, 6),
        (None, None),
    ]
    assert collect_multiset(groups, "doc_id", "component_id") == Counter(
        [*expected, (10, 10), (10, 10)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(strained):
    docs = documents(strained, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [3, 7, 6, None, 10, 10]
    )
    assert_columns_pass_through(deduplicated_df, docs)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
