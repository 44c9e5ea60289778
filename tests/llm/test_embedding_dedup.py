"""Test embedding similarity links and connected components against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from locuslake.llm.embedding_dedup import (
    RECALL,
    THRESHOLD,
    find_similar_groups,
    choose_lsh_params,
)
from tests.building import collect_multiset, make_df
from tests.comparing import collect_job_metrics
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import reference_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_tiled_clusters_count_each_link_exactly_once(strained):
    rng = np.random.default_rng(0)
    points = np.repeat(
        rng.standard_normal((4, 16)), [60, 8, 3, 1], axis=0
    ) + 0.25 * rng.standard_normal((72, 16))
    near_duplicates = points[[1] * 25 + [2] * 12] + 0.1 * rng.standard_normal((37, 16))
    points = np.vstack([points, points[[0] * 30], 3 * points[:2], near_duplicates])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= THRESHOLD
    component_ids = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_df(
        strained,
        EMBEDDING_SCHEMA,
        [(vec_id, point, 1) for vec_id, point in enumerate(points)],
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    assert collect_multiset(
        find_similar_groups(vectors_df, recall=0.99999, chunk_size=8)
    ) == Counter(expected)


def test_large_near_duplicate_cluster_is_counted_without_quadratic_shuffle(spark):
    rng = np.random.default_rng(2)
    num_vectors = 3000
    results = []
    points = rng.standard_normal(16) + 0.02 * rng.standard_normal((num_vectors, 16))
    vectors_df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        [(vec_id, point, 1) for vec_id, point in enumerate(points)],
    )

    def run_job():
        results.append(find_similar_groups(vectors_df, chunk_size=8))
        return results[0]

    assert collect_job_metrics(run_job).shuffled < 30 * num_vectors
    assert collect_multiset(results[0], "n_links", "component_id") == {
        (num_vectors - 1, 0): num_vectors
    }


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(400):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = THRESHOLD + (1e-6 if i < 300 else -1e-6)
        rows += [
            (2 * i, base, 0),
            (2 * i + 1, cosine * base + math.sqrt(1 - cosine**2) * orthogonal, 0),
        ]
    link_counts = dict(
        find_similar_groups(make_df(spark, EMBEDDING_SCHEMA, rows))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(link_counts[vec_id] for vec_id in range(600)) >= 0.96 * 600
    assert not any(link_counts[vec_id] for vec_id in range(600, 800))


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in linked_rows
    ]
    assert collect_multiset(
        find_similar_groups(
            with_conflicting_columns(
                make_df(spark, EMBEDDING_SCHEMA, rows + linked_rows)
            )
        )
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_df(spark, EMBEDDING_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("vectors", [1, 10**5, 10**10])
def test_lsh_params_meet_target_recall_at_any_scale(vectors):
    num_bits, num_tables = choose_lsh_params(vectors, THRESHOLD, RECALL)
    assert (
        1 - (1 - (1 - math.acos(THRESHOLD) / math.pi) ** num_bits) ** num_tables
        >= RECALL
    )
