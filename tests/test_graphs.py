"""Tests that connected components and greedy clumping match their sequential definitions."""

import random
from collections import Counter

import pytest

from locuslake.operators.clumping import clump
from locuslake.operators.components import component_labels, linked_groups
from locuslake.queries.shared_sql import GWAS_SITES_CTE
from locuslake.queries.studies import genome_wide_peaks
from tests.building import collect_multiset, make_df
from tests.comparing import connect_duckdb


def find_peaks_greedily(hits: list[tuple], flank: int) -> Counter:
    """Compute reference peaks by sequential greedy clumping. Each hit is a (*keys, pos, p) tuple."""
    remaining, peaks = sorted(hits, key=lambda hit: (hit[-1], hit[-2])), Counter()
    while remaining:
        lead = remaining[0]
        members = {
            hit
            for hit in remaining
            if hit[:-2] == lead[:-2] and abs(hit[-2] - lead[-2]) < flank
        }
        remaining = [hit for hit in remaining if hit not in members]
        peaks[
            (
                *lead,
                len(members),
                min(hit[-2] for hit in members),
                max(hit[-2] for hit in members),
            )
        ] += 1
    return peaks


def test_connected_components_handle_long_chains_and_hubs_with_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    chain = [(node, node + 1) for node in range(300)]
    hub = [(1000, node) for node in range(1001, 1200)]
    edges_df = make_df(
        session,
        "a long, b long",
        [*chain, *hub, (2000, 2001), (2001, 2000), (3000, 3000)],
    )

    nodes_by_label: dict[int, set[int]] = {}
    for node, label in (
        component_labels(edges_df, edges_at_once=16).select("node", "label").collect()
    ):
        nodes_by_label.setdefault(label, set()).add(node)
    assert sorted(nodes_by_label.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1200)),
        {2000, 2001},
    ]


def test_linked_groups_count_distinct_members_and_link_keys(either):
    links = [
        ("b", "x"),
        ("a", "x"),
        ("a", "x"),
        ("b", "y"),
        ("c", "y"),
        ("d", None),
        ("e", None),
        ("x", "z"),
    ]
    groups_df = linked_groups(
        make_df(either, "id string, name string", links), "id", ["name"]
    )
    assert collect_multiset(groups_df) == Counter(
        [
            ("a", "a", 3, 2),
            ("b", "a", 3, 2),
            ("c", "a", 3, 2),
            ("d", "d", 1, 0),
            ("e", "e", 1, 0),
            ("x", "x", 1, 1),
        ]
    )


@pytest.mark.parametrize("tile_flanks", [1, 50])
def test_tiled_clumping_matches_greedy_reference(either, tile_flanks):
    rng = random.Random(0)
    hits = [
        ("tied", position, rng.choice([0.0, 1e-9, 1e-8]))
        for position in rng.sample(range(-300, 900), 400)
    ]
    hits += [
        ("random", position, rng.random()) for position in rng.sample(range(2000), 900)
    ]
    # With monotonic p-values, each lead selection depends on the previous one, even across tile boundaries.
    hits += [("rising", position, position / 1e4) for position in range(400, 650, 3)]
    hits += [
        ("falling", position, 1 - position / 1e4) for position in range(400, 650, 9)
    ]
    hits += [("apart", 0, 0.1), ("apart", 10, 0.2), ("apart", 19, 0.3)]
    peaks_df = clump(
        make_df(either, "key string, pos long, p double", hits),
        ["key"],
        flank=10,
        tile_flanks=tile_flanks,
    )
    assert collect_multiset(peaks_df) == find_peaks_greedily(hits, 10)


def test_clumping_handles_monotonic_pvalues_across_thousands_of_tiles(spark):
    monotonic_df = spark.range(50_000).selectExpr(
        "'study' AS key", "id * 7 AS pos", "id / 1e12 AS p"
    )
    peaks_df = clump(monotonic_df, ["key"], flank=10, tile_flanks=5)
    assert collect_multiset(peaks_df, "lead_pos", "n_hits") == Counter(
        (position, 2) for position in range(0, 350_000, 14)
    )


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_genome_wide_peaks_match_greedy_reference(either, folder_of, tables):
    with connect_duckdb(folder_of(tables)) as connection:
        hits = connection.sql(
            f"WITH {GWAS_SITES_CTE} SELECT * FROM gwas_sites WHERE p < 5e-8"
        ).fetchall()
    assert collect_multiset(
        genome_wide_peaks(either, folder_of(tables))
    ) == find_peaks_greedily(hits, 20_000)
