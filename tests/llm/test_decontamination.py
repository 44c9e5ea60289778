"""Test q-gram search against exact edit distances, and detection of contaminated documents."""

import random
from collections import Counter

import numpy as np
import pytest

from locuslake.llm import qgram_search
from locuslake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from locuslake.llm.qgram_search import GAP, PassageIndex
from tests.building import collect_multiset, make_df
from tests.llm.corpora import assert_columns_pass_through, documents, generate_text

BENCHMARK_ITEMS = {
    1: generate_text(1, 50),
    2: generate_text(2, 8, "cc"),
    3: "too short",
    4: None,
    None: generate_text(5, 30),
}


def min_edit_distance(passage: list[int], text: list[int]) -> int:
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != passage_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.mark.parametrize("seed", range(30))
def test_qgram_search_finds_all_matches_within_max_edit_distance(monkeypatch, seed):
    monkeypatch.setattr(qgram_search, "_CHARACTERS_AT_ONCE", 64)
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 20)
    rng, text = random.Random(seed), []
    passages = [rng.choices(range(1, 5), k=rng.randint(20, 45)) for _ in range(6)]
    for passage in passages:
        mutated = list(passage)
        for _ in range(rng.randint(0, 7)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 1)] = rng.choices(
                range(1, 6), k=rng.randint(0, 1)
            )
        text += mutated + rng.choices(range(1, 5), k=rng.randint(0, 20))

    index = PassageIndex(list(map(np.array, passages)), q=4, error_rate=0.1)
    matches = index.search(np.pad(text, index.margin, constant_values=GAP))
    actual = dict(sorted(zip(*matches[:2].tolist()), reverse=True))
    distances = {
        i: min_edit_distance(passage, text) for i, passage in enumerate(passages)
    }
    assert actual == {
        i: edits for i, edits in distances.items() if edits <= len(passages[i]) // 10
    }


@pytest.fixture
def tables(spark):
    item_text = BENCHMARK_ITEMS[1]
    texts = [
        f"{generate_text(10, 30)} {item_text.upper().replace(' ', ',  ')}",
        "".join(
            "#x" if position % 30 == 0 else character
            for position, character in enumerate(item_text)
        ),
        f"{generate_text(11, 60_000)} {item_text[90:250]} {BENCHMARK_ITEMS[2]}",
        BENCHMARK_ITEMS[None],
        item_text[:60],
        item_text[60:120],
        "too short",
        None,
        "",
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, generate_text(12, 40))]
    )
    return docs_df, make_df(
        spark, "item_id long, text string", [*BENCHMARK_ITEMS.items(), (1, item_text)]
    )


@pytest.mark.parametrize("block_passages", [1000, 7])
def test_detects_edited_and_partial_copies_without_matching_across_documents(
    tables, block_passages
):
    result_df = find_contamination(*tables, MatchConfig(block_passages=block_passages))
    contaminated_rows = [
        (0, True, (1,)),
        (0, True, (1,)),
        (1, True, (1,)),
        (2, True, (1, 2)),
        (3, True, ()),
    ]
    clean_rows = [(doc_id, False, ()) for doc_id in (4, 5, 6, 7, 8, None)]
    assert collect_multiset(result_df, "doc_id", "contaminated", "item_ids") == Counter(
        contaminated_rows + clean_rows
    )


def test_drop_contaminated_preserves_clean_documents(tables):
    docs_df, benchmark_df = tables
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_multiset(clean_df, "doc_id") == Counter([4, 5, 6, 7, 8, None])
    assert_columns_pass_through(clean_df, docs_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
