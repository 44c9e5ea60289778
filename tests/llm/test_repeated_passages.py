"""Tests for passage removal against brute-force window counts, and for prefix ranks against a direct sort."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.phrases import PhraseSegmenter
from locuslake.llm.prefix_doubling import LEVEL_SHIFT, find_repeated_prefixes
from locuslake.llm.repeated_passages import find_repeats, remove_repeats
from tests.building import make_df
from tests.llm.corpora import assert_columns_pass_through, documents, generate_text


def reference_passage_removal(rows: list[tuple], length: int) -> Counter:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[offset : offset + length]
        for data in encoded_texts
        for offset in range(len(data) - length + 1)
    )
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
                remaining_bytes,
            )
        )
    return Counter(results)


def generate_overlapping_docs(length: int) -> list[tuple]:
    """Generate documents that share overlapping passages near the length threshold, plus edge-case rows."""
    rng = random.Random(length)
    source_text = generate_text(0, 2 * length, "bb")
    texts = []
    for seed in range(40):
        starts = [rng.randrange(len(source_text)) for _ in range(2)]
        passages = [
            source_text[start : start + rng.randint(length // 2, 2 * length)]
            for start in starts
        ]
        texts.append(generate_text(seed, 3).join(passages))
    at_threshold = generate_text(50, length)[:length]
    too_short = generate_text(51, length)[: length - 1]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
        "z" * length,
        "y" * (length + 1),
        "ab" * length,
    ]
    texts += [
        None,
        "",
        generate_text(52, 20_000) + at_threshold,
        generate_text(53, length),
        generate_text(53, length),
    ]
    duplicate_rows = [(99, generate_text(54, length))] * 2 + [(0, texts[0])]
    return [
        *enumerate(texts),
        *duplicate_rows,
        (99, f"other {at_threshold}"),
        (None, f"{at_threshold}!"),
        (None, generate_text(55, length)),
    ]


@pytest.mark.parametrize(
    ("session", "length", "ends_per_task"), [("spark", 400, 2048), ("strained", 21, 2)]
)
def test_removes_exactly_the_repeated_windows(request, session, length, ends_per_task):
    rows = generate_overlapping_docs(length)
    repeats_df = find_repeats(
        documents(request.getfixturevalue(session), rows), length, ends_per_task
    )
    results = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in repeats_df.collect()
    ]
    assert Counter(results) == reference_passage_removal(rows, length)


@pytest.mark.parametrize(
    ("session", "length", "shorter"), [("spark", 400, 250), ("strained", 21, 13)]
)
def test_reporting_shorter_repeats_is_exact_and_does_not_affect_removal(
    request, session, length, shorter
):
    duplicate_text = generate_text(60, length)
    rows = [
        *generate_overlapping_docs(length),
        *generate_overlapping_docs(shorter),
        (200, duplicate_text),
        (None, duplicate_text),
        (201, f"#{duplicate_text[9:][:length]}#"),
    ]
    results = find_repeats(
        documents(request.getfixturevalue(session), rows), length, report_bytes=shorter
    ).collect()
    removals = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )
    assert removals == reference_passage_removal(rows, length)
    reported_spans = Counter(
        (row.doc_id, tuple(map(tuple, row.repeats))) for row in results
    )
    assert reported_spans == Counter(
        result[:2] for result in reference_passage_removal(rows, shorter).elements()
    )


def test_rejects_report_threshold_above_removal_threshold(spark):
    with pytest.raises(ValueError, match="report_bytes"):
        find_repeats(documents(spark, []), 400, report_bytes=401)


def test_removal_preserves_valid_utf8_and_rows_without_repeats(spark):
    docs = documents(
        spark, [(1, "1 sharedé!"), (2, "2_sharedè?"), (3, None), (4, "own")]
    )
    deduplicated_df = remove_repeats(docs, 5)
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "1 !",
        2: "2_?",
        3: None,
        4: "own",
    }
    assert_columns_pass_through(deduplicated_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


def test_ranks_match_prefix_order_across_partitions_and_batches(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    text = b"mississippi " + b"a" * 40 + b" missing ssipp"
    symbols = [
        (0, offset, 1, text[offset : offset + 1])
        for offset in range(len(text))
        if text[offset] != ord(" ")
    ]
    packed_df, boundaries = find_repeated_prefixes(
        make_df(session, "chunk long, position int, width int, symbol binary", symbols),
        4,
    )
    prefixes = boundaries.prefixes(packed_df.toArrow()).tolist()
    for level, size in enumerate((1, 2, 4)):
        counts = Counter(
            word[offset : offset + size]
            for word in text.split()
            for offset in range(len(word) - size + 1)
        )
        ranked = sorted(
            (rank, text[offset : offset + width])
            for offset, width, rank in prefixes
            if rank >> LEVEL_SHIFT == level
        )
        assert [prefix for _, prefix in ranked] == sorted(
            prefix for prefix in counts.elements() if counts[prefix] > 1
        )
        assert (
            len(set(ranked))
            == len(dict(ranked))
            == len({prefix for _, prefix in ranked})
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=40, max_size=120), st.integers(3, 40))
def test_window_segmentation_is_independent_of_position(base_text, window_size):
    segmenter = PhraseSegmenter(window_size)
    boundaries_by_window = defaultdict(set)
    parts = [base_text.encode(), f"cab{base_text}{base_text}bb".encode()]
    text = b"".join(parts)
    offsets = np.cumsum([0, *map(len, parts)])
    phrase_ids, starts, _ = segmenter.phrases(segmenter.minimizers(text), offsets)
    runs = segmenter.runs(segmenter.minimizers(text), offsets)
    start_by_phrase = dict(zip(phrase_ids, starts))
    assert runs.count.sum() == sum(len(part) - window_size + 1 for part in parts)
    for start, count, first, last, _, end in zip(*runs):
        for offset in range(start, start + count):
            boundaries_by_window[text[offset : offset + window_size]].add(
                (
                    *(
                        start_by_phrase[phrase_id] - offset
                        for phrase_id in range(first, last)
                    ),
                    end - offset,
                )
            )
    assert all(len(boundaries) == 1 for boundaries in boundaries_by_window.values())
