"""Benchmark decontamination: find documents that contain a benchmark passage, within an edit distance.

Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. Benchmark items are split
into overlapping passages, and a document is contaminated if any substring is within the maximum edit distance of a
passage. Partial copies of an item are therefore detected too. `qgram_search` finds every such match.

The benchmark is read in blocks of bounded size. Each block is indexed and requires one scan of the documents. If the
benchmark fits in a single block (about a megabyte of items), no shuffle is needed.

Null and empty texts are never contaminated, items too short to match reliably are ignored, and each row is evaluated
independently of its id. Items with a null id still flag documents but are omitted from `item_ids`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    explode,
    sha2,
    size,
    struct,
)

from locuslake.llm.arrays import counts_to_offsets, run_start_mask, to_struct_array
from locuslake.llm.qgram_search import GAP, PassageIndex
from locuslake.llm.steps import stored
from locuslake.llm.texts import (
    SPACE,
    code_points,
    decode_utf8,
    normalize_code_points,
    text_slices,
    encode_utf8,
)
from locuslake.operators.joins import balanced_join

_MAX_BATCH_BYTES = 1 << 21
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate passage matching.

    Passages are `passage_length` characters long and overlap by half. Items shorter than `shortest_item` are skipped.
    `error_rate` is the number of edits allowed per character. `q` and `block_passages` trade off time against memory.
    A large `q` also reduces the edits allowed in short passages, because at least one q-gram must match exactly.
    """

    passage_length: int = 100
    shortest_item: int = 30
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 20_000

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.shortest_item <= self.passage_length:
            raise ValueError(
                "It must hold that 0 < q <= shortest_item <= passage_length."
            )

    def passages(self, item: str) -> list[np.ndarray]:
        """Split an item into overlapping passages, aligning the last one with the end of the item."""
        codes = normalize_text(item)
        last_start = max(0, len(codes) - self.passage_length)
        starts = (
            [*range(0, last_start, max(1, self.passage_length // 2)), last_start]
            if len(codes) >= self.shortest_item
            else []
        )
        return [codes[start : start + self.passage_length] for start in starts]


def normalize_text(text: str) -> np.ndarray:
    """Return the text's code points, normalized to lowercase words separated by single spaces."""
    codes = normalize_code_points(code_points([text + " "])[0])
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return codes[keep_mask][:-1]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and the minimum `edit_distance` for each row.

    `edit_distance` is null if nothing matches. `benchmark` must have `item_id` and `text`. Other columns are ignored.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, config).select(
        "row.doc_id",
        (size("matches") > 0).alias("contaminated"),
        array_sort(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        array_min("matches.distance").alias("edit_distance"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark passage and return the rest unchanged."""
    return (
        _with_matches(docs, benchmark, config)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each input `row` with its `matches`. Earlier blocks' matches are materialized and joined on digest."""
    text = encode_utf8("row.text")
    empty_matches = array().cast(_MATCHES_SCHEMA)
    rows = docs.select(struct("*").alias("row")).withColumn("digest", sha2(text, 256))
    block_matches, prior_matches = None, None
    for block in _iter_passage_blocks(benchmark, config):
        if block_matches is not None:
            exploded = rows.select("digest", explode(block_matches).alias("match"))
            prior_matches = stored(
                (
                    exploded
                    if prior_matches is None
                    else exploded.unionByName(prior_matches)
                ).distinct()
            )
        block_matches = _match_passages(text, block, config)

    matched = rows.withColumn(
        "matches", empty_matches if block_matches is None else block_matches
    )
    if prior_matches is None:
        return matched
    matches_by_digest = stored(
        prior_matches.groupBy("digest").agg(collect_list("match").alias("earlier"))
    )
    joined = balanced_join(
        matched, matches_by_digest, "digest", "left", sized_like=rows
    )
    return joined.withColumn(
        "matches", concat("matches", coalesce("earlier", empty_matches))
    )


def _iter_passage_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Sequence[tuple[int | None, np.ndarray]]]:
    """Iterate over blocks of (item id, passage) pairs. The driver holds one benchmark partition at a time."""
    items = benchmark.select("item_id", encode_utf8("text")).toLocalIterator()
    passages = (
        (item_id, passage)
        for item_id, text in items
        for passage in config.passages(text.decode(errors="replace"))
    )
    return batched(passages, config.block_passages)


def _match_passages(
    text: Column, block: Sequence[tuple[int | None, np.ndarray]], config: MatchConfig
) -> Column:
    """Return an array column with the item id and minimum edit distance of each passage of `block` found in `text`."""
    item_ids = pa.array([item_id for item_id, _ in block], pa.int64())
    index = PassageIndex([passage for _, passage in block], config.q, config.error_rate)

    def search(texts: pa.BinaryArray) -> pa.ListArray:
        gap = np.full(index.margin, GAP, np.uint32)
        parts = [
            part
            for decoded in decode_utf8(texts)
            for part in (gap, normalize_text(decoded))
        ]
        passage_ids, distances, positions = index.search(np.concatenate([*parts, gap]))
        text_indices = (
            np.searchsorted(
                counts_to_offsets(list(map(len, parts)))[::2] + len(gap) // 2, positions
            )
            - 1
        )
        order = np.lexsort((distances, passage_ids, text_indices))
        best = order[
            run_start_mask(text_indices[order]) | run_start_mask(passage_ids[order])
        ]
        matches = to_struct_array(
            item_id=item_ids.take(passage_ids[best]), distance=distances[best]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_indices[best], minlength=len(texts))),
            matches,
        )

    @arrow_udf(_MATCHES_SCHEMA)
    def find_benchmark_matches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [search(texts[chunk]) for chunk in text_slices(texts, _MAX_BATCH_BYTES)]
        )

    return find_benchmark_matches(text)
