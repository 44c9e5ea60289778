"""Exact Hamming distance search over 64-bit codes, using a hierarchical index in Gray code order.

When sorted by Gray rank, adjacent codes share many bits. Each index node covers a range of consecutive codes and
stores a `mask` of the bits they all share and the `pattern` of those bits. A child's mask includes its parent's, so the
distance between two nodes never decreases with depth. Once it exceeds the limit, all pairs of their descendants are
pruned (Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).

Codes that differ in at most d bits match on at least one of d + 1 blocks. One tree is built per block, with the codes
rotated so that the block occupies the most significant bits, and pairs that differ in that block are also pruned. Most
node pairs are therefore eliminated near the root.

Spark builds and traverses the levels above the pages. Tasks do the same locally within each pair of pages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
)

from locuslake.llm.arrays import union_sets
from locuslake.llm.steps import stored

PAGE_SIZE = 4096

_PAGE_FANOUT = 32
_CODE_FANOUT = 2
_NODE_PAIRS_PER_BATCH = 1 << 16

TreeLevel = tuple[np.ndarray, np.ndarray]


def connecting_edges(
    codes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `code` values with the same components as all pairs within `max_distance`.

    Each pair of pages emits a spanning forest, so a dense cluster yields about as many edges as it has codes.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    block_bits = 64 // (max_distance + 1)
    pages = stored(_build_pages(codes, max_distance + 1, block_bits, page_size))
    pairs = _candidate_page_pairs(pages, max_distance, block_bits)
    for side in "ab":
        page_id = struct("part", "serial").alias(side)
        page_codes = pages.select(
            "rotation", page_id, col("codes").alias(f"{side}_codes")
        )
        pairs = pairs.join(page_codes.hint("merge"), ["rotation", side])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, is_same_page, *code_lists in zip(*batch.columns):
                left, right = (
                    code_list.values.to_numpy().view(np.uint64)
                    for code_list in code_lists
                )
                endpoints = _spanning_edges(
                    left, right, is_same_page.as_py(), max_distance, block_bits
                )
                shifts = np.uint64(rotation.as_py()), np.uint64(-rotation.as_py() % 64)
                yield pa.record_batch(
                    [
                        (end >> shifts[0] | end << shifts[1]).view(np.int64)
                        for end in endpoints
                    ],
                    ["a", "b"],
                )

    page_pairs = pairs.select("rotation", col("a") == col("b"), "a_codes", "b_codes")
    return page_pairs.mapInArrow(find_edges, "a long, b long")


def with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add a `rank` column that sorts `code` in reflected Gray code order."""
    ranked = codes.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked.withColumn("rank", col("rank").bitwiseXOR(-(1 << 63)))


def _build_pages(
    codes: DataFrame, num_blocks: int, block_bits: int, page_size: int
) -> DataFrame:
    """Sort each rotation's codes and split them into pages, keyed by partition id and sequence number within it."""
    rotations = codes.withColumn(
        "rotation", explode(lit([block * block_bits for block in range(num_blocks)]))
    )
    rotated_code = expr(
        "shiftleft(code, rotation) | shiftrightunsigned(code, 64 - rotation)"
    )
    rotated = rotations.select("rotation", rotated_code.alias("code"))
    ordered = (
        with_gray_rank(rotated)
        .repartitionByRange("rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
    )

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        page_number = 0
        for batch in batches:
            rotations, all_codes = (column.to_numpy() for column in batch.columns)
            for rotation in np.unique(rotations).tolist():
                rotation_codes = all_codes[rotations == rotation]
                for page in np.array_split(
                    rotation_codes, -(-len(rotation_codes) // page_size)
                ):
                    pattern = np.bitwise_and.reduce(page)
                    mask = ~(pattern ^ np.bitwise_or.reduce(page))
                    row = dict(
                        rotation=rotation,
                        part=partition_id,
                        serial=page_number,
                        mask=mask,
                        pattern=pattern,
                        codes=page,
                    )
                    yield pa.RecordBatch.from_pylist([row])
                    page_number += 1

    schema = "rotation long, part long, serial long, mask long, pattern long, codes array<long>"
    return ordered.select("rotation", "code").mapInArrow(paginate, schema)


def _candidate_page_pairs(
    pages: DataFrame, max_distance: int, block_bits: int
) -> DataFrame:
    """Return each rotation's page pairs (`a`, `b`) that remain after pruning by their ancestor nodes."""
    num_partitions, max_pages = (
        1 + (max_id or 0)
        for max_id in pages.agg(F.max("part"), F.max("serial")).first()
    )
    levels = [
        pages.select(
            "rotation",
            (col("part") * max_pages + col("serial")).alias("node"),
            "mask",
            "pattern",
        )
    ]
    parent = expr(f"node div {_PAGE_FANOUT}")
    while _PAGE_FANOUT ** len(levels) < num_partitions * max_pages:
        shared_mask = expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))")
        siblings = levels[-1].groupBy("rotation", parent.alias("node"))
        levels.append(
            siblings.agg(shared_mask.alias("mask"), bit_and("pattern").alias("pattern"))
        )

    def select_join_side(level: DataFrame, side: str) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{side}_{column}")
            for column in ("node", "mask", "pattern")
        ]
        return level.select("rotation", parent.alias(side), *prefixed_cols)

    def decode_page_id(side: str) -> Column:
        return struct(
            expr(f"{side} div {max_pages}").alias("part"),
            (col(side) % max_pages).alias("serial"),
        )

    diff_bits = expr("(a_pattern ^ b_pattern) & a_mask & b_mask")
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        shiftrightunsigned(diff_bits, 64 - block_bits) == 0
    )
    pairs = pages.select("rotation", lit(0).alias("a"), lit(0).alias("b")).distinct()
    for level in reversed(levels):
        children = pairs.join(select_join_side(level, "a"), ["rotation", "a"]).join(
            select_join_side(level, "b"), ["rotation", "b"]
        )
        pairs = (
            children.filter("a_node <= b_node")
            .filter(is_candidate)
            .selectExpr("rotation", "a_node AS a", "b_node AS b")
        )
    return pairs.select(
        "rotation", decode_page_id("a").alias("a"), decode_page_id("b").alias("b")
    )


def _build_tree(codes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the masks and patterns of each tree level, from the leaf codes up to the root."""
    levels = [(~np.zeros_like(codes), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        group_starts = np.arange(0, len(masks), _CODE_FANOUT)
        shared_ones = np.bitwise_and.reduceat(patterns, group_starts)
        diff_bits = shared_ones ^ np.bitwise_or.reduceat(patterns, group_starts)
        levels.append(
            (np.bitwise_and.reduceat(masks, group_starts) & ~diff_bits, shared_ones)
        )
    return levels


def _spanning_edges(
    left: np.ndarray,
    right: np.ndarray,
    is_same_page: bool,
    max_distance: int,
    block_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse both pages' trees together depth first, returning edges from linked codes to their union-find roots."""
    height = next(
        height
        for height in range(64)
        if _CODE_FANOUT**height >= max(len(left), len(right))
    )
    left_tree = _build_tree(left, height)
    right_tree = _build_tree(right, height)
    codes = left if is_same_page else np.concatenate([left, right])
    roots = np.arange(len(codes))
    left_child, right_child = np.divmod(np.arange(_CODE_FANOUT**2), _CODE_FANOUT)

    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_masks, a_patterns), (b_masks, b_patterns) = (
            left_tree[level],
            right_tree[level],
        )
        is_valid = (
            (a < len(a_masks)) & (b < len(b_masks)) & ((a <= b) | (not is_same_page))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (a_patterns[a] ^ b_patterns[b]) & a_masks[a] & b_masks[b]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits >> np.uint64(64 - block_bits) == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            union_sets(roots, a, b + len(codes) - len(right))
            continue
        for start in range(0, len(a), _NODE_PAIRS_PER_BATCH):
            chunk = slice(start, start + _NODE_PAIRS_PER_BATCH)
            children = (
                a[chunk, None] * _CODE_FANOUT + left_child,
                b[chunk, None] * _CODE_FANOUT + right_child,
            )
            stack.append((level - 1, children[0].ravel(), children[1].ravel()))

    has_parent = roots != np.arange(len(codes))
    return codes[has_parent], codes[roots[has_parent]]
