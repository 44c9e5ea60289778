"""Embedding deduplication with random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

Identical vectors are collapsed into one row with a count and hashed once. In each hash table, a vector's bucket is
given by the signs of its random projections. Vectors in a bucket are compared by matrix multiplication. Large buckets
are split into chunks, and each pair of chunks forms a separate tile. A tile returns only a link count per vector and a
spanning forest, so the full set of pairs in a dense cluster is never materialized. A link is counted in the first
table where its two vectors collide. All pairs within a ball (see `dense_balls`) are links, and are counted without
comparison.

Vectors are compared only if they have the same non-null label and the same dimension. Vectors that are null, empty or
all zero, or contain a null or non-finite component, are never linked. Duplicate rows count as separate vectors.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from locuslake.llm.arrays import iter_group_batches, union_sets
from locuslake.llm.dense_balls import NO_BALL, assign_ball, normalize_embeddings
from locuslake.llm.steps import stored, with_component_ids
from locuslake.operators.joins import balanced_join

THRESHOLD = 0.93
RECALL = 0.99
CHUNK_SIZE = 256

_FEWEST_BITS, _MOST_BITS = 16, 31
_VECTORS_PER_BUCKET = 16
_TILE_KEYS = ["bucket", "left_chunk", "right_chunk"]
_TILES_PER_BATCH = 1000


def find_similar_groups(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    chunk_size: int = CHUNK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `vectors` must have `vec_id`, `embedding` and `label`. Other columns are ignored. A pair with cosine similarity
    equal to `threshold` is found with probability `recall`, and more similar pairs with higher probability. Pairs below
    the threshold are never linked. `component_id` is the smallest id in the connected component, and `kept` marks the
    rows with that id.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0),
        lit(False),
    )
    valid_rows = vectors.filter(is_valid).select("vec_id", "label", "embedding")
    points = valid_rows.groupBy("label", "embedding").agg(count("*").alias("copies"))
    points = stored(points.withColumn("point", monotonically_increasing_id()))
    members = stored(
        balanced_join(valid_rows, points, ["label", "embedding"]).select(
            "vec_id", "point", "copies"
        )
    )

    max_label_count = (
        points.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    num_bits, num_tables = choose_lsh_params(max_label_count, threshold, recall)
    bucketing_cols = {
        "signs": _lsh_signatures("embedding", num_bits, num_tables, seed),
        "ball": assign_ball(points, threshold),
    }
    hashed = stored(points.withColumns(bucketing_cols))
    links = stored(
        _compare_tiles(_assign_tiles(hashed, chunk_size), threshold).unionByName(
            _link_within_balls(hashed)
        )
    )
    edges = links.select(col("point").alias("a"), col("root").alias("b"))
    degrees = stored(links.groupBy("point").agg(F.sum("links").alias("links")))

    grouped = balanced_join(
        with_component_ids(members, edges, "point", "vec_id"), degrees, "point", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    valid_results = grouped.select("vec_id", n_links.alias("n_links"), "component_id")
    invalid_results = vectors.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplanes per table needed to keep buckets small, and the tables needed to reach `recall`."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1.")
    collision_prob = 1 - math.acos(threshold) / math.pi
    # Extra hyperplanes are effectively free while each table still finds an eighth of the pairs at the threshold.
    min_bits = min(_FEWEST_BITS, math.ceil(math.log(1 / 8, collision_prob)))
    num_bits = min(
        _MOST_BITS,
        max(min_bits, math.ceil(math.log2(num_vectors / _VECTORS_PER_BUCKET))),
    )
    return num_bits, math.ceil(
        math.log1p(-recall) / math.log1p(-(collision_prob**num_bits))
    )


def _lsh_signatures(
    embedding_col: str, num_bits: int, num_tables: int, seed: int
) -> Column:
    """Return a column of LSH signatures, packing the projection sign bits into one integer per table."""

    @arrow_udf("array<int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = np.zeros((len(embeddings), num_tables), np.int32)
        for dim in np.unique(dims):
            vectors = normalize_embeddings(embeddings.filter(dims == dim))
            rng = np.random.default_rng(seed)
            for table in range(num_tables):
                sign_bits = vectors @ rng.standard_normal((dim, num_bits)) > 0
                signatures[dims == dim, table] = sign_bits @ (1 << np.arange(num_bits))
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * num_tables, signatures.ravel()
        )

    return compute_signatures(embedding_col)


def _link_within_balls(hashed: DataFrame) -> DataFrame:
    """Return each `point` in a ball with its number of `links` to the ball's other rows, and the ball's `root`."""
    members = hashed.filter(col("ball") != NO_BALL)
    # Safe to broadcast: there are fewer balls than sampled vectors.
    balls = broadcast(
        members.groupBy("ball").agg(
            F.sum("copies").alias("rows"), F.min("point").alias("root")
        )
    )
    return members.join(balls, "ball").select(
        "point", (col("rows") - col("copies")).alias("links"), "root"
    )


def _assign_tiles(hashed: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each vector to its tiles. Only ids are shuffled until buckets with no candidate pairs are dropped.

    Members of a bucket's largest ball go in the bucket's last chunks, which are not paired with each other.
    """
    signatures = posexplode("signs").alias("table", "sign")
    entries = hashed.select(
        "point", "ball", "label", size("embedding").alias("length"), signatures
    )
    bucket_keys = ["label", "length", "table", "sign"]
    largest_ball = F.max(when(col("ball") != NO_BALL, struct("count", "ball"))).alias(
        "largest"
    )
    sizes = (
        entries.groupBy(*bucket_keys, "ball")
        .count()
        .groupBy(*bucket_keys)
        .agg(F.sum("count").alias("size"), largest_ball)
    )
    main_ball_size = coalesce("largest.count", lit(0))
    buckets = sizes.filter((col("size") > 1) & (col("size") > main_ball_size)).select(
        *bucket_keys,
        monotonically_increasing_id().alias("bucket"),
        col("largest.ball").alias("main_ball"),
        ceil((col("size") - main_ball_size) / chunk_size).alias("loose_chunks"),
        ceil(main_ball_size / chunk_size).alias("ball_chunks"),
    )
    bucketed = balanced_join(entries, stored(buckets), bucket_keys).join(
        hashed.drop("label", "ball"), "point"
    )

    in_main_ball = col("ball") == col("main_ball")
    salt = F.hash("embedding")
    loose_chunks = col("loose_chunks")
    ball_chunks = col("ball_chunks")
    chunk = when(in_main_ball, loose_chunks + pmod(salt, ball_chunks)).otherwise(
        pmod(salt, loose_chunks)
    )
    num_partners = when(in_main_ball, loose_chunks).otherwise(
        loose_chunks + ball_chunks
    )
    paired = bucketed.select(
        "*",
        chunk.alias("chunk"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    chunk_cols = least("chunk", "partner").alias("left_chunk"), greatest(
        "chunk", "partner"
    ).alias("right_chunk")
    return paired.select(
        "bucket", *chunk_cols, "chunk", "table", *hashed.drop("label").columns
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and linked `point`, with its number of `links` in the tile and its union-find `root`."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            (
                _compare_tile(tile, threshold)
                for tile in iter_group_batches(batches, _TILE_KEYS)
            ),
            _TILES_PER_BATCH,
        ):
            yield pa.record_batch(list(np.hstack(results)), ["point", "links", "root"])

    by_tile = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return by_tile.mapInArrow(compare_batches, "point long, links long, root long")


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    vectors = normalize_embeddings(tile["embedding"])
    left, right = np.nonzero(vectors @ vectors.T >= threshold)
    if len(left) <= len(vectors):
        return np.zeros((3, 0), np.int64)
    point, copies, chunk, ball = (
        tile[name].to_numpy() for name in ("point", "copies", "chunk", "ball")
    )
    within_chunk = tile["left_chunk"][0] == tile["right_chunk"][0]
    keep_mask = left < right if within_chunk else chunk[left] < chunk[right]
    keep_mask &= (ball[left] != ball[right]) | (ball[left] == NO_BALL)
    left, right = left[keep_mask], right[keep_mask]
    for prior_signatures in (
        tile["signs"]
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .T[: tile["table"][0].as_py()]
    ):
        is_new_pair = prior_signatures[left] != prior_signatures[right]
        left = left[is_new_pair]
        right = right[is_new_pair]

    link_counts = np.bincount(left, copies[right], len(vectors)) + np.bincount(
        right, copies[left], len(vectors)
    )
    roots = np.arange(len(vectors))
    union_sets(roots, left, right)
    return np.stack([point, link_counts.astype(np.int64), point[roots]])[
        :, link_counts > 0
    ]
