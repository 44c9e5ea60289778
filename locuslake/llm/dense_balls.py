"""Dense clusters of near-duplicate vectors, whose links can be counted without pairwise comparison.

By the triangle inequality, two vectors are linked if both lie within half the threshold angle of a centre. One exact
cosine similarity per vector therefore covers all pairs in such a ball. Centres come from a bounded sample, which
detects clusters holding about 0.2% of the vectors or more. Missing a cluster increases run time but loses no links.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size, struct, to_json

from locuslake.llm.steps import take_sample, uniform_hash

NO_BALL = -1
SAMPLE_SIZE = 4096

_MIN_BALL_SAMPLES = 6
# Prevents floating-point rounding from including a vector on the ball's boundary.
_BOUNDARY_TOLERANCE = 1e-9


def normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix of L2-normalized rows, avoiding overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def assign_ball(
    points: DataFrame, threshold: float, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Return a column with the id of the first ball with the same `label` that contains `embedding`, or `NO_BALL`."""
    group_key = to_json(struct("label", size("embedding"))).alias("kind")
    sample_position = uniform_hash("label", "embedding") * points.count()
    sample = (
        take_sample(points, sample_position, sample_size)
        .select(group_key, "embedding")
        .toArrow()
    )
    sample_keys = sample["kind"].to_numpy()
    centres = defaultdict(list)
    next_ball_id = 0
    for key in np.unique(sample_keys):
        for centre in _find_centres(
            normalize_embeddings(
                sample["embedding"].filter(sample_keys == key).combine_chunks()
            ),
            threshold,
        ):
            centres[key].append((next_ball_id, centre))
            next_ball_id += 1
    min_cosine = np.sqrt((1 + threshold) / 2) + _BOUNDARY_TOLERANCE

    @arrow_udf("int")
    def find_ball(keys: pa.Array, embeddings: pa.Array) -> pa.Array:
        keys, assignments = keys.to_numpy(zero_copy_only=False), np.full(
            len(keys), NO_BALL, np.int32
        )
        for key in centres.keys() & set(keys):
            ball_ids, centre_vectors = map(np.array, zip(*centres[key]))
            in_ball = (
                normalize_embeddings(embeddings.filter(keys == key)) @ centre_vectors.T
                >= min_cosine
            )
            assignments[keys == key] = np.where(
                in_ball.any(axis=1), ball_ids[in_ball.argmax(axis=1)], NO_BALL
            )
        return pa.array(assignments)

    return find_ball(group_key, "embedding")


def _find_centres(vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Greedily select the largest neighbourhoods and return their normalized centroids."""
    adjacency = np.array([vectors @ vector >= threshold for vector in vectors])
    neighbour_counts = adjacency.sum(axis=1)
    centres = []
    while neighbour_counts.max() >= _MIN_BALL_SAMPLES:
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        centres.append((total := vectors[members].sum(axis=0)) / np.linalg.norm(total))
        neighbour_counts -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return centres
