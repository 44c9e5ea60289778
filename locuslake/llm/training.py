"""Shared utilities for the kernel classifiers: size-limited training samples and the Nystroem feature map."""

from collections import Counter
from collections.abc import Hashable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, length, lit, xxhash64

from locuslake.llm.steps import take_sample, uniform_hash, stored
from locuslake.llm.texts import decode_utf8, encode_utf8

MAX_LABELS = 1000

_MIN_EIGENVALUE = 1e-6


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[str], list[Hashable]]:
    """Collect a stratified sample of untruncated texts and their labels.

    The `max_rows` and `max_bytes` limits are shared evenly across labels. `labels` has columns `doc_id` and `label`.
    Rows are sampled by a hash of the id, so the result is independent of partitioning. Null ids, null labels and empty
    texts are dropped, and texts are deduplicated within each label.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    labelled = stored(labelled.withColumn("draw", uniform_hash("doc_id")))
    label_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not label_counts:
        return [], []

    # The uniform hash times the label's row count approximates the row's rank within that label.
    rank = (
        col("draw")
        * create_map(*(lit(value) for row in label_counts for value in row))[
            col("label")
        ]
    )
    sampled_ids = stored(take_sample(labelled, rank, max_rows, "doc_id", "label"))
    texts = docs.select("doc_id", encode_utf8("text").alias("bytes")).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = texts.withColumn("key", xxhash64("label", "bytes")).filter(
        length("bytes") > 0
    )
    candidates = texts.groupBy("key", "label", length("bytes").alias("size")).agg(
        F.min("draw").alias("draw")
    )

    bytes_per_label, keys = Counter(), []
    for key, label, size, _ in (
        candidates.orderBy("draw", "key").limit(max_rows).collect()
    ):
        if bytes_per_label[label] + size <= max_bytes // len(label_counts):
            bytes_per_label[label] += size
            keys.append(key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = (
        texts.join(broadcast(keys_df), "key")
        .select("key", "label", "bytes")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    return decode_utf8(sample["bytes"]), sample["label"].to_pylist()


def nystroem_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that projects kernel values against the landmarks to Nystroem features.

    Inner products of these features approximate the kernel.
    See Williams and Seeger, "Using the Nystroem method to speed up kernel machines", 2001.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_threshold = eigenvalues > _MIN_EIGENVALUE * eigenvalues.max()
    return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])
