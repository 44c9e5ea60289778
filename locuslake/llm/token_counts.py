"""Per-document token counts for flat token files, computed by scanning for the end-of-document id.

Each file contains only token ids of one integer type, without a header or an index. Files are split into blocks that
tasks scan independently, so one huge file gets the same parallelism as many small ones. A prefix scan over one summary
row per block then gives each block the number of preceding documents and the start offset of its first document.

Executors read the blocks through `pyarrow.fs`, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    when,
)

from locuslake.llm.steps import stored

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 16


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` (a URI) and `length` (in bytes) of matching files in a directory, without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files.select(col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: `path`, zero-based `ordinal`, `first_token` offset, `n_tokens` and `terminated`.

    Separators are not counted, so two consecutive separators produce an empty document. Tokens after a file's last
    separator form a document that is not `terminated`, and a trailing partial token is ignored. A document may span any
    number of blocks but never two files. `files` must have `path` and `length`; other columns are ignored. Duplicate
    paths are read once. Empty files and rows with a null in either column produce no documents.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    file_sizes = (
        files.filter(isnotnull("path"))
        .groupBy("path")
        .agg(expr(f"max(length) div {bytes_per_token}").alias("tokens"))
    )
    block_starts = explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    blocks = stored(
        file_sizes.filter("tokens > 0").select(
            "path", block_starts.alias("block"), "tokens"
        )
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block"]
            stop = min(block["block"] + block_tokens, block["tokens"])
            tokens = np.frombuffer(
                _read_byte_range(
                    block["path"],
                    start * bytes_per_token,
                    (stop - start) * bytes_per_token,
                ),
                dtype,
            )
            ends = start + np.flatnonzero(tokens == separator)
            if stop == block["tokens"] and tokens[-1] != separator:
                ends = np.append(ends, stop)
            if len(ends):
                gaps = np.diff(ends, prepend=ends[0])
                summary = {
                    "documents": len(ends),
                    "last_end": ends[-1],
                    "ends": ends,
                    "gaps": gaps,
                }
                yield pa.RecordBatch.from_pylist([block | summary])

    schema = "path string, block long, tokens long, documents long, last_end long, ends array<long>, gaps array<long>"
    block_summaries = stored(
        blocks.repartition(num_partitions, "path", "block").mapInArrow(
            scan_blocks, schema
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_summaries.select(
        "path",
        "block",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    docs = block_summaries.join(block_offsets, ["path", "block"]).select(
        "*", posexplode(arrays_zip("ends", "gaps"))
    )
    end = col("col.ends")
    first_token = (
        when(col("pos") == 0, col("end_before")).otherwise(end - col("col.gaps")) + 1
    )
    return docs.select(
        "path",
        (col("documents_before") + col("pos")).alias("ordinal"),
        first_token.alias("first_token"),
        (end - first_token).alias("n_tokens"),
        (end < col("tokens")).alias("terminated"),
    )


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        content = file.read_at(size, offset)
    if len(content) < size:
        raise OSError(f"{uri} is shorter than its listed length.")
    return content
