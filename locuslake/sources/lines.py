"""Read text files as numbered lines, the input format of the matrix, gene list and GWAS upload parsers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from locuslake import schemas
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.scratch import materialize
from locuslake.sources.folders import percent_decode


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or the files in a directory, as `file_name`, `line_no` (1-based) and `line`.

    Large files are still read in splits. Line numbers within a split are offset by the line count of earlier splits.
    A path ending in '.parquet' is read as a table of already numbered lines.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(schemas.INBOX_LINES).parquet(path).drop("folder")
    lines = materialize(
        spark.read.text(path).select(
            percent_decode(col("_metadata.file_name")).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("serial").alias("last"), count("*").alias("n")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - col("last")).alias("shift")
    )
    return balanced_join(
        lines, materialize_for_broadcast(offsets), ["file_name", "split"]
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "line")
