"""File streaming sources and exactly-once micro-batch writes to tables.

After a restart, Spark may replay its last micro-batch. Each append is labelled with the query ID and batch ID,
and is skipped if a load with that label is already committed. Upserts are idempotent, so they are safe to replay.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter, prefilter_by_keys
from locuslake.operators.sizing import can_broadcast, materialize_for_broadcast
from locuslake.scratch import scratch_scope
from locuslake.sources.table import Table

LOADS_BEFORE_COMPACTION = 32


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in a directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(path)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` with each micro-batch and its batch ID.

    With a trigger `interval` such as '1 minute', the query keeps running. Otherwise it stops after processing all
    available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def get_streaming_query_id(spark: SparkSession) -> str:
    """Return the query ID, which is stable across restarts. Must be called from a micro-batch handler."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def append_once(
    table: Table,
    rows: DataFrame,
    number: int,
    receipt: DataFrame | None = None,
    merge_after: int = LOADS_BEFORE_COMPACTION,
) -> None:
    """Append the rows of batch `number` unless already committed. Must be called from a micro-batch handler.

    Small loads are compacted before the append rather than after, so the only batch that can be replayed keeps its
    own directory.
    """
    label = f"{get_streaming_query_id(table.spark)}-{number}"
    if not table.has_load(label):
        table.merge_recent(merge_after)
        table.append(rows, receipt, label)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each key's current row is the first when ordered by the SQL expressions in `precedence`.

    An upsert appends only the changed rows, so its cost scales with the batch size rather than the table size. Reads
    deduplicate by key, and periodic compaction rewrites the table with only the current rows. Upserts are idempotent.
    """

    table: Table
    keys: Sequence[str]
    precedence: Sequence[str]
    compact_after: int = LOADS_BEFORE_COMPACTION

    def upsert(self, rows: DataFrame) -> None:
        """Merge rows into the table."""
        self.table.append(self._current(rows))
        if len(self.table.current_folders()) > self.compact_after:
            self.table.rewrite(self.read())

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys in `lookup_df`.

        If the table is sorted by key, looking up a few keys skips most of the data.
        """
        df = self.table.read()
        if lookup_df is not None:
            keys_df = materialize_for_broadcast(lookup_df.select(*self.keys).distinct())
            if can_broadcast(keys_df):
                df = prefilter_by_keys(df, keys_df, self.keys[0])
            else:
                df = apply_bloom_filter(df, keys_df, self.keys)
            df = balanced_join(df, keys_df, self.keys, "left_semi")
        return self._current(df)

    def _current(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.table.schema.names if name not in self.keys
        ]
        current_row = min_by(
            struct(*value_columns), struct(*map(expr, self.precedence))
        )
        return (
            rows.groupBy(*self.keys)
            .agg(current_row.alias("first"))
            .select(*self.keys, "first.*")
        )
