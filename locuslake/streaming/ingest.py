"""Streaming jobs that ingest raw association rows, upsert corrections and monitor delivery progress."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from locuslake.functions.evidence import LOAD_CUTOFF, nan_to_null
from locuslake.functions.identifiers import strip_version
from locuslake.operators.joins import balanced_join
from locuslake.plans.data_sources import FIRST_SOURCE_ID
from locuslake.plans.facts import filter_significant
from locuslake.plans.qtl_load import (
    fact_rows,
    build_file_audit_records,
    get_rejected_rows,
    stage_qtls,
    replace_nan_with_null,
)
from locuslake.plans.tissue_matching import match_files
from locuslake.schemas import LONG, QTL_RAW, TEXT, TIME, columns
from locuslake.scratch import cached, materialize
from locuslake.sources.qtl_files import to_qtl_lines
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse
from locuslake.streaming.micro_batches import (
    UpsertTable,
    append_once,
    start,
    get_streaming_query_id,
)

PROGRESS_SCHEMA = columns(
    file_name=TEXT, hour_start=TIME, n_rows=LONG, n_significant=LONG, n_missing=LONG
)


def start_qtl_ingest_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    checkpoint_path: str,
    source_id: int = FIRST_SOURCE_ID,
    tissue_overrides: Mapping[str, int] | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of raw rows to the QTL fact table, using the same rules as a batch load.

    Malformed rows, rows with unknown genes and rows from files with no matching tissue are quarantined. Streaming and
    batch loads share the same receipts. Late rows are appended for files that this stream started loading. Files
    already ingested by another load are skipped, and any data written to them since is quarantined.
    """
    dim_gene = warehouse.dim_gene.read()
    dim_tissue = warehouse.dim_tissue.read()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = get_streaming_query_id(warehouse.spark)
        receipts = warehouse.fact_qtl.receipts().filter(col("source_id") == source_id)
        other_receipts_by_file = receipts.filter(
            ~col("stream").eqNullSafe(query_id)
        ).groupBy("file_name")
        claimed_files = other_receipts_by_file.agg(
            coalesce(F.max("modified_at"), lit(0)).alias("taken_until")
        )
        is_unclaimed = isnull("taken_until")
        audit_cols = {
            "source_id": lit(source_id),
            "status": when(is_unclaimed, col("status")).otherwise("changed"),
            "tissue_id": when(is_unclaimed, col("tissue_id")),
        }
        with cached(batch_df):
            matched_files = match_files(batch_df, dim_tissue, tissue_overrides)
            files = materialize(
                matched_files.join(claimed_files, "file_name", "left").withColumns(
                    audit_cols
                )
            )
            lines = balanced_join(
                batch_df, files.select("file_name", "taken_until"), "file_name", "left"
            )
            staged_df = stage_qtls(
                lines.filter("coalesce(modified_at > taken_until, true)"), files
            )
            receipt = build_file_audit_records(files, staged_df, dim_gene, query_id)
            append_once(
                warehouse.rejected_qtls,
                get_rejected_rows(staged_df, dim_gene),
                batch_id,
            )
            append_once(
                warehouse.fact_qtl, fact_rows(staged_df, dim_gene), batch_id, receipt
            )

    return start(to_qtl_lines(raw_df), process_batch, checkpoint_path, trigger_interval)


class CurrentAssociations:
    """Maintains the latest version of each association test at `path`, handling out-of-order corrections.

    Tests that are no longer significant stay stored and are filtered out on read, so that a late-arriving older
    row cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        tie_breakers = [
            sort_expr
            for name in ("pvalue", "beta", "tstat")
            for sort_expr in (f"{name} IS NULL", name)
        ]
        self._tests = UpsertTable(
            Table(spark, f"{path}/tests", QTL_RAW),
            keys=["file_name", "ensembl_id", "snp_id"],
            precedence=["-unix_micros(written_at)", *tie_breakers],
        )

    def follow(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume a streaming query that upserts raw rows."""
        cleaned_df = replace_nan_with_null(raw_df).dropna(
            subset=["ensembl_id", "snp_id"]
        )
        cleaned_df = cleaned_df.withColumn(
            "ensembl_id", strip_version(col("ensembl_id"))
        )
        return start(
            cleaned_df,
            lambda batch_df, _: self._tests.upsert(batch_df),
            self._checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the association tests whose latest version is significant."""
        return filter_significant(self._tests.read())


class DeliveryProgress:
    """Maintains row counts per file and UTC hour at `path`.

    There is no watermark because rows must be counted however late they arrive. The state store holds one row per
    file and hour.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._hours = UpsertTable(
            Table(spark, f"{path}/hours", PROGRESS_SCHEMA),
            ["file_name", "hour_start"],
            ["-n_rows"],
        )

    def follow(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume a streaming query that counts raw rows per file and hour."""
        pvalue = nan_to_null(col("pvalue"))
        hourly_counts = raw_df.groupBy(
            "file_name", window("written_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("n_rows"),
            count_if(pvalue < LOAD_CUTOFF).alias("n_significant"),
            count_if(pvalue.isNull()).alias("n_missing"),
        )
        return start(
            hourly_counts,
            lambda batch_df, _: self._hours.upsert(batch_df),
            self._checkpoint,
            trigger_interval,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts."""
        return self._hours.read()
