"""Test that streaming results match batch results despite out-of-order data and micro-batch replay after a restart."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_seconds

from locuslake import schemas
from locuslake.sources.qtl_files import stream_qtl_files
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse
from locuslake.streaming.ingest import (
    CurrentAssociations,
    DeliveryProgress,
    start_qtl_ingest_stream,
)
from locuslake.streaming.micro_batches import (
    UpsertTable,
    append_once,
    start,
    stream_parquet,
)
from locuslake.streaming.serving import TissueRanking, VariantSearchResults
from tests.building import collect_multiset, make_df, gene, qtl, star, write_qtl_file

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes input rows and runs the stream. Each restart first replays the previous micro-batch."""

    def write_and_run(start_stream, schema, *rows: tuple) -> None:
        make_df(spark, schema, rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        start_stream(
            stream_parquet(spark, str(tmp_path / "inbox"), schema)
        ).awaitTermination()
        delete_last_checkpoint_commit(tmp_path / "checkpoint")

    return write_and_run


def raw(
    variant: str | None,
    pvalue: float | None,
    offset_minutes: float = 0,
    accession: str = "G.1",
) -> tuple:
    return (
        "file",
        accession,
        variant,
        0.5,
        2.0,
        pvalue,
        NOON + timedelta(minutes=offset_minutes),
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    tables = star(spark, [gene(1, "FTO")], [(1, "Gum", "Gum ridge")])
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    warehouse.create(dim_gene=tables.dim_gene, dim_tissue=tables.dim_tissue)
    pvalues_by_tissue = {
        "Gum": {"1_1_A_G_b37": 0.01, "rs1": 0.01},
        "Gum_ridge": {"1_2_A_G_b37": 0.01},
        "Ear": {"rs2": 0.01},
    }
    for tissue, pvalues in pvalues_by_tissue.items():
        write_qtl_file(tmp_path / "inbox", tissue, {**pvalues, "1_9_A_G_b37": 0.5})
        stream_df = stream_qtl_files(spark, str(tmp_path / "inbox"), batch_bytes=1)
        start_qtl_ingest_stream(
            warehouse, stream_df, str(tmp_path / "checkpoint")
        ).awaitTermination()
        delete_last_checkpoint_commit(tmp_path / "checkpoint")
    assert collect_multiset(
        warehouse.fact_qtl.read(), "tissue_id", "build_37_pos"
    ) == Counter([(1, 1), (1, 2)])
    assert collect_multiset(warehouse.rejected_qtls.read(), "reject_reason") == {
        "too_few_tokens": 1,
        "unmatched_file": 1,
    }


def test_upserts_resolve_by_event_time_not_arrival_order(spark, tmp_path, arrive):
    associations = CurrentAssociations(spark, str(tmp_path))
    initial_rows = [
        raw("updated", 0.01),
        raw("withdrawn", 0.01),
        raw("late", 0.03, 5),
        raw("tied", 0.05),
        raw(None, 0.01),
    ]
    arrive(associations.follow, schemas.QTL_RAW, *initial_rows)
    assert associations.read().count() == 4
    arrive(
        associations.follow,
        schemas.QTL_RAW,
        raw("updated", 0.02, 1, "G.2"),
        raw("withdrawn", 0.5, 2),
        raw("tied", 0.04),
    )
    arrive(
        associations.follow,
        schemas.QTL_RAW,
        raw("withdrawn", 0.001, 1),
        raw("late", 0.001),
        raw("tied", math.nan),
    )
    assert collect_multiset(associations.read(), "snp_id", "pvalue") == Counter(
        [("updated", 0.02), ("late", 0.03), ("tied", 0.04)]
    )


def test_late_row_is_counted_in_its_event_time_window(spark, tmp_path, arrive):
    progress = DeliveryProgress(spark, str(tmp_path))
    arrive(
        progress.follow,
        schemas.QTL_RAW,
        raw("a", 0.01),
        raw("a", 0.1, 59.99),
        raw("a", None, 60),
    )
    arrive(progress.follow, schemas.QTL_RAW, raw("a", 0.01, 60_000))
    arrive(progress.follow, schemas.QTL_RAW, raw("a", math.nan, 1))
    hourly_df = progress.read().withColumn(
        "hour", (unix_seconds("hour_start") - NOON.timestamp()) / 3600
    )
    assert collect_multiset(
        hourly_df, "hour", "n_rows", "n_significant", "n_missing"
    ) == Counter([(0, 3, 1, 1), (1, 1, 0, 1), (1000, 1, 1, 0)])


def test_tissue_reenters_ranking_with_cumulative_row_count(spark, tmp_path, arrive):
    ranking = TissueRanking(spark, str(tmp_path), top=2)
    dim_tissue = make_df(
        spark,
        schemas.DIM_TISSUE,
        [(1, None, "one"), (2, None, None), (3, None, "three")],
    )

    def ingest_and_get_ranking(*rows: tuple) -> list[tuple]:
        arrive(
            lambda stream_df: ranking.follow(stream_df, dim_tissue),
            schemas.FACT_QTL,
            *rows,
        )
        return sorted(
            collect_multiset(
                ranking.read(), "gene_id", "tissue_rank", "tissue_id", "n_rows"
            ).elements()
        )

    assert ingest_and_get_ranking(
        qtl(1, 1, pvalue=0.05), qtl(2, 1), qtl(1, 9, pvalue=0.0)
    ) == [(1, 1, 1, 1), (2, 1, 1, 1)]
    assert ingest_and_get_ranking(qtl(1, 3), qtl(1, 2), qtl(1, 1, pvalue=None)) == [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (2, 1, 1, 1),
    ]
    assert ingest_and_get_ranking(qtl(1, 1, pvalue=1e-9)) == [
        (1, 1, 1, 2),
        (1, 2, 2, 1),
        (2, 1, 1, 1),
    ]


def test_each_variant_search_produces_one_result(spark, tmp_path, arrive):
    tables = star(
        spark,
        [gene(1, "b"), gene(2, "Z")],
        qtls=[qtl(1, position=950), qtl(2, position=1050)],
    )
    variants_df = make_df(
        spark,
        schemas.VARIANT_POSITIONS,
        [("rs1", "chr1", 1000, None), ("rs2", "chr1", 999, None)],
    )
    results = VariantSearchResults(spark, str(tmp_path))
    start_stream = partial(
        results.follow,
        variants=variants_df,
        fact_qtl=tables.fact_qtl,
        dim_gene=tables.dim_gene,
    )
    batches = [
        [(1, "rsid", "rs1"), (2, "gene", "rs1")],
        [(3, "rsid", None)],
        [(4, "rsid", "rs1"), (5, "rsid", "rs2")],
    ]
    for batch in batches:
        arrive(
            start_stream,
            schemas.SEARCHES,
            *((*search, *[None] * 7, NOON) for search in batch),
        )
    assert collect_multiset(results.read()) == Counter(
        [
            (1, "rs1", 2, ("Z", "b")),
            (3, None, 0, ()),
            (4, "rs1", 2, ("Z", "b")),
            (5, "rs2", 1, ("b",)),
        ]
    )


def test_fact_table_is_scanned_once_across_search_batches(spark, tmp_path, arrive):
    positions = range(0, 300 * 10**5, 10**5)
    tables = star(spark, [gene(1, "A")], qtls=[qtl(position=pos) for pos in positions])
    tables.fact_qtl.write.parquet(str(tmp_path / "fact"))
    variants_df = make_df(
        spark,
        schemas.VARIANT_POSITIONS,
        [(f"rs{pos}", "chr1", pos, None) for pos in positions],
    )
    results = VariantSearchResults(spark, str(tmp_path))
    fact_df = spark.read.parquet(str(tmp_path / "fact"))
    start_stream = partial(
        results.follow, variants=variants_df, fact_qtl=fact_df, dim_gene=tables.dim_gene
    )
    for batch in batched(positions, 100):
        arrive(
            start_stream,
            schemas.SEARCHES,
            *((pos, "rsid", f"rs{pos}", *[None] * 7, NOON) for pos in batch),
        )
        # Truncate the fact table's files so that any later scan fails.
        for file in (tmp_path / "fact").glob("*.parquet"):
            file.write_bytes(b"")
    assert collect_multiset(results.read(), "genes") == {("A",): 300}


def test_appends_remain_exactly_once_across_compaction(spark, tmp_path, arrive):
    table = Table(spark, str(tmp_path / "table"), schemas.columns(value=schemas.INT))

    def start_stream(stream_df):
        return start(
            stream_df,
            partial(append_once, table, merge_after=2),
            str(tmp_path / "checkpoint"),
        )

    for value in range(5):
        arrive(start_stream, table.schema, (value,))
    assert collect_multiset(table.read()) == Counter(range(5))
    assert len(table.current_folders()) == 2


def test_compaction_keeps_only_latest_row_per_key(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), schemas.columns(key=schemas.INT, version=schemas.INT)
    )
    upsert_table = UpsertTable(table, ["key"], ["-version"], compact_after=2)
    for rows in ([(1, 1), (2, 1)], [(1, 3)], [(1, 2)]):
        upsert_table.upsert(make_df(spark, table.schema, rows))
    assert (
        collect_multiset(upsert_table.read())
        == collect_multiset(table.read())
        == Counter([(1, 3), (2, 1)])
    )
