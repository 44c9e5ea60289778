"""Test data visibility in tables, the warehouse and scratch storage after completed, retried and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from locuslake import schemas
from locuslake.operators.sizing import MAX_SORT_BYTES_KEY
from locuslake.plans import layout, maintenance
from locuslake.plans.integrity import IntegrityError, require_integrity
from locuslake.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from locuslake.sources.dataset import Dataset
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse
from tests.building import collect_multiset, make_df, gene, qtl, star

SCHEMA = schemas.columns(batch=schemas.LONG, value=schemas.TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "a table [1]"),
        SCHEMA,
        batch_keys=("batch",),
        receipt_schema=SCHEMA,
    )


def rows(table: Table, *records: tuple):
    return make_df(table.spark, table.schema, records)


def test_empty_table_has_full_schema(table):
    table.create()
    assert (table.read().dtypes, table.read().count()) == (
        [("batch", "bigint"), ("value", "string")],
        0,
    )
    assert (
        all("/schema/" in file for file in table.read().inputFiles())
        and table.read().inputFiles()
    )
    table.append(rows(table))
    assert (table.read().dtypes, table.read().count()) == (
        [("batch", "bigint"), ("value", "string")],
        0,
    )


def test_reading_missing_star_schema_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither created nor loaded"):
        Warehouse(spark, str(tmp_path)).fact_qtl.read()


def test_tiered_compaction_preserves_rows_and_receipts(table):
    for i in range(5):
        table.append(rows(table, (i % 2, str(i))), receipt=rows(table, (i % 2, str(i))))
        table.merge_recent(2)
    assert len({path.partition("/")[0] for path in table.current_folders()}) == 2
    assert (
        collect_multiset(table.read(), "value")
        == collect_multiset(table.receipts(), "value")
        == dict.fromkeys("01234", 1)
    )


def test_replace_batches_overwrites_only_matching_partitions(table):
    table.append(rows(table, (1, "old"), (2, "old")))
    table.append(rows(table, (1, "more")))
    snapshot_df = table.read()
    table.replace_batches(rows(table, (1, "new"), (3, "new")))
    table.append(rows(table, (1, "later")))

    assert set(collect_multiset(table.read())) == {
        (1, "new"),
        (1, "later"),
        (2, "old"),
        (3, "new"),
    }
    assert set(collect_multiset(snapshot_df)) == {(1, "old"), (1, "more"), (2, "old")}
    assert [Path(path).name for path in table.obsolete_folders()] == [
        "batch=1",
        "batch=1",
    ]


def test_rewrite_from_same_table_can_drop_partitions(table):
    table.append(rows(table, (1, "keep"), (2, "drop")))
    table.rewrite(table.read().filter("value = 'keep'"))
    assert list(collect_multiset(table.read())) == [(1, "keep")]


def test_failed_load_commits_no_rows_or_receipt(spark, table):
    table.append(rows(table, (1, "first")), receipt=rows(table, (1, "first")))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS batch", "if(id < 3, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_batches(failing_df, receipt=rows(table, (1, "failed")))
    assert (
        list(collect_multiset(table.read()))
        == list(collect_multiset(table.receipts()))
        == [(1, "first")]
    )


def test_load_without_success_marker_is_ignored(table):
    table.append(rows(table, (1, "half")), receipt=rows(table, (1, "half")))
    [success_marker] = Path(table.path, "rows").glob("*/_SUCCESS")
    success_marker.unlink()
    assert (
        table.read().count(),
        table.receipts().count(),
        table.obsolete_folders(),
    ) == (0, 0, [])

    table.append(rows(table, (1, "whole")))
    assert list(collect_multiset(table.read())) == [(1, "whole")]
    assert table.obsolete_folders() == [str(success_marker.parent)]


def test_backup_restores_rows_and_receipts_and_rejects_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "live"))
    tables = star(spark, [gene(1, "A")], qtls=[qtl(), qtl()])
    receipt = 1, 1, "a.txt", None, 0, None, 2, 0, 0, 0, 2
    warehouse.create(dim_gene=tables.dim_gene)
    warehouse.fact_qtl.append(
        tables.fact_qtl, receipt=make_df(spark, schemas.LOADED_FILES, [receipt])
    )

    restored = warehouse.copy_to(str(tmp_path / "backup")).copy_to(
        str(tmp_path / "restored")
    )
    assert [collect_multiset(df) for df in restored.star()] == [
        collect_multiset(df) for df in tables
    ]
    assert list(collect_multiset(restored.fact_qtl.receipts())) == [receipt]
    with pytest.raises(FileExistsError):
        restored.copy_to(warehouse.path)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "mistyped"))


def test_integrity_error_lists_constraint_violations(spark):
    sources_df = make_df(spark, "source_id long", [(1,)])
    require_integrity(
        star(spark, [gene(1, "A")], [(1, None, None)], [qtl()]), sources_df
    )

    invalid_tables = star(
        spark,
        [gene(1, "A"), gene(1, None)],
        [(1, "x", "y")],
        [qtl(gene_id=2), qtl(position=None)],
    )
    with pytest.raises(IntegrityError) as exc_info:
        require_integrity(invalid_tables, sources_df)
    assert set(str(exc_info.value).split("; ")) == {
        "dim_gene: duplicate_key (1)",
        "dim_gene: null_required (1)",
        "fact_qtl: orphan_gene (1)",
        "fact_qtl: null_required (1)",
    }


def test_incremental_migration_matches_full_migration(spark, folder_of, tmp_path):
    dataset = Dataset(spark, folder_of("awkward"))
    migration = maintenance.Migration(spark, str(tmp_path))
    legacy_df = dataset["legacy_qtl"]
    dim_gene = dataset["dim_gene"]
    expected_df = maintenance.rekey_legacy(legacy_df, dim_gene)

    migration.run(legacy_df, dim_gene, tissues=[1], buckets=[1, 3])
    assert (
        collect_multiset(migration.fact.read())
        == collect_multiset(expected_df.filter("tissue = 1 AND chromosome IN (1, 23)"))
        != {}
    )
    for _ in range(2):
        migration.run(legacy_df, dim_gene)
        assert collect_multiset(migration.fact.read()) == collect_multiset(expected_df)
    assert (
        collect_multiset(migration.rejected.read())
        == collect_multiset(maintenance.find_incomplete_legacy_rows(legacy_df))
        != {}
    )


def test_pruning_keeps_cutoff_value_and_deduplication_keeps_one_row(spark, tmp_path):
    fact_table = Warehouse(spark, str(tmp_path)).fact_qtl
    retained_rows = [
        qtl(pvalue=0.099),
        qtl(pvalue=0.1),
        qtl(pvalue=None),
        qtl(pvalue=None),
    ]
    fact_table.append(rows(fact_table, *retained_rows, qtl(tissue_id=2, pvalue=0.101)))
    for _ in range(2):
        maintenance.prune_pvalues(fact_table)
        assert collect_multiset(fact_table.read(), "pvalue") == {
            0.099: 1,
            0.1: 1,
            None: 2,
        }
    for _ in range(2):
        maintenance.remove_repeats(fact_table.read(), fact_table)
        assert collect_multiset(fact_table.read(), "pvalue") == {
            0.099: 1,
            0.1: 1,
            None: 1,
        }


def test_clustering_enables_data_skipping_and_splits_skewed_gene(spark, tmp_path):
    fact_df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS gene_id",
        "id % 7 AS tissue_id",
        "1 AS chromosome",
        "hash(id) AS build_37_pos",
    )
    clustered = layout.cluster_qtls(fact_df, str(tmp_path))
    assert (
        collect_multiset(clustered.by_gene)
        == collect_multiset(clustered.by_position)
        == collect_multiset(fact_df)
    )

    def get_matching_row_group_sizes(subdir: str, column: str, value: int) -> list[int]:
        row_groups = [
            pq.read_metadata(file).row_group(0)
            for file in (tmp_path / subdir).glob("*.parquet")
        ]
        row_group_stats = [
            (group.num_rows, group.column(fact_df.columns.index(column)).statistics)
            for group in row_groups
        ]
        return [
            num_rows
            for num_rows, stats in row_group_stats
            if stats.min <= value <= stats.max
        ]

    assert sum(get_matching_row_group_sizes("by_gene", "gene_id", 250)) < 8_000
    assert (
        sum(get_matching_row_group_sizes("by_position", "build_37_pos", 12345)) < 8_000
    )
    assert max(get_matching_row_group_sizes("by_gene", "gene_id", 0)) < 5_000


@pytest.mark.parametrize(("count", "name_length"), [(60_000, 8), (2_000, 2_000)])
def test_sort_bytes_per_task_are_bounded_regardless_of_compression(
    spark, tmp_path, count, name_length
):
    session = spark.newSession()
    max_sort_bytes = 100_000
    session.conf.set(MAX_SORT_BYTES_KEY, max_sort_bytes)
    sample_id_expr = f"repeat(string(id % 3), {name_length}) AS sample_id"
    fact_df = materialize(
        session.range(count).selectExpr(
            "id % 500 AS gene_id", "id % 7 AS tissue_id", sample_id_expr
        )
    )
    assert collect_multiset(
        layout.cluster_expression(fact_df, str(tmp_path / "copy"))
    ) == collect_multiset(fact_df)

    arrow_tables = [
        pq.read_table(file) for file in sorted((tmp_path / "copy").glob("*.parquet"))
    ]
    assert (
        max(arrow_table.nbytes for arrow_table in arrow_tables) < 1.5 * max_sort_bytes
    )
    gene_ids = [
        gene_id
        for arrow_table in arrow_tables
        for gene_id in arrow_table["gene_id"].to_pylist()
    ]
    assert gene_ids == sorted(gene_ids)


@pytest.mark.parametrize("chosen", [None, "2"])
def test_large_sort_scales_scan_parallelism_and_restores_session_config(
    spark, tmp_path, chosen
):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    session.conf.set(MAX_SORT_BYTES_KEY, 50_000)
    if chosen:
        session.conf.set(config_key, chosen)
    df = session.range(32_000, numPartitions=32).selectExpr(
        "1 AS gene_id", "1 AS tissue_id", "'S' AS sample_id"
    )
    clustered_df = layout.cluster_expression(materialize(df), str(tmp_path / "copy"))

    # Identical rows land in different output partitions only if different tasks read them.
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "copy").glob("*.parquet")
    ]
    assert clustered_df.count() == 32_000 and max(row_counts) <= 2_000
    assert session.conf.get(config_key, None) == chosen


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("once", expr("uuid()")))
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(outer_df).count() == 3


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
