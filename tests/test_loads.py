"""Tests for complete, repeated, interrupted and resumed loads from files on disk. All test data is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from locuslake import schemas
from locuslake.cli import main
from locuslake.plans.build import Release, build_warehouse, summarize_tissue_inventory
from locuslake.plans.expression_load import load_matrices, retry_unmatched_samples
from locuslake.plans.qtl_load import QtlDelivery
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.qtl_files import stream_qtl_files
from locuslake.sources.warehouse import Warehouse
from locuslake.streaming.ingest import start_qtl_ingest_stream
from tests.building import (
    collect_multiset,
    make_df,
    gene,
    make_lines_df,
    star,
    stopping,
    write_qtl_file,
    write_text,
)

SAMPLES = [f"s{i}" for i in range(8)]
MATRIX = [
    "\t".join(["Name", "Description", *SAMPLES, "odd", "stranger"]),
    "\t".join(["ENSG1.3", "fto", *map(str, range(10))]),
    "\t".join(["ENSG2.1", "IRX3", "NA", *["0"] * 9]),
    "\t".join(["ENSG2.1", "RENAMED", *["1"] * 10]),
]
METADATA = [
    *((sample, "Gum", "Gum") for sample in SAMPLES),
    ("odd", "Gum", "Gum (upper)"),
]
EXPECTED_INVENTORY = {
    ("Gum", "Gum", 8, 15, 0, 0),
    ("Gum", "Gum (upper)", 1, 2, 0, 0),
    ("Nail", "Nail - Bed", 0, 0, 2, 1),
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    tissues = [(1, "Gum", "Gum"), (2, "Nail", "Nail - Bed"), (3, "Vein", "Vein")]
    tables = star(spark, [gene(1, "FTO"), gene(2, "IRX3")], tissues)
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    warehouse.create(dim_gene=tables.dim_gene, dim_tissue=tables.dim_tissue)
    return warehouse


@pytest.fixture
def delivery(tmp_path) -> Path:
    delivery_dir = tmp_path / "delivery"
    write_qtl_file(
        delivery_dir,
        "Gum",
        {"1_100_A_G_b37": 0.01, "1_101_A_G_b37": 0.1, "X_102_A_G_b37": 0.01},
    )
    write_qtl_file(
        delivery_dir, "Nail_Bed", {"1_150_A_G_b37": 1e-9, "1_151_A_G_b37": 0.02}
    )
    write_qtl_file(delivery_dir, "Vein", {"1_300_A_G_b37": 0.03})
    write_qtl_file(delivery_dir, "Ear", {"1_400_A_G_b37": 0.04})
    return delivery_dir


@pytest.fixture
def release(spark, tmp_path, delivery) -> Release:
    genes = [
        ("ENSG1", "FTO", "1", 100, 201, "FTO", "protein_coding"),
        ("ENSG2", "IRX3", "2", 5, 9, "IRX3", None),
    ]
    make_df(spark, schemas.GENE_ANNOTATION, genes).write.parquet(
        str(tmp_path / "annotation")
    )
    attribute_lines = [
        "SAMPID\tSMTS\tSMTSD",
        *map("\t".join, METADATA),
        "unmeasured\tNail\tNail - Bed",
    ]
    attributes_path = write_text(tmp_path / "samples.txt", *attribute_lines)
    matrix_path = write_text(
        tmp_path / "a.gct", "#1.2", *(line.replace("fto", "FTO") for line in MATRIX)
    )
    return Release(
        "pilot",
        attributes_path,
        matrix_path,
        str(tmp_path / "annotation"),
        str(delivery),
    )


def collect_qtl_positions(warehouse: Warehouse) -> Counter:
    return collect_multiset(
        warehouse.fact_qtl.read(), "source_id", "tissue_id", "build_37_pos"
    )


def test_qtl_load_is_idempotent_and_reports_rejected_rows_and_unmatched_files(
    warehouse, delivery
):
    assert QtlDelivery(warehouse, str(delivery)).load() == [1, 2, 3]
    assert QtlDelivery(warehouse, str(delivery)).load() == []
    assert collect_qtl_positions(warehouse) == Counter(
        [(1, 1, 100), (1, 2, 150), (1, 2, 151), (1, 3, 300)]
    )
    assert collect_multiset(
        warehouse.rejected_qtls.read(), "snp_id", "reject_reason"
    ) == {("X_102_A_G_b37", "bad_chromosome"): 1}
    assert collect_multiset(warehouse.file_report.read(), "status") == {
        "matched": 3,
        "unmatched": 1,
    }

    assert QtlDelivery(
        warehouse, str(delivery), overrides={"Ear_Analysis_cis-eQTLs.txt": 3}
    ).load() == [3]
    assert collect_qtl_positions(warehouse).total() == 5


def test_interrupted_load_resumes_with_uncommitted_tissues(warehouse, delivery):
    with stopping(warehouse.fact_qtl, after_commits=1):
        QtlDelivery(warehouse, str(delivery)).load(tissues_per_commit=1)
    assert collect_qtl_positions(warehouse) == {(1, 1, 100): 1}
    assert QtlDelivery(warehouse, str(delivery)).load() == [2, 3]
    assert collect_qtl_positions(warehouse) == Counter(
        [(1, 1, 100), (1, 2, 150), (1, 2, 151), (1, 3, 300)]
    )


def test_reload_overwrites_only_batches_with_new_rows(warehouse, delivery, tmp_path):
    QtlDelivery(warehouse, str(delivery)).load([1, 3])
    QtlDelivery(warehouse, str(delivery), source_id=2).load([1])
    write_qtl_file(tmp_path / "again", "Gum", {"1_111_A_G_b37": 0.01})
    write_qtl_file(tmp_path / "again", "Vein", {"1_333_A_G_b37": 0.9})
    for _ in range(2):
        QtlDelivery(warehouse, str(tmp_path / "again")).reload()
        assert collect_qtl_positions(warehouse) == Counter(
            [(1, 1, 111), (1, 3, 300), (2, 1, 100)]
        )


def test_every_line_is_stored_filtered_or_quarantined(warehouse, tmp_path):
    reason_by_line = {
        "ENSG1\t1_1_A_G_b37\t0.5\t2\t0.01": None,
        "ENSG1\t1_2_A_G_b37\t0.5\t2\t0.7": None,
        "ENSG1\t1_3_A_G_b37\tNA\tNA\tNA": None,
        "ENSG1 1_4_A_G_b37 0.5 2 0.01": "wrong_field_count",
        "ENSG1\t1_5_A_G_b37\textra\t0.5\t-3.2\t0.01": "wrong_field_count",
        "ENSG1\t1_6_A_G_b37\t0.5\t2\t0,01": "bad_pvalue",
    }
    write_text(
        tmp_path / "in" / "Gum_Analysis_cis-eQTLs.txt",
        "header",
        *reason_by_line,
        "ENSG9\t1_7_A_G_b37\t0.5\t2\t0.01",
    )
    write_qtl_file(tmp_path / "in", "_Vein", {"1_300_A_G_b37": 0.03})
    QtlDelivery(warehouse, str(tmp_path / "in")).load()

    assert collect_qtl_positions(warehouse) == {(1, 1, 1): 1}
    quarantined = [
        (line, reason) for line, reason in reason_by_line.items() if reason
    ] + [(None, "unknown_gene")]
    assert collect_multiset(
        warehouse.rejected_qtls.read(), "line", "reject_reason"
    ) == Counter(quarantined)
    assert collect_multiset(warehouse.fact_qtl.receipts(), *schemas.LINE_COUNTS) == {
        (7, 2, 3, 1, 1): 1
    }
    assert collect_multiset(warehouse.file_report.read(), "status") == {
        "matched": 1,
        "hidden": 1,
    }


def test_changed_file_is_reported_and_reload_resets_batch_load_history(
    warehouse, tmp_path
):
    full_dir = tmp_path / "both"
    partial_dir = tmp_path / "one"
    write_qtl_file(full_dir, "Nail", {"1_1_A_G_b37": 0.01})
    write_qtl_file(full_dir, "Nail_Bed", {"1_2_A_G_b37": 0.01})
    QtlDelivery(warehouse, str(full_dir)).load()
    write_qtl_file(full_dir, "Nail_Bed", {"1_2_A_G_b37": 0.01})
    for delivery_dir in (full_dir, partial_dir):
        write_qtl_file(delivery_dir, "Nail", {"1_3_A_G_b37": 0.01})

    assert QtlDelivery(warehouse, str(full_dir)).load() == []
    statuses = collect_multiset(warehouse.file_report.read(), "file_key", "status")
    assert set(statuses) == {("Nail", "changed"), ("Nail Bed", "matched")}
    QtlDelivery(warehouse, str(partial_dir)).reload()
    assert collect_qtl_positions(warehouse) == {(1, 2, 3): 1}
    assert QtlDelivery(warehouse, str(full_dir)).load() == [2]
    assert collect_qtl_positions(warehouse) == Counter([(1, 2, 2), (1, 2, 3)])


def test_stream_skips_files_already_ingested_by_batch_load(
    spark, warehouse, delivery, tmp_path
):
    QtlDelivery(warehouse, str(delivery)).load([1, 3])
    write_qtl_file(delivery, "Vein", {"1_301_A_G_b37": 0.03})
    stream_df = stream_qtl_files(spark, str(delivery))
    start_qtl_ingest_stream(
        warehouse, stream_df, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_qtl_positions(warehouse) == Counter(
        [(1, 1, 100), (1, 2, 150), (1, 2, 151), (1, 3, 300)]
    )
    reasons = collect_multiset(warehouse.rejected_qtls.read(), "reject_reason")
    assert reasons == Counter(["bad_chromosome", "changed_file", "unmatched_file"])


def test_expression_is_loaded_exactly_once_across_interruption_resume_and_retry(
    spark, warehouse
):
    matrices = ExpressionMatrices(make_lines_df(spark, matrix=MATRIX))
    metadata_df = make_df(spark, schemas.SAMPLE_METADATA, METADATA)
    with stopping(warehouse.fact_expr, after_commits=1):
        load_matrices(warehouse, matrices, metadata_df, commits=2)
    assert 0 < warehouse.fact_expr.read().count() < 15

    expected = [(1, 1, 1, rpkm, sample) for rpkm, sample in enumerate(SAMPLES)]
    expected += [(2, 1, 1, 0, sample) for sample in SAMPLES[1:]]
    for _ in range(2):
        load_matrices(warehouse, matrices, metadata_df)
        assert collect_multiset(warehouse.fact_expr.read()) == Counter(expected)
    assert set(collect_multiset(warehouse.unplaced_samples.read())) == {
        ("odd", "no_tissue", 1),
        ("stranger", "no_attributes", 1),
    }
    assert collect_multiset(warehouse.unknown_matrix_genes.read()) == {
        ("matrix", 4, "ENSG2", "RENAMED", 1): 1
    }
    assert collect_multiset(warehouse.rejected_cells.read()) == {
        ("matrix", 3, 3, "s0", "NA", 1): 1
    }

    load_matrices(
        warehouse,
        ExpressionMatrices(make_lines_df(spark, other=["Name\tDescription\tnobody"])),
        metadata_df,
        source_id=2,
    )
    for _ in range(2):
        retry_unmatched_samples(warehouse, matrices, metadata_df, {"Gum (upper)": 1})
        assert collect_multiset(warehouse.fact_expr.read()) == Counter(
            [*expected, (1, 1, 1, 8, "odd"), (2, 1, 1, 0, "odd")]
        )
        assert set(
            collect_multiset(
                warehouse.unplaced_samples.read(), "sample_id", "source_id"
            )
        ) == {("stranger", 1), ("nobody", 2)}

    assert warehouse.changed_matrices.read().isEmpty()
    load_matrices(
        warehouse,
        ExpressionMatrices(make_lines_df(spark, matrix=MATRIX[:2])),
        metadata_df,
    )
    assert collect_multiset(warehouse.changed_matrices.read(), "file_name") == {
        "matrix": 1
    }


def test_interrupted_build_preserves_committed_tissues(
    spark, release, delivery, tmp_path
):
    write_qtl_file(delivery, "Gum_(upper)", {"1_500_A_G_b37": 0.01})
    fact_table = Warehouse(spark, str(tmp_path / "built")).fact_qtl
    with stopping(fact_table, after_commits=1):
        build_warehouse(spark, release, str(tmp_path / "built"), bytes_per_commit=1)
    [committed_dir] = fact_table.current_folders()
    build_warehouse(spark, release, str(tmp_path / "built"))
    assert committed_dir in fact_table.current_folders()
    assert collect_multiset(fact_table.read(), "build_37_pos") == Counter(
        [150, 151, 500]
    )


def test_build_backs_up_before_qtl_load_and_is_idempotent(spark, release, tmp_path):
    for _ in range(2):
        built_warehouse = build_warehouse(spark, release, str(tmp_path / "built"))
        assert (
            set(collect_multiset(summarize_tissue_inventory(built_warehouse.star())))
            == EXPECTED_INVENTORY
        )
    [backup_dir] = (tmp_path / "built" / "backups").iterdir()
    assert [df.count() for df in Warehouse.open(spark, str(backup_dir)).star()] == [
        2,
        3,
        0,
        17,
    ]


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(*args: object) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_cli_streaming_maintenance_and_clustering_commands(
    spark, run, warehouse, delivery, release, tmp_path
):
    run("follow", warehouse.path, "pilot", delivery, tmp_path / "checkpoint")
    run("load-qtls", warehouse.path, "pilot", delivery)
    assert set(collect_qtl_positions(warehouse).values()) == {1}
    assert "changed" not in collect_multiset(warehouse.file_report.read(), "status")
    assert "n_unknown_gene" in run("receipts", warehouse.path)
    run("sort-by-gene", warehouse.path)
    assert run("tidy", warehouse.path) == ""

    obsolete_dirs = run(
        "tidy", warehouse.path, "--prune-above", 0.01, "--remove-repeats", "--compact"
    ).splitlines()
    assert collect_qtl_positions(warehouse) == Counter([(1, 1, 100), (1, 2, 150)])
    assert obsolete_dirs
    assert not any(
        f"{directory}/" in file
        for directory in obsolete_dirs
        for file in warehouse.fact_qtl.read().inputFiles()
    )

    assert "Vein" not in run("retire-tissues", warehouse.path, "2=1", "3")
    assert all("by_gene" in file for file in warehouse.qtls_by_gene.read().inputFiles())
    assert "updated" in run("annotate", warehouse.path, release.annotation)
    run("cluster", warehouse.path, tmp_path / "sorted")
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "sorted/fact_qtl/by_gene"))
    ) == collect_multiset(warehouse.fact_qtl.read())


def test_cli_build_check_and_search_commands(spark, run, release, tmp_path):
    warehouse_dir = tmp_path / "built"
    catalogue_dir = tmp_path / "catalogue"
    variants = [
        (f"rs{i}", "chr1", position, "+") for i, position in enumerate([100, 150, 151])
    ]
    make_df(spark, schemas.VARIANT_POSITIONS, variants).write.parquet(
        str(catalogue_dir)
    )
    inputs = release.sample_attributes, release.matrices

    assert "browse_gene: " in run("list")
    assert "Nail - Bed" in run(
        "build", warehouse_dir, "pilot", *inputs, release.annotation, release.qtl_files
    )
    assert "override" in run(
        "load-qtls",
        warehouse_dir,
        "main",
        release.qtl_files,
        "--tissue",
        "Gum_Analysis_cis-eQTLs.txt=1",
    )
    assert "stranger" in run("load-expression", warehouse_dir, "pilot", *inputs)
    assert "NEW" in run(
        "load-genes",
        warehouse_dir,
        write_text(tmp_path / "genes.csv", "header", "ENSG7,NEW,1,1,2,NA"),
    )
    assert "1.0E-9" in run("gene", warehouse_dir, "fto")
    assert "FTO" in run("variant", warehouse_dir, catalogue_dir, "rs1", "--nearby")
    assert "gwas" in run(
        "region",
        warehouse_dir,
        1,
        0,
        999,
        "--gwas",
        write_text(tmp_path / "study", "CHR POS P", "1 5 0.5"),
    )
    rsid_gwas_path = write_text(
        tmp_path / "uploads" / "rsids.txt",
        "SNP\tp",
        "rs0\t0.2",
        "rs1\t1e-12",
        "rs2\t0.3",
        "rs9\t0",
    )
    assert "FTO" in run(
        "region",
        warehouse_dir,
        1,
        0,
        999,
        "--gwas",
        rsid_gwas_path,
        "--catalogue",
        catalogue_dir,
        "--peak",
    )
    run(
        "--output",
        tmp_path / "peaks",
        "peaks",
        warehouse_dir,
        catalogue_dir,
        tmp_path / "uploads",
        tmp_path / "store",
    )
    profile_df = spark.read.parquet(str(tmp_path / "peaks"))
    assert collect_multiset(profile_df) == {
        ("rsids.txt", 1, "FTO", "rsid", 150, 1e-12, 100, 151, 2): 1
    }
    run("export", warehouse_dir, tmp_path / "datasets")
    run("backup", warehouse_dir, tmp_path / "copy")
    run("check", tmp_path / "copy")
    run("--output", tmp_path / "links", "region", warehouse_dir, 1, 150, 150)
    assert collect_multiset(spark.read.parquet(str(tmp_path / "links"))) == {
        ("FTO", 150.5, 1, 150, 1e-9): 2
    }
    assert main(["check", str(tmp_path / "mistyped")]) == 1
    assert (
        main(["load-qtls", str(warehouse_dir), "main", str(tmp_path / "mistyped")]) == 1
    )
