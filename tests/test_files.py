"""Tests for reading and writing source files. All malformed lines are synthetic test data."""

import gzip
from collections import Counter

import pytest

from locuslake import schemas
from locuslake.plans.qtl_load import prefilter_files
from locuslake.plans.uploads import UploadStore, read_gwas
from locuslake.sources.delimited import read_csv, read_sample_attributes, write_csv
from locuslake.sources.gene_lists import parse_gene_lists
from locuslake.sources.lines import read_lines
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.qtl_files import list_qtl_files, read_qtl_files
from tests.building import collect_multiset, make_df, make_lines_df, write_text

QTL_HEADER = "gene\tsnp\tbeta\tt\tp"


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "10")
    files = {
        "long file+1%.txt": ["x" * (i % 40) for i in range(400)],
        "short.txt": ["", "a", "a"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, *lines)
    assert collect_multiset(read_lines(session, str(tmp_path))) == Counter(
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    )


def test_quoted_csv_round_trips(spark, tmp_path):
    schema = schemas.columns(text=schemas.TEXT, number=schemas.DOUBLE)
    texts = [
        ' a, "b" ',
        "two\nlines",
        "two\r\nlines",
        "a\rb",
        "back\\slash\\",
        "#1",
        "β",
        "A" * 5000,
        None,
    ]
    rows = [*((text, 5e-324) for text in texts), (None, None), ("", 0.1 + 0.2)]
    write_csv(make_df(spark, schema, rows), str(tmp_path / "csv"))
    assert collect_multiset(read_csv(spark, str(tmp_path / "csv"), schema)) == Counter(
        (text or None, x) for text, x in rows
    )


def test_sample_attribute_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        "SMTSD\tNOTE.1\tSAMPID\tsmts\r",
        "Fat - Flank\tx\tS1\tFat\r",
        '\t\tS2\t""\r',
    ]
    path = write_text(tmp_path / "samples.txt", *lines)
    assert set(collect_multiset(read_sample_attributes(spark, path))) == {
        ("S1", "Fat", "Fat - Flank"),
        ("S2", "", None),
    }


def test_qtl_reader_skips_header_and_keeps_all_data_rows(spark, tmp_path):
    lines = [
        "G.1\t1_5_A_G_b37\t0.5\t2\t1e-60",
        "G.1\t1_6_A_G_b37\tNA\t2\t0.01",
        "\trs1\t1\t1",
    ]
    write_text(tmp_path / "Gum [a] 100%.txt", QTL_HEADER, *lines)
    (tmp_path / "zipped.txt.gz").write_bytes(
        gzip.compress("\n".join([QTL_HEADER, *lines]).encode())
    )
    write_text(tmp_path / ".hidden", QTL_HEADER, *lines)

    paths = list_qtl_files(spark, str(tmp_path))
    rows = [
        ("G.1", "1_5_A_G_b37", 0.5, 2, 1e-60),
        ("G.1", "1_6_A_G_b37", None, 2, 0.01),
        (None,) * 5,
    ]
    assert set(paths) == {"Gum [a] 100%.txt", "zipped.txt.gz"}
    assert collect_multiset(read_qtl_files(spark, paths.values())) == Counter(
        (name, *row) for name in paths for row in rows
    )
    assert (
        read_qtl_files(
            spark, [write_text(tmp_path / "bare.txt", *lines)], header=False
        ).count()
        == 3
    )


def test_prefilter_is_idempotent_and_preserves_raw_files(spark, tmp_path):
    lines = [
        QTL_HEADER,
        *(f"G\tv\t1\t1\t{p}" for p in ("0.099", "0.099", "0.1", "0.101", "", "NaN")),
    ]
    for name in ("a b=c.txt", "skipped.tsv"):
        write_text(tmp_path / "raw" / name, *lines)
    for source, target in (("raw", "once"), ("once", "twice")):
        prefilter_files(spark, str(tmp_path / source), str(tmp_path / target))
        filtered_df = read_qtl_files(
            spark, list_qtl_files(spark, str(tmp_path / target)).values()
        )
        assert collect_multiset(filtered_df) == {
            ("a b=c.txt", "G", "v", 1, 1, 0.099): 2
        }
    assert (tmp_path / "raw" / "a b=c.txt").read_text().splitlines() == lines


def test_matrix_unpivots_to_one_row_per_line_and_sample(spark):
    first = [
        "#1.2",
        "2\t2",
        "Name\tDescription\ts\tt",
        "G1.1\tA\t0\t0",
        "",
        "G2\tB\t1,5\t2e1\t9",
        "G3",
    ]
    second = ["Name\tDescription\tt\ts", "G1.1\tA\t7\t8"]
    unpivoted_df = ExpressionMatrices(
        make_lines_df(spark, first=first, second=second, headless=["G1\tA\t1"])
    ).unpivot()
    assert collect_multiset(
        unpivoted_df, "gene_symbol", "sample_id", "rpkm"
    ) == Counter(
        [
            ("A", "s", 0),
            ("A", "t", 0),
            ("B", "s", None),
            ("B", "t", 20),
            (None, "s", None),
            (None, "t", None),
        ]
        + [("A", "t", 7), ("A", "s", 8)]
    )


def test_invalid_gene_lines_have_reject_reasons(spark):
    expected_reasons = {
        '"G","A, ""B""","7",1,2,NA': None,
        "G,A,7,1,2,": None,
        "G,A,7,1,2": "wrong_field_count",
        "G,A,7,1,2,x,": "wrong_field_count",
        "": "wrong_field_count",
        'G,"NA",7,1,2,x': "unnamed",
        "G,A,X,1,2,x": "bad_chromosome",
        "G,A,7, 1,2,x": "bad_position",
    }
    parsed_df = parse_gene_lists(
        make_lines_df(spark, genes=["header", *expected_reasons])
    )
    assert dict(parsed_df.select("line", "reject_reason").collect()) == expected_reasons
    assert ("G", 'A, "B"', 7, 1, 2, None) in collect_multiset(
        parsed_df, *schemas.GENE_LIST.names
    )


def test_upload_ingestion_is_idempotent_and_accounts_for_every_line(spark, tmp_path):
    lines = [
        "p;SNP;Pos;CHR",
        "0.5;rs1;7;chrX",
        "2;rs2;7;1",
        "0.5;rs3;x;1",
        "0.5;rs4;7;chr",
        "0.5;7;1",
    ]
    uploads = UploadStore(spark, str(tmp_path))
    for _ in range(2):
        uploads.ingest(make_lines_df(spark, good=lines, bad=["SNP P", "rs1 0.5"]))
        assert collect_multiset(uploads.results.read()) == {
            ("good", 2, "X", 7, 0.5, ("SNP=rs1",)): 1
        }
        assert collect_multiset(uploads.rejected_files.read()) == {
            ("bad", ("CHR", "POS")): 1
        }
        assert collect_multiset(
            uploads.rejected_lines.read(), "line_no", "reject_reason"
        ) == Counter(
            enumerate(
                ["bad_pvalue", "bad_position", "bad_chromosome", "wrong_field_count"], 3
            )
        )


def test_corrected_upload_overwrites_previous_version(spark, tmp_path):
    uploads = UploadStore(spark, str(tmp_path))
    for position in (5, 6, 5):
        uploads.ingest(
            make_lines_df(
                spark,
                corrected=["CHR POS P", f"1 {position} 0.5"],
                other=["CHR POS P", "1 9 0.5"],
            )
        )
        assert collect_multiset(uploads.results.read(), "build_37_pos") == Counter(
            [position, 9]
        )


def test_rsids_resolve_to_all_positions_or_are_quarantined(spark, tmp_path):
    variants_df = make_df(
        spark,
        schemas.VARIANT_POSITIONS,
        [("rs1", "chr1", 5, None), ("rs1", "chrX", 6, None)] * 2,
    )
    uploads = UploadStore(spark, str(tmp_path), variants_df)
    uploads.ingest(
        make_lines_df(
            spark,
            named=["p,Snp", "0.5,rs1", "0.5,rs2", "NA,rs1"],
            bad=["SNP,beta", "rs1,1"],
        )
    )
    assert set(collect_multiset(uploads.results.read())) == {
        ("named", 2, "rsid", "1", 5, 0.5),
        ("named", 2, "rsid", "X", 6, 0.5),
    }
    rejected = collect_multiset(
        uploads.rejected_lines.read(), "line_no", "reject_reason"
    )
    assert set(rejected) == {(3, "unknown_rsid"), (4, "bad_pvalue")}
    assert collect_multiset(uploads.rejected_files.read(), "file_name") == {"bad": 1}


def test_read_gwas_raises_on_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no column POS"):
        read_gwas(spark, write_text(tmp_path / "study.csv", "CHR,BP,P", "1,5,0.5"))
