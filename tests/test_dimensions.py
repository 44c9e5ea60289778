"""Tests that dimension keys are stable across reruns and that matching reports unresolved records."""

from collections import Counter

import pytest

from locuslake import schemas
from locuslake.plans import (
    annotation,
    data_sources,
    gene_dimension,
    tissue_dimension,
    tissue_matching,
)
from locuslake.plans.qtl_load import resolve_genes
from locuslake.sources.warehouse import Warehouse
from tests.building import collect_multiset, make_df, gene, make_lines_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    return warehouse


def make_gene_annotations(spark, *genes: tuple):
    """Build a gene annotation DataFrame from (accession, symbol, contig, start) tuples."""
    return make_df(
        spark,
        schemas.GENE_ANNOTATION,
        [(*row, 201, None, "protein_coding") for row in genes],
    )


def test_add_tissues_deduplicates_after_patching(spark, warehouse):
    metadata = [
        ("a", "", "Stomach"),
        ("b", "Stomach", "Stomach"),
        ("c", "Blood", None),
        ("d", "Blood", ""),
    ]
    for expected_inserts in (2, 0):
        inserted_df = tissue_dimension.add_tissues(
            warehouse.dim_tissue, make_df(spark, schemas.SAMPLE_METADATA, metadata)
        )
        assert inserted_df.count() == expected_inserts
        assert collect_multiset(warehouse.dim_tissue.read()) == Counter(
            [(1, "Blood", ""), (2, "Stomach", "Stomach")]
        )


def test_patches_and_deduplicates_existing_dimension(spark):
    existing_df = make_df(
        spark,
        schemas.DIM_TISSUE,
        [(5, None, "Stomach"), (9, "Stomach", "Stomach"), (7, "Ear", "Ear")],
    )
    patched_df = tissue_dimension.patch_tissues(existing_df)
    assert set(collect_multiset(tissue_dimension.drop_tissues(patched_df))) == {
        (5, "Stomach", "Stomach"),
        (7, "Ear", "Ear"),
    }
    assert set(
        collect_multiset(tissue_dimension.drop_tissues(patched_df, [5]), "tissue_id")
    ) == {7, 9}


def test_match_files_returns_one_tissue_or_a_failure_status(spark):
    tissue_names = [
        "Adipose - Subcutaneous",
        "Brain - Caudate (basal ganglia)",
        "Colon - Sigmoid",
        "Colon - Transverse",
    ]
    dim_tissue = make_df(
        spark,
        schemas.DIM_TISSUE,
        [(tissue_id, None, name) for tissue_id, name in enumerate(tissue_names, 1)],
    )
    expected = {
        "Adipose_Subcutaneous_Analysis_cis-eQTLs.txt": ("matched", 1),
        "Brain_Caudate_basal_ganglia_Analysis_cis-eQTLs.txt": ("unmatched", None),
        "Colon_Analysis_cis-eQTLs.txt": ("ambiguous", None),
        "C.lon_Sigmoid_Analysis_cis-eQTLs.txt": ("unmatched", None),
        "Gut_Analysis_cis-eQTLs.txt": ("override", 3),
        "readme.txt": ("ignored", None),
    }
    files = make_df(spark, "file_name string", [(name,) for name in expected])
    report = tissue_matching.match_files(
        files, dim_tissue, {"Gut_Analysis_cis-eQTLs.txt": 3}
    )
    assert {
        row.file_name: (row.status, row.tissue_id) for row in report.collect()
    } == expected


def test_sample_without_detailed_name_falls_back_to_first_tissue_in_group(spark):
    dim_tissue = make_df(
        spark,
        schemas.DIM_TISSUE,
        [(7, "Brain", "Rind"), (3, "Brain", "Stem"), (1, None, "Swab")],
    )
    metadata_rows = [
        ("blank", "Brain", None),
        ("exact", "Brain", "Rind"),
        ("ear", "Ear", "Ear"),
        ("null", None, "Swab"),
    ]
    metadata = make_df(spark, schemas.SAMPLE_METADATA, metadata_rows)
    samples = make_df(
        spark, "sample_id string", [("stranger",), *(row[:1] for row in metadata_rows)]
    )

    matches_df = tissue_matching.match_samples(samples, metadata, dim_tissue)
    assert set(collect_multiset(matches_df.dropna(), "sample_id", "tissue_id")) == {
        ("blank", 3),
        ("exact", 7),
    }
    unmatched_df = tissue_matching.get_unmatched_samples(matches_df)
    assert dict(unmatched_df.collect()) == {
        "ear": "no_tissue",
        "null": "no_tissue",
        "stranger": "no_attributes",
    }
    for default_tissue_id in (None, 29):
        remapped_df = tissue_matching.remap_samples(
            unmatched_df, metadata, {"Swab": 1}, default_tissue_id
        ).drop("status")
        assert dict(remapped_df.collect()) == {
            "ear": default_tissue_id,
            "null": 1,
            "stranger": None,
        }


def test_annotation_filters(spark):
    genes = make_gene_annotations(
        spark,
        *(
            ("G", contig.lower(), contig, 1)
            for contig in ("1", "22", "X", "MT", "HG1_PATCH")
        )
    )
    assert set(
        collect_multiset(annotation.filter_primary_contigs(genes), "chromosome_name")
    ) == {"1", "22", "X", "MT"}
    assert set(
        collect_multiset(annotation.filter_autosomes(genes), "chromosome_name")
    ) == {"1", "22"}
    assert set(
        collect_multiset(
            annotation.filter_symbols(genes, ["x", "MT"]), "chromosome_name"
        )
    ) == {"X"}


def test_merge_annotation_is_idempotent(spark, warehouse):
    warehouse.dim_gene.append(
        make_df(
            spark,
            schemas.DIM_GENE,
            [gene(1, "SAME"), gene(4, "MOVED"), gene(9, "GONE")],
        )
    )
    snapshot = make_gene_annotations(
        spark,
        ("ENSG1", "SAME", "1", 100),
        ("ENSG4", "MOVED", "10", 5),
        ("ENSG4", "MOVED", "2", 7),
    )
    snapshot = snapshot.union(
        make_gene_annotations(
            spark, ("ENSG4", "ALIAS", "2", 7), ("ENSG5", "SEX", "X", 1)
        )
    )

    for moved_action, alias_action in (
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ):
        actions = gene_dimension.merge_annotation(warehouse.dim_gene, snapshot).select(
            "gene_id", "action"
        )
        assert dict(actions.collect()) == {
            1: "unchanged",
            4: moved_action,
            9: "retained",
            10: alias_action,
        }
        assert collect_multiset(warehouse.dim_gene.read()) == Counter(
            [
                gene(1, "SAME"),
                gene(4, "MOVED", None, 2, 7),
                gene(9, "GONE"),
                gene(10, "ALIAS", "ENSG4", 2, 7),
            ]
        )


def test_listed_genes_get_next_surrogate_keys_in_first_seen_order(spark, warehouse):
    warehouse.dim_gene.append(make_df(spark, schemas.DIM_GENE, [gene(5, "OLD")]))
    lines_df = make_lines_df(
        spark,
        b=["header", "G,A,1,1,2,x"],
        a=["header", "ENSG5,OLD,2,1,2,x", "G,Z,1,1,2,x", "G,A,X,1,2,x"],
    )
    gene_dimension.add_listed_genes(warehouse, lines_df)
    assert gene_dimension.add_listed_genes(warehouse, lines_df).isEmpty()
    assert collect_multiset(
        warehouse.rejected_gene_lines.read(), "file_name", "line_no"
    ) == {("a", 4): 1}
    assert collect_multiset(
        warehouse.dim_gene.read(), "gene_id", "gene_symbol"
    ) == Counter([(5, "OLD"), (6, "Z"), (7, "A")])


def test_aliases_fan_out_rows_unless_they_share_a_gene_id(spark):
    staged_df = make_df(spark, "ensembl_id string", [("G",), ("unknown",)])
    distinct_ids_df, shared_id_df = (
        make_df(spark, schemas.DIM_GENE, [gene(1, "A", "G"), gene(gene_id, "B", "G")])
        for gene_id in (2, 1)
    )
    assert collect_multiset(resolve_genes(staged_df, distinct_ids_df), "gene_id") == {
        1: 1,
        2: 1,
    }
    assert collect_multiset(resolve_genes(staged_df, shared_id_df), "gene_id") == {1: 1}


def test_source_registration_is_idempotent(spark, warehouse):
    sources = warehouse.dim_data_source
    assert [
        data_sources.register_source(sources, name)
        for name in ("pilot", "main", "pilot")
    ] == [1, 2, 1]
    source_names_df = make_df(
        spark, "source_name string", [("Main",), ("main",), (None,)]
    )
    for _ in range(2):
        data_sources.register_named_sources(sources, source_names_df)
    assert collect_multiset(sources.read(), "source_id", "source_name") == Counter(
        [(1, "pilot"), (2, "main"), (3, "Main")]
    )
