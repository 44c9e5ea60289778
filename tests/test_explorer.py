"""Tests for individual Explorer queries on small tables, focusing on boundary conditions."""

from collections import Counter

import pytest

from locuslake import schemas
from locuslake.explorer import Explorer
from locuslake.sources.dataset import Dataset
from tests.building import collect_multiset, make_df, gene, get_executed_plan, qtl, star

TISSUES = [
    (tissue_id, f"broad {tissue_id}", f"detailed {tissue_id}")
    for tissue_id in range(1, 7)
]
GWAS_SCHEMA = "chromosome int, build_37_pos long, pvalue double"


@pytest.fixture(scope="module")
def catalogue(spark):
    return make_df(
        spark,
        schemas.VARIANT_POSITIONS,
        [("rs1", "chr1", 1000, None), ("rs1", "chrX", 1000, None)],
    )


def test_only_top_four_tissues_keep_their_broad_name(spark, catalogue):
    pvalue_by_tissue = {1: None, 2: 1e-9, 3: 1e-8, 4: 1e-7, 5: 1e-6, 6: 1e-6, 99: 0.0}
    qtls = [
        qtl(tissue_id=tissue_id, pvalue=pvalue)
        for tissue_id, pvalue in pvalue_by_tissue.items()
    ]
    explorer = Explorer(star(spark, [gene(1, "Straße")], TISSUES, qtls))

    expected = Counter(
        (broad if tissue_id in (2, 3, 4, 5) else "Other", detailed)
        for tissue_id, broad, detailed in TISSUES
    )
    assert collect_multiset(explorer.gene("strasse"), "smts", "smtsd") == expected
    assert (
        collect_multiset(explorer.variant("rs1", catalogue), "smts", "smtsd")
        == expected
    )
    assert [
        row.pvalue for row in explorer.gene_page("Straße", page=2, size=4).collect()
    ] == [1e-6, None]
    assert set(
        collect_multiset(explorer.locus_points("Straße"), "title", "position_mb")
    ) == {("Straße locus", 0.001)}
    assert explorer.gene("x' OR '1'='1").isEmpty()
    assert explorer.variant("RS1", catalogue).isEmpty()


def test_nearby_search_uses_inclusive_fifty_base_radius(spark, catalogue):
    positions = [949, 950, 1050, 1051]
    explorer = Explorer(
        star(
            spark,
            [gene(pos, str(pos)) for pos in positions],
            qtls=[qtl(pos, 1, pos) for pos in positions],
        )
    )
    assert set(
        collect_multiset(explorer.genes_near("rs1", catalogue), "gene_symbol")
    ) == {"950", "1050"}
    assert collect_multiset(explorer.position(1, 950)) == {(1, 950, "950", 0.01, 1): 1}
    assert set(collect_multiset(explorer.links(1, 949, 1050), "gene_symbol")) == {
        "949",
        "950",
        "1050",
    }


def test_overlay_keeps_significant_edges_for_genes_in_region(spark):
    qtls = [qtl(pvalue=pvalue) for pvalue in (0.0, 1e-5, 1e-4, 1e-3, None)] + [
        qtl(2, pvalue=1e-9)
    ]
    explorer = Explorer(
        star(spark, [gene(1, "NEAR"), gene(2, "FAR", start=5000, end=6000)], qtls=qtls)
    )
    gwas_df = make_df(
        spark, GWAS_SCHEMA, [(1, 0, 0.0), (1, 2001, 0.5), (1, 5, None), (2, 5, 0.5)]
    )
    overlay_df = explorer.overlay(gwas_df, 1, 0, 2000).selectExpr(
        "track", "gene_symbol", "round(association, 6)"
    )
    assert collect_multiset(overlay_df) == Counter(
        [("gwas", None, 50), ("qtl", "NEAR", 20), ("qtl", "NEAR", 5)]
    )


def test_peak_profile_uses_exclusive_flank_and_peak_bounds(spark):
    pvalue_by_position = {
        80_000: 0.5,
        80_001: None,
        100_000: 1e-9,
        119_999: 1e-9,
        120_000: 0.5,
    }
    gwas_df = make_df(
        spark, GWAS_SCHEMA, [(1, *site) for site in pvalue_by_position.items()]
    )
    explorer = Explorer(
        star(
            spark,
            [gene(1, "A")],
            qtls=[qtl(position=pos) for pos in (80_001, 80_002, 119_999)],
        )
    )
    assert collect_multiset(explorer.peak_profile(gwas_df, 1, 0, 10**6)) == {
        ("A", 100_000, 80_001, 119_999, 1): 1
    }


def test_region_queries_return_window_edges_gene_track_and_peak_densities(spark):
    qtls = [
        qtl(position=pos, pvalue=pvalue)
        for pos, pvalue in {500_000: 1e-9, 500_001: 1e-8, 500_002: 0.01}.items()
    ]
    explorer = Explorer(star(spark, [gene(1, "A")], qtls=qtls))
    gwas_df = make_df(spark, GWAS_SCHEMA, [(1, 499_000, 1e-9), (1, 501_000, 0.5)])
    annotation_df = make_df(
        spark,
        schemas.GENE_ANNOTATION,
        [("G", None, "1", 1, 499_000, "NEAR", "protein_coding")],
    )
    assert collect_multiset(explorer.window_edges(1, 0.5, 0.75), "build_37_pos") == {
        500_001: 1
    }
    assert collect_multiset(
        explorer.gwas_track(gwas_df, 1, 0, 10**6, annotation_df), "external_gene_name"
    ) == {"NEAR": 1}
    assert collect_multiset(
        explorer.peak_densities(gwas_df, 1, 0, 10**6), "gene_symbol"
    ) == {"A": 512, "the null": 512}


def test_locus_genes_returns_overlapping_protein_coding_genes(spark):
    gene_bounds = {
        "before": (50, 99),
        "touching": (50, 100),
        "after": (200, 300),
        "covering": (1, 999),
    }
    genes = [
        (name, None, "1", *bounds, name, "protein_coding")
        for name, bounds in gene_bounds.items()
    ]
    annotation_df = make_df(
        spark,
        schemas.GENE_ANNOTATION,
        [*genes, ("small", None, "1", 150, 160, "small", "miRNA")],
    )
    explorer = Explorer(
        star(spark, [gene(1, "A")], TISSUES, [qtl(position=100), qtl(position=200)])
    )
    assert collect_multiset(
        explorer.locus_genes("a", annotation_df), "ensembl_gene_id"
    ) == Counter(["touching", "after", "covering"])


def test_expression_is_aggregated_by_detailed_or_broad_tissue(spark):
    tissues = [(1, "Brain", "Rind"), (2, "Brain", "Stem")]
    levels = [(1, 1, 1, 0.0, None), (1, 1, 1, 0.0, None), (1, 2, 1, 6.0, "s")]
    explorer = Explorer(star(spark, [gene(1, "A")], tissues, levels=levels))
    detailed = collect_multiset(
        explorer.expression_boxes("a"), "smtsd", "smts", "n", "median"
    )
    assert set(detailed) == {("Rind", "Brain", 2, 0), ("Stem", "Brain", 1, 6)}
    assert set(
        collect_multiset(explorer.expression_boxes("a", by="smts"), "smts", "n", "q3")
    ) == {("Brain", 3, 3)}


def test_search_predicates_are_pushed_down_to_parquet(spark, folder_of):
    explorer = Explorer(Dataset(spark, folder_of("awkward")).star())
    assert "In(gene_id" in get_executed_plan(explorer.gene("alpha"))
    assert "In(gene_id" in get_executed_plan(explorer.expression("alpha"))
    links_plan = get_executed_plan(explorer.links(1, 5, 9))
    assert (
        "EqualTo(chromosome,1), GreaterThanOrEqual(build_37_pos,5), LessThanOrEqual(build_37_pos,9)"
        in links_plan
    )
    assert "Exchange hashpartitioning" not in links_plan
