"""Test tissue retirement, alias merging and sorted copy refreshes, including recovery from interruptions."""

from collections import Counter

import pytest

from locuslake.explorer import Explorer
from locuslake.plans.integrity import IntegrityError, require_integrity
from locuslake.plans.repairs import merge_aliases, retire_tissues
from locuslake.sources.warehouse import Warehouse
from tests.building import collect_multiset, make_df, gene, qtl, star, stopping


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    genes = [gene(5, "B", "G2"), gene(6, "ALIAS", "G2"), gene(7, "A", "G1")]
    qtls = [
        qtl(5, 1),
        qtl(5, 1),
        qtl(6, 1),
        qtl(6, 2),
        qtl(7, 3),
        qtl(7, 3),
        qtl(99, 4),
    ]
    expression_levels = [
        (5, 2, 1, 0.0, None),
        (6, 2, 1, 0.0, None),
        (7, 3, 1, 1.5, "s"),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    warehouse.create(
        **star(
            spark,
            genes,
            [(n, "x", f"x{n}") for n in (1, 2, 3, 4)],
            qtls,
            expression_levels,
        )._asdict()
    )
    return warehouse


def test_retire_tissues_recovers_from_interruption_and_preserves_other_partitions(
    warehouse,
):
    unaffected_dirs = {
        path for path in warehouse.fact_qtl.current_folders() if path[-1] in "14"
    }
    with stopping(warehouse.fact_qtl, after_commits=1):
        retire_tissues(warehouse, {2: 1, 3: None})
    assert warehouse.fact_qtl.read().count() == 7

    for _ in range(2):
        retire_tissues(warehouse, {2: 1, 3: None})
        assert collect_multiset(warehouse.fact_qtl.read(), "tissue_id") == {1: 4, 4: 1}
        assert collect_multiset(warehouse.fact_expr.read(), "tissue_id") == {1: 2}
        assert [
            collect_multiset(quarantine.read(), "tissue_id")
            for _, quarantine in warehouse.facts()
        ] == [{3: 2}, {3: 1}]
        assert set(collect_multiset(warehouse.dim_tissue.read(), "tissue_id")) == {1, 4}
    assert unaffected_dirs < set(warehouse.fact_qtl.current_folders())
    with pytest.raises(ValueError, match="both retire and succeed"):
        retire_tissues(warehouse, {1: 4, 4: None})


def test_merge_aliases_output_is_readable_only_after_completion(
    spark, warehouse, tmp_path
):
    target = Warehouse(spark, str(tmp_path / "merged"))
    with stopping(target.fact_expr, after_commits=0):
        merge_aliases(warehouse, target.path)
    with pytest.raises(FileNotFoundError):
        target.star()

    merged = merge_aliases(warehouse, target.path)
    assert collect_multiset(
        merged.dim_gene.read(), "gene_id", "gene_symbol"
    ) == Counter([(1, "A"), (2, "B"), (2, "ALIAS")])
    assert collect_multiset(merged.fact_qtl.read(), "gene_id", "tissue_id") == {
        (2, 1): 2,
        (2, 2): 1,
        (1, 3): 2,
    }
    assert collect_multiset(merged.fact_expr.read(), "gene_id") == {1: 1, 2: 1}
    assert collect_multiset(
        merged.set_aside_qtls.read(), "gene_id", "reject_reason"
    ) == {(99, "unknown_gene"): 1}
    loads = merged.fact_qtl.loads()
    assert merge_aliases(warehouse, target.path).fact_qtl.loads() == loads

    sources_df = make_df(spark, "source_id long", [(1,)])
    require_integrity(merged.star(), sources_df, shared_ids=True)
    with pytest.raises(IntegrityError, match="duplicate_key"):
        require_integrity(merged.star(), sources_df)


def test_gene_search_uses_sorted_copy_unless_stale(spark, warehouse):
    def run_search() -> tuple[int, bool]:
        overview_df = Explorer.of(warehouse).gene_overview("a")
        files = warehouse.qtls_by_gene.read().inputFiles()
        return overview_df.first().n_qtls, any(
            "by_gene/fact_qtl" in file for file in files
        )

    warehouse.sort_by_gene()
    assert run_search() == (2, True)
    warehouse.fact_qtl.append(star(spark, qtls=[qtl(7, 3)]).fact_qtl)
    assert run_search() == (3, False)
    warehouse.sort_by_gene()
    assert run_search() == (3, True)
    assert [
        len(sorted_copy.obsolete_folders())
        for sorted_copy in (warehouse.qtls_by_gene, warehouse.levels_by_gene)
    ] == [1, 0]
