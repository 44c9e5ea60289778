"""Test each catalogue query against its reference SQL. Queries without SQL have their own tests and are only smoke-tested here."""

import pytest

from locuslake.queries.catalogue import all_queries, get_query_sql
from tests.building import get_executed_plan
from tests.comparing import (
    TEST_SCENARIOS,
    assert_matches_sql,
    assert_scalable_plan,
    submit_parallel_checks,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, folder_of):
    def check_query(name, tables, session):
        query, data_dir = QUERIES[name], folder_of(tables)
        result_df = query(strained if session == "strained" else spark, data_dir)
        assert_scalable_plan(result_df)
        if get_query_sql(query):
            assert_matches_sql(result_df, get_query_sql(query), data_dir)
        else:
            assert result_df.isEmpty() == (tables == "empty")

    yield from submit_parallel_checks(request, check_query)


@pytest.mark.parametrize(("tables", "session"), TEST_SCENARIOS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(request, outcomes, name, tables, session):
    outcomes[request.node.name].result()


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("gwas_hit_qtl_genes", "LessThan(pvalue,1.0E-4)", "a1"),
        ("gwas_qtl_overlay", "EqualTo(kind,region)", "tissue_id"),
        ("compare_releases", "LessThan(pvalue,0.1)", "tstat"),
        ("resolve_qtls_shared_gene_ids", "LessThan(pvalue,0.1)", "beta"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, folder_of, name, pushed, unread
):
    plan = get_executed_plan(QUERIES[name](spark, folder_of("awkward")))
    assert pushed in plan
    assert f"{unread}:" not in plan
