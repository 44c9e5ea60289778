"""Tests for URL verdicts against brute-force SQL and hand-written wildcard cases. All URLs are synthetic."""

from collections import Counter

import duckdb

from locuslake.llm.queries import URL_VERDICTS_SQL, url_verdicts
from locuslake.llm.url_rules import candidate_rules, apply_url_rules
from tests.building import collect_multiset, make_df
from tests.llm.corpora import with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
HOSTS = [
    "org",
    "EXAMPLE.org",
    "a.example.org",
    "badexample.org",
    "example.org:80",
    "org.net",
    "É.com",
    "",
    "x\n.org",
]
PATHS = [
    "",
    "/",
    "/es/",
    "/ES/",
    "/es",
    "/en/1",
    "/en/123?a",
    "/x/es/",
    "/fr/",
    "/de/#z",
    "?/de/",
    "/a.com/de/",
]
PATHS += ["/b://c"]


def test_verdicts_match_brute_force_sql(either, tmp_path):
    urls = [f"https://{host}{path}" for host in HOSTS for path in PATHS]
    urls += [None, "", "example.org/es/", "x://org/" + "long/" * 20_000]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages = with_conflicting_columns(make_df(either, PAGES, rows))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.register("pages", pages.toArrow())
        assert collect_multiset(url_verdicts(either, str(tmp_path))) == Counter(
            connection.sql(URL_VERDICTS_SQL).fetchall()
        )


def test_handles_wildcards_ties_and_invalid_rules(spark):
    rules = [
        ("*casino*", None, "block"),
        ("site.test", "/*/ad*.js", "block"),
        ("site.test", "/a+(b)", "block"),
    ]
    rules += [
        ("Tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "/", "block"),
        ("site.test", "/", None),
    ]
    expected = {
        "h://bestcasinos.test": ("*casino*", "block"),
        "h://site.test/casino": (None, "allow"),
        "h://m.site.test/x/y/adverts.jsx": ("site.test/*/ad*.js", "block"),
        "h://site.test/a+(b)c": ("site.test/a+(b)", "block"),
        "h://site.test/aab": (None, "allow"),
        "h://tie.test/": ("tie.test/", "block"),
    }
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, enumerate(expected)),
        with_conflicting_columns(make_df(spark, RULES, rules * 2)),
    )
    assert [
        (row.rule, row.verdict) for row in verdicts_df.orderBy("page_id").collect()
    ] == list(expected.values())


def test_candidate_rules_are_selected_by_rare_tokens_only(spark):
    rules = make_df(
        spark, RULES, [(f"s{i}.common.test", "/page/", "block") for i in range(300)]
    )
    addresses = make_df(
        spark,
        "address string",
        [(f"s{i}.common.test/page/1",) for i in range(0, 600, 2)],
    )
    assert candidate_rules(addresses, rules).count() == 150


def test_empty_tables(spark):
    assert apply_url_rules(
        make_df(spark, PAGES, []), make_df(spark, RULES, [("a", "/", "block")])
    ).isEmpty()
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "h://a/b")]),
        make_df(spark, RULES, []),
        default="block",
    )
    assert list(collect_multiset(unmatched_df)) == [(1, "a", "/b", None, "block")]
