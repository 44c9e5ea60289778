"""Allow or block URLs by pattern rules, using an inverted index to limit the rules evaluated per URL.

Each rule is indexed by its literal token that occurs in the fewest URLs of the corpus. URLs are joined to the index on
their tokens, and regular expressions are evaluated only for the resulting candidates. Rules are a DataFrame, so this
scales to millions of them.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or its subdomains whose path starts with
the rule's path. `*` matches any characters, but a wildcard in the host cannot extend into the path. The longest
matching rule takes precedence; ties go to block rules, and then to the last rule in code point order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from locuslake.llm.steps import stored
from locuslake.operators.joins import balanced_join

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token is literal unless an adjacent wildcard could make it part of a longer token.
_LITERAL_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Added to every URL's tokens. Serves as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?`, `#` or the end, lowercasing A-Z. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next `?`, `#` or the end. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each input row.

    Unmatched rows get a null `rule` and the `default` verdict. A URL that is null or lacks `://` has an empty host and
    path. Duplicate rows and null ids are preserved, and other columns are ignored. Rules with a null host or verdict
    are ignored; a rule without a path matches every path.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.withColumn("address", concat("host", "path"))
    addresses = stored(urls.select("address").distinct())
    matches = candidate_rules(addresses, rules).filter(
        regexp_like("address", "expression")
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    joined = balanced_join(
        urls,
        stored(best_matches.select("address", "winner.rule", "winner.verdict")),
        "address",
        "left",
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `address` (host plus path) to the rules indexed by one of its tokens."""
    url_tokens = addresses.select(
        "address",
        explode(_extract_tokens(col("address"), _TOKEN_PATTERN)).alias("token"),
    )
    rule_tokens = stored(
        _compile_rules(rules).withColumn("token", explode("tokens")).drop("tokens")
    )
    shared_tokens = balanced_join(
        url_tokens.select("token"), rule_tokens.select("token"), "token", "left_semi"
    )
    occurrences = shared_tokens.withColumn("is_url", lit(True)).unionByName(
        rule_tokens.select("token", lit(False).alias("is_url"))
    )
    token_counts = stored(
        occurrences.groupBy("token").agg(
            count_if("is_url").alias("urls"), count("*").alias("uses")
        )
    )
    rarest_token = min_by(
        "token", struct(col("token") == _CATCH_ALL_TOKEN, "urls", "uses", "token")
    )
    index = (
        balanced_join(rule_tokens, token_counts, "token")
        .groupBy("rule", "verdict", "expression")
        .agg(rarest_token.alias("token"))
    )
    return balanced_join(url_tokens, stored(index), "token")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to its `rule` text, `verdict`, regex `expression` and literal `tokens`."""
    host = translate("host", _UPPER_CASE, _UPPER_CASE.lower())
    path = coalesce("path", lit(""))
    any_subdomain = lit(r"(?s)\A(?:[^/]*\.)?")
    end_of_host = lit("(?![^/])")
    regex = concat(
        any_subdomain,
        _wildcard_to_regex(host, "[^/]*"),
        end_of_host,
        _wildcard_to_regex(path, ".*"),
    )
    full_pattern = concat(host, when(path == "", "/").otherwise(path), lit("*"))
    return rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("expression"),
        _extract_tokens(full_pattern, _LITERAL_TOKEN_PATTERN).alias("tokens"),
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(token_pattern), 0), array(lit(_CATCH_ALL_TOKEN))
    )
