"""URL filtering with allow and block patterns, implemented entirely in Spark SQL.

A rule has the form ``host/path``. It matches URLs on that host or any subdomain whose path starts with the rule's
path. ``*`` matches any sequence of characters within the host or within the path.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL looks up candidate rules by its own
tokens, and only their regular expressions are evaluated. If the measured index size is small, it is inlined as a map
literal and rows are classified without a shuffle. Otherwise, it is joined to the distinct URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.llm.columns import (
    ColumnOrName,
    wrap_rows,
    lower_ascii,
    null_to_empty,
    unwrap_rows,
)
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_PATTERN = r"(?s)([^/]*)(.*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"

# A token that any matching URL must contain in full: not adjacent to a wildcard or the end of the path prefix.
_LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"

# Added to every URL's tokens, and used as the index key for rules without a literal token.
_WILDCARD_TOKEN = "*"

# Spark map lookups are linear scans, so only an index of up to a few hundred rules is inlined as a map.
_MAP_BYTES = 128 << 10

_RULE_PRIORITY_STRUCT = "struct(length(rule) AS length, verdict = 'block' AS blocks, rule, verdict, expression)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is no ``://``."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` on every row.

    ``rules`` (rule, verdict) can be any size. Ties on length go to ``block`` over ``allow``, then to the
    lexicographically greater rule. Rules are deduplicated, and empty or null rules are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has neither host
    nor path never matches. Duplicate rows are preserved, and empty input produces an empty result.
    """
    rows = wrap_rows(pages, host=url_host(url_column), path=url_path(url_column))
    rows = rows.withColumn("address", F.concat("host", "path"))
    index = store(build_rule_index(rules, _explode_url_tokens(rows)))
    fits_in_map = index.nbytes <= min(
        _MAP_BYTES, limits.get_broadcast_threshold(index.spark)
    )
    return unwrap_rows(
        (
            _match_rules_inline(rows, index)
            if fits_in_map
            else _match_rules_by_join(rows, index)
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return (token, rule, verdict, expression), keying each rule by its rarest token across URLs and rules."""
    host = lower_ascii(F.regexp_extract("rule", _RULE_PATTERN, 1))
    path = F.regexp_extract("rule", _RULE_PATTERN, 2)
    rule_regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _pattern_to_regex(path, ".*"),
    )
    literal_tokens = _tokenize(F.concat(host, F.lit("/"), path), _LITERAL_TOKEN_PATTERN)
    valid_rules = rules.select("rule", "verdict").where(
        "rule != '' AND verdict IS NOT NULL"
    )
    candidates = valid_rules.select(
        "*", rule_regex.alias("expression"), F.explode(literal_tokens).alias("token")
    )

    # URL tokens that appear in no rule are dropped before the shuffle, provided the rule tokens can be broadcast.
    rule_tokens = candidates.select("token")
    token_counts = (
        lookup(url_tokens.select("token"), rule_tokens.distinct(), "token", "semi")
        .union(rule_tokens)
        .groupBy("token")
        .count()
    )
    rarest_token = F.expr(
        f"min(struct(token = '{_WILDCARD_TOKEN}', count, token)).token AS token"
    )
    return (
        lookup(candidates, token_counts, "token")
        .groupBy("rule", "verdict", "expression")
        .agg(rarest_token)
    )


def _match_rules_inline(rows: DataFrame, index: MaterializedFrame) -> DataFrame:
    grouped_rules = index.frame.groupBy("token").agg(
        F.expr(f"collect_list({_RULE_PRIORITY_STRUCT}) AS rules")
    )
    rule_map_df = grouped_rules.selectExpr(
        "map_from_entries(collect_list(struct(token, rules))) AS rules"
    )
    rules_by_token = F.from_json(
        F.lit(rule_map_df.select(F.to_json("rules")).first()[0]),
        rule_map_df.schema["rules"].dataType,
    )
    address = F.col("address")
    candidates = F.flatten(
        F.array_compact(
            F.transform(
                _tokenize(address, _TOKEN_PATTERN), lambda token: rules_by_token[token]
            )
        )
    )
    matching_rules = F.filter(
        candidates, lambda rule: F.rlike(address, rule.expression)
    )
    return rows.withColumn("best", F.when(address != "", F.array_max(matching_rules)))


def _match_rules_by_join(rows: DataFrame, index: MaterializedFrame) -> DataFrame:
    candidates = lookup(
        _explode_url_tokens(rows.select("address").distinct()), index, "token"
    )
    matches_by_address = candidates.where("address RLIKE expression").groupBy("address")
    return lookup(
        rows,
        matches_by_address.agg(F.expr(f"max({_RULE_PRIORITY_STRUCT}) AS best")),
        "address",
        "left",
    )


def _explode_url_tokens(rows: DataFrame) -> DataFrame:
    return rows.where("address != ''").select(
        "address", F.explode(_tokenize(F.col("address"), _TOKEN_PATTERN)).alias("token")
    )


def _tokenize(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_WILDCARD_TOKEN))
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
