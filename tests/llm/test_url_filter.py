"""Tests for URL filtering. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from shelfmate.llm.queries import URL_RULES
from shelfmate.llm.url_filter import build_rule_index, classify_urls
from tests.llm.corpus import collect_sorted, sort_rows
from tests.support import get_physical_plan

RULES_SCHEMA = "rule string, verdict string"


def test_classifies_edge_case_urls(spark, capsys):
    long_path = "/en/" + "a/" * 100_000
    expected = [
        (
            "http://A.Example.COM/en/X?q=/fr/#top",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://my-example.com/en/", "my-example.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (
            "x://É.net/fr/\n://example.com/",
            "É.net",
            "/fr/\n://example.com/",
            "net/fr/",
            "block",
        ),
        ("http://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
        (
            f"://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.net/es/")),
    ]
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages_df = pages_df.withColumns({"host": F.lit(1), "address": F.lit("mine")})
    rules_df = spark.createDataFrame(
        [*URL_RULES, URL_RULES[1], (None, "block"), ("", "block"), ("org/", None)],
        RULES_SCHEMA,
    )
    classified_df = classify_urls(pages_df, rules_df)
    assert collect_sorted(
        classified_df.where("address = 'mine'").drop("address")
    ) == sort_rows(expected)
    plan = get_physical_plan(classified_df, capsys)
    assert "Python" not in plan and "Exchange" not in plan and "Join" not in plan
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
    assert collect_sorted(
        classify_urls(pages_df, rules_df.limit(0), "block")
        .select("rule", "verdict")
        .distinct()
    ) == [(None, "block")]


@pytest.mark.parametrize("session_name", ["spark", "shuffling_spark"])
def test_indexed_wildcard_rules_match_brute_force(session_name, request):
    session = request.getfixturevalue(session_name)
    rng = random.Random(0)

    def make_address(parts):
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices([*parts, "a+b", ""], k=rng.randint(0, 2))])

    def rule_matches(rule, url):
        (domain, *prefix), (host, *path) = rule.partition("/"), url.partition("/")
        return fnmatchcase(f".{host}", f"*.{domain}") and fnmatchcase(
            "".join(path), "".join(prefix) + "*"
        )

    def find_best_match(url):
        matches = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if rule_matches(rule, url)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    rules = [
        (
            make_address(["a", "ab", "b", "a*", "*b", "*"]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    urls = [make_address(["a", "ab", "b", "abb", "c"]) for _ in range(400)] + [
        "ab.b/a"
    ] * 200
    pages_df = session.createDataFrame(
        [(url, f"https://{url}") for url in urls], "given string, url string"
    )
    classified_df = classify_urls(
        pages_df, session.createDataFrame(rules, RULES_SCHEMA)
    )
    assert collect_sorted(classified_df, "given", "verdict", "rule") == sort_rows(
        (url, *find_best_match(url)) for url in urls
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in ["com"] * 9 + ["shop"] * 5 + ["ads"]], "token string"
    )
    rules_df = spark.createDataFrame(
        [(rule, "block") for rule in ("shop.com/ads/", "shop.com/ads", "ad*/*s")],
        RULES_SCHEMA,
    )
    token_by_rule = dict(
        build_rule_index(rules_df, tokens_df).select("rule", "token").collect()
    )
    assert token_by_rule == {
        "shop.com/ads/": "ads",
        "shop.com/ads": "shop",
        "ad*/*s": "*",
    }
