"""Tests for URL filter rules with hand-computed expected results. All URLs are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import count

from airshed.llm.plans import URL_RULES
from airshed.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.comparing import rows

LONG_HOST = "a." * 50_000 + "example.com"

CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "x://A.WWW.Example.COM/en/?q",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/#/en/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
    ("http://É.net/es/\nx", "É.net", "/es/\nx", "net/es/", BLOCK),
    ("://net/fr/http://com/", "net", "/fr/http://com/", "net/fr/", BLOCK),
    (f"http://{LONG_HOST}/en/", LONG_HOST, "/en/", "example.com/en/", BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def pages(make, urls):
    return make.frame("page_id bigint, url string", enumerate(urls))


def test_longest_matching_rule_takes_precedence(spark, make):
    input_df = pages(make, [url for url, *_ in CASES]).selectExpr(
        "*", "1 AS host", "2 AS digest"
    )
    actual = apply_url_rules(input_df, create_rule_table(spark, URL_RULES))
    assert rows(actual) == [
        (n, url, 2, *expected) for n, (url, *expected) in enumerate(CASES)
    ]


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark, make):
    input_rows = [(1, "http://net/es/")] * 2 + [
        (1, "http://net/"),
        (None, "http://net/fr/"),
    ]
    actual = apply_url_rules(
        make.frame("page_id long, url string", input_rows),
        create_rule_table(spark, URL_RULES),
    )
    assert rows(actual, "page_id", "verdict") == [
        (1, ALLOW),
        (1, BLOCK),
        (1, BLOCK),
        (None, BLOCK),
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark, make):
    rules = [
        (BLOCK, "org", "/abc"),
        (ALLOW, "A.org", "/a"),
        (ALLOW, "b", None),
        (BLOCK, "b", ""),
    ]
    rules += [(None, "org", "/abcd"), (BLOCK, None, "/")]
    actual = apply_url_rules(
        pages(make, ["x://a.org/abcd", "x://b", "x://c/"]),
        create_rule_table(spark, rules),
    )
    expected = [(0, "a.org/a", ALLOW), (1, "b", BLOCK), (2, None, ALLOW)]
    assert rows(actual, "page_id", "rule", "verdict") == expected


def test_hash_prefix_collision_does_not_match(spark, make):
    hosts_by_prefix = {}
    for candidate_host in map("h{}".format, count()):
        blocked_host = hosts_by_prefix.setdefault(
            sha256(f"{candidate_host}#/".encode()).digest()[:4], candidate_host
        )
        if blocked_host != candidate_host:
            break
    input_df = pages(make, [f"http://{blocked_host}/", f"http://{candidate_host}/"])
    actual = apply_url_rules(
        input_df, create_rule_table(spark, [(BLOCK, blocked_host, "/")])
    )
    assert rows(actual, "page_id", "verdict") == [(0, BLOCK), (1, ALLOW)]


def test_handles_empty_pages_and_empty_rules(spark, make):
    assert (
        rows(apply_url_rules(pages(make, []), create_rule_table(spark, URL_RULES)))
        == []
    )
    unmatched_df = apply_url_rules(
        pages(make, ["http://com/"]), create_rule_table(spark, []), default=BLOCK
    )
    assert rows(unmatched_df, "rule", "verdict") == [(None, BLOCK)]


def test_plan_uses_only_native_operators_and_equi_joins(spark, make, capsys):
    apply_url_rules(
        pages(make, ["http://com/"]), create_rule_table(spark, URL_RULES)
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
