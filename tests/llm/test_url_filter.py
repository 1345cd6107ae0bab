"""Tests for URL rule matching and verdict propagation to aliases. All hosts and pages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adloom.llm import jobs
from adloom.llm.corpus import CORPUS_SCHEMAS
from adloom.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpora import read_stored_rows, write_corpus
from tests.support import multiset, create_df, collect_row_multiset

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "HTTP://A.Example.NET/EN/x",
    ),
    *(
        "x://example.net?/en/",
        "http://example.net#/en/",
        "http://example.net/en",
        "http://example.net:80/en/",
    ),
    *(
        "http://notexample.com/de/",
        "http://É.example.com/de/\n?a://b",
        "a?b#c://x.org/fr/",
        "http://example.net./",
    ),
    *(
        "http://" + "sub." * 5000 + "example.net/en/" + "x" * 100_000,
        "http://.net//",
        "http://user@example.net/en/1",
    ),
]


def compute_expected_url_decision(page_id: int | None, url: str | None) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    parsed_rules = [(rule, *rule.split("/", 1)) for rule in RULES]
    matches = [
        rule
        for rule, suffix, prefix in parsed_rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(f"/{prefix}")
    ]
    rule = max(matches, key=len, default=None)
    return page_id, host, path, rule, RULES.get(rule, "allow")


def pages(spark, rows: list[tuple]):
    return create_df(spark, CORPUS_SCHEMAS["pages"], rows)


def test_job_matches_brute_force_on_sample_and_edge_case_urls(
    spark, sample_dir, tmp_path
):
    rows = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    rows += [
        (index % 5 or None, url, None) for index, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    verdicts_df = jobs.url_verdicts(spark, write_corpus(tmp_path, pages=rows))
    expected = Counter(
        compute_expected_url_decision(page_id, url) for page_id, url, _ in rows
    )
    assert (
        collect_row_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    rows = [
        (1, "http://hop0.test/", None),
        (
            2,
            "http://mirror.test/a",
            "x" * 200_000 + '<LINK href="https://BAD.test/a#top" rel="canonical">',
        ),
        (
            3,
            "http://mirror.test/deep/er/b",
            "<meta http-equiv=refresh content='0; URL=./../../a'>",
        ),
        (4, "https://www.mirror.test/a?utm_source=feed", ""),
        (
            5,
            "http://mirror.test/a?page=2",
            '<link rel="stylesheet" href="//bad.test/a"><a href="//bad.test/a">',
        ),
        (
            6,
            "http://both.test/",
            "<link rel=canonical href=//bad.test/b><meta content='1;url=/y' http-equiv=refresh>",
        ),
        (7, "http://bad.test/b", None),
        (8, "http://good.test/", None),
        (9, "no scheme", '<link rel="canonical" href="http://bad.test/a">'),
        (10, None, None),
    ]
    redirects = [
        (f"http://hop{hop}.test/", f"https://hop{hop + 1}.test/") for hop in range(30)
    ]
    redirects += [
        ("http://hop30.test/", "http://sub.bad.test/"),
        ("http://both.test/y", "http://good.test/"),
    ]
    redirects += [
        (None, "http://bad.test/"),
        ("http://hop1.test/", "http://hop0.test/"),
        ("junk", "http://bad.test/"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, rows).withColumns(
            dict.fromkeys(["address", "host", "rule", "source"], F.lit("mine"))
        ),
        build_rule_table(spark, block=["bad.test/"], allow=["good.test/"]),
        create_df(spark, "url string, target string", redirects),
    )
    assert collect_row_multiset(
        verdicts_df, "page_id", "rule", "verdict", "alias_rule"
    ) == multiset(
        *[(page_id, None, "block", "bad.test/") for page_id in (1, 2, 3, 4)],
        *[(page_id, None, "allow", None) for page_id in (5, 9, 10)],
        (6, None, "allow", "good.test/"),
        (7, "bad.test/", "block", None),
        (8, "good.test/", "allow", None),
    )


def test_allow_takes_precedence_on_tie_and_incomplete_rules_are_ignored(spark):
    schema = "host string, path string, action string"
    rules = [
        ("a.test", "/", "block"),
        ("A.test", "/", "allow"),
        ("b.test", None, "block"),
        (None, "/", "block"),
    ]
    pages_df = pages(
        spark,
        [
            (1, "http://a.test/", None),
            (2, "http://b.test", None),
            (3, "http://c.test/", None),
        ],
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, schema, [*rules, ("c.test", "/", None)])
    )
    assert collect_row_multiset(verdicts_df, "page_id", "verdict") == multiset(
        (1, "allow"), (2, "block"), (3, "allow")
    )
    with pytest.raises(ValueError, match="not 'deny'"):
        apply_url_rules(pages_df, create_df(spark, schema, [("a.test", "/", "deny")]))


def test_empty_tables(spark):
    assert apply_url_rules(
        pages(spark, []), build_rule_table(spark, ["net/"])
    ).isEmpty()
    assert (
        apply_url_rules(
            pages(spark, [(1, "http://a.net/", None)]), build_rule_table(spark)
        )
        .first()
        .verdict
        == "allow"
    )
