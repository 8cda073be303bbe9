"""Test URL filter verdicts. All URLs are synthetic."""

from __future__ import annotations

import pytest

from offblock.llm.queries import SITE_RULES
from offblock.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tests.llm.support import table, with_conflicting_columns


def collect_url_verdicts(spark, urls, *columns: str, **options) -> dict:
    pages = with_conflicting_columns(
        table(spark, [(url,) for url in urls], "url string"), "host", "rule", "rejected"
    )
    return {
        url: tuple(values)
        for url, *values in classify_urls(pages, **options)
        .select("url", *columns)
        .collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://Wiki.Example.ORG/es/X?y#z": (
            "wiki.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27/casino": (
            "example.org",
            "/en/27/casino",
            "org/",
            "allow",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://É.com/de/\n?to=http://example.org/": (
            "É.com",
            "/de/\n",
            "com/de/",
            "block",
        ),
        "example.com/de/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(
            spark, cases, "host", "path", "rule", "verdict", rules=SITE_RULES
        )
        == cases
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [SiteRule("allow", "a.net", "/"), SiteRule("block", "net", "/ab")]
    rules += [SiteRule("block", "io"), SiteRule("allow", "io")]
    cases = {"x://a.net/ab": ("allow",), "x://io/": ("block",)}
    assert collect_url_verdicts(spark, cases, "verdict", rules=rules) == cases
    with pytest.raises(ValueError, match="must allow or block"):
        collect_url_verdicts(spark, cases, rules=[SiteRule("maybe", "io")])


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "x://best-CASINO24.test/": (1, 0, 0, "block"),
        "x://a.test/%63asino": (1, 0, 0, "block"),
        "x://specialist.test/essex/alphabets": (0, 0, 0, "allow"),
        "x://poker.test/poker/poker": (0, 3, 0.7, "allow"),
        "x://a.test/free-download": (0, 2, 0.6, "allow"),
        "x://free-bets.test/": (0, 2, 1.0, "block"),
        "x://a.test/" + "page/" * 50_000 + "xxx": (1, 0, 0, "block"),
    }
    assert (
        collect_url_verdicts(
            spark, cases, "strict_hits", "soft_hits", "soft_weight", "verdict"
        )
        == cases
    )


def test_handles_custom_vocabularies_duplicate_rows_and_empty_input(spark):
    overlapping_vocabulary = Vocabulary(
        strict=(), soft={"get-rich": 0.5, "rich-quick": 0.5, "heavy": 5}
    )
    cases = {
        "x://a/get-rich-quick": (["get-rich", "rich-quick"], True),
        "x://heavy/casino": (["heavy"], False),
    }
    assert (
        collect_url_verdicts(
            spark, cases, "terms", "rejected", vocabulary=overlapping_vocabulary
        )
        == cases
    )
    assert collect_url_verdicts(
        spark, ["x://casino"], "verdict", vocabulary=Vocabulary((), {})
    ) == {"x://casino": ("allow",)}
    for rows in ([], [("x://a/",)] * 2):
        assert classify_urls(table(spark, rows, "url string")).count() == len(rows)
