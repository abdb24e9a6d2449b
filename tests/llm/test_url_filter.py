"""Tests for URL rules against known results and the Bloom cascade against exact set membership. All hosts are fictitious."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from tests.support import assert_same_rows, get_query_plan
from tickerloom.llm.bloom_cascade import BloomCascade
from tickerloom.llm.frames import scratch_tables
from tickerloom.llm.url_filter import UrlRule, classify_urls

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "com", "/fr/"),
]
BLOCKLIST_ENTRIES = [
    "Spam.example.com ",
    "example.org",
    "good.example.net/bad",
    "spam.example.com",
    "",
    None,
]
# Maps each URL to its expected (host, path, rule, verdict, matched blocklist key).
CASES = {
    "https://WWW.Example.org/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
        "example.org",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow", "example.org"),
    "https://example.org?/es/": ("example.org", "", None, "block", "example.org"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow", None),
    "http://m.spam.example.com/fr/": (
        "m.spam.example.com",
        "/fr/",
        "com/fr/",
        "allow",
        "spam.example.com",
    ),
    "http://me@spam.example.com.:80/fr/": (
        "me@spam.example.com.:80",
        "/fr/",
        None,
        "block",
        "spam.example.com",
    ),
    "http://nospam.example.com/?u=http://spam.example.com/": (
        "nospam.example.com",
        "/",
        None,
        "allow",
        None,
    ),
    "http://good.example.net/bad#top": (
        "good.example.net",
        "/bad",
        None,
        "block",
        "good.example.net/bad",
    ),
    "http://good.example.net/badge": (
        "good.example.net",
        "/badge",
        None,
        "allow",
        None,
    ),
    "x://É\nA/b\nc": ("É\na", "/b\nc", None, "allow", None),
    "http://" + "a." * 20_000: ("a." * 20_000, "", None, "allow", None),
    **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow", None)),
}


@pytest.mark.parametrize("keys_per_cascade", [2, 1_000])
def test_rules_take_precedence_over_blocklist(spark, keys_per_cascade):
    pages = [*enumerate(CASES), (None, None), (0, next(iter(CASES)))]
    blocklist_df = table(spark, enumerate(BLOCKLIST_ENTRIES), "id", "entry").select(
        "entry"
    )
    classified_df = classify_urls(
        table(spark, pages, "page_id", "url"), blocklist_df, RULES, keys_per_cascade
    )
    assert_same_rows(classified_df, [(page_id, *CASES[url]) for page_id, url in pages])
    assert not any(
        operator in get_query_plan(classified_df)
        for operator in ("Join", "EvalPython", "InArrow")
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    keys_df = spark.range(60_000, numPartitions=3).selectExpr(
        "string(id) AS key", "id % 4 = 0 AS is_listed"
    )
    with scratch_tables(spark) as scratch:
        cascade = BloomCascade.build(
            keys_df.filter("is_listed").select("key"), keys_df.select("key"), scratch
        )
    assert len(cascade.levels) >= 3
    assert sum(64 * level.n_words for level in cascade.levels) < 11 * 15_000
    assert (
        keys_df.filter(cascade.holds(F.col("key")) != F.col("is_listed")).count() == 0
    )


def test_handles_empty_inputs(spark):
    pages_df = table(spark, [(1, "http://a.example/")], "page_id", "url")
    assert (
        classify_urls(pages_df, pages_df.select("url").limit(0)).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0), pages_df.select("url")).count() == 0
