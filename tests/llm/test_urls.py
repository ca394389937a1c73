"""URL filtering, tested on synthetic URLs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm.bloom import build_bloom_filter
from claimloom.llm.queries import URL_RULES
from claimloom.llm.urls import classify_urls
from tests.llm.support import table
from tests.support import to_multiset

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_VERDICTS = {
    "HTTP://WWW.Example.NET/en/a?b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "x://É.com/?to=http://example.com/de/": ("É.com", "/", None, "allow"),
    "https://me@AD.org.:443/7?b&utm_source=x&a#top": (
        "me@ad.org.:443",
        "/7",
        None,
        "block",
    ),
    "https://ad.org/7?a": ("ad.org", "/7", None, "allow"),
    "https://ad.org/fr/7?a&b": ("ad.org", "/fr/7", "org/fr/", "allow"),
    "http://a.io/" + "b/" * 9_000: ("a.io", "/" + "b/" * 9_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64], ids=["roomy", "saturated"])
def test_longest_rule_overrides_blocklist_and_bloom_false_positives_are_removed(
    spark, filter_bytes
):
    url_expr = (
        "'http://ad.org/' || IF(id % 2 = 0, 'fr/', '') || (id DIV 2) || '?a&b' AS url"
    )
    rules = [*URL_RULES, ("NET", "/", "allow"), (None, "/", "block"), ("io", "/", None)]
    rows = [
        *enumerate(EXPECTED_VERDICTS),
        *((None, url) for url in EXPECTED_VERDICTS),
    ] * 2
    pages = table(spark, rows, "page_id long, url string").selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    blocklist = (
        spark.range(3000).selectExpr(url_expr).union(spark.sql("VALUES (NULL), ('')"))
    )
    classified_df = classify_urls(
        pages, table(spark, rules, RULES_SCHEMA), blocklist, filter_bytes
    )
    expected = (
        (page_id, *EXPECTED_VERDICTS[url], "&" in (url or "")) for page_id, url in rows
    )
    assert to_multiset(classified_df.collect()) == to_multiset(expected)


def test_handles_empty_rules_blocklist_and_pages(spark):
    pages = table(spark, [(1, "http://a.b/c")], "page_id long, url string")
    empty_rules = table(spark, [], RULES_SCHEMA)
    empty_df = pages.limit(0)
    assert classify_urls(pages, empty_rules, empty_df).first() == (
        1,
        "a.b",
        "/c",
        None,
        "allow",
        False,
    )
    assert classify_urls(empty_df, empty_rules, pages).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select(F.xxhash64("id"))
    bloom = build_bloom_filter(keys, max_bytes=1 << 20)
    assert bloom.may_hold(keys.toArrow()[0].to_numpy()).all()
    absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    assert bloom.may_hold(absent_keys).mean() < 0.003
