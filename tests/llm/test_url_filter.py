"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

import pytest

from duesight.llm.bloom import BlockedBloomFilter
from duesight.llm.queries import SITE_RULES, compute_page_verdicts
from duesight.llm.url_filter import UrlRule, filter_urls
from tests.comparison import assert_same_rows
from tests.llm.samples import documents, get_executed_plan, load_dataset_rows

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "a.test", "/x"),
    UrlRule("block", "test", "/xyz"),
]
BLOCKLISTED_URLS = [
    *["http://bad.test/page?b=2&a=1"] * 2,
    "https://www.bad.test/folder/",
    "https://ok.org/listed",
    "bad.test/no-scheme",
    None,
]
# url, host, path, rule, listed, verdict
CASES = [
    (
        "https://Shop.EXAMPLE.org/en/19?x#y",
        "shop.example.org",
        "/en/19",
        "example.org/en/1",
        False,
        "block",
    ),
    ("https://example.org/EN/1", "example.org", "/EN/1", "org/", False, "allow"),
    ("https://notexample.org/en/1", "notexample.org", "/en/1", "org/", False, "allow"),
    ("https://example.org?/en/1", "example.org", "", None, False, "allow"),
    ("https://ok.org/listed", "ok.org", "/listed", "org/", True, "allow"),
    ("https://a.test/xyz", "a.test", "/xyz", "test/xyz", False, "block"),
    (
        "ftp://WWW.bad.test:443//page/?a=1&utm_id=7&b=2#x",
        "www.bad.test:443",
        "//page/",
        None,
        True,
        "block",
    ),
    (
        "http://me@bad.test./folder/index.html",
        "me@bad.test.",
        "/folder/index.html",
        None,
        True,
        "block",
    ),
    ("http://bad.test/page?a=1", "bad.test", "/page", None, False, "allow"),
    (
        "x://É.Test/a\nb://bad.test/",
        "É.test",
        "/a\nb://bad.test/",
        None,
        False,
        "allow",
    ),
    (
        f"http://long.test/{'p/' * 20_000}",
        "long.test",
        f"/{'p/' * 20_000}",
        None,
        False,
        "allow",
    ),
    ("bad.test/no-scheme", "", "", None, False, "allow"),
    ("", "", "", None, False, "allow"),
    (None, "", "", None, False, "allow"),
]


def make_pages_df(spark, urls: list):
    return documents(spark, [(None, url) for url in urls]).toDF("page_id", "url")


def test_filter_urls_applies_rules_and_blocklist(spark):
    verdicts_df = filter_urls(
        make_pages_df(spark, [case[0] for case in CASES] * 2),
        make_pages_df(spark, BLOCKLISTED_URLS),
        RULES,
    )
    assert_same_rows(verdicts_df.drop("page_id").collect(), CASES * 2)
    assert "Python" not in get_executed_plan(
        verdicts_df
    ) and "Arrow" not in get_executed_plan(verdicts_df)


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_blocklist_join_is_exact_with_hot_key_and_saturated_bloom_filter(
    spark, max_filter_bytes
):
    pages_df = spark.range(6000).selectExpr(
        "id", "concat('http://a.test/', least(id, 3000)) AS url"
    )
    verdicts_df = filter_urls(
        pages_df, pages_df.filter("id % 2 = 0"), max_filter_bytes=max_filter_bytes
    )
    expected = [
        (page_id, page_id % 2 == 0 or page_id > 3000) for page_id in range(6000)
    ]
    assert_same_rows(verdicts_df.select("id", "listed").collect(), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "cast(id AS string) AS key", "id < 20000 AS member"
    )
    probed_df = BlockedBloomFilter.build(keys_df.filter("member"), "key").probe(
        keys_df, "key", "passed"
    )
    hits_by_membership = dict(
        probed_df.filter("passed").groupBy("member").count().collect()
    )
    assert (
        hits_by_membership[True] == 20_000
        and hits_by_membership[False] < 0.003 * 80_000
    )


def page_identity(url: str | None) -> tuple | None:
    if "://" not in (url or ""):
        return None
    parts = urlsplit(url)
    path_segments = [
        segment
        for segment in parts.path.split("/")
        if segment not in ("", "index.html")
    ]
    query_params = sorted(
        param for param in parts.query.split("&") if not re.match("utm_|ref=|$", param)
    )
    return (
        parts.hostname.removeprefix("www.").rstrip("."),
        *path_segments,
        "?",
        *query_params,
    )


def test_page_verdicts_match_brute_force_reference(spark):
    rows = [
        *load_dataset_rows("pages", "page_id", "url", scale="sf0.1"),
        *((None, case[0]) for case in CASES),
    ]
    url_variants = [
        f"ftp://me@{parts.hostname.upper()}:443/{parts.path}/?utm_id=1&{parts.query}#end"
        for parts in (urlsplit(url) for _, url in rows[:900:3])
    ]
    blocklist = [
        *url_variants,
        *BLOCKLISTED_URLS,
        *(url.replace("/?", "/gone?") for url in url_variants),
    ]
    assert not set(blocklist) & {url for _, url in rows if "example" in (url or "")}
    blocklist_keys = set(map(page_identity, blocklist)) - {None}
    expected = []
    for page_id, url in rows:
        host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
        host, is_listed = (
            host.encode().lower().decode(),
            page_identity(url) in blocklist_keys,
        )
        matching_rules = [
            r
            for r in SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        verdict = rule.verdict if rule else "block" if is_listed else "allow"
        expected.append((page_id, host, path, rule and rule.name, verdict, is_listed))
    actual = compute_page_verdicts(
        documents(spark, rows).toDF("page_id", "url"), make_pages_df(spark, blocklist)
    ).collect()
    assert_same_rows(actual, expected)
    assert sum(row.listed for row in actual) >= 300
