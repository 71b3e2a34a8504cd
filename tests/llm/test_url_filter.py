"""Verdicts on web addresses against a plain computation, and the filter's promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwise.llm.url_filter import RULES, bloom_filter, canonical, filter_place, judge_urls

SAME = ["http://www.Shop.example.com/a/b?y=2&x=1", "https://shop.example.com/a/b/?x=1&utm_source=q&y=2#top", "https://m.shop.example.com:443/a/b.html?x=1&y=2&ref=z", "shop://shop.example.com/a/b/index.html?x=1&y=2"]
ODD = [None, "", "no scheme/at/all", "://", "http://", "http://a.b?q://c", "HTTP://EXAMPLE.ORG", "http://example.org/en/12", "http://notexample.org/es/", "https://www.example.org/es/x?a#b", "http://x.com/fr/a", "http://x.com/FR/a", "http://com/de/", "http://xcom/de/", "http://Éa.net/ß?", "http://a.net\n/b", "http://a.org" + "/long" * 20000, "http://a.b/c#d?e", "http://a.b/c#d?e"]


def parts(url):
    """Host and path, in plain steps."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), tail.split("?")[0].split("#")[0]


def rule_of(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


@pytest.mark.parametrize("most_blocks", [1, 1 << 18])
def test_equals_plain_steps(spark, most_blocks):
    urls = [*ODD, *SAME, *(f"http://h{k % 50}.net/p{k}" for k in range(2000))]
    listed = {f"h{k % 50}.net/p{k}" for k in range(0, 2000, 7)} | {"shop.example.com/a/b?x=1&y=2"}
    rows = [(k, u, "kept") for k, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, address string")
    blocked = spark.createDataFrame([(f"https://www.{u}/",) for u in listed if "?" not in u] + [(SAME[0],), (SAME[0],), (None,), ("",)], "url string")
    got = judge_urls(pages, blocked, RULES, most_blocks)
    want = []
    for page_id, url, extra in rows:
        host, path = parts(url)
        rule = rule_of(host, path)
        found = url in SAME or host + path in listed
        want.append((page_id, url, extra, host, path, rule, RULES[rule] if rule else "block" if found else "allow"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_one_form_for_the_addresses_of_a_page(spark):
    forms = spark.createDataFrame([(u,) for u in SAME], "url string").select(canonical(F.col("url"))).distinct().collect()
    assert [r[0] for r in forms] == ["shop.example.com/a/b?x=1&y=2"]


def test_filter_passes_all_listed_and_few_others(spark):
    addresses = spark.range(20_000).select(F.col("id").cast("string").alias("address"))
    filled = bloom_filter(addresses.where("address < 5"), 1250)
    block, bits = filter_place(F.col("address"), 1250)
    asked = addresses.select("address", block.alias("block"), bits.alias("own")).join(filled, "block", "left")
    passed = {r.address for r in asked.where("bits & own = own").collect()}
    listed = {r.address for r in addresses.where("address < 5").collect()}
    assert listed <= passed and len(passed - listed) < 0.1 * (20_000 - len(listed))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(pages.limit(0), pages).count() == 0
    assert [r.verdict for r in judge_urls(pages, pages.limit(0)).collect()] == ["allow"]
    assert [r.verdict for r in judge_urls(pages, pages).collect()] == ["block"]
