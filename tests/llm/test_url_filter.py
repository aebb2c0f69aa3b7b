"""Verdicts on addresses against rules and terms applied one by one. All addresses are made up."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pytest

from inkpulse.llm.url_filter import DEFAULT_RULES, default_weights, host_and_path, judged_addresses

URLS = [
    None, "", "example.org/no-scheme", "http://", "https://WWW.Example.COM", "https://a.example.com?q=casino",
    "http://casino.example.org/", "http://example.org/casinoroyale/casinos", "http://alphabet.example.org/bets/free",
    "http://free.example.org/free/free", "https://cheap-pills.example.org/x#top", "https://example.org/%63asino",
    "http://b.example.net/de/1", "http://b.example.net/en/1", "http://b.example.net/english", "http://notexample.net/en/1",
    "http://example.com/de/1", "http://example.com/de", "http://x.org/fr/casino", "http://net", "http://net/", "http://a.b.c.net/?x=1",
    "ftp://user:pw@Example.org:8080/a?b://c", "http://ads.example.org/" + "long/" * 20_000 + "track", "http://example.org/é/Viagra-é",
    "http://example.org/éadult", "http://x.org/a://b",
]


def plain_verdict(url, rules, weights, limit):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fitting = [(len(rule), rule, verdict) for verdict, rule in rules
               if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    text = unquote(host + path).lower()
    terms = sorted(t for t in weights if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", text))
    if fitting:
        return host, path, max(fitting)[1], max(fitting)[2], terms
    return host, path, None, "block" if sum(weights[t] for t in terms) >= limit else "allow", terms


@pytest.mark.parametrize("rules", [(), DEFAULT_RULES])
def test_verdicts_equal_plain_ones(spark, rules):
    rows = [(i // 2, url, "h", "p") for i, url in enumerate(URLS + URLS[:5])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, path string").repartition(3)
    got = judged_addresses(pages, rules)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "terms"]
    expected = [(i, *plain_verdict(url, rules, default_weights(), 2)) for i, url, _, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_one_strict_or_two_different_soft_terms_reject(spark):
    pages = spark.createDataFrame([(i, f"http://e.org/{p}") for i, p in enumerate(
        ["bad", "meek", "meek/meek", "meek-mild", "meekmild", "badly"])], "page_id int, url string")
    got = judged_addresses(pages, weights={"bad": 2, "meek": 1, "mild": 1})
    assert [r.verdict for r in got.orderBy("page_id").collect()] == ["block", "allow", "allow", "block", "allow", "allow"]


def test_without_rows_or_terms(spark):
    pages = spark.createDataFrame([(1, "http://casino.example.org/")], "page_id bigint, url string")
    assert judged_addresses(pages.limit(0)).collect() == []
    assert judged_addresses(pages, weights={}).first().verdict == "allow"


def test_host_and_path():
    assert host_and_path("s://ÄA.b?c/d") == ("Äa.b", "")
    assert host_and_path("s://h/P#x?y") == ("h", "/P")
