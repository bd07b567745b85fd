"""URL rules against a plain implementation, and reputations that learn from outcomes."""

from __future__ import annotations

import random

from martkit.llm import url_filter as urls

SCHEMA = "page_id bigint, url string, good boolean, host int"


def slow(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in urls.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_hosts_paths_and_rules(spark):
    rng = random.Random(6)
    made = ["".join(rng.choice(["http", "://", "/", "?", "#", "example", ".", "net", "org", "COM", "en/", "fr/", "de/", "É", "\n"]) for _ in range(12)) for _ in range(300)]
    made += [f"http://{h}{p}" for h in ("net", "example.net", "a.EXAMPLE.net", "xexample.net", "b.example.com", "org", "") for p in ("", "/", "/en/1", "/de/x?y", "/fr/#a", "?/de/")]
    rows = [(i, u, None, 1) for i, u in enumerate([None, "", "x", *made, made[0]])]
    judged = urls.judge_urls(spark.createDataFrame(rows, SCHEMA))
    assert judged.columns == ["page_id", "url", "good", "host", "path", "rule", "verdict", "share", "upper"]
    got = judged.collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = slow(r.url)
        assert (r.host, r.path) == (host, path), r.url
        assert (r.rule, r.verdict) == ((rule.host + rule.path, rule.verdict) if rule else (None, "allow")), r.url


def test_hosts_are_blocked_on_evidence_only(spark):
    rows = [(i, f"http://good{i % 20}.site.com/{i}", i % 9 > 0, 1) for i in range(2000)]
    rows += [(i, f"http://bad.other.com/{i}", i % 9 == 0, 1) for i in range(300)]
    rows += [(i, "http://once.site.com/x", False, 1) for i in range(1)] + [(1, "http://new.site.com/x", None, 1)]
    got = {r.host: r for r in urls.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} == {"bad.other.com"}
    assert got["bad.other.com"].share < got["once.site.com"].share < got["new.site.com"].share


def test_domains_under_suffixes_of_several_labels(spark):
    rows = [(i, f"http://site{i % 40}.co.uk/{i}", i % 9 > 0, 1) for i in range(2000)]
    rows += [(i, f"http://a{i % 5}.spam.co.uk/{i}", False, 1) for i in range(300)]
    rows += [(i, f"http://{h}/", None, 1) for i, h in enumerate(("b.spam.co.uk", "b.other.co.uk", "co.uk", "uk"))]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = {r.host: r.share for r in urls.judge_urls(pages).collect()}
    assert len(got) == 49 and got["b.spam.co.uk"] < 0.5 * got["b.other.co.uk"]
    got = {r.host: r.share for r in urls.judge_urls(pages, suffixes=()).collect()}
    assert got["b.spam.co.uk"] == got["b.other.co.uk"]


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []
