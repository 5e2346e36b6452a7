from __future__ import annotations

import re

from tiermart.llm.urls import HOST_WORDS, filter_urls, url_filters

SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

URLS = [  # addresses made up for the test
    None, "", "no address", "http://", "http://com", "http://com/", "https://A.Example.COM/en/x?y#z", "http://example.com/en",
    "http://www.example.com/en/", "http://a.www.example.com/en/1", "http://xexample.com/en/", "http://x.net/es/", "http://x.net/ES/",
    "http://net/fr/#a", "http://adult-x.example.org/", "http://my.casino.org", "http://adulthood.org/", "http://x.org/adult",
    "http://adult-x.example.com/en/5", "http://a.com?u=http://b.net/fr/", "http://x.com:80/", "a://b.net/fr/c://d.com/", "http://ex.com/é\nx",
]


def plain(url: str | None) -> tuple[str, str, str | None, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule in SITES:
        name, _, prefix = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + prefix) and len(rule) > len(best or ""):
            best = rule
    blocked = any(word in re.split(r"[.-]", host) for word in HOST_WORDS)
    return host, path, best, SITES[best] if best else "block" if blocked else "allow"


def test_verdicts_match_trying_every_rule(spark, tmp_path):
    rows = [(i % 20, url, None) for i, url in enumerate(URLS * 2)]
    spark.createDataFrame(rows, "page_id long, url string, host string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(repr, ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filters(spark, str(tmp_path)).collect())))
    assert got == sorted(repr((i, *plain(url))) for i, url, _ in rows)


def test_real_addresses(spark, small_dir):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url").collect()}
    for r in url_filters(spark, small_dir).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain(pages[r.page_id])


def test_clashing_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.net/fr/", "mine")], "page_id long, url string, verdict string")
    out = filter_urls(pages)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict", "rank"]
    assert out.first().verdict == "block"
    assert filter_urls(pages.limit(0)).count() == 0
