"""URL filters: parts and rules against plain Python, and the model on unseen addresses."""

import re

from vitrine.llm.url_filter import RULES, gram_buckets, judge_urls, labelled_urls, train_url_model

URLS = [None, "", "no scheme/x", "http://", "HTTP://Example.NET/en/1?q=/a#b", "https://a.b.example.net/fr/", "x://net",
        "x://net/", "x://planet/", "http://www.example.com/de/5", "http://example.com/DE/5", "s://k.org/fr/2#t", "s://h?x://y/z",
        "s://H#f/g", "a://b://c/d", "http://ÄÉ.org/fr/ü?", "http://www.cheap-pills.example.com/en/450?page=2",
        "https://spam-farm.example.org/en/728", "https://m.therou.example.com/en/474.html", "http://x.org/a\nb?c"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r, v) for r, v in RULES for site, start in [r.split("/", 1)]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = judge_urls(pages, train_url_model(labelled_urls())).orderBy("page_id").collect()
    for row, url in zip(rows, URLS):
        host, path, rule, verdict = plain(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.score >= 0.5 else "allow"))
    assert [rows[i].verdict for i in (0, 1, 16, 17, 18)] == ["allow", "allow", "block", "block", "allow"]
    assert judge_urls(pages.limit(0), train_url_model(labelled_urls())).collect() == []


def test_held_out_examples():
    urls = labelled_urls()
    right = 0
    for fold in range(5):
        weights = train_url_model([u for i, u in enumerate(urls) if i % 5 != fold])
        for host, path, blocked in urls[fold::5]:
            grams = gram_buckets(host, path)
            right += (weights[grams].sum() / len(grams) ** 0.5 + weights[-1] >= 0) == bool(blocked)
    assert right >= 0.8 * len(urls)
