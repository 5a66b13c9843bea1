"""URL rules against plain string tests, and templates on hosts made up for the test."""

import re

from drydock.llm.url_filter import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [
    None, "", "no scheme", "http://", "http://ORG/x", "http://org", "http://a.org?x=/", "http://a.org/#/es/", "ftp://www.Example.org/es/1?q",
    "http://example.org/es", "http://x.example.org/en/12/3", "http://example.org/en/2", "http://notexample.org/es/1", "http://b.com/fr/x",
    "http://b.com/FR/x", "https://b.com/de/", "http://ÀB.com/de/é", "a://b.com/de/://org/", "http://b.com//de/", "http://u:1@b.com:80/de/", "http://b.net/" + "s/" * 3000,
    "http://b.com/de/x\ny",
]


def by_hand(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES for name, start in [r.split("/", 1)]
            if ("." + host).endswith("." + name) and path.startswith("/" + start)]
    return host, path, max(fits, key=len, default=None)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_the_longest_rule_decides(spark):
    got = {r.page_id: r for r in judge_urls(pages(spark, URLS), RULES).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (RULES[rule] if rule else "allow")
    assert judge_urls(pages(spark, []), RULES).count() == 0


def test_templates_learn_from_rules(spark):
    # Of the shop's offers, those that begin with 1 to 8 are known to be bad; its articles are known to be good.
    rules = {**{f"shop.net/offers/{d}": "block" for d in range(1, 9)}, "shop.net/articles/": "allow", "paper.net/": "allow"}
    urls = [f"http://shop.net/{part}/{i}/page" for i in range(1000, 9990, 30) for part in ("offers", "articles")]
    urls += [f"http://paper.net/offers/{i}" for i in range(300)] + ["http://elsewhere.net/offers/9001", "http://shop.net/offers/9001/page"]
    got = judge_urls(pages(spark, urls + urls[-1:]), rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.template for r in got if r.host == "shop.net"} == {"/offers/*/page", "/articles/*/page"}
    for r in got:
        bad = r.host == "shop.net" and r.path.startswith("/offers/")
        assert r.verdict == ("block" if bad else "allow"), r
        assert r.rule is not None or (r.badness > 0.7) == bad
