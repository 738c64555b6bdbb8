from __future__ import annotations

import re

from quarry.llm import url_rules

URLS = ["https://a.example.net/en/1", "https://a.example.net/de/1", "HTTP://A.EXAMPLE.COM/de/", "http://x.org/fr/",
        "http://x.org/FR/", "http://net", "http://net/", "http://xnet/", "http://example.com/de", None, "", "no scheme/net/",
        "http://example.com?u=http://b.net/", "x://free-bets.example.org/en/1", "x://y.org/a/tag/b", "x://y.org/a/tags/b",
        "http://net:80/", "http://a.net/\nb#c", "http://a.net/" + "p/" * 20_000, "http://a.net/", "http://a.net/"]


def expected(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_rules.SITE_RULES if path.startswith(r[r.index("/"):])
            and ("." + host).endswith("." + r[:r.index("/")])]
    rule = max(fits, key=len, default=None)
    if rule:
        return host, path, rule, url_rules.SITE_RULES[rule]
    texts = [r for r in url_rules.TEXT_RULES
             if re.fullmatch(".*".join(map(re.escape, r.split("*"))), host + path, re.S)]
    return host, path, None, url_rules.TEXT_RULES[max(texts, key=len)] if texts else "allow"


def test_verdicts_match_trying_every_rule(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").selectExpr("*", "1 AS token")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES, url_rules.TEXT_RULES)
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(URLS[r.id]), URLS[r.id]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_rules_are_indexed_by_their_rarest_token(spark):
    rules = url_rules.rule_table(spark, {"example.net/en/": "block"}, {"*ads*": "block", "*/shop/sale/*": "block"})
    tokens = spark.createDataFrame([("en",), ("net",), ("net",), ("example",), ("example",), ("shop",)], "token string")
    assert {r.rule: r.token for r in url_rules.index_rules(rules, tokens).collect()} == {
        "example.net/en/": "en", "*ads*": "", "*/shop/sale/*": "sale"}
