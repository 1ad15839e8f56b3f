from __future__ import annotations

import re

from verdant.llm.url_rules import RULES, judge_urls

SCHEMA = "page_id long, url string, host string, template string"


def plain(url):
    """Host, path, rule and verdict, rule by rule."""
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    urls = [
        "http://A.Example.ORG/es/1", "https://example.org/en/12?x#y", "https://example.org/en/2", "http://xexample.org/es/",
        "http://b.com/de/5", "http://b.com/fr/5", "http://b.com/en/5", "http://b.com", "http://b.org?x=http://c.com/de/",
        "x", "", None, "://", "a://b://c.com/de/", "http://org/", "http://É.org/\nes/", "http://b.com/de", "http://b.com#/de/",
        "http://b.com/" + "x/" * 50_000,
    ]
    rows = judge_urls(spark.createDataFrame([(i, url, "h", "t") for i, url in enumerate([*urls, *urls])], SCHEMA)).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = plain(urls[row.page_id % len(urls)])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_templates_follow_their_labels(spark):
    rules = (("block", "a.net/spam/1"), ("allow", "a.net/news/1"), ("allow", "b.net/1"))
    urls = [f"http://a.net/{part}/{i}/{word}-{i}" for i in range(100, 300) for part, word in (("spam", "x"), ("news", "y"))]
    urls += [f"http://b.net/{i}" for i in range(100, 300)]
    rows = judge_urls(spark.createDataFrame([(i, url, "h", "t") for i, url in enumerate(urls)], SCHEMA), rules).collect()
    verdicts = {(urls[row.page_id].split("/")[3], row.verdict) for row in rows if row.rule is None and row.host == "a.net"}
    assert verdicts == {("spam", "block"), ("news", "allow")}
    assert {row.template for row in rows if row.host == "a.net"} == {"/spam/*/*/", "/news/*/*/"}
    assert {row.verdict for row in rows if row.host == "b.net"} == {"allow"}


def test_blocked_branches_do_not_speak_for_others(spark):
    rules = (("block", "a.net/de/"), ("block", "b.net/de/"), ("allow", "c.net/"))
    urls = [f"http://a.net/{part}/{i}" for i in range(40) for part in ("de", "en", "es")]
    # So many sections that each is rare.
    urls += [f"http://b.net/{part}/{i}" for i in range(40) for part in ("de", *(f"part-{x}" for x in "ghijklmnopqrstuvwxyzGHIJK"))]
    urls += [f"http://c.net/{i}" for i in range(200)]
    rows = judge_urls(spark.createDataFrame([(i, url, "h", "t") for i, url in enumerate(urls)], SCHEMA), rules).collect()
    assert len(rows) == len(urls)
    assert {urls[row.page_id].split("/")[3] for row in rows if row.verdict == "block"} == {"de"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []
