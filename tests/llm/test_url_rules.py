"""URL rules against trying every rule on every URL.  All URLs are made up."""

import random
import re

import pytest

from tidemark.llm import url_rules
from tidemark.llm.url_rules import RULES, judge_urls

ODD = [None, "", "no scheme/net/", "http://", "http://NET", "http://NET/", "https://a.net?x=http://b.org/fr/", "http://subnet/", "x://a.example.net/en/b#c",
       "http://example.net/en", "http://ÀB.net/é", "http://shop.org/fr/a\nb", "http://a.b/print/x", "http://a.b/q/printer/x", "http://a.b/x.pdf", "http://a.b/X.PDF"]
MORE = [("net/*/print/", "allow"), ("/print/", "block"), ("/x*.pdf", "block"), ("*", "allow"), ("NET/", "allow"), ("b/q", "block"), (None, "block")]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def judge(url, rules):
    host, path = split(url)
    fits = []
    for rule, verdict in rules:
        if rule is None:
            continue
        of, start = rule.split("/", 1)[0].lower() if "/" in rule else rule.lower(), "/" + rule.split("/", 1)[1] if "/" in rule else ""
        pattern = ".*".join(map(re.escape, start.split("*")))
        name = ".*".join(map(re.escape, of.split("*")))
        if re.match(f"(?s)(?:.*\\.)?{name}$" if of else "", host) and re.match("(?s)" + pattern, path):
            fits.append((-len(of + start), of + start, verdict != "block", verdict))
    return (host, path, *((min(fits)[1], min(fits)[3]) if fits else (None, "allow")))


@pytest.mark.parametrize("rules, broadcast", [(RULES, 100), (RULES + MORE[:3] + MORE[4:], 100), (RULES + MORE[:3] + MORE[4:], 0), ([], 100)])
def test_verdicts_equal_those_of_all_rules(spark, monkeypatch, rules, broadcast):
    monkeypatch.setattr(url_rules, "MOST_BROADCAST", broadcast)
    rng = random.Random(4)
    urls = ODD + [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'a.b.'])}{rng.choice(['example', 'other', 'x'])}.{rng.choice(['net', 'com', 'org'])}/"
                  f"{rng.choice(['en', 'de', 'fr', 'print', 'x'])}{rng.choice(['', '/', '/print/1', '.pdf'])}{rng.choice(['', '?a=/fr/', '#net/'])}" for _ in range(200)]
    rows = [(i // 2 if i % 10 == 0 else i, u, "clash", 1) for i, u in enumerate(urls)] + [(3, ODD[3], "clash", 1)] * 2 + [(None, "http://a.net/", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, word string, copies int")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted([(r[0], *judge(r[1], rules)) for r in rows], key=key)


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0
