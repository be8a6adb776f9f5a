"""URL verdicts against plain prefix and suffix tests."""

from __future__ import annotations

import random

from possum.llm.url_rules import PATTERNS, Rule, judge_urls

RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"), Rule("a-b.org/fr/x", "block")]


def plain(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
        rest = rest[:cut]
        host, slash, path = rest.partition("/")
        path = slash + path
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule in RULES:
        site, _, start = rule.text.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((-len(rule.text), rule.text, rule.verdict))
    if fits:
        return host, path, min(fits)[1], min(fits)[2]
    return host, path, None, "block" if "/login/" in host + path or "/ads/" in host + path else "allow"


def test_verdicts_equal_plain_tests(spark):
    rng = random.Random(1)
    hosts = ["net", "example.net", "WWW.Example.NET", "myexample.net", "example.com", "m.example.com", "org", "x.org", "a-b.org", "aXb.org", "É.org", "", "net:80"]
    paths = ["", "/", "/en/1", "/en", "/de/", "/fr/xyz", "/fr/", "/EN/", "/login/a", "/x/ads/", "//", "/é/"]
    urls = [rng.choice(["http://", "https://", "", "x://y://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/en/", "#a", "?://"]) for _ in range(600)]
    urls += [None, "", "://", "a\nb://c\nd/e\nf"]
    df = spark.createDataFrame([(i, u, 3) for i, u in enumerate(urls)], "page_id long, url string, path int")
    got = judge_urls(df, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [plain(u) for u in urls]


def test_plan_is_native_and_empty_inputs_work(spark):
    df = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert judge_urls(df, [], ()).first().verdict == "allow"
    assert judge_urls(df.limit(0), RULES, PATTERNS).count() == 0
    plan = judge_urls(df, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_patterns_catch_plain_forms_and_host_words(spark):
    blocked = [
        "http://a.org/login", "http://a.org/login.php?x=1", "http://doubleclick.net/x", "http://m.casino-win.org/en/1", "http://bestcasino.org",
        "http://free-bets.org/1", "http://www.cheap-pills.org/", "http://ads-track.org/1", "http://spam-farm.org/1", "http://blog.adult-x.org/1",
    ]
    kept = ["http://a.org/logins", "http://a.org/en/casino-history", "http://roads.org/ads-of-1900", "http://oil-spills.org/1", "http://alphabets.org/1", "http://essex.org/1", "", None]
    kept += ["http://www.govern.ad/", "http://visitandorra.ad/", "http://adult-education.org/", "http://www.sex-education.org.uk/", "http://tracking-storms.org/"]
    df = spark.createDataFrame([(u,) for u in blocked + kept], "url string")
    got = [r.verdict for r in judge_urls(df, []).collect()]
    assert got == ["block"] * len(blocked) + ["allow"] * len(kept)
