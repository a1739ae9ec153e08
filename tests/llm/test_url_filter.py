"""URL verdicts against a plain search of the rules, and exactness of the cascade."""

import random

from logetl.llm.url_filter import build_cascade, judge_urls
from pyspark.sql import functions as F

RULES = {"com/": False, "example.com/en/": True, "www.example.com/en/": False, "net/es/": True, "net/fr/": True, "a.b.org/x": True}


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        rest = rest.split("?")[0].split("#")[0]
        host, slash, tail = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + tail
    fits = []
    for rule in RULES:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    return host, path, best, "block" if best and RULES[best] else "allow"


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(3)
    hosts = ["www.Example.com", "example.com", "com", "xexample.com", "m.a.net", "net", "a.b.org", "z.a.b.org", "b.org", "É.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/1?x=/fr/", "/es/a/b", "/fr/#/en/", "/x", "/xyz", "?q=://a.net/es/"]
    urls = [None, "", "no scheme", "http:/a.com/", "://com/", "x\ny://a.com/en/\nz", "http://net/es/" + "a/" * 3000]
    urls += [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    df = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "id int, url string, Rule int")
    rules = spark.createDataFrame([*RULES.items(), (None, True), ("net/es/", True)], "rule string, block boolean")
    for r in judge_urls(df, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.id]), urls[r.id]


def test_no_rules_allow_all_and_no_rows(spark):
    rules = spark.createDataFrame([], "rule string, block boolean")
    df = spark.createDataFrame([("http://a.com/",)], "url string")
    (row,) = judge_urls(df, rules).collect()
    assert (row.rule, row.verdict) == (None, "allow")
    assert judge_urls(df.limit(0), spark.createDataFrame([("com/", True)], "rule string, block boolean")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(6000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where(F.crc32("key") % 3 == 0)
    cascade = build_cascade(listed, universe.union(universe.limit(10)))
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.listed(F.col("key")) != (F.crc32("key") % 3 == 0))
    assert wrong.count() == 0
