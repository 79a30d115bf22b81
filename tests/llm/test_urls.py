from __future__ import annotations

from wattlake.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow"}


def judge(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [tuple(r)[2:] for r in judge_urls(df, RULES).orderBy("page_id").collect()]


def test_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?q#f", "https://example.net/EN/1", "ftp://xexample.net", "x.net/a", None, "a://b://c/d", "http://É.net?x=/y", "http://net/#"]
    assert [r[:4] for r in judge(spark, urls)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/1", "net/", "block"), ("xexample.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b:", "//c/d", None, "allow"), ("É.net", "", None, "allow"), ("net", "/", "net/", "block"),
    ]


def test_templates_generalise_and_spread_a_verdict(spark):
    names = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    found = judge(spark, [f"http://one.org/user/{n}/page/{i}" for i, n in enumerate(names)])
    assert {r[4] for r in found} == {"user/*/page/#"}
    # A path without its leading slash is fitted by no rule, but all else on its host is blocked.
    assert judge(spark, [f"http://spam.net/x/{i}" for i in range(50)] + ["http://spam.net"])[-1][3] == "block"


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def test_branches_below_a_wildcard_are_merged(spark):
    names = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    assert {r[4] for r in judge(spark, [f"http://one.org/user/{n}/post/{n}" for n in names])} == {"user/*/post/*"}


def test_a_template_blocks_what_no_rule_fits(spark):
    names = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    urls = [f"http://shop.org/buy/{n}" for n in names] + [f"http://shop.org/news/{n}/today" for n in names]
    rules = {f"shop.org/buy/{c}": "block" for c in "abcdefghijklmnopqrstuvwxy"} | {"shop.org/news/a": "allow"}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)] * 2, "page_id long, url string, Verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls) and found[0].__fields__.count("verdict") == 1 and "Verdict" not in found[0].__fields__
    free = {urls[r.page_id]: r.verdict for r in found if r.rule is None}
    assert {u for u, v in free.items() if v == "block"} == {"http://shop.org/buy/za", "http://shop.org/buy/zb"}
    assert sum(v == "allow" for v in free.values()) > 50


def test_very_deep_url(spark):
    deep = "http://deep.org" + "/ab" * 50_000
    assert [r[:1] + r[2:4] for r in judge(spark, [deep, "http://deep.org/ab"])] == [("deep.org", None, "allow")] * 2
