import re

import pytest

from dnslens.llm import url_filter

URLS = [
    None, "", "no scheme", "http://", "https://example.net/en/1?x=/de/", "HTTP://EXAMPLE.Net/en/", "http://example.net/en", "http://example.net?/en/",
    "http://a.b.example.net/en/2#y", "http://net/", "http://net", "ftp://x.org/fr/9", "http://org/fr/", "http://xorg/fr/", "http://www.example.com/de/8",
    "http://example.com/fr/", "http://a..net//", "http://.net/", "x://y://example.net/en/", "http://ÄÖ.net/ä", "http://user@example.com:80/de/",
    "http://" + "a." * 2000 + "org/fr/" + "b/" * 2000, "//example.net/", "http://example.com/de/../x", "http://x.test/" + "q" * 5000,
]


def expected(url: str | None, rules: dict[str, str]) -> tuple:
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0]))
            and path.startswith("/" + r.partition("/")[2])]
    best = max(fits, key=len, default=None)
    return host, path, best, rules.get(best, "allow")


@pytest.mark.parametrize("constant", [True, False])
def test_longest_rule_decides(spark, monkeypatch, constant):
    if not constant:
        monkeypatch.setattr(url_filter, "MOST_CONSTANT_RULES", 0)
    rules = url_filter.crawl_rules(spark)
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS + URLS[:9])], "page_id bigint, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.url_verdicts(pages, rules).collect()}
    known = {r.rule: r.verdict for r in rules.collect()}
    assert found == {i: expected(u, known) for i, u in enumerate(URLS + URLS[:9])}


def test_cascade_is_exact_for_the_whole_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "HASHES", 1)  # many wrong answers, so several levels
    universe = spark.range(3000).selectExpr("concat('k', id) AS key")
    listed = spark.range(0, 3000, 7).selectExpr("concat('k', id) AS key")
    cascade = url_filter.build_cascade(listed, universe)
    assert len(cascade.levels) > 2
    held = universe.filter(cascade.holds(universe.key)).collect()
    assert {r.key for r in held} == {f"k{i}" for i in range(0, 3000, 7)}


def test_odd_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x/")], "page_id bigint, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert url_filter.url_verdicts(pages, none).first()[3:] == (None, "allow")
    both = spark.createDataFrame([("test/", "allow"), ("test/", "block"), (None, "block")], "rule string, verdict string")
    assert url_filter.url_verdicts(pages, both).first()[3:] == ("test/", "block")
    with pytest.raises(ValueError, match="end"):
        url_filter.url_verdicts(pages, spark.createDataFrame([("test/x", "block")], "rule string, verdict string"))
    assert url_filter.url_verdicts(pages.limit(0), both).count() == 0
