import random
import re

from speechframe.llm.url_rules import PatternRule, PrefixRule, RuleIndex, judge_urls, split_url
from tests.llm.helpers import empty_like, rows

PREFIXES = [PrefixRule(*r) for r in [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("b.com/x-y/", "allow")]]
PATTERNS = [PatternRule("/login(?:[/?]|$)", "block", ("login",)), PatternRule("zz+", "block"), PatternRule(r"[?&]p=1", "allow", ("p",))]


def plainly(url):
    """Every rule tried on the URL."""
    host, path, rest = split_url(url)
    fits = [r for r in PREFIXES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.text))
        return host, path, best.text, best.verdict
    for rule in PATTERNS if host or path else ():
        if re.search(rule.expression, (host + path + rest).lower()):
            return host, path, None, rule.verdict
    return host, path, None, "allow"


def test_index_gives_what_all_rules_give():
    rng = random.Random(1)
    hosts = ["example.org", "www.Example.ORG", "org", "xorg", "b.com", "a.b.com", "ab.com", "zz.net", "", "éorg", "n.org:80"]
    paths = ["", "/", "/es/1", "/es", "/en/1", "/en/12/x", "/en/2", "/x-y/", "/X-y/", "/login", "/login/2", "/logins", "/azz"]
    ends = ["", "?p=1", "#top", "?q=http://a.org/", "?sp=1"]
    index = RuleIndex(PREFIXES, PATTERNS, {"example": 9, "org": 5, "en": 1})
    for _ in range(1500):
        url = f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(ends)}"
        assert index.judge(url, "allow") == plainly(url), url


def test_table(spark):
    urls = [None, "", "no scheme.org/", "http://example.org/es/a", "http://example.org/es/a", "http://x.net/" + "a/" * 50_000]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = rows(judge_urls(pages, PREFIXES, PATTERNS, keep=["page_id"]))
    assert found == [(i, *plainly(u)) for i, u in enumerate(urls)]
    assert judge_urls(empty_like(pages), PREFIXES, keep=["page_id"]).count() == 0
    assert judge_urls(pages, patterns=[]).where("verdict = 'allow'").count() == len(urls)
