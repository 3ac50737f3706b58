"""Allow and block verdicts for URLs from pattern rules.

A crawl is judged against many rules, and running every regular expression on every URL
does not scale with the rule list. Each rule is therefore filed under one literal token that
every URL it matches must contain: of its tokens, the one that the fewest URLs hold. A URL's
own tokens fetch the rules filed under them, and only those run their expression.

Token counts come from all URLs and are kept for tokens of rules only, so what reaches the
driver is bounded by the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.session import ship_package

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class PrefixRule:
    """A host with its subdomains, and the start of the path: ``example.org/en/``."""

    text: str
    verdict: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0].lower()

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]

    @property
    def literals(self) -> list[str]:
        # The end of the path may stop inside a token of the URL, so a token there is unusable.
        tokens = re.findall(TOKEN, f"{self.host} {re.sub('[A-Za-z0-9]+$', '', self.path)}".lower())
        return list(dict.fromkeys(tokens))

    @property
    def expression(self) -> str:
        return rf"(?:[^/]*\.)?{re.escape(self.host + self.path)}"


@dataclass(frozen=True)
class PatternRule:
    """An expression searched in ``host + path + rest`` of a URL, lower-cased.

    ``literals`` are tokens (letters and digits between other characters) that every match
    contains whole; a rule without any is tried on every URL.
    """

    expression: str
    verdict: str
    literals: tuple[str, ...] = ()


#: What a text crawl usually leaves out: account and shop pages, feeds, print and search views.
COMMON_PATTERNS = (
    PatternRule(r"/login(?:[/?.]|$)", "block", ("login",)),
    PatternRule(r"/signup(?:[/?.]|$)", "block", ("signup",)),
    PatternRule(r"/cart(?:[/?.]|$)", "block", ("cart",)),
    PatternRule(r"/checkout(?:[/?.]|$)", "block", ("checkout",)),
    PatternRule(r"/wp-admin/", "block", ("wp", "admin")),
    PatternRule(r"/feed/?$", "block", ("feed",)),
    PatternRule(r"[?&]print=1(?:&|$)", "block", ("print", "1")),
    PatternRule(r"[?&]sessionid=", "block", ("sessionid",)),
    PatternRule(r"/search\?", "block", ("search",)),
)


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z lower-cased), path, and what follows the path; empty without ``://``."""
    before, found, rest = (url or "").partition("://")
    if not found:
        return "", "", ""
    end = re.search("[/?#]", rest)
    host, rest = (rest[: end.start()], rest[end.start() :]) if end else (rest, "")
    end = re.search("[?#]", rest)
    path, rest = (rest[: end.start()], rest[end.start() :]) if end else (rest, "")
    return _lower_ascii(host), path, rest


def _lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


class RuleIndex:
    """Rules filed under their rarest literal token."""

    def __init__(self, prefixes: Iterable[PrefixRule], patterns: Iterable[PatternRule], counts: dict[str, int]):
        self.filed: dict[str | None, list[tuple[PrefixRule | PatternRule, re.Pattern]]] = {}
        # The longest prefix comes first, then patterns in the order given.
        ordered = sorted(prefixes, key=lambda r: (-len(r.text), r.text))
        self.order = {rule: i for i, rule in enumerate([*ordered, *patterns])}
        for rule in self.order:
            token = min(rule.literals, key=lambda t: (counts.get(t, 0), t), default=None)
            self.filed.setdefault(token, []).append((rule, re.compile(rule.expression)))

    def judge(self, url: str | None, otherwise: str) -> tuple[str, str, str | None, str]:
        """Host, path, text of the deciding prefix rule if any, and verdict."""
        host, path, rest = split_url(url)
        if not host and not path:
            return host, path, None, otherwise
        place = host + path
        lowered = (place + rest).lower()
        best = None
        for token in {None, *re.findall(TOKEN, lowered)}:
            for rule, expression in self.filed.get(token, ()):
                if best is not None and self.order[best] < self.order[rule]:
                    continue
                hit = expression.match(place) if isinstance(rule, PrefixRule) else expression.search(lowered)
                if hit:
                    best = rule
        if best is None:
            return host, path, None, otherwise
        return host, path, best.text if isinstance(best, PrefixRule) else None, best.verdict


def judge_urls(
    df: DataFrame,
    prefixes: Iterable[PrefixRule] = (),
    patterns: Iterable[PatternRule] = COMMON_PATTERNS,
    url: str = "url",
    keep: Iterable[str] = (),
    otherwise: str = "allow",
) -> DataFrame:
    """The columns ``keep`` of every row with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting prefix rule decides and is named in ``rule``. Without one, the first
    fitting pattern decides, then ``otherwise``; ``rule`` is null in both cases. A null URL
    or one without ``://`` has an empty host and path and gets ``otherwise``. Repeated rows
    are judged each; an empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_package(spark)
    prefixes, patterns = list(prefixes), list(patterns)
    wanted = sorted({token for rule in [*prefixes, *patterns] for token in rule.literals})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.col(url)), F.lit(f"({TOKEN})"), F.lit(1)))
    held = F.array_intersect(tokens, F.array(*map(F.lit, wanted)).cast("array<string>"))
    counted = df.select(F.explode(held).alias("token")).groupBy("token").count().collect()
    index = spark.sparkContext.broadcast(RuleIndex(prefixes, patterns, {r["token"]: r["count"] for r in counted}))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            rows = [index.value.judge(u, otherwise) for u in batch]
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return df.select(*keep, judged(F.col(url)).alias("_judged")).select(*keep, "_judged.*")
