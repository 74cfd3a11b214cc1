"""Verdicts on page urls: a list of host and path rules, and association rules for all other urls.

The association rules are combinations of url tokens that go with blocked urls, mined by Spark's FP-growth. A
combination must be frequent enough and nearly always blocked, and says nothing new if a part of it is a rule. Of the
rules that fit a url only the most frequent one is kept, so a word that merely stands beside an unwanted one
blocks nothing. Each rule is filed under one of its tokens, so that a url is compared only with the rules that one of its
own tokens leads to.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
LISTED = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that mark a url as unwanted wherever they stand; urls with such words are examples of blocked ones.
UNWANTED = ("casino", "pills", "bets", "adult", "spam", "ads")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple = LISTED) -> Column:
    """struct(rule, verdict) of the longest rule that fits: its host or a subdomain, and the path's start."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column, unwanted: tuple[str, ...] = UNWANTED) -> Column:
    """All labels of the host's name, all segments of the path, and the words of both.

    Each tells where it stands, as `net` means something else in a path; unwanted words are also told
    without their place.
    """
    labels, segments = F.split(host, r"\."), F.split(path, "/")
    site = F.array_union(labels, F.split(host, r"[.-]"))
    page = F.array_union(segments, F.split(path, r"[/._-]"))
    bad = F.array_intersect(F.array_union(site, page), F.array(*map(F.lit, unwanted)).cast("array<string>"))

    def told(kind: str, words: Column) -> Column:
        return F.transform(F.array_remove(words, ""), lambda x: F.concat(F.lit(kind), x))

    return F.array_distinct(F.concat(told("host:", site), told("path:", page), told("any:", bad)))


def _frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items sorted, freq) of all token sets that at least `least` rows of `baskets` (items) hold."""
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / baskets.count())).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")


def mine_rules(examples: DataFrame, least_support: float = 0.001, least_confidence: float = 0.95) -> list[frozenset[str]]:
    """Token combinations that go with blocked urls, from `examples` (tokens array<string>, is_blocked boolean).

    The blocked urls with a combination are at least the share `least_support` of all urls. Without a
    blocked example there are none. The most frequent come first, then short ones, then by text.

    Only tokens that are frequent among blocked urls and no rule by themselves are combined. Of tokens that always stand
    together, such as the parts of one much repeated path, only the first by text is, as any combination holds for the others too.
    """
    least = max(1, ceil(least_support * examples.count()))
    distinct = examples.select(F.array_distinct("tokens").alias("tokens"), "is_blocked")
    tokens = (distinct.select(F.explode("tokens").alias("token"), "is_blocked", F.hash("tokens").cast("long").alias("row"))
              .groupBy("token").agg(F.count("*").alias("n"), F.count_if("is_blocked").alias("blocked"), F.sum("row").alias("rows"))
              .filter(F.col("blocked") >= least).collect())
    found = {frozenset([t.token]): t.blocked for t in tokens if t.blocked >= least_confidence * t.n}
    open_tokens: dict[tuple, str] = {}
    for t in sorted(tokens, key=lambda t: t.token):
        if frozenset([t.token]) not in found:
            open_tokens.setdefault((t.n, t.blocked, t.rows), t.token)
    if len(open_tokens) > 1:
        known = F.array(*map(F.lit, open_tokens.values()))
        baskets = distinct.select(F.array_intersect("tokens", known).alias("items"), "is_blocked").filter(F.size("items") > 1)
        blocked = baskets.filter("is_blocked").select("items")
        if not blocked.isEmpty():
            sets = (_frequent_sets(blocked, least).withColumnRenamed("freq", "blocked").filter(F.size("items") > 1)
                    .join(_frequent_sets(baskets.select("items"), least), "items"))
            for r in sorted(sets.filter(F.col("blocked") >= least_confidence * F.col("freq")).collect(), key=lambda r: len(r["items"])):
                items = frozenset(r["items"])
                if not any(part < items for part in found):
                    found[items] = r.blocked
    return sorted(found, key=lambda rule: (-found[rule], len(rule), sorted(rule)))


def matches_rule(tokens: Column, rules: list[frozenset[str]]) -> Column:
    """The place in `rules` of the first rule that a url's tokens hold in full; null if there is none."""
    often = Counter(t for r in rules for t in r)
    index: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
    for place, rule in enumerate(rules):
        index[min(rule, key=lambda t: (often[t], t))].append((place, rule))

    @F.pandas_udf("int")
    def match(rows: pd.Series) -> pd.Series:
        out = []
        for row in rows:
            own = set(row)
            out.append(min((place for t in own for place, rule in index.get(t, ()) if rule <= own), default=None))
        return pd.Series(out, dtype="Int32")
    return match(tokens)


def leading_rules(examples: DataFrame, rules: list[frozenset[str]]) -> list[frozenset[str]]:
    """Those of `rules` that are the first to fit some blocked example."""
    if not rules:
        return []
    first = examples.filter("is_blocked").select(matches_rule(F.col("tokens"), rules).alias("place")).distinct()
    return [rules[place] for place, in sorted(first.filter("place is not null").collect())]


def judge_urls(pages: DataFrame, rules: tuple = LISTED, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(page_id, host, path, rule, verdict, mined_rule) of every page.

    A url that a listed rule fits gets its verdict. Any other is blocked if its tokens hold a mined
    combination and allowed if not, as are null urls and those without `://`. Examples of blocked urls are
    those with an unwanted word in their host's name or path. What a listed rule blocks is no example: it would teach
    that other sites with the same ending or path are unwanted too. Repeated rows count and are judged one by one; of several
    mined rules that fit, the most frequent is told, and of equally frequent ones the shortest, then the first by text.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path"), unwanted))
    named = F.exists("tokens", lambda t: t.startswith("any:"))
    examples = parsed.select("tokens", named.alias("is_blocked"))
    mined = leading_rules(examples, mine_rules(examples))
    told = F.array(*[F.lit(" ".join(sorted(rule))) for rule in mined]).cast("array<string>")
    return (parsed.withColumn("mined_rule", F.get(told, matches_rule(F.col("tokens"), mined)))
            .select("page_id", "host", "path", "listed.rule",
                    F.coalesce("listed.verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    "mined_rule"))
