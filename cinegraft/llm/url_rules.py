"""Allowing and blocking urls by pattern rules that are found through their rarest token.

A rule is a regular expression over ``host + path`` and a list of literal tokens that every match holds as
whole tokens.  Each rule is indexed under the one of its tokens that the fewest urls have.  A url's
tokens fetch the rules to try, and only these run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import stored

TOKEN = r"[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is what results show.  Of the rules that match, the highest ``rank`` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def place_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that start with ``path``; longer rules go first.

    The last token of a path counts only if the path ends behind it, for a url's token may be longer.
    """
    whole = re.sub(r"[A-Za-z0-9]+$", "", path)
    tokens = re.findall(TOKEN, host) + re.findall(TOKEN, whole)
    return UrlRule(host + path, verdict, f"^(?:[^/]*\\.)?{re.escape(host)}{re.escape(path) or '(?:/|$)'}", tuple(tokens), 1_000_000 + len(host + path))


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for hosts in which the words follow each other as whole tokens, such as ``cheap-pills``."""
    pattern = r"^(?:[^/]*[^A-Za-z0-9/])?" + "[-_.]".join(map(re.escape, words)) + r"(?:[^A-Za-z0-9]|$)"
    return UrlRule("-".join(words), verdict, pattern, words, len("-".join(words)))


#: words in host names that stand for spam, gambling and adult sites
UNWANTED = (
    ("spam",), ("pills",), ("casino",), ("bets",), ("betting",), ("gambling",), ("poker",), ("adult",), ("porn",), ("xxx",), ("sex",),
    ("viagra",), ("escort",), ("payday", "loans"), ("free", "download"), ("click", "farm"), ("link", "farm"), ("warez",), ("torrent",), ("phishing",),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``pages`` (with a column ``url``) and ``host, path, rule, verdict``.

    A url without a matching rule gets a null ``rule`` and the ``default`` verdict, and so does a null url or one
    without ``://``, whose host and path are empty.  Each distinct url is judged once.
    """
    spark = pages.sparkSession
    urls = pages.filter("url is not null").select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    place = F.concat("host", "path")  # the host ends at the first slash
    tokens = urls.select("url", place.alias("place"), F.explode(F.array_distinct(F.regexp_extract_all(place, F.lit(TOKEN), F.lit(0)))).alias("token"))
    listed = F.array(*(
        F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
            F.array(*map(F.lit, r.tokens)).alias("tokens"), F.lit(r.rank).alias("rank"),
        ) for r in rules
    ))
    table = spark.range(1).select(F.inline(listed))
    literal = table.select("pattern", F.explode("tokens").alias("token"))
    known = literal.select("token").distinct()
    often = tokens.join(known, "token", "left_semi").groupBy("token").count()
    rarest = literal.join(often, "token", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token")).alias("least")
    )
    index = stored(table.join(rarest, "pattern").select("rule", "verdict", "pattern", "rank", F.col("least.token").alias("token")), "url-rules")
    found = (
        tokens.join(index, "token").filter(F.expr("place rlike pattern"))
        .groupBy("url").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    )
    judged = pages.select(F.struct("*").alias("page"), F.col("url").alias("key")).join(found.withColumnRenamed("url", "key"), "key", "left")
    return judged.select(
        "page", host_of(F.col("key")).alias("host"), path_of(F.col("key")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
