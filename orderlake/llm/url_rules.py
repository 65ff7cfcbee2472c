"""URL filtering by pattern rules, looked up by their rarest literal token.

A rule is a regular expression over ``host + path`` with the literal tokens (runs of a-z
and 0-9) that any URL it fits must contain. Each rule is filed under the one of its tokens
that fewest URLs have. A URL's own tokens then fetch the few rules that can fit, and only
those run. Equal URLs are judged once.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """``name`` is what results show; of the rules that fit, the highest ``rank`` wins."""

    name: str | None
    pattern: str
    tokens: list[str]
    verdict: str
    rank: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule such as ``example.com/en/``: that host and its subdomains, paths that start so.

    Longer sites outrank shorter ones.
    """
    host, slash, path = site.partition("/")
    escaped = re.sub(r"([^A-Za-z0-9/])", r"\\\1", site)
    whole = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", (slash + path).lower())
    return UrlRule(site, rf"^(?:[^/]*\.)?{escaped}", whole, verdict, len(site))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A nameless rule for URLs with this word anywhere; any site rule outranks it."""
    return UrlRule(None, rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", [word], verdict, 0)


def url_host(url: Column | str) -> Column:
    """Lower-case host of a URL: from ``://`` to the next ``/``, ``?``, ``#`` or its end."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Path of a URL: what follows the host, up to ``?``, ``#`` or its end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Each row's id with ``host``, ``path``, the name of the winning ``rule`` and its ``verdict``.

    Where no rule fits, ``rule`` is NULL and the verdict is ``otherwise``; a nameless rule
    gives its verdict only. NULL urls and those without ``://`` have an empty host and path,
    which only a rule without tokens could fit. Repeated rows stay.
    """
    parsed = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    urls = parsed.select("host", "path").distinct()
    site = F.concat("host", "path")
    found = F.array_distinct(F.regexp_extract_all(F.lower(site), F.lit("([a-z0-9]+)"), F.lit(1)))
    # Every URL has the empty token too, for rules that name none.
    tokens = urls.select("host", "path", F.explode(F.concat(found, F.array(F.lit("")))).alias("token"))

    rows = [
        F.struct(
            F.lit(number).alias("number"),
            F.lit(rule.name).cast("string").alias("name"),
            F.lit(rule.pattern).alias("pattern"),
            F.array(*map(F.lit, rule.tokens or [""])).alias("tokens"),
            F.lit(rule.verdict).alias("verdict"),
            F.lit(rule.rank).alias("rank"),
        )
        for number, rule in enumerate(rules)
    ]
    # Built as an expression, the small table has a known size, so that Spark broadcasts it.
    table = pages.sparkSession.range(1).select(F.inline(F.array(*rows)))
    literals = table.select("number", F.explode("tokens").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").count()
    rarest = (
        literals.join(seen, "token", "left")
        .groupBy("number")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    index = table.drop("tokens").join(rarest, "number")
    judged = (
        tokens.join(index, "token")
        .where(F.rlike(site, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", -F.col("number"), "name", "verdict")).alias("best"))
    )
    return parsed.join(judged, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
