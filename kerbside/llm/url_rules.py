"""Allow and block decisions for page urls by pattern rules.

A rule set is looked up by token, not scanned: every rule is filed under the
one of its literal tokens that the fewest urls contain.  The tokens of a url
fetch its candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.joins import skew_join
from kerbside.llm.tables import keeping_columns

TOKEN_GAP = "[^a-z0-9]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a regular expression on the address: host, then path.

    ``tokens`` are lower-case words of letters and digits of which each stands
    alone in every address that the pattern fits.  Among the rules that fit,
    the highest ``rank`` decides.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Rule for a host with its subdomains and all paths that start with ``path``; the longest wins."""
    whole = re.findall("[a-z0-9]+", host)
    whole += re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return UrlRule(host + path, verdict, pattern, tuple(whole), 1000 + len(host + path))


def word_rule(verdict: str, word: str) -> UrlRule:
    """Rule for addresses with ``word`` standing alone anywhere; any site rule outranks it."""
    return UrlRule(word, verdict, rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", (word,), len(word))


SITE_RULES = [
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
]
# Words that mark pages with no prose worth reading: adult, gambling and account pages.
WORD_RULES = [word_rule("block", w) for w in (
    "porn", "xxx", "casino", "poker", "betting", "viagra", "torrent", "warez", "login", "signup", "checkout", "cart")]


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _rarest_tokens(addresses: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """The rule table with a ``token`` column: the rule's token found in the fewest addresses."""
    spark = addresses.sparkSession
    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules],
        "name string, verdict string, pattern string, tokens array<string>, rank int")
    options = table.withColumn("token", F.explode("tokens"))
    uses = (addresses.select(F.explode("tokens").alias("token"))
            .join(F.broadcast(options.select("token").distinct()), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("uses")))
    return (options.join(uses, "token", "left").groupBy("name", "verdict", "pattern", "rank")
            .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token")))


def filter_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced.

    Each distinct address is judged once.  A url that is null or has no
    ``://`` has an empty host and path and takes ``default``, as does a url
    that no rule fits; ``rule`` is null then.
    """
    return keeping_columns(pages, ["url"], ["host", "path", "rule", "verdict"], lambda urls: _judged(urls, rules, default))


def _judged(urls: DataFrame, rules: list[UrlRule], default: str) -> DataFrame:
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = _lowered(F.regexp_extract(after, r"^[^/?#]*", 0))
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    placed = urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})

    addresses = placed.select("host", "path").distinct().withColumn(
        "tokens", F.array_distinct(F.split(_lowered(F.concat("host", "path")), TOKEN_GAP)))
    index = F.broadcast(_rarest_tokens(addresses, rules))
    fitting = (addresses.select("host", "path", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.rlike(F.concat("host", "path"), F.col("pattern")))
               .groupBy("host", "path").agg(F.max(F.struct("rank", "name", "verdict")).alias("best")))
    judged = skew_join(placed, fitting, ["host", "path"], "left")
    return judged.withColumns({"rule": F.col("best.name"), "verdict": F.coalesce("best.verdict", F.lit(default))}
                              ).drop("best")
