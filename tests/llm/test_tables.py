"""Registered corpus queries against plain Python, and users' columns that are named like working ones."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from kerbside.llm.decontamination import with_leaks
from kerbside.llm.mixing import mix_sources
from kerbside.llm.queries import judged_pages
from kerbside.llm.url_rules import SITE_RULES, WORD_RULES, filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged(url: str | None) -> tuple:
    """Host, path, rule and verdict by trying every rule."""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = host.lower() if host.isascii() else host
    fitting = [rule for rule in RULES if f".{host}".endswith(f".{rule.split('/', 1)[0]}") and path.startswith(f"/{rule.split('/', 1)[1]}")]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, RULES.get(rule)


def test_every_page_is_judged_by_the_longest_rule(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
        got = judged_pages(spark, folder).collect()
        assert len(got) == len(urls)
        for r in got:
            host, path, rule, verdict = judged(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == (verdict or ("block" if r.word else "allow"))


def test_columns_named_like_working_ones_stay(spark):
    """Made-up rows whose other columns have the names that the jobs use inside."""
    names = ["best", "tokens", "shares", "_start", "_order", "_leaks", "leaks", "words", "column 0", "a.b"]
    rows = spark.createDataFrame([(1, "one two three four five six", "s", "http://a.org/", *names)],
                                 ["doc_id", "text", "source", "URL", *names])
    items = spark.createDataFrame([(7, "one two three four five six")], "item_id long, text string")
    for got in (filter_urls(rows, SITE_RULES + WORD_RULES), mix_sources(rows), with_leaks(rows, items)):
        row = got.first()
        assert all(row[n] == n for n in names if n != "leaks")
    assert row.leaks[0].item_id == 7 and got.where(F.size("leaks") == 1).count() == 1
