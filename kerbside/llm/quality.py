"""Quality rules for whole texts, compiled into one projection.

Text measures are built-in expressions.  The threshold table below turns into
one boolean column, so a pass over the corpus is a scan, a projection and a
filter, with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.text import WORD_GAP

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "with", "on", "as", "de", "la", "le", "et",
              "les", "des", "en", "un", "une", "que", "der", "die", "und", "das", "von", "zu", "den", "mit", "el",
              "y", "los", "del", "se", "las", "por"]

#: Measure, least and largest value that a text may have; None leaves that side open.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_length", 2, 15),
    ("symbol_word_ratio", None, 0.1),
    ("n_stop_words", 2, None),
    ("duplicate_line_ratio", None, 0.3),
]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with its text measures; columns of the same names are replaced."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("_words", F.filter(F.split(text, WORD_GAP), lambda w: w != ""))
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(
        F.concat_ws(" ", F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("text"),
        i.alias("at")))
    sorted_windows = F.when(F.size("_words") >= 4, F.array_sort(windows)).otherwise(F.array().cast(
        "array<struct<text:string,at:int>>"))
    ordered = split.withColumn("_windows", sorted_windows)
    twins = F.filter("_windows", lambda w, i: (F.get("_windows", i - 1)["text"] == w["text"])
                     | (F.get("_windows", i + 1)["text"] == w["text"]))
    marked = ordered.withColumn("_repeats", F.array_sort(F.transform(twins, lambda w: w["at"])))
    # A word counts once, however many repeated windows cover it.
    covered = F.aggregate("_repeats", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, at: F.struct(
        (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")))["n"]
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, " \t\n\x0b\f\r") != "")
    counted = marked.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(_without(text, " \t\n\x0b\f\r")).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "_lines": lines,
        "n_repeat_words": covered.cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
    })
    per_word = F.greatest("n_words", F.lit(1))
    return (counted.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumns({
                "repeat_word_ratio": F.col("n_repeat_words") / per_word,
                "mean_word_length": F.col("word_chars") / per_word,
                "symbol_word_ratio": F.col("n_symbols") / per_word,
                "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
            }).drop("_words", "_windows", "_repeats", "_lines"))


def passes(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """One condition that holds when every measure lies within its limits."""
    limits = [F.col(name) >= low for name, low, _ in thresholds if low is not None]
    limits += [F.col(name) <= high for name, _, high in thresholds if high is not None]
    return reduce(lambda a, b: a & b, limits, F.lit(True))


def quality_filter(docs: DataFrame, thresholds=None) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat
    themselves; ``kept`` also needs every threshold.  A null text counts as
    empty and fails.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = with_measures(docs).withColumn("base_failed", base_failed)
    return measured.withColumn("kept", ~F.col("base_failed") & passes(thresholds or THRESHOLDS))
