"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is its set of words, the rarest first.  Two sets that are similar enough
share a word among the first few of each (the prefix), at places that leave
room for the overlap, and a 64-bit sketch of each set bounds how many words
only one of them has.  Lines that pass all this are compared in full, and a
line similar to an earlier one is removed.

Lines with equal sets are one set from the start.  The rest meet the earliest
line of each shared word first; only lines that this leaves in place are then
compared with all others that share one.

Only prefixes are kept and shuffled.  The whole sets are made again from the
texts, for those lines that are to be compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.joins import skew_join
from kerbside.functions.tables import stored

# Words are counted in this many groups by their hash, so the counts fit into a literal whatever the vocabulary.
WORD_GROUPS = 1 << 16


def _split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` for every line that has a word, in lower case and with spaces for all other gaps."""
    text = F.lower("text")
    for gap in "\t\x0b\x0c\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line")).where(F.trim("line") != "")


def _words() -> Column:
    """Hashes of the distinct words of ``line``."""
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _frequencies(lines: DataFrame) -> Column:
    """For each group of words a level from 0 to 126 that rises with its count, as an array."""
    group = F.col("word").bitwiseAND(F.lit(WORD_GROUPS - 1))
    counts = lines.select(F.explode(_words()).alias("word")).groupBy(group.alias("word_group")).count()
    levels = ["0"] * WORD_GROUPS
    for r in counts.collect():
        levels[r["word_group"]] = str(min(126, int(3 * math.log2(r["count"]))))
    return F.split(F.lit(",".join(levels)), ",").cast("array<int>")


def _word_sets(lines: DataFrame, levels: Column) -> DataFrame:
    """``lines`` with their ``words`` as numbers that sort by frequency, and a ``set_id`` that equal sets share."""
    def ranked(h: Column) -> Column:
        level = F.get(levels, h.bitwiseAND(F.lit(WORD_GROUPS - 1)).cast("int")).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(h.bitwiseAND(F.lit((1 << 56) - 1)))

    sets = lines.select("doc_id", "line_no", F.sort_array(F.transform(_words(), ranked)).alias("words"))
    return sets.withColumn("set_id", F.xxhash64("words"))


def _sketch(half: int) -> Column:
    """One ``half`` (0 or 1) of 128 bits, each telling whether the number of ``words`` that fall on it is odd."""
    return F.expr(f"aggregate(words, 0L, (bits, w) -> if((w & 64) = {64 * half}, "
                  "bits ^ shiftleft(1L, cast(w & 63 as int)), bits))")


def _near_pairs(left: DataFrame, right: DataFrame, percent: int, wanted: Column | None = None) -> DataFrame:
    """Pairs of a later line ``line_a`` of ``left`` and an earlier one of ``right`` that share a prefix word and may be similar.

    What rules a pair out are the sizes, the places of the word and the sketches.
    """
    a, b = (side.select("word", *[F.col(c).alias(f"{c}_{x}") for c in side.columns if c != "word"])
            for side, x in ((left, "a"), (right, "b")))
    n_a, n_b, place_a, place_b = map(F.col, ("n_a", "n_b", "place_a", "place_b"))
    overlap = F.ceil(percent * (n_a + n_b) / (100 + percent))
    room = F.least(n_a - place_a, n_b - place_b) + F.least(place_a, place_b)
    differ = sum(F.bit_count(F.col(f"{half}_a").bitwiseXOR(F.col(f"{half}_b"))) for half in ("low", "high"))
    line_a, line_b = (F.struct(F.col(f"doc_id_{x}").alias("doc_id"), F.col(f"line_no_{x}").alias("line_no")) for x in "ab")
    possible = ((100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a) & (room >= overlap)
                & (differ <= n_a + n_b - 2 * overlap) & (line_b < line_a))
    if wanted is not None:
        possible &= wanted
    # As one condition it can't be split between the two sides, which so can share one shuffle.
    return a.join(b, "word").where(F.coalesce(possible, F.lit(False))).select(line_a.alias("line_a"), line_b.alias("line_b"))


def _likely(lines: DataFrame, needed: DataFrame) -> DataFrame:
    """``lines`` without nearly all that aren't ``needed``, so that few texts are shuffled to meet those.

    Each needed line sets one of 16 bits per needed line; only these bits are broadcast.
    """
    spot = F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(16 * max(needed.count(), 2048))) + 1
    place = [F.bitmap_bucket_number(spot).alias("_part"), F.bitmap_bit_position(spot).alias("_bit")]
    bits = needed.select(*place).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    is_set = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)"
                    " & shiftleft(1, cast(_bit % 8 as int)) <> 0")
    placed, bits = lines.select("*", *place), bits.withColumnRenamed("_part", "_key")
    return placed.join(F.broadcast(bits), (F.col("_part") == F.col("_key")) & is_set, "left_semi").drop("_part", "_bit")


def _similar(pairs: DataFrame, docs: DataFrame, levels: Column, percent: int) -> DataFrame:
    """``line, set_id`` of the later lines (``line_a``) of those pairs whose whole sets reach the similarity."""
    pairs = stored(pairs.distinct(), "pairs")
    needed = stored(pairs.select(F.explode(F.array("line_a", "line_b")).alias("line")).distinct(), "needed")
    needed = needed.select("line.*")
    texts = skew_join(_likely(_split_lines(docs), needed), needed, ["doc_id", "line_no"], "left_semi")
    sets = stored(_word_sets(texts, levels).select(F.struct("doc_id", "line_no").alias("line"), "set_id", "words")
                  .dropDuplicates(["line", "set_id"]), "sets")
    for x in ("a", "b"):
        pairs = skew_join(pairs, sets.select(*[F.col(c).alias(f"{c}_{x}") for c in sets.columns]), [f"line_{x}"])
    common = F.size(F.array_intersect("words_a", "words_b"))
    alike = 100 * common >= percent * (F.size("words_a") + F.size("words_b") - common)
    return stored(pairs.where(alike).select(F.col("line_a").alias("line"), F.col("set_id_a").alias("set_id")).distinct(),
                  "similar")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, line_no, removed`` for every line with a word in ``docs`` (``doc_id``, ``text``).

    Lines are split at newlines and numbered from 0; their order is by
    document, then number.  A line is removed when the words of some earlier
    line, A-Z and other capitals folded, are at least ``percent`` similar.
    Null texts and lines without words are left alone.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    levels = _frequencies(_split_lines(docs))
    size = F.size("words")
    prefix = F.slice("words", 1, (size - F.ceil(percent * size / 100) + 1).cast("int"))
    lines = stored(_word_sets(_split_lines(docs), levels).select(
        "doc_id", "line_no", "set_id", size.alias("n"), _sketch(0).alias("low"), _sketch(1).alias("high"), prefix.alias("prefix")), "lines")

    own = F.struct("doc_id", "line_no")
    copied = stored(lines.groupBy("set_id").agg(F.min(own).alias("first"), F.count("*").alias("uses"))
                    .where("uses > 1").drop("uses"), "copied")
    sets = skew_join(lines, copied, ["set_id"], "left").where(F.col("first").isNull() | (F.col("first") == own))
    entry = ["doc_id", "line_no", "n", "low", "high", "place"]

    def by_word(sets: DataFrame, *more: str) -> DataFrame:
        return sets.select("*", F.posexplode("prefix").alias("place", "word")).select("word", *entry, *more).repartition("word")

    entries = by_word(sets)
    first = entries.groupBy("word").agg(F.min(F.struct(*entry)).alias("first")).select("word", "first.*")
    gone = _similar(_near_pairs(entries, first, percent), docs, levels, percent)

    known = gone.select("line.*", F.lit(True).alias("gone")).distinct()
    entries = by_word(skew_join(sets, known, ["doc_id", "line_no"], "left"), "gone")
    # ``gone`` is true or null.  Naming it for both sides keeps it in both, or each would be shuffled on its own.
    staying = F.col("gone_a").isNull() & F.coalesce("gone_b", F.lit(True))
    more = _similar(_near_pairs(entries, entries, percent, staying), docs, levels, percent)

    removed = gone.union(more).select("set_id", F.lit(True).alias("later")).distinct()
    marked = skew_join(skew_join(lines.select("doc_id", "line_no", "set_id"), copied, ["set_id"], "left"),
                       removed, ["set_id"], "left")
    return marked.select("doc_id", "line_no", F.coalesce("later", own > F.col("first"), F.lit(False)).alias("removed"))


def deduplicated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` removes, and how many those were (``n_removed``).

    Documents without a repeated line, null texts included, keep their text as it is.
    """
    gone = repeated_lines(docs, percent).where("removed").groupBy("doc_id").agg(
        F.collect_set("line_no").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    joined = docs.drop("n_removed", "_gone").join(gone, "doc_id", "left")
    return joined.withColumns({"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept),
                               "n_removed": F.greatest(F.size("_gone"), F.lit(0))}).drop("_gone")
