"""Mixing sources to target weights over a training run, as a curriculum.

Every source has a weight for each phase of training.  The integral of that
schedule sets how many words the source contributes; its running integral,
inverted, turns the k-th word of the source into a position in training.
Sorting documents by position gives an order in which the mix at each moment
follows the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kerbside.llm.tables import keeping_columns
from kerbside.llm.text import WORD_GAP

# Weights over equal phases of training, dealt to the sources in order; their means are 5, 2 and 1.
SCHEDULES = [(6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5)]
MAX_REPEATS = 3
BUCKETS = 1024


def source_demand(sizes: DataFrame, schedules: list[tuple[float, ...]], max_repeats: int) -> DataFrame:
    """Per source its size, target and running share of its demand at each phase's end.

    The mix has as many words as all sources together.  A source repeats
    ``max_repeats`` times at most; what it cannot give goes to the others by
    weight.  With sources in the order in which they reach that cap, the
    common level (words per unit of weight) is the highest that any prefix of
    capped sources leaves for the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = [sum(s) / len(s) for s in schedules]
    shares = [[0.0, *(sum(s[: k + 1]) / sum(s) for k in range(len(s)))] for s in schedules]
    chosen = (rank % len(schedules)).cast("int")
    weighted = totals.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), chosen),
        "shares": F.get(F.array(*(F.array(*map(F.lit, s)) for s in shares)), chosen),
        "cap": max_repeats * F.col("source_size"),
    })
    everything = Window.partitionBy()
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped_first), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped_first), F.lit(0.0))
    levels = weighted.withColumn("level", left / weight_left)
    target = F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"), "shares")


def _position(offset, target, shares):
    """When in training (0 to 1) a source has given ``offset`` of its ``target`` words."""
    given = F.least(F.try_divide(offset, target), F.lit(1.0))
    phase = F.least(F.size(F.filter(shares, lambda s: s <= given)), F.size(shares) - 1)
    start, end = F.get(shares, phase - 1), F.get(shares, phase)
    return (phase - 1 + F.coalesce(F.try_divide(given - start, end - start), F.lit(0.0))) / (F.size(shares) - 1)


def mix_sources(docs: DataFrame, schedules=None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    A source's documents stand in a fixed random order and are read from the
    start again until the target is reached, so every document is taken
    ``max_repeats`` times at most and the last one may be taken in part.
    ``copies`` lists position and words of each time; ``taken`` is their sum.
    Null sources are one source.  Null texts and texts without words have size
    0 and are never taken.  Columns of the same names are replaced.
    """
    return keeping_columns(docs, ["doc_id", "text", "source"], ["size", "source_size", "target", "taken", "copies"],
                           lambda plain: _mixed(plain, schedules or SCHEDULES, max_repeats))


def _mixed(docs: DataFrame, schedules, max_repeats: int) -> DataFrame:
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD_GAP.replace("[", "[^"))), F.lit(0)).cast("long"),
        "_order": F.xxhash64("doc_id", "text"),
        "_named": F.col("source").isNotNull(), "_source": F.coalesce("source", F.lit("")),
    }).withColumn("_bucket", F.floor(F.shiftrightunsigned("_order", 40) * BUCKETS / (1 << 24)).cast("int"))
    demand = source_demand(sized.select("source", "size"), schedules, max_repeats).withColumns(
        {"_named": F.col("source").isNotNull(), "_source": F.coalesce("source", F.lit(""))}).drop("source")
    before = Window.partitionBy("_named", "_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("_named", "_source", "_bucket").agg(F.sum("size").alias("words"))
              .withColumn("_start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
              .join(demand, ["_named", "_source"]))
    inside = (Window.partitionBy("_named", "_source", "_bucket").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, ["_named", "_source", "_bucket"]))

    def copy(k):
        offset = k * F.col("source_size") + F.col("_start") + F.col("_inside")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - offset))
        return F.struct(_position(offset, F.col("target"), F.col("shares")).alias("position"), words.alias("words"))

    copies = F.filter(F.array(*(copy(F.lit(k)) for k in range(max_repeats))), lambda c: c["words"] > 0)
    return (placed.withColumn("copies", copies)
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])))


def training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per copy taken by half or more, sorted by its position in training."""
    copies = mixed.select(*columns, "size", F.explode("copies").alias("copy")).where("2 * copy.words >= size")
    ordered = copies.withColumn("_at", F.col("copy.position")).repartitionByRange("_at").sortWithinPartitions("_at")
    return ordered.select(*columns)
