"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function turns a document into a set of shingle hashes; its smallest
values are the sketch.  Documents that share sketch values meet through
inverted lists, the sketch of their union estimates the similarity, and the
full sets decide.  Copies with equal sets are one node from the start.

No list is expanded into all its pairs.  Its members first meet one pivot, the
document with the fewest shingles of its own.  Only documents still in
different components meet each other after that, and only where what each
shares with the pivot leaves room for the similarity.  Lists are keyed by the
rarest sketch values, so a passage that many documents quote makes no long list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.joins import skew_join
from kerbside.functions.sizing import broadcast_if_small
from kerbside.functions.tables import components, stored
from kerbside.llm.text import mixed, pieces, shingle_sets

SKETCH_SIZE = 32
# True similarities of 0.8 and more lie above this estimate from 32 values but for one pair in a million.
ESTIMATE_MARGIN = 0.35
BROADCAST_ROWS = 1_000_000


def _sketches(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, low, high, sketches = [], [], [], []
            for values in shingle_sets(batch.column(1), width):
                spread = mixed(values.view(np.uint64))
                sizes.append(len(values))
                low.append(int(spread.sum().astype(np.int64)))
                high.append(int(np.bitwise_xor.reduce(spread * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(7))
                                .astype(np.int64)) if len(values) else 0)
                sketches.append(values[:SKETCH_SIZE].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "low", "high", "sketch"])
    return rows


def _full_sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(shingle_sets(batch.column(1), width)), pa.list_(pa.int64()))],
                ["doc_id", "shingles"])
    return rows


def _rare_lists(nodes: DataFrame) -> DataFrame:
    """``doc_id, size, sketch, prefix``: each document's rarest sketch values, where others share them.

    Similar documents share at least half of their sketches, so they share a
    value among any half plus one: the rarest ones, whose lists are short.
    """
    values = nodes.select("doc_id", "size", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    kept = F.least("size", F.lit(SKETCH_SIZE))
    listed = (skew_join(values, shared, ["value"]).groupBy("doc_id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "value"))).alias("shared"))
              .withColumn("prefix", (F.size("shared") - F.ceil(kept / 2) + 1).cast("int")))
    rare = listed.where("prefix > 0").select("doc_id", F.slice("shared", 1, F.col("prefix"))["value"].alias("prefix"))
    return rare.join(nodes.select("doc_id", "size", "sketch"), "doc_id")


def _linkable(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The documents that can have a link, with ``own``: how many of their shingles no other one has.

    An edit gives a copy shingles of its own.  Where these are more than the
    similarity leaves room for, no other document is similar enough.
    """
    shingles = sets.select("doc_id", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("s"))
    own = (shingles.groupBy("s").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "size")).alias("user"))
           .where("uses = 1").groupBy("user.doc_id", "user.size").agg(F.count("*").alias("own")))
    return (lists.join(own, ["doc_id", "size"], "left").withColumn("own", F.coalesce("own", F.lit(0)))
            .withColumn("own_share", F.col("own") / F.col("size"))
            .where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size")))


def _estimated(percent: int) -> Column:
    """Whether the sketch of two documents' union suggests the similarity."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    estimate = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b")) / F.size(union)
    return estimate >= percent / 100 - ESTIMATE_MARGIN


def _possible(percent: int) -> Column:
    """Whether two documents can be similar, by counts of their shingles alone.

    What both share is in neither's own shingles.  Where both were compared with
    one pivot, they share at most the lesser part inside it and the lesser part outside.
    """
    shared = F.least(F.col("size_a") - F.col("own_a"), F.col("size_b") - F.col("own_b"))
    split = F.least("inside_a", "inside_b") + F.least("outside_a", "outside_b")
    most = F.when(F.col("pivot_a") == F.col("pivot_b"), F.least(shared, split)).otherwise(shared)
    union = F.greatest(F.col("size_a") + F.col("size_b") - most, most + F.col("own_a") + F.col("own_b"))
    return 100 * most >= percent * union


def _side(table: DataFrame, side: str, *columns: str) -> DataFrame:
    return table.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, size, common, linked`` for the pairs ``a, b``, from their full sets; ``size`` is that of ``a``."""
    for side in ("a", "b"):
        pairs = skew_join(pairs, _side(sets, side, "shingles"), [side])
    size, other = F.size("shingles_a").cast("long"), F.size("shingles_b")
    return pairs.select("a", "b", size.alias("size"), other.alias("other"),
                        F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common")).select(
        "a", "b", "size", "common", (100 * F.col("common") >= percent * (F.col("size") + F.col("other") - F.col("common")))
        .alias("linked"))


def _with_pivots(lists: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents with what they share with their pivot, and the links to pivots.

    A list's head is its document with the smallest share of own shingles, so in
    a group of edited copies it is the text they come from.  A document's pivot
    is the first such head among its lists.  Until all links are known, a pivot
    and those linked to it count as one ``component``.  ``inside`` and ``outside``
    bound how many shingles that others have too lie in the pivot and elsewhere.
    """
    entries = lists.select("doc_id", "own_share", F.explode("prefix").alias("value"))
    heads = entries.groupBy("value").agg(F.min(F.struct("own_share", "doc_id")).alias("head"), F.count("*").alias("n"))
    met = (skew_join(entries, heads.where("n > 1"), ["value"]).groupBy("doc_id").agg(F.min("head").alias("head"))
           .select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")))
    for side in ("a", "b"):
        met = skew_join(met, _side(lists, side, "sketch"), [side])
    compared = stored(_compared(met.where(_estimated(percent)).select("a", "b").distinct(), sets, percent), "compared")
    # An id with several texts has several rows here; the bounds hold for each of them.
    known = compared.groupBy(F.col("a").alias("doc_id"), "size").agg(
        F.min("b").alias("pivot"), F.max("common").alias("inside"), F.min("common").alias("least"),
        F.max("linked").alias("linked"))
    placed = lists.join(known, ["doc_id", "size"], "left").withColumns({
        "outside": F.greatest(F.col("size") - F.col("own") - F.col("least"), F.lit(0)),
        "component": F.when(F.col("linked"), F.col("pivot")).otherwise(F.col("doc_id"))})
    return placed, compared.where("linked").select("a", "b")


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` in different components that can be similar: those with one pivot, and those of one list without."""
    columns = ["size", "own", "pivot", "inside", "outside", "component"]
    apart = (F.col("component_a") < F.col("component_b")) & _possible(percent)
    groups = placed.groupBy("pivot").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    split = skew_join(placed, groups.where("first < last").select("pivot"), ["pivot"])
    left, right = (_side(split, side, *columns) for side in ("a", "b"))
    same = left.join(right, (F.col("pivot_a") == F.col("pivot_b")) & apart).select("a", "b")

    entries = placed.select("doc_id", *columns, F.explode("prefix").alias("value"))
    pivot = F.coalesce("pivot", -F.col("doc_id") - 1)
    lists = entries.groupBy("value").agg(F.min(pivot).alias("first"), F.max(pivot).alias("last"))
    mixed_lists = skew_join(entries, lists.where("first < last").select("value"), ["value"])
    left, right = (_side(mixed_lists, side, *columns, "value") for side in ("a", "b"))
    other = left.join(right, (F.col("value_a") == F.col("value_b")) & ~F.coalesce(
        F.col("pivot_a") == F.col("pivot_b"), F.lit(False)) & apart).select("a", "b")
    return same.union(other.distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when at least ``percent`` of the union of their
    ``width``-word shingle sets is common; a component's smallest id is its
    ``component_id``, and the document with that id is kept.  A null, empty or
    wordless text has no shingles and no links.  Rows that share an id count
    as one document; a row without an id has no links and is kept.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, low long, high long, sketch array<long>"), "sketches")
    content = ["low", "high", "n_shingles"]
    nodes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*content)
                   .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
                   .withColumn("size", F.col("n_shingles")), "nodes")
    lists = stored(_rare_lists(nodes), "lists")
    sets = stored(texts.join(broadcast_if_small(lists.select("doc_id"), BROADCAST_ROWS), "doc_id", "left_semi")
                  .mapInArrow(_full_sets(width), "doc_id long, shingles array<long>"), "sets")

    lists = stored(_linkable(lists, sets, percent), "linkable")

    placed, links = _with_pivots(lists, sets, percent)
    met = stored(_meetings(stored(placed, "placed"), percent), "met")
    for side in ("a", "b"):
        met = skew_join(met, _side(lists, side, "sketch"), [side])
    rest = _compared(met.where(_estimated(percent)).select("a", "b").distinct(), sets, percent)
    reached = components(links.union(rest.where("linked").select("a", "b")))

    groups = (nodes.select(*content, "doc_id").join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select(*content, F.coalesce("component", "doc_id").alias("component_id")))
    result = skew_join(sketches.select("doc_id", *content), groups, content, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
