"""Assignment of documents to shards of nearly equal size, equal texts together.

Groups of equal texts that are large beside the rest are dealt out first, each
to the shard with the least so far.  The others stand in the order of their
text's hash and fill the shards up one after another.  The best such partition
keeps the level to which shards are filled as low as possible: a binary search
over the capacity, with a greedy fill as its test, finds it.

The search needs running sums near the cuts only.  It starts from the sizes of
hash ranges, a table of fixed length, and measures finer ranges just where a
cut could fall, until each such range is one group.  The cuts are then exact.
As no group in them is large, few ranges are near a cut, and what reaches the
Spark driver does not grow with the corpus, however many texts are equal.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from heapq import heapify, heapreplace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kerbside.functions.joins import skew_join
from kerbside.functions.tables import stored

FIRST_BITS, STEP_BITS = 14, 4
SLOT_BUCKETS = 256


class HashRange(NamedTuple):
    """Groups whose text hashes share their first ``bits`` bits."""

    low: int
    high: int
    size: int
    bits: int


def _ranges(groups: DataFrame, bits: int) -> list[HashRange]:
    rows = (groups.groupBy(F.shiftright("text_hash", 64 - bits).alias("range"))
            .agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.sum("size").alias("size"))
            .collect())
    return sorted(HashRange(r.low, r.high, r.size, bits) for r in rows)


def large_groups(groups: DataFrame) -> tuple[list[tuple[int, int]], DataFrame]:
    """Hash and size of each group above an even share of all bytes among the first ranges, and the other groups.

    Fewer groups than ranges are that large.  Where they hold most bytes, the rest is judged again by its own sum.
    """
    found, left = [], groups.agg(F.sum("size")).first()[0] or 0
    while True:
        share = left >> FIRST_BITS
        large = [(r.text_hash, r.size) for r in groups.where(F.col("size") > share).collect()]
        groups, taken = groups.where(F.col("size") <= share), sum(size for _, size in large)
        found, left = found + large, left - taken
        if taken <= left:
            return found, groups


def dealt(large: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """The shard of each large group, the largest dealt first, and what the shards then hold, in ascending order."""
    least, places = [(0, k) for k in range(shards)], {}
    heapify(least)
    for text_hash, size in sorted(large, key=lambda g: (-g[1], g[0])):
        held, k = least[0]
        places[text_hash] = k
        heapreplace(least, (held + size, k))
    number = {k: n for n, (_, k) in enumerate(sorted(least))}
    return {text_hash: number[k] for text_hash, k in places.items()}, sorted(held for held, _ in least)


def fill(sums: list[int], capacity: int, held: list[int], round_up: bool = False) -> list[int]:
    """Greedy ends over running ``sums`` (``sums[0]`` is 0) of successive shards that hold ``held`` already."""
    ends, at = [], 0
    for size in held:
        limit = sums[at] + max(0, capacity - size)
        at = bisect_right(sums, limit) - 1
        if round_up and sums[at] < limit and at < len(sums) - 1:
            at += 1
        ends.append(at)
    return ends


def least_capacity(sums: list[int], shards: int, held: list[int] | None = None) -> int:
    """The smallest capacity with which a greedy fill of ``shards`` shards takes everything."""
    held = held or [0] * shards
    low, high = 0, sums[-1] + held[0]
    while low < high:
        middle = (low + high) // 2
        if fill(sums, middle, held)[-1] == len(sums) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def shard_starts(groups: DataFrame, held: list[int]) -> list[int]:
    """First text hash of each shard but the first, over ``text_hash`` and ``size`` of groups that are not large.

    The shards hold ``held`` already.  Those at the end that get nothing more have no start.
    """
    bits, least = FIRST_BITS, 0
    ranges = _ranges(groups, bits)
    while True:
        sums = [0, *accumulate(r.size for r in ranges)]
        capacity = least_capacity(sums, len(held), held)
        # Cuts between whole ranges cost at most the size of one range that a better cut would split.
        coarse = max((r.size for r in ranges if r.bits == bits and r.low < r.high), default=0)
        least = max(least, capacity - coarse)
        spans = zip(fill(sums, least, held)[:-1], fill(sums, capacity, held, round_up=True)[:-1], strict=True)
        near = [(a, b) for a, b in spans if any(r.low < r.high for r in ranges[a:b])]
        if not near:
            return [ranges[end].low for end in fill(sums, capacity, held)[:-1] if end < len(ranges)]
        bits = min(64, bits + STEP_BITS)
        finer = _ranges(groups.where(reduce(lambda x, y: x | y, (
            F.col("text_hash").between(ranges[a].low, ranges[b - 1].high) for a, b in near))), bits)
        replaced = {k for a, b in near for k in range(a, b)}
        ranges = sorted([r for k, r in enumerate(ranges) if k not in replaced] + finer)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as none and
    has no checksum.  Equal texts share a shard.  A text that fills more than an
    even share leaves the other shards near equal.  ``slot`` numbers a shard's
    rows from 0 without gaps.  The law is ``bytes``: shards are near equal in size, so
    another number of shards means a new assignment and ``grown_shard`` is null.
    """
    sized = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash")), "sizes")
    groups = stored(sized.groupBy("text_hash").agg(F.sum("size").alias("size")), "groups")
    large, others = large_groups(groups)
    places, held = dealt(large, shards)
    starts = shard_starts(others, held)
    filled = reduce(lambda a, b: a + b, (F.when(F.col("text_hash") >= s, 1).otherwise(0) for s in starts), F.lit(0))
    given = docs.sparkSession.createDataFrame(list(places.items()), "text_hash long, given int")
    placed = sized.join(F.broadcast(given), "text_hash", "left").withColumns({
        "shard": F.coalesce("given", filled), "bucket": F.pmod(F.xxhash64("doc_id", "text_hash"), SLOT_BUCKETS)})
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash"))
    return skew_join(placed, offsets, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + rank - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
