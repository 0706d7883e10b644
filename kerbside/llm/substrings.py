"""Removal of long byte strings that occur more than once in a corpus.

Every position gets a name for the bytes that follow it: a hash of a short
gram, doubled in length by joining it with the name one gram further on, until
it stands for the full length.  Names made in different tasks agree, so equal
strings meet without a common sort.

Only positions that can repeat are compared across texts.  Every string of the
full length has an anchor, the half-length gram inside it with the least name;
strings that occur twice have the same anchor, so positions whose anchor occurs
once are left out.  Whole copies of a text are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.joins import skew_join
from kerbside.functions.sizing import broadcast_if_small
from kerbside.functions.tables import stored
from kerbside.llm.text import ByteHashes, mixed, pieces, slices

LENGTH = 400
DOUBLINGS = 4
PAGE_BYTES, BUCKET_BYTES = 1 << 19, 1 << 21
BROADCAST_ROWS = 1_000_000


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the half-length and of the full-length strings at every position that has room."""
    gram = LENGTH >> DOUBLINGS
    starts = np.arange(max(0, len(data) - gram + 1))
    name = half = ByteHashes(data).of(starts, starts + gram)
    for _ in range(DOUBLINGS):
        half = name
        name = mixed(half[: max(0, len(half) - gram)] * np.uint64(3) + half[gram:])
        gram *= 2
    return half, name


def anchors(half: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose full string lies within its text, and the position of each one's anchor."""
    width = LENGTH // 2 + 1
    starts = np.arange(max(0, size - LENGTH + 1))
    starts = starts[starts + LENGTH <= offsets[np.searchsorted(offsets, starts, "right")]]
    if not len(starts):
        return starts, starts
    # The place in the low bits makes the first of equal names the least.
    keys = (half & ~np.uint64((1 << 32) - 1)) | np.arange(len(half), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[starts], ahead[starts + width - 1])
    return starts, (least & np.uint64((1 << 32) - 1)).astype(np.int64)


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = []
        for _, data, offsets in slices(batch.column(1)):
            half, _ = names(data)
            used = np.unique(anchors(half, offsets, len(data))[1])
            cuts = np.searchsorted(used, offsets)
            found += [half[used[a:b]].view(np.int64) for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                         ["text_hash", "anchors"])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed into pages of limited size, so that later steps exchange a few large rows."""
    page, held, size = TaskContext.get().partitionId() << 32, [], 0

    def full() -> pa.RecordBatch:
        shared = np.unique(np.concatenate([np.array(h[2], np.int64) for h in held]))
        columns = [pa.array([page]), pa.array([[h[0] for h in held]], pa.list_(pa.int64())),
                   pa.array([[h[1] for h in held]], pa.list_(pa.string())), pa.array([shared], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["page", "text_hashes", "texts", "shared"])

    for batch in pieces(batches, 100):
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.append(row)
            size += len(row[1].encode())
            if size >= PAGE_BYTES:
                yield full()
                page, held, size = page + 1, [], 0
    if held:
        yield full()


def _candidates(texts: pa.Array, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of a page, and its positions with a shared anchor with their names."""
    (_, data, offsets), = slices(texts, 1 << 62)
    half, full = names(data)
    starts, used = anchors(half, offsets, len(data))
    open_ = np.isin(half[used].view(np.int64), shared)
    return data, offsets, starts[open_], full[starts[open_]]


def _by_bucket(bits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            shared = np.array(batch.column(3)[0].as_py(), np.int64)
            name, uses = np.unique(_candidates(batch.column(2).flatten(), shared)[3], return_counts=True)
            bucket = (name >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(name), np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist() + [len(name)]
            columns = [pa.array([int(bucket[a]) for a in cuts[:-1]], pa.int64()),
                       pa.array([batch.column(0)[0].as_py()] * (len(cuts) - 1), pa.int64()),
                       pa.array([name[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                       pa.array([np.packbits(uses[a:b] > 1).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)],
                                pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "page", "names", "twice"])
    return rows


def _repeated(bucket: pa.Table) -> pa.Table:
    """For each page the names of one bucket that occur elsewhere too, or twice in the page."""
    parts = [np.frombuffer(x.as_py(), np.uint64) for x in bucket.column("names")]
    twice = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(p)).astype(bool)
             for x, p in zip(bucket.column("twice"), parts, strict=True)]
    ordered = np.sort(np.concatenate(parts))
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    several = np.append(several, np.uint64(0))  # the search may end past the last one
    found = [p[t | (several[np.searchsorted(several[:-1], p)] == p)].tobytes() for p, t in zip(parts, twice, strict=True)]
    return pa.table({"page": bucket.column("page"), "names": pa.array(found, pa.binary())})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 1):
        shared = np.array(batch.column(3)[0].as_py(), np.int64)
        repeated = np.frombuffer(b"".join(batch.column(4)[0].as_py()), np.uint64)
        data, offsets, starts, name = _candidates(batch.column(2).flatten(), shared)
        starts = starts[np.isin(name, repeated)]
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        rows = []
        for key, a, b in zip(batch.column(1)[0].as_py(), offsets, offsets[1:], strict=False):
            own = gone[a:b]
            if own.any():
                spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[0])
                rows.append((key, int(own.sum()), spans, data[a:b][~own].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["text_hash", "n_removed", "n_spans", "kept"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``text_hash, n_removed, n_spans, kept`` for each distinct text that loses bytes.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts
    anywhere else in the corpus; overlaps count, and no string crosses texts.
    ``text_hash`` is ``xxhash64(text)``, ``kept`` the remaining bytes.  Null
    and shorter texts lose nothing.
    """
    texts = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    groups = stored(texts.groupBy("text_hash").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.max(F.octet_length("text")).alias("size")),
        "groups")
    extra = skew_join(texts.select("doc_id", "text_hash"), groups.where("copies > 1").select("text_hash", "first"),
                      ["text_hash"]).where("doc_id <> first").select("doc_id", "text_hash").distinct()
    single = texts.join(broadcast_if_small(extra, BROADCAST_ROWS), ["doc_id", "text_hash"], "left_anti")
    single = single.select("text_hash", "text")

    listed = stored(single.mapInArrow(_anchor_lists, "text_hash long, anchors array<long>"), "anchors")
    used = listed.select("text_hash", F.explode("anchors").alias("anchor"))
    shared = used.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    wanted = stored(skew_join(used, shared, ["anchor"]).groupBy("text_hash").agg(
        F.collect_set("anchor").alias("shared")), "wanted")
    near = single.join(broadcast_if_small(wanted.select("text_hash"), BROADCAST_ROWS), "text_hash", "left_semi")
    pages = stored(near.join(wanted, "text_hash").select("text_hash", "text", "shared").mapInArrow(
        _pages, "page long, text_hashes array<long>, texts array<string>, shared array<long>"), "pages")

    size = pages.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x)))).first()[0]
    bits = max(6, ((size or 0) // BUCKET_BYTES).bit_length())
    buckets = pages.mapInArrow(_by_bucket(bits), "bucket long, page long, names binary, twice binary")
    repeated = buckets.groupBy("bucket").applyInArrow(_repeated, "page long, names binary")
    per_page = repeated.where("octet_length(names) > 0").groupBy("page").agg(F.collect_list("names").alias("repeated"))
    partly = pages.join(per_page, "page").select("page", "text_hashes", "texts", "shared", "repeated").mapInArrow(
        _cleaned, "text_hash long, n_removed long, n_spans long, kept binary")
    whole = groups.where("copies > 1").select("text_hash", F.col("size").cast("long").alias("n_removed"),
                                              F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    return whole.union(partly.join(whole.select("text_hash"), "text_hash", "left_anti"))
