"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Scores are exact integer inner products.  Anchors are taken in blocks of
limited size.  Each task multiplies a block with its tiles of candidates by
Strassen's scheme and keeps, for each anchor, a heap of its best rows; heaps of
different tiles merge into one, so no task and no shuffle sees all pairs.
A first pass finds the positives, a second the negatives within each
positive's score window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.tables import stored


ANCHORS = 1 << 15
TILE = 1024
LEAF = 32
LOWEST = -np.iinfo(np.int64).max  # can be negated


def _padded(m: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if m.shape == (rows, columns):
        return m
    out = np.zeros((rows, columns), np.int64)
    out[: m.shape[0], : m.shape[1]] = m
    return out


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` of int64 matrices by seven half-size products instead of eight, down to sides of ``leaf``.

    Odd sides are padded with zeros.  Sums that pass 64 bits on the way wrap
    around and come back, so the product is exact wherever it fits.
    """
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= leaf:
        return a @ b
    a, b = _padded(a, n + n % 2, k + k % 2), _padded(b, k + k % 2, m + m % 2)
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = product(a11 + a22, b11 + b22, leaf)
    p2 = product(a21 + a22, b11, leaf)
    p3 = product(a11, b12 - b22, leaf)
    p4 = product(a22, b21 - b11, leaf)
    p5 = product(a11 + a12, b22, leaf)
    p6 = product(a21 - a11, b11 + b12, leaf)
    p7 = product(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:n, :m]


class Heaps:
    """The best ``depth`` entries of every row: higher scores first, ties by smaller id, equal entries once."""

    def __init__(self, rows: int, depth: int):
        self.scores = np.full((rows, depth), LOWEST)
        self.ids = np.zeros((rows, depth), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile into the rows from ``first`` on.

        ``scores`` has a row for each of them and a column for each candidate,
        ``LOWEST`` where it doesn't count; ``ids`` ascend.
        """
        every = np.arange(len(scores))
        for _ in range(self.scores.shape[1]):
            at = scores.argmax(1)  # the first of equal ones, so the smallest id
            best = scores[every, at]
            better = np.flatnonzero((best > LOWEST) & (best >= self.scores[first: first + len(scores), -1]))
            if not len(better):
                return
            self._insert(first + better, best[better], ids[at[better]])
            scores[every, at] = LOWEST

    def _insert(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        held, names = self.scores[rows], self.ids[rows]
        new = ~((held == scores[:, None]) & (names == ids[:, None])).any(1)
        rows, held, names = rows[new], held[new], names[new]
        held, names = np.column_stack([held, scores[new]]), np.column_stack([names, ids[new]])
        order = np.lexsort((names, -held))[:, :-1]
        self.scores[rows], self.ids[rows] = np.take_along_axis(held, order, 1), np.take_along_axis(names, order, 1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids in ascending order, labels and vectors of successive candidates; equal rows of a tile once."""
    for batch in batches:
        for at in range(0, batch.num_rows, TILE):
            part = batch.slice(at, TILE)
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            vectors = _matrix(part.column("vector"), width)
            order = np.argsort(ids, kind="stable")
            if (np.diff(ids[order]) == 0).any():
                order = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)[1]
            yield ids[order], labels[order], vectors[order]


def _best(candidates: DataFrame, width: int, anchors: tuple, allowed: Callable, depth: int) -> DataFrame:
    """``row, id, score``: the best candidates of each task for every row that ``allowed`` makes of the anchors.

    ``anchors`` holds ids, labels and vectors; ``allowed`` turns the scores of a
    tile into one array or more of which rows a candidate counts for.
    """
    ids, labels, vectors = anchors

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[Heaps] = []
        for tile_ids, tile_labels, tile in _tiles(batches, width):
            for first in range(0, len(ids), TILE):
                rows = slice(first, first + TILE)
                scores = product(vectors[rows], np.ascontiguousarray(tile.T))
                same = labels[rows, None] == tile_labels
                itself = ids[rows, None] == tile_ids
                for k, counts in enumerate(allowed(rows, scores, same, itself)):
                    if k == len(heaps):
                        heaps.append(Heaps(len(ids), depth))
                    heaps[k].add(first, np.where(counts, scores, LOWEST), tile_ids)
        for k, heap in enumerate(heaps):
            row, place = np.nonzero(heap.scores > LOWEST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.astype(np.int32)), pa.array(np.full(len(row), k, np.int32)),
                 pa.array(heap.ids[row, place]), pa.array(heap.scores[row, place])], ["row", "part", "id", "score"])

    return candidates.mapInArrow(task, "row int, part int, id long, score long")


def _ranked(best: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """The heaps of all tasks merged into one for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)


def hard_negatives(df: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``df``.

    An anchor's positives are its best ``positives`` other rows of the same
    label.  For each, the best ``negatives`` rows of other labels count whose
    score lies within ``window`` percent of the positive's.  A component x
    counts as floor(scale * x).  Rows without id or label take no part, nor do
    those whose vector is null or has a null or non-finite component; shorter
    vectors end in zeros.  Ties go to the smaller id, and repeated rows count
    once.  Rows that share an anchor's id are never its partners.
    An anchor without positives, or a table without anchors, has no result.
    Scores of 2**55 and more raise an error.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = df.where(finite & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(vector, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    rows = stored(usable.repartition(tasks), "vectors")
    largest = F.array_max(F.transform("vector", lambda v: F.abs(v)))
    found = rows.agg(F.max(F.size("vector")).alias("width"), F.max(largest).alias("largest"),
                     F.count_if("anchor").alias("anchors")).first()
    width, blocks = max(1, found.width or 0), -(-found.anchors // ANCHORS)
    if width * (found.largest or 0) ** 2 >= 1 << 55:
        raise OverflowError("vector components are too large for exact scores")

    candidates = rows.select("id", "label", "vector")
    anchors = stored(rows.where("anchor").distinct().repartition(max(1, blocks))
                     .withColumn("block", F.spark_partition_id()), "anchors")
    results = []
    for block in range(blocks):
        table = anchors.where(F.col("block") == block).select("id", "label", "vector").toArrow().combine_chunks()
        batch = table.to_batches()[0]
        held = (batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"), width))
        results.append(stored(_mined(candidates, width, held, positives, negatives, window), "negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.union, results)


def _mined(candidates: DataFrame, width: int, anchors: tuple, positives: int, negatives: int,
           window: tuple[int, int]) -> DataFrame:
    """Both passes for one block of anchors."""
    ids = anchors[0]
    best = _ranked(_best(candidates, width, anchors, lambda rows, scores, same, itself: [same & ~itself], positives),
                   ["row"], positives).select("row", "rank", "id", "score").toArrow()  # a few rows for each anchor
    row, place = best["row"].to_numpy(), best["rank"].to_numpy() - 1
    partner, score = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
    partner[row, place], score[row, place] = best["id"].to_numpy(), best["score"].to_numpy()
    low, high = -(-window[0] * score // 100), window[1] * score // 100

    def within(rows: slice, scores: np.ndarray, same: np.ndarray, itself: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(positives):
            yield ~same & ~itself & (scores >= low[rows, k, None]) & (scores <= high[rows, k, None])

    mined = _ranked(_best(candidates, width, anchors, within, negatives), ["row", "part"], negatives)
    pairs = F.broadcast(candidates.sparkSession.createDataFrame(pa.table({
        "row": np.repeat(np.arange(len(ids), dtype=np.int32), positives),
        "part": np.tile(np.arange(positives, dtype=np.int32), len(ids)),
        "anchor_id": np.repeat(ids, positives), "positive_id": partner.ravel(), "positive_score": score.ravel()})))
    return mined.join(pairs, ["row", "part"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                     "positive_score", F.col("score").alias("negative_score"))
