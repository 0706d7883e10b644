"""Benchmark items quoted in documents, found despite small edits.

Word sequences are compared by edit distance.  A random walk through a
sequence (the CGK embedding) turns edit distance into Hamming distance, so two
sequences that differ by few edits agree on most positions of their walks.
Sampling a few positions gives a hash key on which they often agree; the walk
and the sample are repeated until a pair at the distance limit is found with
the target probability.  Banded edit distance decides on what shares a key.

Every window of a document is considered.  Windows that share too few word
pairs with the benchmark to be within the limit are skipped beforehand: each
edit changes at most two neighbouring pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbside.llm.tables import keeping_columns
from kerbside.llm.text import FOLDED_CODES, ByteHashes, mixed, pieces, slices

# Share of an item's words that may be edited, and items per pass over the documents.
EDITS, ITEMS_PER_PASS = 0.2, 20_000
# Shorter items are phrases that any text may contain.
MIN_WORDS = 5
SAMPLED, TARGET_RECALL = 3, 0.99
SLICE_BYTES = 2 << 20
# Quotes compared in one go.
BATCH = 2000

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters and digits, A-Z folded, and each text's first one."""
    inside = _WORD[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    start[heads], end[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(start)
    return ByteHashes(data, FOLDED_CODES).of(starts, np.flatnonzero(end) + 1), np.searchsorted(starts, offsets)


def allowed_edits(words: int) -> int:
    return int(EDITS * words)


def pairs_left(words: int) -> int:
    """Neighbouring word pairs that an item of so many words keeps at least within the limit."""
    return max(1, words - 1 - 2 * allowed_edits(words))


def edit_distances(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """For each item the fewest word edits that turn it into some beginning of its text."""
    lengths = np.array([len(x) for x in items])
    wide = max(len(x) for x in texts)
    a, b = np.zeros((len(items), lengths.max()), np.uint64), np.zeros((len(items), wide), np.uint64)
    for k, (item, text) in enumerate(zip(items, texts, strict=True)):
        a[k, : len(item)], b[k, : len(text)] = item, text
    steps = np.arange(wide + 1, dtype=np.int32)
    row, found = np.tile(steps, (len(items), 1)), np.zeros(len(items), np.int64)
    for i in range(a.shape[1]):
        best = np.empty_like(row)
        best[:, 0] = i + 1
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (b != a[:, i: i + 1]), out=best[:, 1:])
        row = np.minimum.accumulate(best - steps, axis=1) + steps
        done = lengths == i + 1
        found[done] = row[done].min(axis=1)
    return found


def _pairs(codes: np.ndarray) -> np.ndarray:
    return mixed(codes[:-1] * np.uint64(3) + codes[1:])


def _keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray, repeat: int) -> np.ndarray:
    """LSH keys of windows for items of given ``lengths``: sampled positions of one random walk through each.

    At each step the walk notes the current word and moves on or stays, by a
    random bit that depends on the step and the word.  Past the end it notes 0.
    Windows that start together share the walk, whatever their lengths.
    """
    keys = mixed(lengths.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(repeat))
    notes: dict[int, list[np.ndarray]] = {}  # the windows whose keys take up the word of a step
    shares = np.random.default_rng(repeat).random(SAMPLED)
    for length in np.unique(lengths):
        for step in (shares * (2 * length)).astype(np.int64).tolist():
            notes.setdefault(step, []).append(np.flatnonzero(lengths == length))
    at, walk = np.unique(starts, return_inverse=True)
    limits = np.zeros(len(at), np.int64)
    np.maximum.at(limits, walk, ends)
    for step in range(max(notes) + 1):
        word = np.where(at < limits, codes[np.minimum(at, len(codes) - 1)], np.uint64(0))
        for windows in notes.get(step, ()):
            on = walk[windows]
            keys[windows] = mixed(keys[windows] + np.where(at[on] < ends[windows], word[on], np.uint64(0)))
        at += (mixed(word + np.uint64(repeat * 1_000_003 + step)) & np.uint64(1)).astype(np.int64)
    return keys


def repeats_needed(length: int) -> int:
    """Walks after which a window at the limit has met its item with the target probability.

    A single edit throws the two walks apart for a few steps until they meet
    again: about four steps, and one more for every 40 words of the item, as
    walks that are late after one edit often miss each other at the next.
    """
    apart = min(0.75, (4 + length / 40) * allowed_edits(length) / (2 * length))
    return math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - (1 - apart) ** SAMPLED))


class BenchmarkIndex:
    """The word sequences of some benchmark items, filed by length class and LSH key."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[tuple[int, np.ndarray]] = []
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            codes, _ = word_codes(data, np.array([0, len(data)]))
            if len(codes) >= MIN_WORDS:
                self.items.append((item_id, codes))
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_pairs(c) for _, c in self.items)]))
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.pairs & np.uint64((1 << 22) - 1)] = True
        self.classes = sorted({len(codes) for _, codes in self.items})
        # Items whose lengths differ by a quarter at most share windows, which are walked as far as the shortest.
        self.bands: list[list[int]] = []
        for n in self.classes:
            if self.bands and n <= 1.25 * self.bands[-1][0]:
                self.bands[-1].append(n)
            else:
                self.bands.append([n])
        # Walks through the windows of a band, by its shortest length.
        self.walks = np.zeros(max(self.classes, default=0) + 1, np.int64)
        for band in self.bands:
            self.walks[band[0]] = max(map(repeats_needed, band))
        self.keys = [self._filed(r) for r in range(self.walks.max())]

    def _filed(self, repeat: int) -> tuple[np.ndarray, np.ndarray]:
        whole = np.array([len(codes) for _, codes in self.items])
        walked = np.array([max(band[0] for band in self.bands if band[0] <= n) for n in whole])
        starts = np.cumsum(whole) - whole
        keys = _keys(np.concatenate([codes for _, codes in self.items]), starts, starts + walked, walked, repeat)
        order = np.argsort(keys)
        return keys[order], order

    def matches(self, codes: np.ndarray, first: np.ndarray) -> set[tuple[int, int, int]]:
        """Text number, item and edits for every item found in texts given as in ``word_codes``."""
        if len(codes) < MIN_WORDS - 1 or not self.items:
            return set()
        pairs = _pairs(codes)
        known = self.bits[pairs & np.uint64((1 << 22) - 1)]
        spots = np.flatnonzero(known)
        known[spots] = np.isin(pairs[spots], self.pairs)
        count = np.concatenate([[0], np.cumsum(known)])
        windows = []
        for lengths in self.bands:
            reach = lengths[-1] + allowed_edits(lengths[-1]) - 1
            ahead = np.full(len(known), count[-1])
            ahead[: max(0, len(count) - reach)] = count[reach:][: len(known)]
            least = min(map(pairs_left, lengths))  # a longer item may keep fewer pairs than a shorter one
            near = np.flatnonzero(ahead - count[:-1] >= least)
            ends = np.minimum(near + reach + 1, first[np.searchsorted(first, near, "right")])
            enough = count[np.maximum(ends - 1, near)] - count[near] >= least
            windows.append((near[enough], ends[enough], np.full(np.count_nonzero(enough), lengths[0])))
        if not sum(len(w[0]) for w in windows):
            return set()
        return self._met(codes, first, *map(np.concatenate, zip(*windows, strict=True)))

    def _met(self, codes: np.ndarray, first: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             lengths: np.ndarray) -> set[tuple[int, int, int]]:
        """The items within the limit of a window whose key they share in some repeat."""
        texts = np.searchsorted(first, starts, "right") - 1
        best: dict[tuple[int, int], int] = {}
        tried = set()
        for repeat, (keys, items) in enumerate(self.keys):
            going = np.flatnonzero(self.walks[lengths] > repeat)
            if not len(going):
                break
            walked = lengths[going]
            found = _keys(codes, starts[going], np.minimum(ends[going], starts[going] + walked), walked, repeat)
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
            met = [(int(going[w]), k) for w in np.flatnonzero(high > low).tolist()
                   for k in items[low[w]: high[w]].tolist()]
            # Windows that begin as the item does come first: an unedited quote settles the item for its text.
            for alike in (True, False):
                new = [m for m in met if (codes[starts[m[0]]] == self.items[m[1]][1][0]) == alike
                       and m not in tried and best.get((int(texts[m[0]]), m[1])) != 0]
                tried.update(new)
                for at in range(0, len(new), BATCH):
                    self._compare(codes, starts, ends, texts, new[at: at + BATCH], best)
        return {(text, k, distance) for (text, k), distance in best.items()}

    def _compare(self, codes, starts, ends, texts, met: list[tuple[int, int]], best: dict) -> None:
        items = [self.items[k][1] for _, k in met]
        windows = [codes[starts[w]: min(ends[w], starts[w] + len(item) + allowed_edits(len(item)))]
                   for (w, _), item in zip(met, items, strict=True)]
        for (w, k), item, distance in zip(met, items, edit_distances(items, windows).tolist(), strict=True):
            if distance <= allowed_edits(len(item)):
                text = int(texts[w])
                best[text, k] = min(distance, best.get((text, k), distance))


def _searched(index: BenchmarkIndex, text: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_edits", pa.int32()), ("n_words", pa.int32())]))
        for batch in pieces(batches):
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for at, data, offsets in slices(batch.column(text), SLICE_BYTES):
                for row, k, distance in sorted(index.matches(*word_codes(data, offsets))):
                    item_id, codes = index.items[k]
                    found[at + row].append({"item_id": item_id, "n_edits": distance, "n_words": len(codes)})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "_leaks"])
    return rows


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: ``item_id, n_edits, n_words`` of every benchmark item that the text quotes.

    An item counts as quoted when some window of the text's words, A-Z folded
    and without punctuation, is within a fifth of the item's words in edits.
    Null texts quote nothing, and null items or those of fewer than
    ``MIN_WORDS`` words are not searched for.  The items are read in blocks,
    each searched for in all documents, so any number of them fits.  A column
    ``leaks`` of ``docs`` is replaced.
    """
    return keeping_columns(docs, ["text"], ["leaks"], lambda plain: _marked(plain, benchmark))


def _marked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    kind = "array<struct<item_id:bigint,n_edits:int,n_words:int>>"
    marked = docs.withColumn("leaks", F.array().cast(kind))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        schema = StructType([*marked.schema.fields, StructField("_leaks", marked.schema["leaks"].dataType)])
        found = marked.mapInArrow(_searched(BenchmarkIndex(items), marked.columns.index("text")), schema)
        return found.withColumn("leaks", F.concat("leaks", "_leaks")).drop("_leaks")

    block: list[tuple[int, str]] = []
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == ITEMS_PER_PASS:
            marked, block = search(block), []
    return search(block) if block else marked
