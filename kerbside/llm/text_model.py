"""Probability of whole texts under a byte-context model of the corpus, by partial matching.

The model is a trie of byte contexts: how often each byte followed the up to
``DEPTH`` bytes before it, over all training texts.  A byte is coded in the
longest context that has been seen.  If it never followed there, an escape is
paid and the next shorter context decides, without the bytes that the longer
one has ruled out.  A text's score adds up over its bytes and its end.

The trie is as large as the corpus makes it and lies spread over the cluster.
Texts are packed into blocks.  A block asks once for each of its distinct
contexts and words and gets their values back, so what travels is a fraction of
the positions, and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.tables import stored
from kerbside.llm.text import FOLDED_CODES, ByteHashes, pieces, slices, words

DEPTH = 5
BLOCK_BYTES = 1 << 26
WINDOW = 1 << 19
CHUNK = 1 << 20
# Symbols are the 256 bytes and the end of the text.
END, SYMBOLS, BITS = 256, 257, 9
# Keys of words are negative; this one stands for the end of a text.
END_KEY = -1
_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and key of every byte and every end, A-Z folded, in windows.

    A key holds the ``DEPTH`` symbols before the byte, the nearest one first and
    highest, and then the byte.  What lies before a text counts as ends.
    """
    texts = np.arange(len(offsets) - 1)
    starts, ends = offsets[:-1] + texts, offsets[1:] + texts
    stream = np.full(len(data) + len(texts), END, np.int16)
    inside = np.ones(len(stream), bool)
    inside[ends] = False
    stream[inside] = _FOLDED[data]
    owners = np.repeat(texts.astype(np.int32), ends - starts + 1)
    for a in range(0, len(stream), WINDOW):
        key = stream[a: a + WINDOW].astype(np.int64)
        owner = owners[a: a + WINDOW]
        place = np.arange(a, a + len(key)) - starts[owner]
        for k in range(1, DEPTH + 1):
            before = np.full(len(key), END, np.int64)
            skipped = max(0, k - a)
            before[skipped:] = stream[a + skipped - k: a + len(key) - k]
            before[place < k] = END
            key |= before << (BITS * (DEPTH + 1 - k))
        yield owner, key


def _keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and key of every word, end and byte of ``texts``; words and ends have negative keys."""
    for first, data, offsets in slices(texts, WINDOW):
        starts, ends, bounds = words(data, offsets)
        hashes = ByteHashes(data, FOLDED_CODES).of(starts, ends) + (ends - starts).astype(np.uint64)
        every = np.arange(len(offsets) - 1)
        yield first + np.repeat(every, np.diff(bounds)), (hashes | np.uint64(1 << 63)).view(np.int64)
        yield first + every, np.full(len(every), END_KEY)
        for owner, key in _contexts(data, offsets):
            yield first + owner, key


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class _Block:
    """Texts, kept compressed, and their distinct keys with counts in the training texts."""

    def __init__(self, schema: pa.Schema):
        self.sink = pa.BufferOutputStream()
        self.writer = pa.ipc.new_stream(self.sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
        self.size, self.found, self.waiting = 0, [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.writer.write_batch(batch)
        self.size += batch.column("text").nbytes
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        for owner, key in _keys(batch.column("text")):
            out = held[owner]
            seen, n = np.unique(key[~out], return_counts=True)
            others = np.unique(key[out])
            self.found += [(seen, n), (others, np.zeros(len(others), np.int64))]
            self.waiting += len(seen) + len(others)
            if self.waiting > CHUNK:
                self._merge()

    def _merge(self) -> None:
        self.found, self.waiting = [_summed(*map(np.concatenate, zip(*self.found, strict=True)))], 0

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """A row for each key and one with the texts."""
        self._merge()
        keys, counts = self.found[0]
        for a in range(0, len(keys), CHUNK // 8):
            part = keys[a: a + CHUNK // 8]
            yield _block_rows(number, part, counts[a: a + CHUNK // 8], pa.nulls(len(part), pa.binary()))
        self.writer.close()
        texts = pa.BinaryArray.from_buffers(pa.large_binary(), 1, [
            None, pa.py_buffer(np.array([0, self.sink.tell()])), self.sink.getvalue()])
        yield _block_rows(number, [None], [None], texts.cast(pa.binary()))


def _block_rows(number: int, keys, counts, texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number] * len(texts), pa.int64()), pa.array(keys, pa.int64()),
                                       pa.array(counts, pa.int64()), texts], ["block", "key", "n", "texts"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, block = TaskContext.get().partitionId() << 32, None
    for batch in pieces(batches):
        block = block or _Block(batch.schema)
        block.add(batch)
        if block.size >= BLOCK_BYTES:
            yield from block.rows(number)
            number, block = number + 1, None
    if block:
        yield from block.rows(number)


def log_probabilities(asked: np.ndarray, keys: np.ndarray, counts: np.ndarray, short: tuple) -> np.ndarray:
    """log10 of the probability of the last symbol of each asked key, given the symbols before it.

    ``keys`` and ``counts`` are the training counts of every context that starts
    like an asked one, in order; ``short`` those of one symbol before, over the
    whole corpus.  Half a count of every symbol seen in a context goes to escapes.
    """
    symbol = keys & (1 << BITS) - 1
    edges = {DEPTH: (keys, counts), 1: short, 0: _summed(short[0] & (1 << BITS) - 1, short[1])}
    for k in range(DEPTH - 1, 1, -1):
        edges[k] = _summed((keys >> BITS * (DEPTH + 1 - k) << BITS) | symbol, counts)

    result, open_, last = np.zeros(len(asked)), np.ones(len(asked), bool), asked & (1 << BITS) - 1
    ruled_out, ruled_sum = np.zeros(len(asked)), np.zeros(len(asked))
    for k in range(DEPTH, -1, -1):
        edge, n = edges[k]
        first = np.flatnonzero(np.append(True, edge[1:] >> BITS != edge[:-1] >> BITS)[: len(edge)])
        if not len(first):
            continue
        here = asked >> BITS * (DEPTH + 1 - k)
        at = np.minimum(np.searchsorted(edge[first] >> BITS, here), len(first) - 1)
        known = edge[first][at] >> BITS == here
        seen = np.diff(np.append(first, len(edge)))
        total = np.where(known, np.add.reduceat(n, first)[at], 0) - ruled_sum
        kinds = np.where(known, seen[at], 0) - ruled_out

        place = np.minimum(np.searchsorted(edge, here << BITS | last), len(edge) - 1)
        hit = open_ & (edge[place] == here << BITS | last)
        result[hit] += np.log10((n[place[hit]] - 0.5) / total[hit])
        open_ &= ~hit
        escaped = open_ & (kinds > 0)
        result[escaped] += np.log10(kinds[escaped] / 2 / total[escaped])

        ruled_out = np.where(known, seen[at], 0)
        if k:
            shorter, m = edges[k - 1]
            above = m[np.searchsorted(shorter, (edge >> 2 * BITS << BITS) | (edge & (1 << BITS) - 1))]
            ruled_sum = np.where(known, np.add.reduceat(above, first)[at], 0)
    result[open_] -= np.log10(SYMBOLS - ruled_out[open_])
    return result


def _valued(short: tuple) -> Callable:
    """``key, value`` of context keys that come in order, a group of equal first two symbols never split."""
    group = BITS * (DEPTH - 1)

    def solved(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        trained = counts > 0
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(
            log_probabilities(keys, keys[trained], counts[trained], short))], ["key", "value"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= CHUNK:
                keys, counts = map(np.concatenate, zip(*waiting, strict=True))
                cut = int(np.searchsorted(keys, keys[-1] >> group << group))
                if cut:
                    yield solved(keys[:cut], counts[:cut])
                waiting, size = [(keys[cut:], counts[cut:])], 0
        if waiting:
            yield solved(*map(np.concatenate, zip(*waiting, strict=True)))
    return task


def _scored(tokens: int, kinds: int) -> Callable:
    """Scores of one block's texts from the values of its keys."""
    def block(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys, found = values.column("key").to_numpy(), values.column("value").to_numpy()
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        with pa.ipc.open_stream(texts.column("texts")[0].as_buffer()) as batches:
            return pa.Table.from_batches([scores(batch, keys, found) for batch in batches])

    def scores(docs: pa.RecordBatch, keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        size = len(docs)
        n_tokens, n_known = np.zeros(size, np.int64), np.zeros(size, np.int64)
        base, score = np.zeros(size), np.zeros(size)
        for owner, key in _keys(docs.column("text")):
            if not len(key):
                continue
            value = found[np.searchsorted(keys, key)]
            if key[0] < 0:
                n_tokens += np.bincount(owner, minlength=size)
                n_known += np.bincount(owner[value > 0], minlength=size)
                base += np.bincount(owner, np.log10((value + 1) / (tokens + kinds + 1)), size)
            else:
                score += np.bincount(owner, value, size)
        return pa.RecordBatch.from_pydict({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": np.full(size, tokens), "base_score": base, "score": score})
    return block


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``), learned from the rows that are not ``held_out``.

    ``score`` is log10 of the text's probability, A-Z folded to lower case,
    under the context model.  ``base_score`` is that of its words and end, each
    by its count plus one, with ``n_tokens`` of them, ``n_known`` seen in
    training, and ``train_tokens`` in all training texts.

    A null text is empty: it has an end and no words.  Where ``held_out`` is null
    the row is held out.  Repeated rows and rows without an id are scored and
    counted each on their own.  Without training texts every symbol is equally
    likely.  A long text is handled in windows.  Other columns of ``docs`` don't
    matter, whatever their names.  Words are told apart by 63-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, "block long, key long, n long, texts binary"), "blocks")
    asked = blocks.where("key is not null").select("block", "key", "n")
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")), "counts")

    words_seen = counts.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most one row for each pair of symbols.
    pairs = counts.where("key >= 0 and n > 0").groupBy(
        F.shiftright("key", BITS * DEPTH).alias("before"), F.col("key").bitwiseAND((1 << BITS) - 1).alias("symbol")).agg(
        F.sum("n").alias("n")).toPandas().astype("int64")
    short = _summed((pairs.before.to_numpy() << BITS) | pairs.symbol.to_numpy(), pairs.n.to_numpy())

    values = counts.where("key >= 0").repartition(F.shiftright("key", BITS * (DEPTH - 1))).sortWithinPartitions(
        "key").mapInArrow(_valued(short), "key long, value double").union(
        counts.where("key < 0").select("key", F.col("n").cast("double")))
    replies = asked.join(values, "key").select(F.col("block").alias("asker"), "key", "value")
    return blocks.where("texts is not null").select("block", "texts").groupBy("block").cogroup(
        replies.groupBy("asker")).applyInArrow(
        _scored(*words_seen), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                              "base_score double, score double")
