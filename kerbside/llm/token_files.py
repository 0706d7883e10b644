"""Token-id files: every document compressed on its own with a shared dictionary.

A dictionary trained on serialized id arrays lets short documents compress
well one by one, so any of them can be read without its neighbours.  A file is
a table of blocks; a block holds the frames of successive documents, their
offsets and the hash of the dictionary.  Blocks are written and read as
Parquet, in whatever store Spark reaches.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kerbside.llm.text import pieces

DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted on about this many documents, at most SAMPLE_IDS ids of each.
SAMPLE_DOCS, SAMPLE_IDS = 1000, 4000
BLOCK_BYTES = 1 << 20
CACHED_WORDS = 1_000_000

_BLOCKS = ("part int, block int, first_id long, last_id long, dictionary string, doc_ids array<long>, "
           "offsets array<long>, n_tokens array<long>, frames binary")


# A word in Latin letters and the ASCII marks that follow it; the apostrophe may belong to a contraction.
_MARKED = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")


class WordEncoder:
    """Ids of texts as little-endian bytes, each distinct word encoded once.

    White space always separates tokens here, and case does not matter, so a
    text's ids are those of its lower-case words in a row.  Marks after a word
    are tokens of their own, so a marked word takes its ids from its two parts.
    The cache starts anew when it is full.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are spelled in one case
            text = text.lower()
        words = text.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn(set(words).difference(self.known))
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        whole, marked = set(), {}
        for word in words:
            parts = _MARKED.fullmatch(word.decode())
            if parts:
                marked[word] = [p.encode() for p in parts.groups()]
                whole.update(marked[word])
            else:
                whole.add(word)
        whole = whole.difference(self.known)
        # Neither normalising nor splitting changes ASCII letters, so those words go straight to the model.
        plain = [w for w in whole if w.isalpha() and w.islower()]
        others = list(whole.difference(plain))
        for word in plain:
            self._keep(word, [token.id for token in self.model.tokenize(word.decode())])
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        for word, e in zip(others, found, strict=True):
            self._keep(word, e.ids)
        for word, (letters, marks) in marked.items():
            self.known[word] = self.known[letters] + self.known[marks]

    def _keep(self, word: bytes, ids: list[int]) -> None:
        self.known[word] = np.array(ids, self.dtype).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(tokenizer_file)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _texts(column: pa.Array) -> Iterator[bytes]:
    for x in column.cast(pa.binary()):
        yield x.as_py() or b""


def _encoded_sample(tokenizer_file: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in pieces(batches):
            found = [encoder.encode(t)[: SAMPLE_IDS * np.dtype(encoder.dtype).itemsize] for t in _texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])
    return rows


def trained_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary fitted on a bounded sample of ``docs``, chosen by a hash of the id."""
    step = max(1, docs.count() // SAMPLE_DOCS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text").limit(2 * SAMPLE_DOCS)
    ids = [bytes(r.ids) for r in sample.mapInArrow(_encoded_sample(tokenizer_file), "ids binary").collect() if r.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b"".join(ids)[-DICTIONARY_BYTES:]


def _blocks(tokenizer_file: str, end_id: int, dictionary: bytes):
    name = hashlib.sha256(dictionary).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, block = TaskContext.get().partitionId(), 0
        ids, offsets, counts, frames = [], [0], [], []

        def full() -> pa.RecordBatch:
            values = [part, block, ids[0], ids[-1], name, ids, offsets, counts, b"".join(frames)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3,
                     pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                              [c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in pieces(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
                raw = encoder.encode(text) + end
                frames.append(compressor.compress(raw))
                ids.append(doc_id)
                counts.append(len(raw) // len(end))
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield full()
                    ids, offsets, counts, frames, block = [], [0], [], [], block + 1
        if ids:
            yield full()
    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      order: Sequence[Column] = ()) -> None:
    """Write the ids of every text of ``docs``, ``end_id`` last, in ascending order of the columns ``order``.

    Without these, documents stand by ``doc_id``: rows without an id come first, and rows that share one stay
    together.  A null text is empty.
    """
    from tokenizers import Tokenizer

    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    dictionary = trained_dictionary(texts, tokenizer_file)
    if order:
        keys = [f"_order_{k}" for k in range(len(order))]
        ranged = docs.select("doc_id", "text", *(c.alias(k) for c, k in zip(order, keys, strict=True)))
        ordered = ranged.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    else:
        ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_blocks(tokenizer_file, end_id, dictionary), _BLOCKS).write.parquet(f"{path}/blocks")
    dtype = id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size())
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary), dtype)],
                          "hash string, dictionary binary, id_type string").write.parquet(f"{path}/dictionary")


def _documents(dictionary: bytes, name: str, dtype: str, with_ids: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for b in batch.to_pylist():
                if b["dictionary"] != name:
                    raise ValueError("these blocks were written with another dictionary")
                frames, ends = b["frames"], b["offsets"]
                ids = [np.frombuffer(reader.decompress(frames[i:j]), dtype).astype("<u4")
                       for i, j in zip(ends, ends[1:], strict=False)]
                sizes = np.array([len(x) for x in ids])
                n = len(ids)
                columns = [pa.array(b["doc_ids"], pa.int64()), pa.array([b["part"]] * n, pa.int32()),
                           pa.array([b["block"]] * n, pa.int32()), pa.array(np.cumsum(sizes) - sizes, pa.int64()),
                           pa.array(sizes, pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                names = ["doc_id", "part", "block", "inside", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.view(np.int32) for x in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return rows


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and ``ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = spark.read.parquet(f"{path}/dictionary").first()
    schema = "doc_id long, part int, block int, inside long, n_tokens long, ids_crc32 long"
    docs = blocks.select("part", "block", "dictionary", "doc_ids", "offsets", "frames").mapInArrow(
        _documents(bytes(shared.dictionary), shared.hash, shared.id_type, with_ids),
        schema + ", ids array<int>" * with_ids)
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
                          .alias("ids_in"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("ids_in").alias("ids_in")).select(
        "part", F.coalesce(F.sum("ids_in").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.withColumn("block_start", F.coalesce(
        F.sum("ids_in").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
