"""The text model on small made-up texts, odd ones included, against a plain dictionary model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbside.llm import text_model
from kerbside.llm.queries import scored_documents
from kerbside.llm.text_model import DEPTH, score_texts

END = 256


def folded(text: str | None) -> bytes:
    return (text or "").encode().lower()


def trie(texts: list[bytes]) -> dict[tuple, Counter]:
    nodes = defaultdict(Counter)
    for text in texts:
        symbols = [END] * DEPTH + [*text, END]
        for at in range(DEPTH, len(symbols)):
            for k in range(DEPTH + 1):
                nodes[tuple(symbols[at - k: at])][symbols[at]] += 1
    return nodes


def probability(nodes: dict[tuple, Counter], before: list[int], symbol: int) -> float:
    """Of one symbol, escaping from long contexts to short ones."""
    p, out = 1.0, set()
    for k in range(DEPTH, -1, -1):
        left = {s: n for s, n in nodes.get(tuple(before[len(before) - k:]), {}).items() if s not in out}
        if symbol in left:
            return p * (left[symbol] - 0.5) / sum(left.values())
        if left:
            p *= len(left) / 2 / sum(left.values())
        out |= set(left)
    return p / (257 - len(out))


def by_loop(rows: list[tuple]) -> list[tuple]:
    """``rows`` hold an id, a text and whether it is held out."""
    nodes = trie([folded(t) for _, t, held in rows if not held])
    tokens = lambda t: [w for w in re.split(rb"[\x20\x09-\x0D]+", folded(t)) if w] + [END]
    counts = Counter(w for _, t, held in rows if not held for w in tokens(t))
    total, scored = sum(counts.values()), []
    for i, text, held in rows:
        symbols = [END] * DEPTH + [*folded(text), END]
        score = sum(math.log10(probability(nodes, symbols[at - DEPTH: at], symbols[at])) for at in range(DEPTH, len(symbols)))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text))
        scored.append((i, held, len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), total, base, score))
    return scored


def same(got, expected) -> bool:
    key = lambda r: tuple((x is None, x) if x is None or isinstance(x, int) else (False, round(x, 6)) for x in r)
    got, expected = sorted(map(tuple, got), key=key), sorted(expected, key=key)
    return len(got) == len(expected) and all(
        a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9) for a, b in zip(got, expected, strict=True))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with nulls, empty, repeated and long ones, and letters outside ASCII."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aBcdé ") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n", texts[3], texts[3], "unseen ΩЖ", "ab " * 3000]
    return [(i, t, i % 4 == 1) for i, t in enumerate(texts)] + [(None, "no id", False), (3, texts[3], False)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows],
                                 "doc_id long, text string, held boolean, key string, block string, n string").repartition(3)


def test_scores_match_a_dictionary_model(spark, rows):
    assert same(score_texts(frame(spark, rows), F.col("held")).collect(), by_loop(rows))


def test_small_blocks_and_windows_change_nothing(rows):
    """Keys of a block, cut into short windows, against those of one window."""
    import numpy as np
    import pyarrow as pa

    texts = pa.array([t for _, t, _ in rows])
    whole = [np.concatenate(x) for x in zip(*text_model._keys(texts), strict=True)]
    window, text_model.WINDOW = text_model.WINDOW, 64
    try:
        cut = [np.concatenate(x) for x in zip(*text_model._keys(texts), strict=True)]
    finally:
        text_model.WINDOW = window
    assert sorted(zip(*whole, strict=True)) == sorted(zip(*cut, strict=True))


def test_nothing_to_learn_from(spark, rows):
    assert score_texts(frame(spark, []), F.col("held")).count() == 0
    few = [(i, t, True) for i, t, _ in rows[:5]]
    assert same(score_texts(frame(spark, few), F.lit(None).cast("boolean")).collect(), by_loop(few))


def test_unseen_documents_are_predicted(spark, mid_dir):
    """Documents that the model never saw take far fewer bits a byte than their letters' frequencies give."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", F.lower("text").alias("text"))
    held = docs.where(F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    scored = scored_documents(spark, mid_dir).where("held_out")
    assert {r.doc_id for r in scored.select("doc_id").collect()} == {r.doc_id for r in held.select("doc_id").collect()}
    letters = Counter(b"".join((r.text or "").encode() for r in held.collect()))
    size = sum(letters.values())
    entropy = -sum(n / size * math.log2(n / size) for n in letters.values())
    assert -scored.agg(F.sum("score")).first()[0] * math.log2(10) / size < 0.65 * entropy
