"""Clustering and hard-negative mining on small made-up vectors, odd ones included, against brute force."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.clusters import cluster_vectors
from kerbside.llm.hard_negatives import hard_negatives, product
from kerbside.llm.queries import clustered_embeddings, embedding_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster string, anchor string, vector string, score string"


def vectors(n: int, size: int, seed: int) -> list[tuple]:
    """Made-up rows with tied and repeated vectors, nulls, infinities and wrong sizes."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-8, 8) / 8 for _ in range(size)], rng.randint(0, 3)) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2]) for i in range(20)]
    rows += [(n + 100, None, 1), (n + 101, [None] * size, 1), (n + 102, [math.inf] * size, 1), (n + 104, [math.nan] * size, 2)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x") for r in rows], SCHEMA).repartition(5)


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def clusters_by_loop(rows, size, k, rounds, scale):
    kept = [(i, [math.floor(np.float32(x).astype(float) * scale) for x in v]) for i, v, _ in usable(rows) if len(v) == size]
    kept.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        centroids = [[sum(col) // len(mine) for col in zip(*mine, strict=True)] if (
            mine := [v for (_, v), j in zip(kept, of, strict=True) if j == c]) else centroids[c] for c in range(len(centroids))]
    found = {i: nearest(v) for i, v in kept}
    inertia = [sum(d for d, j in found.values() if j == c) for c in range(len(centroids))]
    return {i: (j, d, inertia[j], sum(inertia), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
            for i, (d, j) in found.items()}


def test_clusters_match_a_plain_loop(spark):
    rows = [*vectors(150, 6, 1), (900, [1.0] * 5, 1)]
    for rounds in (0, 1, 10):
        got = cluster_vectors(frame(spark, rows), size=6, clusters=4, rounds=rounds).collect()
        assert {r.id: tuple(r)[1:] for r in got} == clusters_by_loop(rows, 6, 4, rounds, 1024)


def test_clusters_of_few_or_no_vectors(spark):
    few = cluster_vectors(frame(spark, [(1, [1.0, 2.0], 0), (2, [5.0, 5.0], 0)]), size=2).collect()
    assert {r.distance for r in few} == {0} and len({r.cluster for r in few}) == 2
    assert cluster_vectors(frame(spark, [(1, None, 0)]), size=2).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 9, 65), (64, 64, 64), (131, 67, 90)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-10**6, 10**6, shape[:2]), rng.integers(-10**6, 10**6, shape[1:])
    assert (product(a, b, leaf=8) == a @ b).all()


def negatives_by_loop(rows, every, scale=256):
    width = max(len(v) for _, v, _ in usable(rows))
    kept = sorted({(i, label, tuple([math.floor(np.float32(x).astype(float) * scale) for x in v] + [0] * (width - len(v))))
                   for i, v, label in usable(rows) if label is not None})
    out = set()
    for i, label, v in kept:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in kept if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:5]:
            fit = [(-n, m) for n, m, other in scores if other != label and -50 * p <= -100 * n <= -95 * p][:3]
            out |= {(i, j, rank, m, -p, n) for rank, (n, m) in enumerate(fit, 1)}
    return out


def test_hard_negatives_match_all_pairs(spark):
    rows = vectors(1500, 7, 2)
    rows += [rows[40], rows[50], (5000, [1.0, 1.0], 2), (5010, [], 1), (5020, [1.0] * 7, None)]
    got = hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 1000 and {tuple(r) for r in got} == negatives_by_loop(rows, 10) and len(got) == len(set(got))


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives(frame(spark, [(1, None, 0)]), F.lit(True)).count() == 0


def test_whole_tables(spark, odd_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    got = {r.vec_id: tuple(r)[1:] for r in clustered_embeddings(spark, odd_dir).collect()}
    assert got == clusters_by_loop(rows, 64, 8, 10, 1024)
    noisy = [(i, v, (label + 1) % 10 if i % 7 == 0 and label is not None else label) for i, v, label in rows]
    assert {tuple(r) for r in embedding_hard_negatives(spark, odd_dir).collect()} == negatives_by_loop(noisy, 50)
