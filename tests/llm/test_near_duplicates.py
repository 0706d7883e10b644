"""Components of near copies against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from kerbside.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list[tuple], percent: int) -> dict:
    """Component of every id, by comparing all pairs of different sets."""
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    users: dict[frozenset, int] = {}
    for i, text in rows:
        s = shingles(text)
        if s:
            a, b = sorted((top(i), top(users.setdefault(s, i))))
            root[b] = a
    sets = list(users.items())
    for k, (s, i) in enumerate(sets):
        for t, j in sets[:k]:
            if 100 * min(len(s), len(t)) >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in root}


def edited_copies(seed: int) -> list[tuple]:
    """Made-up texts with zero to five edits each, half of them at places that copies share, of three related originals."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdefghij") for _ in range(5))

    first = [word() for _ in range(150)]
    second = first[:110] + [word() for _ in range(50)]
    rows = []
    for original in (first, second, [word() for _ in range(90)]):
        common = [(rng.randrange(len(original)), word()) for _ in range(12)]
        for _ in range(130):
            copy = list(original)
            for _ in range(rng.randint(0, 5)):
                at, new = rng.choice(common) if rng.random() < 0.5 else (rng.randrange(len(copy)), word())
                copy[at % len(copy)] = new
                if rng.random() < 0.2:
                    del copy[rng.randrange(len(copy))]
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [80, 85])
def test_copies_around_the_limit_match_all_pairs(spark, percent):
    rows = edited_copies(percent)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == expected(rows, percent)


def test_whole_table_matches_all_pairs(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    got = near_duplicates(docs, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == expected([tuple(r) for r in docs.collect()], 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
