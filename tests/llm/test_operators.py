"""The corpus operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import collections
import os
import pathlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import language, sharding, token_files
from kerbside.llm.decontamination import BenchmarkIndex, with_leaks, word_codes
from kerbside.llm.line_dedup import deduplicated_lines, repeated_lines
from kerbside.llm.mixing import mix_sources, training_order
from kerbside.llm.near_duplicates import near_duplicates
from kerbside.llm.quality import quality_filter
from kerbside.llm.sharding import shard_documents
from kerbside.llm.substrings import LENGTH, repeated_strings
from kerbside.llm.url_rules import SITE_RULES, WORD_RULES, filter_urls
from kerbside.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls, empty, tiny and very long texts."""
    rng = random.Random(5)
    base, passage = invented(rng, 150), invented(rng, 90)
    texts = [base, base, base.replace(" ", "\n", 3), base + " one more", None, "", " \n\t", "a", "!!!",
             invented(rng, 60_000), f"{invented(rng, 30)} {passage}", f"{invented(rng, 40)} {passage} {invented(rng, 9)}"]
    texts += [invented(rng, rng.randint(1, 80)) for _ in range(20)]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", None, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {got[i].component_id for i in (0, 1, 2, 3)} == {0}
    assert [got[i].kept for i in (0, 1, 4, 5, None)] == [True, False, True, True, True]
    assert (got[4].n_shingles, got[6].n_shingles, got[7].n_shingles) == (0, 0, 1)
    assert all(got[i].component_id == i for i in range(4, 32))
    assert near_duplicates(nothing).count() == 0


def test_url_rules(spark):
    urls = ["http://A.org/x", "https://m.example.org/es/1?q", "http://example.org/en/17", "ftp://b.com/fr/", "b.com/de/",
            "http://b.com/de/2", "http://b.com/deep/", "http://notexample.org", "http://x.net/casino/", None, ""]
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, SITE_RULES + WORD_RULES).collect()}
    assert [got[i] for i in range(6)] == [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                                          ("com/fr/", "allow"), (None, "allow"), ("com/de/", "block")]
    assert [got[i] for i in range(6, 11)] == [(None, "allow"), (None, "allow"), ("casino", "block"), (None, "allow"),
                                              (None, "allow")]


def test_least_capacity_matches_all_partitions():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(9)]
        sums = [0, *np.cumsum(sizes).tolist()]
        best = min(max(sums[a], sums[b] - sums[a], sums[9] - sums[b]) for a in range(10) for b in range(a, 10))
        assert sharding.least_capacity(sums, 3) == best


def test_shards(docs, nothing, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)
    got = shard_documents(docs, 4).collect()
    assert len(got) == 33 and len({r.shard for r in got if r.doc_id in (0, 1)}) == 1
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert next(r for r in got if r.doc_id == 4)[1:3] == (8, None)
    assert shard_documents(nothing, 4).count() == 0


def test_cuts_are_exact_and_few_ranges_are_read_beside_a_large_group(spark, monkeypatch):
    rng, ranges, read = random.Random(4), sharding._ranges, []
    groups = sorted({rng.getrandbits(64) - (1 << 63): rng.randint(50, 150) for _ in range(60_000)}.items())
    large = groups[20_000] = (groups[20_000][0], 3_000_000)
    monkeypatch.setattr(sharding, "FIRST_BITS", 10)
    monkeypatch.setattr(sharding, "_ranges", lambda *a: read.append(ranges(*a)) or read[-1])
    found, others = sharding.large_groups(spark.createDataFrame(groups, "text_hash long, size long"))
    places, held = sharding.dealt(found, 6)
    assert found == [large] and places == {large[0]: 5} and held == [0] * 5 + [3_000_000]
    starts = sharding.shard_starts(others, held)
    groups.remove(large)
    sums = [0, *np.cumsum([size for _, size in groups]).tolist()]
    ends = sharding.fill(sums, sharding.least_capacity(sums, 5), [0] * 5)
    assert starts == [groups[end][0] for end in ends[:-1]]
    assert sum(map(len, read)) < 10_000


def test_all_shards_are_used_beside_a_large_group(spark):
    texts = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "the same text in many rows")
                                     .otherwise(F.format_string("text number %015d", "id")).alias("text"))
    sizes = [r.size for r in shard_documents(texts, 24).groupBy("shard").agg(F.sum("size").alias("size"))
             .orderBy("size").collect()]
    assert len(sizes) == 24 and sizes[-1] == 2000 * 34 and sizes[-2] - sizes[0] <= 100


def test_quality_counts(spark, nothing):
    text = "a b c a b c x\n\nsame line\nsame line\n#1 | \x0bé"
    got = quality_filter(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).collect()
    assert (got[0].n_words, got[0].word_chars, got[0].n_symbols, got[0].n_dup_lines) == (14, 27, 2, 1)
    assert got[0].n_repeat_words == 6 and got[0].base_failed and got[1].base_failed and got[1].n_words == 0
    assert quality_filter(nothing).count() == 0


def test_mix_reaches_its_targets(docs, nothing):
    got = mix_sources(docs).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1e-6
    assert training_order(mix_sources(docs), ["doc_id"]).count() > 0 and mix_sources(nothing).count() == 0


def test_repeated_strings(docs, rows, nothing):
    got = {r.text_hash: r for r in repeated_strings(docs).collect()}
    keys = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("text").alias("h")).collect()}
    data = {i: (t or "").encode() for i, t, *_ in rows}
    uses = collections.Counter(x[p: p + LENGTH] for x in data.values() for p in range(len(x) - LENGTH + 1))
    for i, x in data.items():
        gone = set()
        for p in range(len(x) - LENGTH + 1):
            if uses[x[p: p + LENGTH]] > 1:
                gone.update(range(p, p + LENGTH))
        found = got.get(keys[i])
        assert (found.n_removed if found else 0) == len(gone)
        assert not found or bytes(found.kept) == bytes(b for k, b in enumerate(x) if k not in gone)
    assert repeated_strings(nothing).count() == 0


def test_line_dedup(spark, nothing):
    rows = [(1, "one two three four five\nunique words here"), (2, "five FOUR three two one\nother"), (3, None), (4, ""),
            (5, "one two three four five six\nother thing")]
    got = {r.doc_id: (r.text, r.n_removed) for r in deduplicated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other", 1), 3: (None, 0), 4: ("", 0), 5: ("other thing", 1)}
    assert deduplicated_lines(nothing).count() == 0


def test_repeated_lines_match_brute_force_and_store_little(spark):
    """Made-up lines of random words, a third of them edited copies of others."""
    rng = random.Random(12)
    lines = []
    for _ in range(1200):
        if lines and rng.random() < 0.35:
            words = rng.choice(lines).split(" ")
            for _ in range(rng.randrange(1 + len(words) // 5)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
        else:
            words = [f"word{int(10 ** rng.uniform(0, 6))}" for _ in range(rng.choice((1, 3, 10, 60, 150)))]
        lines.append(" ".join(words))
    docs = [(k, "\n".join(lines[k * 10: k * 10 + 10])) for k in range(120)]
    sets, expected = [set(x.split()) for x in lines], set()
    for k, a in enumerate(sets):
        if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:k]):
            expected.add((k // 10, k % 10))
    root = pathlib.Path(checkpoint_root(spark)) / "kerbside"
    before = set(root.glob("*"))
    found = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(1)).where("removed").collect()
    assert {(r.doc_id, r.line_no) for r in found} == expected and len(found) == len(expected) > 100
    [folder] = [d for d in set(root.glob("*")) - before if d.name.startswith("lines-")]
    kept = spark.read.parquet(str(folder))
    [words] = [c for c, kind in kept.dtypes if kind == "array<bigint>"]
    assert kept.agg(F.sum(F.size(words))).first()[0] == sum(len(x) + (-80 * len(x) // 100) + 1 for x in sets)


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(100, "It's CAFÉ..., don't. <|endoftext|> <|ENDOFTEXT|> x. y, á. ...", *[None] * 5)]
    token_files.write_token_files(docs.union(spark.createDataFrame(odd, SCHEMA)), str(tmp_path / "a"), name, 1)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "a")).collect()}
    tokenizer, at = Tokenizer.from_file(name), got[None].n_tokens
    for i, text, *_ in [*rows, *odd]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i].ids == ids and got[i].start == at and got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        at += len(ids)
    token_files.write_token_files(nothing, str(tmp_path / "b"), name, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_leaks(spark, nothing):
    rng = random.Random(8)
    item, other = invented(rng, 30), invented(rng, 30)
    edited = item.split()
    edited[7], edited[20] = "changed", "also changed"
    docs = spark.createDataFrame([(1, f"{other[:40]}, {item.upper()}!"), (2, " ".join(edited)), (3, other), (4, None),
                                  (5, item[: len(item) // 2])], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, "too short"), (None, None)], "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.n_edits) for x in r.leaks] for r in with_leaks(docs, items).collect()}
    assert got == {1: [(10, 0)], 2: [(10, 3)], 3: [], 4: [], 5: []}
    assert with_leaks(nothing, items).count() == 0


def test_quotes_at_the_edit_limit_are_found():
    """Made-up quotes with a fifth of their words replaced, none of these adjacent or at an end."""
    rng = random.Random(6)
    items = [(k, " ".join(f"w{rng.randrange(20_000)}" for _ in range((19, 20, 39, 40, 49, 50)[k % 6]))) for k in range(600)]
    texts = []
    for _, item in items:
        words = item.split()
        edits = len(words) // 5
        for k, spot in enumerate(sorted(rng.sample(range(len(words) - 1 - edits), edits))):
            words[spot + k + 1] = f"x{rng.randrange(10**9)}"
        texts.append(f"before {' '.join(words)} after ".encode())
    index = BenchmarkIndex(items)
    found = index.matches(*word_codes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])))
    assert len({text for text, k, _ in found if text == k}) >= 0.99 * len(items)
    short = np.frombuffer(items[0][1].encode(), np.uint8)  # its windows need fewer walks than the index has
    assert index.matches(*word_codes(short, np.array([0, len(short)]))) == {(0, 0, 0)}


def test_language_on_held_out_texts(spark, mid_dir, docs, nothing):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language.train(table.where("doc_id % 5 <> 0"))
    found = language.identify(table.where("doc_id % 5 = 0 and n_chars > 100"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [odd[i].lang_pred for i in (4, 5, 8)] == ["und"] * 3 and odd[7].lang_pred != "und" and odd[4].rejected
    assert {r.lang_pred for r in language.identify(docs, language.train(nothing)).collect()} == {"und"}


def test_unlearned_languages_are_rejected_and_short_texts_stay(spark, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet").where("n_chars > 300")
    rejected = F.avg(F.col("rejected").cast("int"))
    model = language.train(table.where("lang <> 'es'"))
    assert language.identify(table.where("lang = 'es'"), model).agg(rejected).first()[0] > 0.9
    short = table.where("doc_id % 5 = 0").withColumn("text", F.substring("text", 1, 60))
    assert language.identify(short, language.train(table.where("doc_id % 5 <> 0"))).agg(rejected).first()[0] < 0.05


def test_pipeline_stages(spark, small_dir, nothing):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, small_dir).cache(), docs.count()
        assert docs.columns == corpus_pipeline.COLUMNS and 0 < docs.count() <= 3 * before, name


def test_token_files_keep_the_training_order(spark, tmp_path):
    import corpus_pipeline

    ids = random.Random(3).sample(range(400), 400) + [7, 9]
    docs = spark.createDataFrame([(k, i, f"text {i}") for k, i in enumerate(ids)], "at long, doc_id long, text string")
    docs.repartitionByRange(5, "at").sortWithinPartitions("at").drop("at").write.parquet(str(tmp_path / "mixed"))
    got = corpus_pipeline.tokenized(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in got.orderBy("start").collect()] == ids


def test_pipeline_drops_copies_that_are_80_percent_alike(spark):
    import corpus_pipeline

    words = [f"word{k}" for k in range(104)]
    edited = [*words[:50], "other", *words[51:]]  # 95 of 105 shingles are common
    edited[20] = "another"  # 90 of 110
    rows = [(1, " ".join(words), "en", "s", 0), (2, " ".join(edited), "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.deduplicated(spark, docs, "").collect()] == [1]
