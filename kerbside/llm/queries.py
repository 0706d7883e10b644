"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.joins import skew_join
from kerbside.llm.clusters import cluster_vectors
from kerbside.llm.decontamination import with_leaks
from kerbside.llm.hard_negatives import hard_negatives
from kerbside.llm.language import identify, train
from kerbside.llm.line_dedup import repeated_lines
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_duplicates import near_duplicates
from kerbside.llm.quality import quality_filter
from kerbside.llm.sharding import shard_documents
from kerbside.llm.substrings import repeated_strings
from kerbside.llm.text_model import score_texts
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.llm.url_rules import SITE_RULES, WORD_RULES, filter_urls
from kerbside.session import work_dir

# The id that ends every document in the token files.
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's url; where a word decides instead, the word."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    by_site = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return filter_urls(pages, SITE_RULES + WORD_RULES).select(
        "page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
        F.when(~by_site, F.col("rule")).alias("word"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of nearly equal bytes."""
    return shard_documents(_table(spark, data_dir, "documents"), 24)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and quality verdict of every document."""
    return quality_filter(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them."""
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path, with_ids=False)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that saw none of the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    return identify(docs.select("doc_id", "text"), train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents quote, whole or slightly edited."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, _table(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with words of every document, and the numbers of those that repeat an earlier line."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_lines(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if("removed").alias("n_removed"),
        F.array_sort(F.collect_list(F.when(F.col("removed"), F.col("line_no")))).alias("removed_lines"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when long repeated byte strings go, and a checksum of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole"))
    cut = repeated_strings(docs).select("text_hash", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    none = F.lit(0).cast("long")
    return skew_join(sized, cut, ["text_hash"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none)
        .alias("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of eight centroids for every embedding, and how tight its cluster is."""
    return cluster_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh carries a label that is off by one, as label noise."""
    rows = _table(spark, data_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model that saw six sevenths of them."""
    return score_texts(_table(spark, data_dir, "documents"),
                       F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
