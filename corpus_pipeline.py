"""Corpus preparation from raw documents to token files.

Each stage takes the documents that the one before it kept and returns those
that stay, as Parquet written between the stages.  The last one writes the
token files and returns what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.sizing import broadcast_if_small
from kerbside.functions.tables import stored
from kerbside.llm.decontamination import with_leaks
from kerbside.llm.language import identify, train
from kerbside.llm.mixing import mix_sources, training_order
from kerbside.llm.near_duplicates import BROADCAST_ROWS, near_duplicates
from kerbside.llm.queries import END_ID, tokenizer_file
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.session import work_dir

BATCH_ROWS = 1000
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _limit_batches(spark: SparkSession) -> None:
    """Whole texts go to Python workers in batches of limited size, so that their memory stays small."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; a missing label is filled with the predicted language."""
    _limit_batches(spark)
    return identify(docs, train(docs)).where("not rejected").withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of those that share an id."""
    _limit_batches(spark)
    judged = stored(near_duplicates(docs), "judged").where("doc_id is not null")
    rows = judged.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    others = broadcast_if_small(rows.where("not kept or n > 1").select("doc_id"), BROADCAST_ROWS)
    repeated = broadcast_if_small(rows.where("kept and n > 1").select("doc_id"), BROADCAST_ROWS)
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS).union(
        docs.join(repeated, "doc_id", "left_semi").select(*COLUMNS).dropDuplicates(["doc_id"]))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    _limit_batches(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_leaks(docs, benchmark).where("size(leaks) = 0").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks, in training order."""
    return training_order(mix_sources(docs), COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files, which keep the stored order of ``docs``."""
    _limit_batches(spark)
    path = work_dir(spark, "token-files")
    stored_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_token_files(docs, path, tokenizer_file(), END_ID, stored_order)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("language ID", identified),
    ("near-duplicate removal", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
