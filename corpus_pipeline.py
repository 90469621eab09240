"""Prepares a text corpus for training a language model, in five stages.

The ids of documents to drop are written before they are joined: Spark broadcasts them while they are few, and the
texts need no shuffle.

Each stage takes the documents that the one before kept and returns a DataFrame; ``run`` writes it to
shared storage and reads it back, so a stage that fails or loses executors starts from files.  All
stages but the last return the columns of documents.

A document without text fails the quality rules.  Rows that share an id are judged alike.  Rows
without an id are kept by the stages that look for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm import decontamination, near_duplicates, packing, quality_rules, repeated_lines
from nestflow.llm.staging import staged
from nestflow.session import scratch_path

NEAR_DUPLICATE_PERCENT = 80
BATCH_TEXTS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of BATCH_TEXTS at most, since each row holds a whole text.

    This lowers a setting of the session, which stays so: a stage's result is only computed when it is written.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_TEXTS:
        spark.conf.set(setting, BATCH_TEXTS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    verdicts = quality_rules.judge(quality_rules.measure_documents(docs), labels)
    rejected = staged(verdicts.groupBy(F.col("doc_id").alias("rejected_id")).agg(F.max("kept").alias("kept")).filter("NOT kept").select("rejected_id"), "rejected")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of runs of lines, and documents of which nothing is left."""
    limit_batches(spark)
    cut = repeated_lines.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    limit_batches(spark)
    copies = near_duplicates.near_duplicate_components(docs, NEAR_DUPLICATE_PERCENT).filter("NOT kept").select("doc_id")
    return docs.join(staged(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    limit_batches(spark)
    items = decontamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(staged(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into training sequences."""
    limit_batches(spark)
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
