"""Streaming versions of the export, response and document jobs.

The jobs run with ``trigger(availableNow=True)``: they process whatever has
arrived, stop, and return the output table read back.  Run them again (or with
a processing-time trigger) to pick up later files; the checkpoint makes every
run continue where the last one stopped.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import batching as B
from nestflow.operators import responses as R
from nestflow.operators.nesting import fits_broadcast
from nestflow.plans.documents import PostDocuments
from nestflow.session import path_exists, scratch_folder, table_path
from nestflow.sources.bulk_sink import send_bulk, store_bulk
from nestflow.sources.tables import (
    QUEUE_SCHEMA,
    RESPONSES_SCHEMA,
    SOURCE_SCHEMAS,
    read_declared,
    read_sources,
    table_file,
)

EXPORT_INDEX = "tweets_raw"
BATCH_SIZE = 1000
RENEWED_BROADCAST_MAX_ROWS = 100_000


def stream_location(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output and checkpoint folder of one streaming job over one source folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"streams/{job}-{tag}")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, declared: dict, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    The schema is taken from the table as it is now and checked against the
    declared columns; only those are selected.
    """
    read_declared(spark, source_dir, name, declared)
    path = table_file(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the file source from taking a single file for its base folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]").select(*declared)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_bulk_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk records (id, record) of the queue, appended as documents are queued."""
    base = stream_location(spark, "bulk_records", source_dir)
    queue = stream_table(spark, source_dir, "doc_queue", QUEUE_SCHEMA)
    records = B.bulk_records(queue.select("id", "jsn"), "jsn", EXPORT_INDEX).select("id", "record")
    _run(records.writeStream.format("parquet").outputMode("append").option("path", f"{base}/data"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def stream_failed_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed bulk items appended to a reject table as responses arrive."""
    base = stream_location(spark, "failed_items", source_dir)
    log = stream_table(spark, source_dir, "bulk_responses", RESPONSES_SCHEMA)
    failed = R.failed_items(R.classify_responses(log)).select(
        "batch_id", "sent_at", "item_pos", "action", "status", "error"
    )
    _run(failed.writeStream.format("parquet").outputMode("append").option("path", f"{base}/data"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_response_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of responses per class (class, n_responses).

    The aggregation state lives in the checkpoint; every batch rewrites the
    small result table, so replaying a batch after a failure never double counts.
    """
    base = stream_location(spark, "response_classes", source_dir)
    log = stream_table(spark, source_dir, "bulk_responses", RESPONSES_SCHEMA)
    counts = R.classify_responses(log).groupBy("class").agg(F.count(F.lit(1)).alias("n_responses"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{base}/data")), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def response_classes_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses per class in one-minute tumbling windows of sent_at: minute, class, n_responses.

    No watermark is set, so a response logged late still counts in its own
    window however late it arrives; the state holds one row per minute and
    class, which grows with the length of the run, not with its volume.
    """
    base = stream_location(spark, "classes_per_minute", source_dir)
    log = stream_table(spark, source_dir, "bulk_responses", RESPONSES_SCHEMA)
    windows = (
        R.classify_responses(log)
        .groupBy(F.window("sent_at", "1 minute").alias("w"), "class")
        .agg(F.count(F.lit(1)).alias("n_responses"))
        .select(F.col("w.start").alias("minute"), "class", "n_responses")
    )
    _run(windows.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{base}/data")), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def latest_documents(docs_path: str, spark: SparkSession) -> DataFrame:
    """(tweet_id, jsn) from the newest epoch that wrote each post id.

    The ids written in several epochs are found without their texts, and while
    they are few they are broadcast, so the documents stay in place.
    """
    versions = spark.read.parquet(docs_path)
    epochs = versions.groupBy(F.col("tweet_id").alias("_id")).agg(F.max("epoch").alias("_newest"), F.min("epoch").alias("_oldest"))
    renewed = epochs.where("_newest > _oldest").select("_id", "_newest")
    if fits_broadcast(renewed, RENEWED_BROADCAST_MAX_ROWS):
        renewed = F.broadcast(renewed)
    marked = versions.join(renewed, F.col("tweet_id").eqNullSafe(F.col("_id")), "left")
    return marked.where("_newest IS NULL OR epoch = _newest").select("tweet_id", "jsn")


def stream_tweet_documents(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the documents table current while posts arrive as a stream.

    Every micro-batch (epoch):

    1. stages its posts under its epoch (a replayed epoch overwrites the same
       folder, so no post is staged twice);
    2. finds the affected post ids: its own, and those of every staged repost
       whose parent is among them (a parent, or a parent's eligibility, may
       arrive after its reposts);
    3. builds the documents of every staged row with an affected id, from the
       staged posts and the static tables, folding only those posts' links and
       building only the parents they need.  The first micro-batch affects every
       staged post, so it is built as a whole;
    4. writes them under its epoch (again replacing a replayed epoch).

    The documents table is the newest epoch of every post id, so a document
    whose parent embedding changed is replaced, and each micro-batch writes in
    proportion to what it affects.  Returns (tweet_id, jsn).
    """
    base = stream_location(spark, "tweet_documents", source_dir)
    posts_path, docs_path = f"{base}/posts", f"{base}/documents"
    static = read_sources(spark, source_dir)
    declared = SOURCE_SCHEMAS["tweets"]
    posts_stream = stream_table(spark, source_dir, "tweets", declared, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{posts_path}/epoch={epoch}")
        staged = spark.read.parquet(posts_path).where(F.col("epoch") <= epoch).select(*declared)
        new_ids = spark.read.parquet(f"{posts_path}/epoch={epoch}").select(F.col("id").alias("_new"))
        reposts = staged.join(new_ids, F.col("parent_id") == F.col("_new"), "left_semi").select("id")
        affected = new_ids.select(F.col("_new").alias("id")).unionByName(reposts).distinct()
        subset = staged.join(affected.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left_semi")
        with scratch_folder(spark, "documents") as scratch:
            builder = PostDocuments({**static, "tweets": staged}, scratch=scratch)
            docs = builder.document_texts(tweets=subset if epoch else None)
            docs.write.mode("overwrite").option("compression", "zstd").parquet(f"{docs_path}/epoch={epoch}")

    _run(posts_stream.writeStream.foreachBatch(apply), f"{base}/checkpoint")
    return latest_documents(docs_path, spark)


def stream_queue_export(spark: SparkSession, source_dir: str, transport=None) -> DataFrame:
    """Send queued documents in bulk requests as they arrive, checking every response.

    Each micro-batch packs its documents by the queue numbering (batch b holds
    ids 1000*b + 1 .. 1000*b + 1000), sends every request once through
    ``transport`` (without one the requests go to a table per micro-batch, for a
    later load, and count as accepted), stores the responses and the failed items
    under its batch id, and stops the stream at a bad response.  When the stream starts again it
    repeats that micro-batch without the requests already accepted, and adds
    the new responses to the earlier ones.  Actions carry the queue id, so the
    server refuses a document that a lost executor sent before.
    Returns epoch, batch_id, n_docs, status and class of every stored response.
    """
    base = stream_location(spark, "queue_export", source_dir)
    queue = stream_table(spark, source_dir, "doc_queue", QUEUE_SCHEMA)

    def apply(batch: DataFrame, epoch: int) -> None:
        requests = B.bulk_batches(
            batch.select("id", "jsn"), "id", "jsn", EXPORT_INDEX, BATCH_SIZE, first_id=1, id_action_col="id"
        )
        log, attempt = f"{base}/responses/epoch={epoch}", uuid.uuid4().hex
        if path_exists(spark, log):
            earlier = R.classify_responses(spark.read.parquet(log).withColumn("sent_at", F.col("received_at")))
            requests = requests.join(earlier.where("class != 'bad_response'"), "batch_id", "left_anti")
        if transport is None:
            responses = store_bulk(requests, f"{base}/outbox/epoch={epoch}/attempt={attempt}", f"{log}/attempt={attempt}")
        else:
            responses = send_bulk(requests, transport, f"{log}/attempt={attempt}")
        classified = R.classify_responses(responses.withColumn("sent_at", F.col("received_at")))
        failed = R.item_errors(R.failed_items(classified))
        failed.drop("error_value").write.parquet(f"{base}/rejects/epoch={epoch}/attempt={attempt}")
        R.raise_on_bad_response(classified)

    _run(queue.writeStream.foreachBatch(apply), f"{base}/checkpoint")
    log = spark.read.parquet(f"{base}/responses")
    return R.classify_responses(log).select("epoch", "batch_id", "n_docs", "status", "class")
