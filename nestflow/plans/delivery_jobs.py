"""Reconciling the export queue with the response log.

The log numbers its requests so that batch ``b`` covers the queue ids
``1000*b + 1 .. 1000*b + 1000``; within a batch, the non-null documents in
ascending id are the request's items, numbered from 0.  These jobs join the
queue to the log on that numbering to tell what was delivered, what failed and
what must be sent again.  Every window here is partitioned by batch, so it never
holds more than one request's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators import responses as R
from nestflow.plans.document_jobs import tweet_documents
from nestflow.plans.response_jobs import CLASSIFIED_RESPONSES_CTE, FAILED_ITEMS_CTE
from nestflow.sources.tables import read_queue, read_responses

LOG_BATCH_SIZE = 1000


def log_batch_id(id_col: str = "id", batch_size: int = LOG_BATCH_SIZE) -> F.Column:
    """The log's batch number of a queue id: (id - 1) div batch_size."""
    return F.call_function("div", F.col(id_col) - F.lit(1), F.lit(batch_size))


def queued_documents(queue: DataFrame, batch_size: int = LOG_BATCH_SIZE) -> DataFrame:
    """Non-null queue documents with batch_id and item_pos, their 0-based place in the batch."""
    docs = queue.where(F.col("jsn").isNotNull()).select("id", log_batch_id("id", batch_size).alias("batch_id"))
    pos = F.row_number().over(Window.partitionBy("batch_id").orderBy("id")) - F.lit(1)
    return docs.withColumn("item_pos", pos.cast("int"))


def batch_documents(queue: DataFrame, batch_size: int = LOG_BATCH_SIZE) -> DataFrame:
    """(batch_id, n_docs) for the batches with at least one non-null document."""
    docs = queue.where(F.col("jsn").isNotNull())
    return docs.groupBy(log_batch_id("id", batch_size).alias("batch_id")).agg(F.count(F.lit(1)).alias("n_docs"))


def export_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches to send again: batch_id, n_docs and reason (never_sent, item_errors, bad_response).

    A batch is delivered when some response to it is classed ok.
    """
    batches = batch_documents(read_queue(spark, source_dir))
    log = R.classify_responses(read_responses(spark, source_dir))
    per_batch = log.groupBy("batch_id").agg(
        F.max((F.col("class") == "ok").cast("int")).alias("_delivered"),
        F.max(F.col("status").eqNullSafe(200).cast("int")).alias("_any_200"),
    )
    joined = batches.join(per_batch, "batch_id", "left")
    reason = (
        F.when(F.col("_delivered").isNull(), F.lit("never_sent"))
        .when(F.col("_any_200") == 1, F.lit("item_errors"))
        .otherwise(F.lit("bad_response"))
    )
    pending = joined.where(F.coalesce(F.col("_delivered"), F.lit(0)) == 0)
    return pending.select("batch_id", "n_docs", reason.alias("reason"))


def reconcile(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Batches (batch_id, n_docs) with n_responses, n_items_ok and n_items_failed from their responses.

    Items are counted over every status-200 response of the batch, whatever its
    errors member, under any action key; they are counted inside the items array
    with higher-order filters, so no explode is needed.
    """
    log = R.with_parsed_body(responses)
    _, n_ok, n_bad = R.item_counts("body")
    per_batch = log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.sum(n_ok).cast("bigint").alias("n_items_ok"),
        F.sum(n_bad).cast("bigint").alias("n_items_failed"),
    )
    joined = batches.join(per_batch, "batch_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_responses", "n_items_ok", "n_items_failed")]
    return joined.select("batch_id", "n_docs", *counts)


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per queue batch with documents: n_docs, n_responses, n_items_ok and n_items_failed."""
    return reconcile(batch_documents(read_queue(spark, source_dir)), read_responses(spark, source_dir))


def tweet_export_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same counts per request of the post export, whose documents are numbered without gaps."""
    documents = tweet_documents(spark, source_dir)
    return reconcile(batch_documents(documents), read_responses(spark, source_dir, "tweet_bulk_responses"))


def item_outcomes(log: DataFrame) -> DataFrame:
    """(batch_id, item_pos, delivered, max_status) over every item of the status-200 responses."""
    ok_log = R.with_parsed_body(log.where(F.col("status") == 200))
    items = ok_log.select("batch_id", F.posexplode(R.items_of("body")).alias("item_pos", "item"))
    status = R.item_status(R.item_action(F.col("item"))[1])
    return (
        items.select("batch_id", F.col("item_pos").cast("int").alias("item_pos"), status.alias("status"))
        .groupBy("batch_id", "item_pos")
        .agg(
            F.max(F.coalesce(F.col("status").isin(200, 201), F.lit(False)).cast("int")).alias("delivered"),
            F.max("status").alias("max_status"),
        )
    )


def resend_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued documents the server never confirmed: id, batch_id, reason, status.

    reason is never_sent (no response to the batch), bad_response (no status-200
    response) or item_failed, with the largest status seen at its position.
    """
    docs = queued_documents(read_queue(spark, source_dir))
    log = read_responses(spark, source_dir)
    per_batch = log.groupBy("batch_id").agg(F.max(F.col("status").eqNullSafe(200).cast("int")).alias("_any_200"))
    outcomes = item_outcomes(log)
    joined = docs.join(per_batch, "batch_id", "left").join(outcomes, ["batch_id", "item_pos"], "left")
    pending = joined.where(F.coalesce(F.col("delivered"), F.lit(0)) == 0)
    reason = (
        F.when(F.col("_any_200").isNull(), F.lit("never_sent"))
        .when(F.col("_any_200") == 0, F.lit("bad_response"))
        .otherwise(F.lit("item_failed"))
    )
    return pending.select(
        "id",
        "batch_id",
        reason.alias("reason"),
        F.when(F.col("_any_200") == 1, F.col("max_status")).cast("int").alias("status"),
    )


def failed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each failed item with the queued document it stands for (id null when none)."""
    docs = queued_documents(read_queue(spark, source_dir))
    failed = R.item_errors(R.failed_items(R.classify_responses(read_responses(spark, source_dir))))
    joined = failed.join(docs, ["batch_id", "item_pos"], "left")
    return joined.select("batch_id", "sent_at", "item_pos", "status", "error_type", "id")



# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the reconciliation jobs return; the tests compare each job with it.

_QUEUE_BATCHES_CTE = """
docs AS (
    SELECT id, CAST((id - 1) // 1000 AS BIGINT) AS batch_id,
           CAST(row_number() OVER (PARTITION BY (id - 1) // 1000 ORDER BY id) - 1 AS INTEGER) AS item_pos
    FROM doc_queue WHERE jsn IS NOT NULL
),
batches AS (SELECT batch_id, count(*) AS n_docs FROM docs GROUP BY batch_id)"""

_LOG_ITEMS_CTE = """
log_items AS (
    SELECT batch_id, item_pos,
           TRY_CAST(coalesce(item -> 'create', item -> 'index', item -> 'update', item -> 'delete') ->> 'status'
                    AS INTEGER) AS status
    FROM (
        SELECT batch_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_pos, unnest(arr) AS item
        FROM (SELECT batch_id, json_extract(content, '$.items[*]') AS arr FROM bulk_responses WHERE status = 200)
    )
)"""

EXPORT_RESUME_SQL = (
    "WITH"
    + _QUEUE_BATCHES_CTE
    + ","
    + CLASSIFIED_RESPONSES_CTE
    + """,
per_batch AS (
    SELECT batch_id, max(CASE WHEN class = 'ok' THEN 1 ELSE 0 END) AS delivered,
           max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS any_200
    FROM classified GROUP BY batch_id
)
SELECT b.batch_id, b.n_docs,
       CASE WHEN p.batch_id IS NULL THEN 'never_sent' WHEN p.any_200 = 1 THEN 'item_errors' ELSE 'bad_response' END
           AS reason
FROM batches b LEFT JOIN per_batch p ON p.batch_id = b.batch_id
WHERE coalesce(p.delivered, 0) = 0
"""
)

DELIVERY_RECONCILIATION_SQL = (
    "WITH"
    + _QUEUE_BATCHES_CTE
    + ","
    + _LOG_ITEMS_CTE
    + """,
responses AS (SELECT batch_id, count(*) AS n_responses FROM bulk_responses GROUP BY batch_id),
item_counts AS (
    SELECT batch_id, count(*) FILTER (WHERE status IN (200, 201)) AS n_ok,
           count(*) FILTER (WHERE status NOT IN (200, 201)) AS n_failed
    FROM log_items GROUP BY batch_id
)
SELECT b.batch_id, b.n_docs, coalesce(r.n_responses, 0) AS n_responses, coalesce(i.n_ok, 0) AS n_items_ok,
       coalesce(i.n_failed, 0) AS n_items_failed
FROM batches b
LEFT JOIN responses r ON r.batch_id = b.batch_id
LEFT JOIN item_counts i ON i.batch_id = b.batch_id
"""
)

RESEND_DOCUMENTS_SQL = (
    "WITH"
    + _QUEUE_BATCHES_CTE
    + ","
    + _LOG_ITEMS_CTE
    + """,
outcomes AS (
    SELECT batch_id, item_pos, max(CASE WHEN status IN (200, 201) THEN 1 ELSE 0 END) AS delivered,
           max(status) AS max_status
    FROM log_items GROUP BY batch_id, item_pos
),
answered AS (
    SELECT batch_id, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS any_200 FROM bulk_responses GROUP BY batch_id
)
SELECT d.id, d.batch_id,
       CASE WHEN a.batch_id IS NULL THEN 'never_sent' WHEN a.any_200 = 0 THEN 'bad_response' ELSE 'item_failed' END
           AS reason,
       CASE WHEN a.any_200 = 1 THEN o.max_status END AS status
FROM docs d
LEFT JOIN answered a ON a.batch_id = d.batch_id
LEFT JOIN outcomes o ON o.batch_id = d.batch_id AND o.item_pos = d.item_pos
WHERE coalesce(o.delivered, 0) = 0
"""
)

FAILED_DOCUMENTS_SQL = (
    "WITH"
    + FAILED_ITEMS_CTE
    + ","
    + _QUEUE_BATCHES_CTE
    + """
SELECT f.batch_id, f.sent_at, f.item_pos, f.status, f.error_value ->> 'type' AS error_type, d.id
FROM failed f LEFT JOIN docs d ON d.batch_id = f.batch_id AND d.item_pos = f.item_pos
"""
)
