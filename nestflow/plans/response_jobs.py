"""Jobs over the log of bulk responses (``bulk_responses``).

The log holds one row per response: batch_id, sent_at, status and content.
Every job parses the status-200 bodies once and works on the parsed variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import responses as R
from nestflow.session import table_path
from nestflow.sources.tables import read_responses, refresh_table

FAILED_ITEM_COLUMNS = ["batch_id", "sent_at", "item_pos", "action", "status", "error"]
REJECT_TABLE = "bulk_item_errors"


def classified_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.classify_responses(read_responses(spark, source_dir))


def classify_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """batch_id, sent_at, status and class of every logged response."""
    return classified_log(spark, source_dir).select("batch_id", "sent_at", "status", "class")


def failed_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed items of the responses with item errors, read under any action key."""
    return R.failed_items(classified_log(spark, source_dir)).select(*FAILED_ITEM_COLUMNS)


def failed_items_reference_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed items read under the ``index`` key only, as the original reports did."""
    return R.failed_items(classified_log(spark, source_dir), action_mode="index").select(*FAILED_ITEM_COLUMNS)


def item_error_rows(classified: DataFrame) -> DataFrame:
    errors = R.item_errors(R.failed_items(classified))
    return errors.select("batch_id", "sent_at", "item_pos", "status", "error_type", "error_reason")


def item_errors(spark: SparkSession, source_dir: str, reject_path: str | None = None) -> DataFrame:
    """Write every failed item's error type and reason to the reject table and return it.

    Item errors never fail the job; the reject table is replaced on every run.
    """
    rows = item_error_rows(classified_log(spark, source_dir))
    return refresh_table(rows, reject_path or table_path(spark, REJECT_TABLE, source_dir))


def first_bad_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest bad response (smallest batch_id, then sent_at), or no row."""
    return R.first_bad_response(classified_log(spark, source_dir))


def response_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Always three rows: class, n_responses, n_batches, n_failed_items.

    Failed items are counted inside each response's items array with a
    higher-order filter, so the whole summary is one aggregation without an
    explode or a join.
    """
    c = classified_log(spark, source_dir)
    n_failed, _, _ = R.item_counts("body")
    c = c.withColumn("_failed", F.when(F.col("class") == "item_errors", n_failed).otherwise(F.lit(0)))
    aggs = []
    for cls in R.CLASSES:
        is_cls = F.col("class") == cls
        aggs += [
            F.count(F.when(is_cls, F.lit(1))).alias(f"{cls}_responses"),
            F.count_distinct(F.when(is_cls, F.col("batch_id"))).alias(f"{cls}_batches"),
            F.coalesce(F.sum(F.when(is_cls, F.col("_failed"))), F.lit(0)).cast("bigint").alias(f"{cls}_failed"),
        ]
    wide = c.agg(*aggs)
    stacked = ", ".join(f"'{cls}', {cls}_responses, {cls}_batches, {cls}_failed" for cls in R.CLASSES)
    return wide.selectExpr(
        f"stack({len(R.CLASSES)}, {stacked}) as (class, n_responses, n_batches, n_failed_items)"
    )


def bulk_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed items per (action, status, error_type): n_items and n_batches."""
    errors = R.item_errors(R.failed_items(classified_log(spark, source_dir)))
    return errors.groupBy("action", "status", "error_type").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("batch_id").alias("n_batches")
    )


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches accepted (status 200) at least twice, with first and last acceptance time."""
    log = read_responses(spark, source_dir)
    delivered = log.where(F.col("status") == 200)
    per_batch = delivered.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return per_batch.where(F.col("n_deliveries") >= 2)


def already_delivered_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, the failed items refused as conflicts (status 409)."""
    failed = R.failed_items(classified_log(spark, source_dir))
    return failed.where(F.col("status") == 409).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_conflicts"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the response jobs return; the tests compare each job with it.  Bodies
# are read only for status 200; an item is read under the first of create,
# index, update and delete that it holds.

CLASSIFIED_RESPONSES_CTE = """
classified AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_response'
                WHEN CAST(json_extract(CASE WHEN status = 200 THEN content END, '$.errors') AS VARCHAR) = 'true'
                    THEN 'item_errors'
                ELSE 'ok' END AS class
    FROM bulk_responses
)"""

FAILED_ITEMS_CTE = CLASSIFIED_RESPONSES_CTE + """,
items AS (
    SELECT batch_id, sent_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_pos, unnest(arr) AS item
    FROM (SELECT batch_id, sent_at, json_extract(content, '$.items[*]') AS arr
          FROM classified WHERE class = 'item_errors')
),
acted AS (
    SELECT batch_id, sent_at, item_pos,
           CASE WHEN (item -> 'create') IS NOT NULL THEN 'create'
                WHEN (item -> 'index') IS NOT NULL THEN 'index'
                WHEN (item -> 'update') IS NOT NULL THEN 'update'
                WHEN (item -> 'delete') IS NOT NULL THEN 'delete' END AS action,
           coalesce(item -> 'create', item -> 'index', item -> 'update', item -> 'delete') AS obj
    FROM items
),
failed AS (
    SELECT batch_id, sent_at, item_pos, action, TRY_CAST(obj ->> 'status' AS INTEGER) AS status,
           obj -> 'error' AS error_value
    FROM acted
    WHERE TRY_CAST(obj ->> 'status' AS INTEGER) IS DISTINCT FROM 201 AND TRY_CAST(obj ->> 'status' AS INTEGER) IS NOT NULL
)"""

CLASSIFY_RESPONSES_SQL = "WITH" + CLASSIFIED_RESPONSES_CTE + """
SELECT batch_id, sent_at, status, class FROM classified
"""

ITEM_ERRORS_SQL = "WITH" + FAILED_ITEMS_CTE + """
SELECT batch_id, sent_at, item_pos, status, error_value ->> 'type' AS error_type, error_value ->> 'reason' AS error_reason
FROM failed
"""

FIRST_BAD_RESPONSE_SQL = "WITH" + CLASSIFIED_RESPONSES_CTE + """
SELECT batch_id, sent_at, status, content FROM classified WHERE class = 'bad_response'
ORDER BY batch_id, sent_at LIMIT 1
"""

RESPONSE_CLASS_COUNTS_SQL = "WITH" + FAILED_ITEMS_CTE + """
SELECT c.class, count(r.batch_id) AS n_responses, count(DISTINCT r.batch_id) AS n_batches,
       CASE WHEN c.class = 'item_errors' THEN (SELECT count(*) FROM failed) ELSE 0 END AS n_failed_items
FROM (VALUES ('ok'), ('item_errors'), ('bad_response')) AS c(class)
LEFT JOIN classified r ON r.class = c.class
GROUP BY c.class
"""

BULK_ERROR_SUMMARY_SQL = "WITH" + FAILED_ITEMS_CTE + """
SELECT action, status, error_value ->> 'type' AS error_type, count(*) AS n_items, count(DISTINCT batch_id) AS n_batches
FROM failed
GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT batch_id, count(*) AS n_deliveries, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM bulk_responses WHERE status = 200 GROUP BY batch_id HAVING count(*) >= 2
"""

ALREADY_DELIVERED_ITEMS_SQL = "WITH" + FAILED_ITEMS_CTE + """
SELECT batch_id, count(*) AS n_conflicts FROM failed WHERE status = 409 GROUP BY batch_id
"""
