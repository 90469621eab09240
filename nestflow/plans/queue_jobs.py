"""Jobs over an export queue: any table with an integer ``id`` and a JSON text ``jsn``.

The queue's documents are copied byte for byte into bulk records; nothing is
re-encoded.  Batches cover disjoint id ranges of ``batch_size`` ids counted
from the smallest id, so gaps in the ids never move a document into another
batch and each batch groups at most ``batch_size`` documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.field_types import json_field_types
from nestflow.functions.validate import is_valid_json
from nestflow.operators import batching as B
from nestflow.session import table_path
from nestflow.sources.tables import read_queue, refresh_table

EXPORT_INDEX = "tweets_raw"
BATCH_SIZE = 1000
QUARANTINE_TABLE = "queue_quarantine"
PAGE_SIZE = 1000


def queue_bulk_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bulk request per range of 1,000 queue ids: batch_id, n_docs, first_id, last_id, payload."""
    queue = read_queue(spark, source_dir)
    return B.bulk_batches(queue, "id", "jsn", EXPORT_INDEX, BATCH_SIZE)


# A tight request body limit, such as a proxy in front of the search server
# might impose: 100 KiB.
REQUEST_MAX_BYTES = 100 * 1024


def bulk_batches_by_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue requests of at most 1,000 ids and 100 KiB: batch_id, part, n_docs, first_id, last_id, n_bytes, over_limit, payload."""
    queue = read_queue(spark, source_dir)
    return B.bulk_batches_by_bytes(queue, "id", "jsn", EXPORT_INDEX, REQUEST_MAX_BYTES, BATCH_SIZE)


def batch_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per queue batch: batch_id, range_start, range_end, max_id, n_rows."""
    return B.batch_manifest(read_queue(spark, source_dir), "id", BATCH_SIZE)


def bulk_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """(id, record) for every queued document that is not null."""
    queue = read_queue(spark, source_dir)
    return B.bulk_records(queue.select("id", "jsn"), "jsn", EXPORT_INDEX).select("id", "record")


def id_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """min_id, max_id and n_rows of the queue."""
    return B.id_bounds(read_queue(spark, source_dir), "id")


def keyset_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """The page of 1,000 queue rows starting at the middle of the id range.

    The start is a scalar subquery over the id bounds, so the page is one query:
    a filter and a top-k.
    """
    queue = read_queue(spark, source_dir)
    start = queue.agg(F.call_function("div", F.min("id") + F.max("id"), F.lit(2))).scalar()
    return B.keyset_page(queue.select("id", "jsn"), "id", start, PAGE_SIZE)


def invalid_documents(queue: DataFrame) -> DataFrame:
    """(id, problem) of non-null documents that are not one JSON value, or span lines."""
    docs = queue.where(F.col("jsn").isNotNull()).select("id", "jsn")
    problem = (
        F.when(~is_valid_json("jsn"), F.lit("not_json"))
        .when(F.col("jsn").contains("\n") | F.col("jsn").contains("\r"), F.lit("multi_line"))
    )
    return docs.select("id", problem.alias("problem")).where(F.col("problem").isNotNull())


def invalid_queue_documents(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the queue documents that would break a bulk request to a quarantine table."""
    bad = invalid_documents(read_queue(spark, source_dir))
    return refresh_table(bad, quarantine_path or table_path(spark, QUARANTINE_TABLE, source_dir))


def queue_field_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field paths of the queued documents with the JSON types found there: path, type, n_docs.

    A path with several types would be refused by the index mapping, so they are worth seeing before an export.
    """
    fields = read_queue(spark, source_dir).select(F.explode(json_field_types("jsn")).alias("field"))
    return fields.groupBy("field.path", "field.type").agg(F.count(F.lit(1)).alias("n_docs"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the queue jobs return; the tests compare each job with it.

ID_BOUNDS_SQL = "SELECT min(id) AS min_id, max(id) AS max_id, count(*) AS n_rows FROM doc_queue"

BULK_RECORDS_SQL = """
SELECT id, '{ "create": { "_index": "tweets_raw" } }' || chr(10) || jsn || chr(10) AS record
FROM doc_queue
WHERE jsn IS NOT NULL
"""

QUEUE_BULK_BATCHES_SQL = """
WITH bounds AS (SELECT min(id) AS m FROM doc_queue),
records AS (
    SELECT CAST((q.id - bounds.m) // 1000 AS BIGINT) AS batch_id, q.id,
           '{ "create": { "_index": "tweets_raw" } }' || chr(10) || q.jsn || chr(10) AS record
    FROM doc_queue q, bounds
    WHERE q.jsn IS NOT NULL
)
SELECT batch_id, count(*) AS n_docs, min(id) AS first_id, max(id) AS last_id,
       string_agg(record, '' ORDER BY id) AS payload
FROM records
GROUP BY batch_id
"""

BATCH_MANIFEST_SQL = """
WITH bounds AS (SELECT min(id) AS m, max(id) AS mx FROM doc_queue),
numbered AS (SELECT CAST((q.id - bounds.m) // 1000 AS BIGINT) AS batch_id, bounds.m, bounds.mx FROM doc_queue q, bounds)
SELECT batch_id, m + 1000 * batch_id AS range_start, least(m + 1000 * batch_id + 999, mx) AS range_end,
       mx AS max_id, count(*) AS n_rows
FROM numbered
GROUP BY batch_id, m, mx
"""

KEYSET_PAGE_SQL = """
SELECT id, jsn
FROM doc_queue
WHERE id >= (SELECT (min(id) + max(id)) // 2 FROM doc_queue)
ORDER BY id
LIMIT 1000
"""
