"""Numbering, paging and packing documents into bulk request batches.

* :func:`dense_ids` numbers rows 1..N without gaps in key order, in parallel;
* :func:`id_bounds` and :func:`keyset_page` read the id range and one page;
* :func:`bulk_records` turns documents into Bulk API records;
* :func:`bulk_batches` packs records into one payload per id range;
* :func:`batch_manifest` describes the id range of every batch.

A batch is a group of at most ``batch_size`` ids, so no aggregation here ever
holds more than one request's worth of documents in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions.bulk import bulk_record
from nestflow.session import scratch_path


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")


def _numbered(rows: DataFrame, order_col: str, id_col: str, num_partitions: int, path: str) -> DataFrame:
    """Write ``rows``, which have a unique ``_row``, in order to ``path`` and number them as read back."""
    key = F.col(order_col).asc_nulls_first()
    # monotonically_increasing_id is (partition index << 33) + row index in the partition.
    (
        rows.repartitionByRange(num_partitions, key, F.col("_row"))
        .sortWithinPartitions(key, F.col("_row"))
        .withColumn("_place", F.monotonically_increasing_id())
        .write.option("compression", "zstd")
        .parquet(path)
    )
    part = F.shiftright("_place", 33)
    placed = rows.sparkSession.read.parquet(path).withColumn("_part", part)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    place = F.col("_place") - F.shiftleft("_part", 33)
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(id_col, (F.col("_offset") + place + 1).cast("bigint"))
    return numbered.drop("_part", "_place", "_offset")


def dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str = "id",
    num_partitions: int | None = None,
    rows_per_partition: int = 1_000_000,
    materialize: bool = True,
    scratch: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering every row 1..N, ascending by ``order_col`` (nulls first).

    Rows with equal ``order_col`` get consecutive numbers in an unspecified
    order.  The numbering runs in parallel and is a deterministic function of
    one fixed copy of the input, so a retried task recomputes the same numbers:

    1. the input is written once, each row with its place in that copy.  With
       ``materialize`` false (``df`` is a plain scan of few columns) the input
       itself is the fixed copy;
    2. only keys and places are put in order: Spark's range partitioner splits
       them into partitions of about ``rows_per_partition`` such pairs, sorted
       within each partition.  The place lets a key held by a third of all
       rows, or a block of exact copies, span many partitions;
    3. the ordered pairs are written, which fixes their order, and a pair's
       number is its place in its partition plus the rows in earlier partitions
       (one small row per partition, broadcast);
    4. the numbers are joined to the rows by place, a key without hot values.

    No window or sort runs over the whole table, so nothing funnels through
    one task, and there is no cap on the number of partitions.  The copies lie in
    ``scratch``, by default a new folder under the checkpoint folder; the result
    reads them.
    """
    spark = df.sparkSession
    scratch = scratch or scratch_path(spark, "numbering")
    df = df.withColumn("_row", F.monotonically_increasing_id())
    if materialize:
        df.write.option("compression", "zstd").parquet(f"{scratch}/rows")
        df = spark.read.parquet(f"{scratch}/rows")
    if num_partitions is None:
        default = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(default, -(-df.count() // rows_per_partition))
    keys = df.select(order_col, "_row") if materialize else df
    numbers = _numbered(keys, order_col, id_col, num_partitions, f"{scratch}/numbers")
    return (df.join(numbers.select("_row", id_col), "_row") if materialize else numbers).drop("_row")


def id_bounds(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row: min_id, max_id and n_rows (null bounds and 0 rows for an empty table)."""
    return df.agg(
        F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id"), F.count(F.lit(1)).alias("n_rows")
    )


def keyset_page(df: DataFrame, id_col: str, start: int | Column, count: int) -> DataFrame:
    """The ``count`` rows with the smallest ids at or above ``start``, ascending.

    Plans as a pushed-down filter and a top-k, so no full sort happens.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return df.where(F.col(id_col) >= start_col).orderBy(id_col).limit(count)


def bulk_records(df: DataFrame, doc_col: str, index: str, id_action_col: str | None = None) -> DataFrame:
    """Add ``record``: action line, document line; rows with a null document drop out."""
    return df.withColumn("record", bulk_record(doc_col, index, id_action_col)).where(F.col("record").isNotNull())


def bulk_batches(
    df: DataFrame,
    id_col: str,
    doc_col: str,
    index: str,
    batch_size: int = 1000,
    first_id: int | Column | None = None,
    id_action_col: str | None = None,
) -> DataFrame:
    """Pack documents into one NDJSON payload per range of ``batch_size`` ids.

    batch_id = (id - first_id) div batch_size, where ``first_id`` defaults to the
    smallest id of ``df`` (found by a one-row aggregation).  Gaps in the ids never
    move a document into another batch, and null documents are skipped; a batch
    of null documents only gives no row.  Each row holds batch_id, n_docs,
    first_id, last_id and payload, the records concatenated in ascending id.
    """
    _check_batch_size(batch_size)
    wanted = [id_col, doc_col] + ([id_action_col] if id_action_col and id_action_col != id_col else [])
    records = bulk_records(df.select(*wanted), doc_col, index, id_action_col)
    if first_id is None:
        # A scalar subquery: Spark computes the smallest id once and inlines it.
        base_col = df.agg(F.min(id_col)).scalar()
    else:
        base_col = first_id if isinstance(first_id, Column) else F.lit(first_id)
    batched = records.withColumn("batch_id", F.call_function("div", F.col(id_col) - base_col, F.lit(batch_size)))
    return batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
        F.expr(f"listagg(record, '') WITHIN GROUP (ORDER BY `{id_col}`)").alias("payload"),
    )


def bulk_batches_by_bytes(
    df: DataFrame,
    id_col: str,
    doc_col: str,
    index: str,
    max_bytes: int,
    batch_size: int = 1000,
    first_id: int | Column | None = None,
) -> DataFrame:
    """Bulk requests of at most ``batch_size`` ids and, where possible, ``max_bytes`` bytes.

    The ids are first cut into ranges of ``batch_size`` exactly as in
    :func:`bulk_batches`.  Each range is then split greedily in ascending id:
    a record starts a new part when adding it would take the part above
    ``max_bytes`` (UTF-8 bytes of action and document lines).  A record larger
    than ``max_bytes`` on its own forms a part by itself, flagged by
    ``over_limit``.  Each range is one aggregation group of at most
    ``batch_size`` records, the same data one request of :func:`bulk_batches`
    holds, and the split is a fold over that group's sorted records, so it
    adds no shuffle.  Rows: batch_id, part (from 0), n_docs, first_id,
    last_id, n_bytes, over_limit and payload.
    """
    _check_batch_size(batch_size)
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be at least 1, got {max_bytes}")
    records = bulk_records(df.select(id_col, doc_col), doc_col, index)
    if first_id is None:
        base_col = df.agg(F.min(id_col)).scalar()
    else:
        base_col = first_id if isinstance(first_id, Column) else F.lit(first_id)
    record = F.struct(
        F.col(id_col).alias("id"), F.octet_length("record").cast("bigint").alias("size"), F.col("record").alias("text")
    )
    grouped = records.select(
        F.call_function("div", F.col(id_col) - base_col, F.lit(batch_size)).alias("batch_id"), record.alias("r")
    ).groupBy("batch_id").agg(F.array_sort(F.collect_list("r")).alias("rs"))

    limit = F.lit(max_bytes).cast("bigint")

    def step(acc: Column, r: Column) -> Column:
        starts_new = (acc["used"] > 0) & (acc["used"] + r["size"] > limit)
        return F.struct(
            (acc["seen"] + 1).alias("seen"),
            F.when(starts_new, r["size"]).otherwise(acc["used"] + r["size"]).alias("used"),
            F.when(starts_new, F.array_append(acc["starts"], acc["seen"] + 1)).otherwise(acc["starts"]).alias("starts"),
        )

    # Places of the records that start a part, from 1.
    start = F.struct(F.lit(0).alias("seen"), F.lit(0).cast("bigint").alias("used"), F.array(F.lit(1)).alias("starts"))
    folded = grouped.select("batch_id", "rs", F.aggregate("rs", start, step, lambda acc: acc["starts"]).alias("starts"))
    parts = folded.select("batch_id", "rs", "starts", F.posexplode("starts").alias("part", "start"))
    end = F.coalesce(F.get("starts", F.col("part") + 1), F.size("rs") + 1)
    members = parts.select("batch_id", "part", F.slice("rs", F.col("start"), end - F.col("start")).alias("members"))
    n_bytes = F.aggregate("members", F.lit(0).cast("bigint"), lambda total, r: total + r["size"])
    return members.select(
        "batch_id",
        "part",
        F.size("members").cast("bigint").alias("n_docs"),
        F.element_at("members", 1)["id"].alias("first_id"),
        F.element_at("members", -1)["id"].alias("last_id"),
        n_bytes.alias("n_bytes"),
        (n_bytes > limit).alias("over_limit"),
        F.array_join(F.col("members.text"), "").alias("payload"),
    )


def batch_manifest(df: DataFrame, id_col: str = "id", batch_size: int = 1000) -> DataFrame:
    """One row per non-empty batch: batch_id, range_start, range_end, max_id, n_rows.

    ``range_end`` is the smaller of range_start + batch_size - 1 and the largest
    id, so the last batch ends at the last id.  Null documents count as rows.
    """
    _check_batch_size(batch_size)
    # Scalar subqueries over the same table; Spark merges them into one aggregation.
    lowest = df.agg(F.min(id_col)).scalar()
    highest = df.agg(F.max(id_col)).scalar()
    per_batch = (
        df.select(F.call_function("div", F.col(id_col) - lowest, F.lit(batch_size)).alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_min", lowest)
        .withColumn("max_id", highest)
    )
    start = F.col("_min") + F.col("batch_id") * F.lit(batch_size)
    return per_batch.select(
        "batch_id",
        start.alias("range_start"),
        F.least(start + F.lit(batch_size - 1), F.col("max_id")).alias("range_end"),
        "max_id",
        "n_rows",
    )
