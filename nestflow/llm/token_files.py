"""Token ids in Parquet files that can be read in part.

Documents are written in ascending id order, one list of ids per row, beside their id, length and
place.  The ids are dictionary-encoded (a vocabulary fits one dictionary page) and integers without a
dictionary are delta-encoded; row groups and pages have set sizes, and Spark's writer adds page
indexes.  So a reader can fetch lengths without touching ids, or the ids of a few documents without
reading the others.

Texts reach Python in batches of at most BATCH_ROWS, since each row holds a whole text and both sides
keep a copy of the batch.

Defined cases: a null or empty text has just the end id; a null document id comes first; rows that
share an id are all written, one after the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tokens import encode_all, tokenizer_json
from nestflow.session import scratch_path

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
BATCH_IDS = 4 << 20
BATCH_ROWS = 1_000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Lower the session's Arrow batches to BATCH_ROWS until the block ends."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    rows = int(before)
    spark.conf.set(setting, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write a new folder of token files with the columns id, part, place, n_tokens and ids.

    ``part`` numbers the files in id order and ``place`` counts the ids before a document in its file.
    """
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0

        def rows(batch: pa.RecordBatch, start: int, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal place
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(lengths)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            own = batch.slice(start, len(ids))
            columns = [own.column(0), own.column(1), pa.array(place + ends - lengths), pa.array(lengths), lists]
            place += int(ends[-1])
            return pa.RecordBatch.from_arrays(columns, names=["id", "part", "place", "n_tokens", "ids"])

        for batch in batches:
            start, held, size = 0, [], 0
            for ids in encode_all(batch.column(2).to_pylist(), json.value, end_id):
                held.append(ids)
                size += len(ids) // 4
                if size >= BATCH_IDS:
                    yield rows(batch, start, held)
                    start, held, size = start + len(held), [], 0
            if held:
                yield rows(batch, start, held)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    encoded = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .select("id", F.spark_partition_id().alias("part"), "text")
        .mapInArrow(encode, f"id {kind}, part int, place bigint, n_tokens bigint, ids array<int>")
    )
    options = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES, "parquet.writer.version": "PARQUET_2_0"}
    with small_batches(docs.sparkSession):
        encoded.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``, the number of ids in all documents before."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total")).collect()  # one row for each file
    starts = np.cumsum([0] + [row["total"] for row in sorted(totals)]).tolist()
    before = {row["part"]: starts[i] for i, row in enumerate(sorted(totals))}
    offsets = spark.createDataFrame(list(before.items()), "part int, before bigint")
    return files.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("place")).drop("before")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_pylist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return F.arrow_udf(crc, "long")(ids)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of all documents and describe each document as the files have it."""
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    files = read_token_files(spark, path)
    return files.select(F.col("id").alias("doc_id"), "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
