"""Numbering, bulk records and batches, on built inputs and on the tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from nestflow.operators import batching as B

ACTION = '{ "create": { "_index": "tweets_raw" } }'


def _numbered(df) -> list[tuple]:
    return sorted((r["id"], r["key"]) for r in df.select("id", "key").collect())


def test_dense_ids_with_a_hot_key_and_nulls(spark):
    # A third of the rows share one key; a few keys are null.
    keys = ["hot"] * 400 + [f"k{i:04d}" for i in range(790)] + [None] * 10
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = _numbered(B.dense_ids(df, "key", num_partitions=16))
    assert [i for i, _ in got] == list(range(1, len(keys) + 1))
    ordered = [k for _, k in got]
    assert ordered[:10] == [None] * 10
    assert ordered[10:] == sorted(k for k in keys if k is not None)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = [f"{i % 97:03d}" for i in range(3000)]
    a = spark.createDataFrame([(k,) for k in keys], "key string").repartition(3)
    b = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(11)

    def per_key(df):
        numbered = _numbered(df)
        return {k: sorted(i for i, kk in numbered if kk == k) for k in set(keys)}

    assert per_key(B.dense_ids(a, "key", num_partitions=5)) == per_key(B.dense_ids(b, "key", num_partitions=9))


def test_bulk_batches_follow_id_ranges(spark):
    # Ids with gaps and a null document.
    docs = [(1, '{"a":1}'), (2, None), (999, '{"b":2}'), (1000, '{"c":3}'), (1001, '{"d":4}'), (2500, '{"e":5}')]
    df = spark.createDataFrame(docs, "id bigint, jsn string")
    got = {r["batch_id"]: r for r in B.bulk_batches(df, "id", "jsn", "tweets_raw", 1000).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0]["n_docs"] == 3 and got[0]["first_id"] == 1 and got[0]["last_id"] == 1000
    assert got[0]["payload"] == "".join(f"{ACTION}\n{d}\n" for d in ['{"a":1}', '{"b":2}', '{"c":3}'])
    assert got[1]["n_docs"] == 1 and got[1]["first_id"] == 1001 and got[1]["last_id"] == 1001
    assert got[2]["n_docs"] == 1 and got[2]["first_id"] == 2500 and got[2]["last_id"] == 2500


def test_batch_of_null_documents_gives_no_row(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (5000, None)], "id bigint, jsn string")
    assert [r["batch_id"] for r in B.bulk_batches(df, "id", "jsn", "tweets_raw", 1000).collect()] == [0]


def test_batch_size_below_one_is_refused(spark):
    df = spark.createDataFrame([(1, "{}")], "id bigint, jsn string")
    with pytest.raises(ValueError):
        B.bulk_batches(df, "id", "jsn", "tweets_raw", 0)
    with pytest.raises(ValueError):
        B.batch_manifest(df, "id", 0)


def test_index_name_is_escaped(spark):
    df = spark.createDataFrame([(1, "{}")], "id bigint, jsn string")
    record = B.bulk_records(df, "jsn", 'we"ird\\name').first()["record"]
    action = record.split("\n")[0]
    assert json.loads(action) == {"create": {"_index": 'we"ird\\name'}}


def test_empty_input_gives_no_batches(spark):
    df = spark.createDataFrame([], "id bigint, jsn string")
    assert B.bulk_batches(df, "id", "jsn", "tweets_raw").count() == 0
    assert B.batch_manifest(df, "id").count() == 0
    bounds = B.id_bounds(df).first()
    assert (bounds["min_id"], bounds["max_id"], bounds["n_rows"]) == (None, None, 0)


def _payload_docs(payload: str, with_ids: bool):
    lines = payload.split("\n")
    assert lines[-1] == ""
    lines = lines[:-1]
    actions, docs = lines[0::2], lines[1::2]
    for a in actions:
        if with_ids:
            parsed = json.loads(a)
            assert set(parsed) == {"create"} and parsed["create"]["_index"] == "tweets_raw"
        else:
            assert a == ACTION
    return actions, docs


def test_keyset_page_plans_a_top_k(spark):
    df = spark.range(0, 100000).withColumnRenamed("id", "id")
    page = B.keyset_page(df, "id", 500, 10)
    assert [r["id"] for r in page.collect()] == list(range(500, 510))
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_dense_ids_use_no_row_window(spark):
    """Rows are placed by the range partitioner; only per-partition counts are ordered globally."""
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("key"))
    numbered = B.dense_ids(df, "key", num_partitions=4)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan
    assert sorted(r["id"] for r in numbered.collect()) == list(range(1, 5001))
