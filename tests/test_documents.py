"""Post and account documents checked against the plain-Python builders."""

from __future__ import annotations

import json
import os
from collections import Counter
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from nestflow.operators.nesting import embed_parent
from plain_builders import build_documents, canonical


def _spark_docs(df) -> Counter:
    return Counter((r["tweet_id"], canonical(json.loads(r["jsn"]))) for r in df.select("tweet_id", "jsn").collect())


def _expected(folder: str, any_root_parent: bool = False) -> Counter:
    return Counter((tid, canonical(doc)) for tid, doc in build_documents(folder, any_root_parent))


def _check_numbering(df) -> None:
    pairs = sorted((r["id"], r["tweet_id"]) for r in df.select("id", "tweet_id").collect())
    assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
    tweet_ids = [p[1].encode("utf-8") for p in pairs]
    assert tweet_ids == sorted(tweet_ids)


def test_posts_without_a_parent_are_not_shuffled(spark):
    posts = spark.createDataFrame([("a", None), ("b", "a"), ("c", "x")], "tweet_id string, parent_id string")
    parents = spark.createDataFrame([("a", "first"), ("a", "second")], "id string, root string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = embed_parent(posts, parents, "parent_id", "id", "root", "parent")
        alone, children = joined._jdf.queryExecution().executedPlan().toString().split("\n+- ", 1)
        assert alone.startswith("Union") and "Exchange" not in alone and "Exchange" in children
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, joined.collect()), key=str) == [("a", None, None), ("b", "a", "first"), ("b", "a", "second"), ("c", "x", None)]
