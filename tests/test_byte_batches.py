"""Byte-bounded bulk requests checked against a plain greedy packer."""

from __future__ import annotations

import pytest

from nestflow.operators import batching as B
from plain_builders import rows

ACTION = '{ "create": { "_index": "tweets_raw" } }'


def greedy_parts(docs: list[tuple[int, str]], max_bytes: int, batch_size: int = 1000) -> dict:
    """(batch_id, part) -> (n_docs, first_id, last_id, n_bytes, payload), packed one record at a time."""
    docs = sorted((i, d) for i, d in docs if d is not None)
    if not docs:
        return {}
    base = docs[0][0]
    out, current = {}, {}
    for i, d in docs:
        b = (i - base) // batch_size
        record = f"{ACTION}\n{d}\n"
        size = len(record.encode("utf-8"))
        state = current.get(b)
        if state is None or (state["used"] > 0 and state["used"] + size > max_bytes):
            part = 0 if state is None else state["part"] + 1
            state = current[b] = {"part": part, "used": 0}
            out[(b, part)] = [0, i, i, 0, ""]
        state["used"] += size
        entry = out[(b, state["part"])]
        entry[0] += 1
        entry[2] = i
        entry[3] += size
        entry[4] += record
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("max_bytes", [1, 700, 20_000, 10**9])
def test_parts_match_greedy_packing(spark, sf01, max_bytes):
    queue = rows(sf01, "doc_queue")
    expected = greedy_parts([(r["id"], r["jsn"]) for r in queue], max_bytes)
    df = spark.read.parquet(f"{sf01}/doc_queue.parquet")
    got = {
        (r["batch_id"], r["part"]): (r["n_docs"], r["first_id"], r["last_id"], r["n_bytes"], r["payload"])
        for r in B.bulk_batches_by_bytes(df, "id", "jsn", "tweets_raw", max_bytes).collect()
    }
    assert got == expected
    for (n_docs, _, _, n_bytes, _) in got.values():
        assert n_bytes <= max_bytes or n_docs == 1


def test_over_limit_flag(spark):
    # A made-up queue: one document far larger than the limit between two small ones.
    docs = [(1, '{"a":1}'), (2, '{"big":"' + "x" * 500 + '"}'), (3, '{"b":2}')]
    df = spark.createDataFrame(docs, "id bigint, jsn string")
    got = sorted((r["part"], r["n_docs"], r["over_limit"]) for r in B.bulk_batches_by_bytes(df, "id", "jsn", "i", 100).collect())
    assert got == [(0, 1, False), (1, 1, True), (2, 1, False)]


def test_limit_below_one_is_refused(spark):
    df = spark.createDataFrame([(1, "{}")], "id bigint, jsn string")
    with pytest.raises(ValueError):
        B.bulk_batches_by_bytes(df, "id", "jsn", "i", 0)
