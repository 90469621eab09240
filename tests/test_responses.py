"""Classifying bulk responses, failed items, and sending through a transport.

The response bodies below are made up for the tests; they mimic the Bulk API.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from nestflow.operators import batching as B
from nestflow.operators import responses as R
from nestflow.sources.bulk_sink import FolderTransport, local_folder, send_bulk

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

ITEMS = json.dumps(
    {
        "took": 3,
        "errors": True,
        "items": [
            {"create": {"status": 201}},
            {"create": {"status": 400, "error": {"type": "mapper_parsing_exception", "reason": "bad field"}}},
            {"index": {"status": 200}},
            {"index": {"status": 409, "error": {"type": "version_conflict_engine_exception"}}},
            {"delete": {"status": 404}},
            {"other": {"status": 500}},
            {"create": {}},
        ],
    }
)

LOG = [
    (0, T0, 200, '{"took":1,"errors":false,"items":[{"create":{"status":201}}]}'),
    (1, T0, 200, ITEMS),
    (2, T0, 200, '{"errors":"true","items":[{"create":{"status":400}}]}'),
    (3, T0, 200, '{"errors":null}'),
    (4, T0, 200, '{"items":[]}'),
    (5, T0, 200, None),
    (6, T0, 201, "not json at all"),
    (7, T0, None, None),
    (8, T0, 429, "<html>Too many requests</html>"),
    (9, T0, 503, '{"errors":true'),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, "batch_id bigint, sent_at timestamp_ntz, status int, content string")


def test_classes(log):
    got = {r["batch_id"]: r["class"] for r in R.classify_responses(log).collect()}
    assert got == {
        0: "ok",
        1: "item_errors",
        2: "ok",
        3: "ok",
        4: "ok",
        5: "ok",
        6: "bad_response",
        7: "bad_response",
        8: "bad_response",
        9: "bad_response",
    }


def test_malformed_200_body_fails(spark):
    bad = spark.createDataFrame([(0, T0, 200, '{"errors":')], "batch_id bigint, sent_at timestamp_ntz, status int, content string")
    with pytest.raises(Exception):
        R.classify_responses(bad).collect()


def test_failed_items_under_any_action(log):
    rows = R.failed_items(R.classify_responses(log)).collect()
    got = sorted((r["batch_id"], r["item_pos"], r["action"], r["status"]) for r in rows)
    assert got == [(1, 1, "create", 400), (1, 2, "index", 200), (1, 3, "index", 409), (1, 4, "delete", 404)]
    errors = {r["item_pos"]: r["error"] for r in rows}
    assert json.loads(errors[1]) == {"type": "mapper_parsing_exception", "reason": "bad field"}
    assert errors[2] is None


def test_failed_items_parse_each_body_once(log):
    plan = R.failed_items(R.classify_responses(log))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode") == 1 and not any("Filter" in line and "sha2" in line for line in plan.splitlines())


def test_failed_items_under_index_only(log):
    rows = R.failed_items(R.classify_responses(log), action_mode="index").collect()
    assert sorted((r["item_pos"], r["action"], r["status"]) for r in rows) == [(2, "index", 200), (3, "index", 409)]


def test_item_errors_and_first_bad_response(log):
    errors = {r["item_pos"]: (r["error_type"], r["error_reason"]) for r in R.item_errors(R.failed_items(R.classify_responses(log))).collect()}
    assert errors[1] == ("mapper_parsing_exception", "bad field")
    assert errors[3] == ("version_conflict_engine_exception", None)
    assert errors[4] == (None, None)
    first = R.first_bad_response(R.classify_responses(log)).collect()
    assert [(r["batch_id"], r["status"]) for r in first] == [(6, 201)]
    with pytest.raises(R.BadResponse, match="201"):
        R.raise_on_bad_response(R.classify_responses(log))


def test_item_counts_without_explode(log):
    body = R.parsed_body("status", "content", strict=False)
    n_failed, n_ok, n_other = R.item_counts(body)
    got = {r["batch_id"]: (r[1], r[2], r[3]) for r in log.select("batch_id", n_failed, n_ok, n_other).collect()}
    assert got[1] == (4, 2, 3)
    assert got[6] == (0, 0, 0)


def _batches(spark, n_docs: int):
    docs = spark.createDataFrame([(i, json.dumps({"n": i})) for i in range(1, n_docs + 1)], "id bigint, jsn string")
    return B.bulk_batches(docs, "id", "jsn", "tweets_raw", 10, first_id=1)


def test_send_each_batch_once(spark, tmp_path):
    outbox = tmp_path / "outbox"
    responses = send_bulk(_batches(spark, 95), FolderTransport(str(outbox)), str(tmp_path / "responses"), parallelism=3)
    rows = responses.collect()
    assert sorted(r["batch_id"] for r in rows) == list(range(10))
    assert all(r["status"] == 200 and r["n_lines"] == 2 * r["n_docs"] for r in rows)
    # Reading the stored responses again never sends again.
    responses.count()
    assert sorted(os.listdir(outbox)) == sorted(f"batch-{b}.ndjson" for b in range(10))
    classified = R.classify_responses(responses.withColumnRenamed("received_at", "sent_at"))
    assert {r["class"] for r in classified.collect()} == {"ok"}


def test_send_stops_at_first_bad_response(spark, tmp_path):
    def answer(batch_id, payload):
        # A made-up server that refuses batch 3.
        if batch_id == 3:
            return 503, "unavailable"
        return 200, '{"errors":false,"items":[]}'

    responses = send_bulk(
        _batches(spark, 95), FolderTransport(str(tmp_path / "outbox"), answer), str(tmp_path / "responses"), parallelism=1
    )
    assert sorted(r["batch_id"] for r in responses.collect()) == [0, 1, 2, 3]


def test_folder_paths():
    assert local_folder("file:/tmp/x") == "/tmp/x"
    assert local_folder("/tmp/x") == "/tmp/x"
    with pytest.raises(ValueError):
        local_folder("hdfs://nn/x")
