"""Streaming jobs: rows arrive in several files, and every run resumes from its checkpoint."""

from __future__ import annotations

import json
import os
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from nestflow.plans import queue_jobs, response_jobs
from nestflow.streaming import jobs as S
from plain_builders import build_documents, canonical

# Executors don't import this file: the transport defined here travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = ["tweets", "accounts", "tweet_mentions", "tweet_hashtags", "hashtags", "countries", "doc_queue", "bulk_responses"]


def _arriving_copy(source: str, folder, table: str):
    """A copy of the tables where ``table`` is a folder that files are appended to."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLES:
        if name != table:
            os.symlink(f"{source}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    return target


def _append(target: str, part: int, rows) -> None:
    pq.write_table(rows, os.path.join(target, f"part-{part:03d}.parquet"))


def test_stream_tweet_documents_with_reposts_before_parents(spark, sf001, tmp_path):
    folder = str(tmp_path / "src")
    target = _arriving_copy(sf001, folder, "tweets")
    tweets = pq.read_table(f"{sf001}/tweets.parquet")
    is_repost = [p is not None for p in tweets.column("parent_id").to_pylist()]
    reposts = tweets.filter(is_repost)
    originals = tweets.filter([not r for r in is_repost])
    _append(target, 0, reposts)
    first = Counter(
        (r["tweet_id"], canonical(json.loads(r["jsn"]))) for r in S.stream_tweet_documents(spark, folder).collect()
    )
    # Only reposts so far, so no parent is embedded yet.
    assert first == Counter((tid, canonical(doc)) for tid, doc in build_documents(folder))
    _append(target, 1, originals)
    got = Counter(
        (r["tweet_id"], canonical(json.loads(r["jsn"]))) for r in S.stream_tweet_documents(spark, folder).collect()
    )
    expected = Counter((tid, canonical(doc)) for tid, doc in build_documents(sf001))
    assert got == expected
    # A rerun with nothing new changes nothing.
    again = Counter(
        (r["tweet_id"], canonical(json.loads(r["jsn"]))) for r in S.stream_tweet_documents(spark, folder).collect()
    )
    assert again == expected


def test_stream_bulk_records_resume_without_repeats(spark, sf01, tmp_path):
    folder = str(tmp_path / "src")
    target = _arriving_copy(sf01, folder, "doc_queue")
    queue = pq.read_table(f"{sf01}/doc_queue.parquet")
    half = queue.num_rows // 2
    # Later ids arrive first.
    _append(target, 0, queue.slice(half))
    S.stream_bulk_records(spark, folder)
    _append(target, 1, queue.slice(0, half))
    S.stream_bulk_records(spark, folder)
    got = Counter(tuple(r) for r in S.stream_bulk_records(spark, folder).collect())
    expected = Counter(tuple(r) for r in queue_jobs.bulk_records(spark, sf01).collect())
    assert got == expected


def test_stream_response_jobs_match_batch_jobs(spark, sf01, tmp_path):
    folder = str(tmp_path / "src")
    target = _arriving_copy(sf01, folder, "bulk_responses")
    log = pq.read_table(f"{sf01}/bulk_responses.parquet")
    for i in range(log.num_rows):
        _append(target, i, log.slice(i, 1))
        S.stream_failed_items(spark, folder)
        S.stream_response_classes(spark, folder)
    failed = Counter(tuple(r) for r in S.stream_failed_items(spark, folder).collect())
    assert failed == Counter(tuple(r) for r in response_jobs.failed_items(spark, sf01).collect())
    classes = {r["class"]: r["n_responses"] for r in S.stream_response_classes(spark, folder).collect()}
    expected = Counter(r["class"] for r in response_jobs.classify_responses(spark, sf01).collect())
    assert classes == dict(expected)
    minutes = Counter()
    for r in response_jobs.classify_responses(spark, sf01).collect():
        minutes[(r["sent_at"].replace(second=0, microsecond=0), r["class"])] += 1
    got = {(r["minute"], r["class"]): r["n_responses"] for r in S.response_classes_per_minute(spark, folder).collect()}
    assert got == dict(minutes)



class _RefusesOnce:
    """Writes down every request and answers one batch with status 503 while a marker file exists."""

    def __init__(self, folder: str, refused: int):
        self.folder, self.refused = folder, refused

    def send(self, batch_id: int, payload: str) -> tuple[int, str]:
        with open(f"{self.folder}/sent", "a") as f:
            f.write(f"{batch_id}\n")
        if batch_id == self.refused and os.path.exists(f"{self.folder}/down"):
            return 503, "busy"
        return 200, '{"errors":false,"items":[]}'


def test_stream_queue_export_sends_only_what_was_not_accepted(spark, sf01, tmp_path):
    folder = str(tmp_path / "src")
    _append(_arriving_copy(sf01, folder, "doc_queue"), 0, pq.read_table(f"{sf01}/doc_queue.parquet"))
    (tmp_path / "down").touch()
    transport = _RefusesOnce(str(tmp_path), 1)
    with pytest.raises(StreamingQueryException):
        S.stream_queue_export(spark, folder, transport)
    (tmp_path / "down").unlink()
    log = S.stream_queue_export(spark, folder, transport).collect()
    batches = {r["batch_id"] for r in queue_jobs.queue_bulk_batches(spark, sf01).select("batch_id").collect()}
    sent = Counter(int(line) for line in (tmp_path / "sent").read_text().split())
    assert sent == Counter(batches) + Counter([1])
    assert Counter((r["batch_id"], r["status"]) for r in log) == Counter((b, 200) for b in batches) + Counter([(1, 503)])


def test_streams_over_empty_tables_return_no_rows(spark, sf001, tmp_path):
    for table, job in (("tweets", S.stream_tweet_documents), ("doc_queue", S.stream_queue_export)):
        folder = str(tmp_path / table)
        _append(_arriving_copy(sf001, folder, table), 0, pq.read_table(f"{sf001}/{table}.parquet").slice(0, 0))
        assert job(spark, folder).collect() == []
