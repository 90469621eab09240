"""Sending bulk request payloads from the executors.

:func:`send_bulk` posts every payload of a batches DataFrame through a
transport and returns one response row per batch sent.  Sending is a side
effect inside a lazy plan, so the responses are written to a table once and
read back: later queries over the responses never send again.

Each partition sends its batches in ascending batch_id and, by default, stops at
its first bad response (any status but 200), leaving the rest unsent; with one
partition this is the strictly sequential behaviour of a single client.  More
partitions send in parallel; ``parallelism`` caps how many requests are in
flight.  A failed or timed-out request is a row with a null status, never an
exception, because a task that raises would be retried and send again.
Delivery is still at-least-once when an executor is lost; actions that carry
document ids make replays safe (the server refuses them as conflicts).
"""

from __future__ import annotations

import http.client
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.sources.tables import refresh_table

RESPONSE_SCHEMA = "batch_id bigint, status int, content string, n_docs bigint, n_lines bigint, received_at timestamp"


class HttpTransport:
    """POST ``payload`` to ``<host>:<port>/_bulk`` as ``application/x-ndjson``."""

    def __init__(self, host: str, port: int | str, timeout_s: float = 100.0):
        base = host if "://" in host else f"http://{host}"
        self.url = f"{base}:{port}/_bulk"
        self.timeout_s = timeout_s

    def send(self, batch_id: int, payload: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            self.url,
            data=payload.encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            try:
                return e.code, e.read().decode("utf-8", "replace")
            except (http.client.HTTPException, OSError):
                return e.code, None
        except (http.client.HTTPException, OSError):  # a cut-off body, a refused connection, a timeout
            return None, None


def created_response(payload: str) -> tuple[int, str]:
    """A status-200 body acknowledging every record of ``payload`` as created."""
    n = payload.count("\n") // 2
    items = ",".join(['{"create":{"status":201}}'] * n)
    return 200, '{"took":1,"errors":false,"items":[' + items + "]}"


def local_folder(folder: str) -> str:
    """A POSIX path for ``folder``, which may be a plain path or a ``file:`` URI.

    Python code on the executors writes with ordinary file calls, so other
    schemes (``hdfs:``, ``s3a:``, ...) are refused; on a cluster, use a path on a
    file system that every executor mounts.
    """
    parsed = urllib.parse.urlparse(folder)
    if parsed.scheme == "file":
        return urllib.parse.unquote(parsed.path)
    if parsed.scheme and len(parsed.scheme) > 1:
        raise ValueError(f"FolderTransport needs a mounted path or a file: URI, got {folder!r}")
    return folder


class FolderTransport:
    """Writes each payload to ``<folder>/batch-<id>.ndjson`` and answers with a canned response.

    Stands in for a search server where none is reachable, for offline loads and
    for tests.  ``responder(batch_id, payload) -> (status, content)`` chooses the
    answer; by default every record is acknowledged as created.  The folder must
    be visible to the executors (a shared file system).
    """

    def __init__(self, folder: str, responder=None):
        self.folder = local_folder(folder)
        self.responder = responder

    def send(self, batch_id: int, payload: str) -> tuple[int | None, str | None]:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"batch-{batch_id}.ndjson"), "w", encoding="utf-8") as f:
            f.write(payload)
        if self.responder is not None:
            return self.responder(batch_id, payload)
        return created_response(payload)


def _sender(transport, stop_at_first_bad: bool):
    def send_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped = False
        for frame in frames:
            rows = []
            for batch_id, payload, n_docs in zip(frame["batch_id"], frame["payload"], frame["n_docs"]):
                if stopped:
                    break
                status, content = transport.send(int(batch_id), payload)
                rows.append((int(batch_id), status, content, int(n_docs), payload.count("\n"), pd.Timestamp.now("UTC")))
                if stop_at_first_bad and status != 200:
                    stopped = True
            out = pd.DataFrame(rows, columns=["batch_id", "status", "content", "n_docs", "n_lines", "received_at"])
            yield out.astype({"batch_id": "int64", "status": "Int32", "n_docs": "int64", "n_lines": "int64", "received_at": "datetime64[us, UTC]"})

    return send_partition


def send_bulk(
    batches: DataFrame,
    transport,
    response_path: str,
    parallelism: int | None = None,
    stop_at_first_bad: bool = True,
) -> DataFrame:
    """Send every (batch_id, payload, n_docs) row once and return the stored responses.

    Returns batch_id, status, content, n_docs and n_lines (line feeds in the
    payload sent) for every batch that reached the transport.
    """
    rows = batches.select("batch_id", "payload", "n_docs")
    if parallelism is not None:
        rows = rows.repartitionByRange(parallelism, "batch_id")
    rows = rows.sortWithinPartitions("batch_id")
    responses = rows.mapInPandas(_sender(transport, stop_at_first_bad), RESPONSE_SCHEMA)
    return refresh_table(responses, response_path)


def store_bulk(batches: DataFrame, outbox_path: str, response_path: str) -> DataFrame:
    """Write every request to a table instead of sending it, and return stored responses that accept them.

    Spark writes both tables, so they can lie in any storage that it reaches.
    """
    outbox = refresh_table(batches.select("batch_id", "payload", "n_docs"), outbox_path)
    created = F.array_join(F.array_repeat(F.lit('{"create":{"status":201}}'), F.col("n_docs").cast("int")), ",")
    content = F.concat(F.lit('{"took":1,"errors":false,"items":['), created, F.lit("]}"))
    n_lines = F.length("payload") - F.length(F.replace("payload", F.lit("\n"), F.lit("")))
    responses = outbox.select(
        "batch_id", F.lit(200).alias("status"), content.alias("content"), "n_docs",
        n_lines.cast("bigint").alias("n_lines"), F.current_timestamp().alias("received_at"),
    )
    return refresh_table(responses, response_path)


# Executors import nothing from this package: functions and classes defined here
# travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
