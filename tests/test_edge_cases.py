"""Inputs that real tables seldom have; all values here are made up for the tests."""

from __future__ import annotations

import http.client
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions.geojson import wkt_to_geojson_text
from nestflow.functions.json import json_timestamp
from nestflow.operators.batching import batch_manifest, bulk_batches
from nestflow.operators.responses import classify_responses
from nestflow.session import table_path
from nestflow.sources import bulk_sink

POINT = {"type": "Point", "coordinates": [1.0, 2.0]}


def _collection(*members):
    return {"type": "GeometryCollection", "geometries": list(members)}


@pytest.mark.parametrize(
    ("wkt", "expected"),
    [
        ("POINT M (1 2 5)", POINT),
        ("POINT ZM (1 2 3 5)", {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}),
        ("GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2)),POINT(1 2))", _collection(_collection(POINT), POINT)),
        ("GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2))))", _collection(_collection(_collection(POINT)))),
        ("GEOMETRYCOLLECTION EMPTY", _collection()),
    ],
)
def test_geometry(spark, wkt, expected):
    row = spark.createDataFrame([(wkt,)], "w string").select(wkt_to_geojson_text("w")).first()
    assert json.loads(row[0]) == expected


def test_unknown_member_stops_the_job(spark):
    with pytest.raises(Exception, match="unknown geometry"):
        spark.createDataFrame([("GEOMETRYCOLLECTION(CIRCLE(1 2))",)], "w string").select(wkt_to_geojson_text("w")).collect()


@pytest.mark.parametrize("body", ['{"errors":false} more', '{"errors":false},{}', ""])
def test_a_body_that_is_not_one_json_value_stops_the_job(spark, body):
    with pytest.raises(Exception):
        classify_responses(spark.createDataFrame([(200, body)], "status int, content string")).collect()


def test_a_body_may_repeat_keys(spark):
    rows = spark.createDataFrame([(200, '{"took":1,"took":2,"errors":true}')], "status int, content string")
    assert classify_responses(rows).first()["class"] == "item_errors"


def test_batches_of_large_ids(spark):
    first = 1_800_000_000_000_000_001
    ids = spark.range(first, first + 4000).withColumn("jsn", F.lit("{}"))
    assert {(r.batch_id, r.n_docs, r.first_id) for r in bulk_batches(ids, "id", "jsn", "i").collect()} == {(k, 1000, first + 1000 * k) for k in range(4)}
    assert {(r.range_start, r.n_rows) for r in batch_manifest(ids).collect()} == {(first + 1000 * k, 1000) for k in range(4)}


def test_local_time_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 0, 120000),), (None,)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
        assert [r[0] for r in rows.select(json_timestamp("t", T.TimestampNTZType())).collect()] == ["2026-03-08T02:30:00.12", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_cut_off_response_is_a_null_status(monkeypatch):
    class Cut:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def read(self):
            raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(bulk_sink.urllib.request, "urlopen", lambda *a, **k: Cut())
    assert bulk_sink.HttpTransport("host", 1).send(0, "x") == (None, None)


def test_tables_of_two_sources_lie_apart(spark):
    assert table_path(spark, "documents", "/a") != table_path(spark, "documents", "/b")
