"""Comparing document tables, replacing tables, field types and unconvertible locations."""

from __future__ import annotations

import json

import pytest

from nestflow.functions.field_types import field_types
from nestflow.functions.geojson import has_z, is_convertible, wkt_to_geojson_text
from nestflow.plans.delivery_jobs import tweet_export_reconciliation
from nestflow.plans.queue_jobs import queue_field_types
from nestflow.sources import tables
from plain_builders import rows


def test_a_stopped_refresh_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    assert tables.refresh_table(spark.range(3), path).count() == 3

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.refresh_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    (tmp_path / "table").rename(tmp_path / "table-replaced")  # as if stopped between the two renames
    assert tables.refresh_table(spark.range(7), path).count() == 7
    # A table may be rebuilt from itself.
    assert tables.refresh_table(spark.read.parquet(path).where("id > 1"), path).count() == 5
    assert sorted(p.name for p in tmp_path.iterdir()) == ["table", "table-spare"]


def test_field_types():
    # Made up for the test: repeated keys, nested arrays, escapes and long numbers.
    text = '{"a": 1, "a": [1.0, [true, null], {"b": "x"}], "c.d": {}, "\\u0065": ' + "9" * 5000 + ', "f": [], "g": 1e2}'
    assert sorted(field_types(text)) == [
        ("a", "boolean"), ("a", "decimal"), ("a", "null"), ("a", "object"), ("a.b", "string"), ("c.d", "object"), ("e", "integer"), ("g", "decimal"),
    ]
    assert [field_types(t) for t in (None, "", "[1]", "1", '{"a": NaN}', '{"a": 1} x')] == [None] * 6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queue_field_types(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def walk(value, path, found):
        if isinstance(value, list):
            for element in value:
                walk(element, path, found)
            return
        names = {str: "string", int: "integer", float: "decimal", bool: "boolean", dict: "object", type(None): "null"}
        if path:
            found.add((".".join(path), names[type(value)]))
        if isinstance(value, dict):
            for key, inner in value.items():
                walk(inner, (*path, key), found)

    want: dict = {}
    for row in rows(folder, "doc_queue"):
        try:
            document = json.loads(row["jsn"] or "")
        except ValueError:
            continue
        found: set = set()
        if isinstance(document, dict):
            walk(document, (), found)
        for pair in found:
            want[pair] = want.get(pair, 0) + 1
    assert {(r["path"], r["type"]): r["n_docs"] for r in queue_field_types(spark, folder).collect()} == want


CONVERTIBLE = [
    "POINT(1 2)", "point z ( 1 2  3 )", "POINTZM(1 2 3 4)", "POINT EMPTY", "SRID=4326;POINT(1 2)", "LINESTRING(0 0,1 1)", "POINT(-1.5e3 .5)",
    "POLYGON((0 0,1 1,1 0,0 0),EMPTY)", "MULTIPOINT(1 2,(3 4))", "MULTIPOLYGON(EMPTY,((0 0,1 1,1 0,0 0)))", "MULTILINESTRING((0 0,1 1),(2 2,3 3))",
    "GEOMETRYCOLLECTION(POINT EMPTY,GEOMETRYCOLLECTION(POINT Z (1 2 3), LINESTRING(0 0,1 1)))", "GEOMETRYCOLLECTION EMPTY",
    "LINESTRING(" + ",".join(["1 2"] * 20_000) + ")",
]
OTHERS = [
    "", "CIRCULARSTRING(0 0,1 1,2 0)", "GEOMETRYCOLLECTION(CIRCULARSTRING(0 0,1 1,2 0))", "POINT(1 2", "POINT 1 2", "POINT(1)", "POINT(1 2) x", "POINT()",
    "LINESTRING(0 0,1 1 1)", "POINT Z (1 2)", "POLYGON(0 0,1 1)", "POINT(1 2)POINT(1 2)", "@", "GEOMETRYCOLLECTION(POINT(1 2)", "POINT(a b)", "POINT(1 2 3 4 5)",
]


def test_is_convertible(spark):
    df = spark.createDataFrame([(t,) for t in CONVERTIBLE + OTHERS], "t string")
    found = {r["t"]: r["ok"] for r in df.select("t", is_convertible("t").alias("ok")).collect()}
    assert [t[:60] for t in CONVERTIBLE if not found[t]] == []
    assert [t for t in OTHERS if found[t]] == []


def test_empty_members_prefixes_and_heights(spark):
    cases = {
        "MULTIPOLYGON(EMPTY,((0 0,1 1,1 0,0 0)))": ([[[[0, 0], [1, 1], [1, 0], [0, 0]]]], False),
        "MULTIPOLYGON(((0 0,1 1,1 0,0 0)), EMPTY)": ([[[[0, 0], [1, 1], [1, 0], [0, 0]]]], False),
        "MULTIPOINT(EMPTY)": ([], False),
        "SRID=4326;POINT(1 2)": ([1, 2], False),
        "POINT M (1 2 3)": ([1, 2], False),
        "POINT Z (1 2 3)": ([1, 2, 3], True),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", wkt_to_geojson_text("t").alias("g"), has_z("t").alias("z"))
    assert {r["t"]: (json.loads(r["g"])["coordinates"], r["z"]) for r in df.collect()} == cases
    mixed = ["GEOMETRYCOLLECTION(POINT EMPTY,POINT Z (1 2 3))", "GEOMETRYCOLLECTION(POINT M (1 2 3))"]
    df = spark.createDataFrame([(t,) for t in mixed], "t string")
    assert [r["z"] for r in df.select(has_z("t").alias("z")).collect()] == [True, False]


def test_tweet_export_reconciliation(spark, sf001):
    n_posts = len(rows(sf001, "tweets"))
    log = rows(sf001, "tweet_bulk_responses")
    found = {r["batch_id"]: r for r in tweet_export_reconciliation(spark, sf001).collect()}
    assert sum(r["n_docs"] for r in found.values()) >= n_posts and sorted(found) == list(range(len(found)))
    for batch, row in found.items():
        own = [r for r in log if r["batch_id"] == batch]
        items = [next(iter(i.values())) for r in own if r["status"] == 200 for i in json.loads(r["content"]).get("items") or []]
        ok = sum(i["status"] in (200, 201) for i in items)
        assert (row["n_responses"], row["n_items_ok"], row["n_items_failed"]) == (len(own), ok, len(items) - ok)
