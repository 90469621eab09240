"""Text cleanup, timestamps, GeoJSON and point columns."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nestflow.functions import clean_text, json_timestamp, point_coordinates, to_sparse_json, wkt_to_geojson_text
from nestflow.functions.validate import is_strict_json_text
from nestflow.plans import column_jobs
from plain_builders import canonical, rows, wkt_geojson


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ('""x"', "x"),
        ('"quoted"', "quoted"),
        ('""', ""),
        ('"', ""),
        (' "padded" ', ' "padded" '),
        ('a\\nb', "a b"),
        ('a\\\\nb', "a\\ b"),
        ("real\nbreak", "real\nbreak"),
        ('in"side', 'in"side'),
        ('"\\n"', " "),
        ("Ünïcødé 😀", "Ünïcødé 😀"),
        (None, None),
    ],
)
def test_clean_text(spark, raw, cleaned):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(clean_text("t")).first()[0] == cleaned


def test_json_timestamp_trims_fraction(spark):
    values = [
        dt.datetime(2026, 3, 1, 12, 0, 0),
        dt.datetime(2026, 3, 1, 12, 0, 0, 500000),
        dt.datetime(2026, 3, 1, 12, 0, 0, 123456),
        dt.datetime(2026, 3, 1, 12, 0, 0, 120),
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(json_timestamp("t")).collect()]
    assert got == [
        "2026-03-01T12:00:00",
        "2026-03-01T12:00:00.5",
        "2026-03-01T12:00:00.123456",
        "2026-03-01T12:00:00.00012",
        None,
    ]


def test_sparse_json_drops_null_fields_only(spark):
    df = spark.createDataFrame(
        [("", 0, None, [None, "a"])], "s string, n bigint, missing string, arr array<string>"
    ).select(F.struct("s", "n", "missing", "arr", F.struct(F.lit(None).cast("string").alias("x")).alias("empty")).alias("d"))
    assert json.loads(df.select(to_sparse_json("d")).first()[0]) == {"s": "", "n": 0, "arr": [None, "a"], "empty": {}}


@pytest.mark.parametrize(
    "wkt",
    [
        "POINT(17.1 48.15)",
        "point (1 2)",
        "POINT Z (1 2 3)",
        "POINTZ(1 2 3)",
        "POINT(1.1234567894 2.0000000005)",
        "LINESTRING(0 0, 1 1,2 2)",
        "POLYGON((0 0,4 0,4 4,0 0),(1 1,2 1,2 2,1 1))",
        "MULTIPOINT((1 2),(3 4))",
        "MULTIPOINT(1 2, 3 4)",
        "MULTILINESTRING((0 0,1 1),(2 2,3 3))",
        "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5),(5.2 5.2,5.4 5.2,5.4 5.4,5.2 5.2)))",
        "GEOMETRYCOLLECTION(POINT(1 2),LINESTRING(0 0,1 1))",
        "GEOMETRYCOLLECTION (POINT (1 2), POLYGON ((0 0, 1 0, 1 1, 0 0)))",
        "  POLYGON Z ((0 0 1, 1 0 1, 1 1 1, 0 0 1))  ",
    ],
)
def test_wkt_to_geojson_cases(spark, wkt):
    df = spark.createDataFrame([(wkt,)], "w string")
    got = json.loads(df.select(wkt_to_geojson_text("w")).first()[0])
    assert canonical(got) == canonical(wkt_geojson(wkt))


def test_geojson_of_every_location(spark, sf01):
    expected = Counter(
        (t["id"], canonical(wkt_geojson(t["location"]))) for t in rows(sf01, "tweets") if t["location"] is not None
    )
    got = Counter(
        (r["tweet_id"], canonical(json.loads(r["geojson"])))
        for r in column_jobs.tweet_locations_geojson(spark, sf01).collect()
    )
    assert got == expected


def test_geometry_type_counts(spark, odd):
    expected = Counter()
    with_z = Counter()
    for t in rows(odd, "tweets"):
        if t["location"] is None:
            continue
        g = wkt_geojson(t["location"])
        expected[g["type"]] += 1
        first = g
        while "geometries" in first:
            first = first["geometries"][0]
        coords = first["coordinates"]
        while coords and isinstance(coords[0], list):
            coords = coords[0]
        with_z[g["type"]] += len(coords) >= 3
    got = {r["geo_type"]: (r["n_rows"], r["n_with_z"]) for r in column_jobs.geometry_type_counts(spark, odd).collect()}
    assert got == {k: (v, with_z[k]) for k, v in expected.items()}


def test_point_locations(spark, odd):
    expected = Counter()
    for t in rows(odd, "tweets"):
        if t["location"] is None:
            continue
        g = wkt_geojson(t["location"])
        if g["type"] == "Point" and len(g["coordinates"]) == 2:
            expected[(t["id"], *g["coordinates"])] += 1
    got = Counter((r["tweet_id"], r["lon"], r["lat"]) for r in column_jobs.point_locations(spark, odd).collect())
    assert got == expected


def test_point_coordinates_skip_other_shapes(spark):
    df = spark.createDataFrame([("POINT(1 2)",), ("POINT Z(1 2 3)",), ("LINESTRING(0 0,1 1)",), (None,)], "w string")
    got = [r[0] for r in df.select(point_coordinates("w")).collect()]
    assert [tuple(g) if g else None for g in got] == [(1.0, 2.0), None, None, None]


def test_json_numbers_may_have_any_length():
    assert is_strict_json_text("9" * 5000)
    assert not is_strict_json_text("9" * 5000 + "x")


@pytest.mark.parametrize("depth", [3, 100_000])
def test_json_of_any_depth(depth):
    def nested(inner: str) -> str:
        return '[{"a]": ' * depth + inner + ', "b": 1}, 2]' * depth

    for good in ["3", '"x\\n]\\u00e9"', "[]", "{}", "[1, [2], 3]", "-1.5e3"]:
        assert is_strict_json_text(nested(good)), good
    for bad in ["", "NaN", "1[2]", "[2]1", "-[2]", "{[]: 1}", '"\\q"', '"a\nb"', "[1,]", "[1}", "]", "[", '"', "{1: 2}", "01"]:
        assert not is_strict_json_text(nested(bad)), bad
    assert not is_strict_json_text(nested("3") + "]") and not is_strict_json_text("[" + nested("3")) and not is_strict_json_text(nested("3") + " 4")
