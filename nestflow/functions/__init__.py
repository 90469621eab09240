"""Column expressions: text cleanup, GeoJSON, JSON serialisation and bulk records.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they run inside whole-stage code generation on the
executors.  The one exception is :mod:`nestflow.functions.validate`, an
Arrow-batched helper for strict JSON validation.
"""
from nestflow.functions.geojson import (
    geojson_type,
    point_coordinates,
    wkt_to_geojson,
    wkt_to_geojson_text,
)
from nestflow.functions.json import json_timestamp, to_sparse_json
from nestflow.functions.text import clean_text

__all__ = [
    "clean_text",
    "geojson_type",
    "json_timestamp",
    "point_coordinates",
    "to_sparse_json",
    "wkt_to_geojson",
    "wkt_to_geojson_text",
]
