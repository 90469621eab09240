"""Paths and types of the values in a JSON document of any shape, as an Arrow-batched column function."""

from __future__ import annotations

import json
import sys
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_TYPES = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))


def _refuse_constant(name: str) -> None:
    raise ValueError(f"non-standard JSON constant {name}")


def _type_of(value: Any) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, dict):
        return "object"
    return "string" if isinstance(value, str) else value.name


class _Number:
    """Stands for a number of any size, of which only the kind matters."""

    def __init__(self, name: str) -> None:
        self.name = name


_INTEGER, _DECIMAL = _Number("integer"), _Number("decimal")


def field_types(text: str | None) -> list[tuple[str, str]] | None:
    """Each distinct (path, type) below the top object; null unless the text is one valid JSON object.

    A path joins the keys by dots; the elements of an array, nested ones too, count as values of its path.
    """
    if text is None:
        return None
    try:
        top = json.loads(text, parse_constant=_refuse_constant, parse_int=lambda _: _INTEGER, parse_float=lambda _: _DECIMAL)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found: dict[tuple[str, str], None] = {}
    left = list(top.items())
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left.extend((path, element) for element in value)
            continue
        found[path, _type_of(value)] = None
        if isinstance(value, dict):
            left.extend((f"{path}.{key}", inner) for key, inner in value.items())
    return list(found)


@F.pandas_udf(FIELD_TYPES)
def _field_types(texts: pd.Series) -> pd.Series:
    def rows(text: str | None) -> list[dict[str, str]] | None:
        found = field_types(text)
        return None if found is None else [{"path": path, "type": kind} for path, kind in found]

    return texts.map(rows)


def json_field_types(col: Column | str) -> Column:
    """The distinct (path, type) pairs of a JSON object; null for null and for anything else."""
    return _field_types(F.col(col) if isinstance(col, str) else col)


# Executors import nothing from this package: the function travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
