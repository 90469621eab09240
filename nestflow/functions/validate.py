"""Strict JSON validation (RFC 8259), as an Arrow-batched column function.

Spark's ``try_parse_json`` is lenient in ways that matter for a line-per-record
bulk request: it accepts trailing text after the first value and rejects
repeated object keys, which RFC 8259 allows.  Python's parser, with the
non-standard ``NaN`` and ``Infinity`` constants refused, follows the RFC, so it
runs here as a vectorised pandas UDF over Arrow batches.  Texts nested deeper than
it can follow are given to it one list or object at a time.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _refuse_constant(name: str) -> None:
    raise ValueError(f"non-standard JSON constant {name}")


def _check(text: str) -> None:
    json.loads(text, parse_constant=_refuse_constant, parse_int=str)  # int() refuses very long numbers


_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"')


def _check_by_level(text: str) -> None:
    """Check each list and object alone, from the inside out, with a number in place of every one inside it."""
    open_parts = [[]]
    for part in re.split(r"([\[\]{}])", _STRING.sub('""', text)):
        if part in ("[", "{"):
            open_parts.append([part])
            continue
        open_parts[-1].append(part)
        if part in ("]", "}"):
            _check("".join(open_parts.pop()))
            if not open_parts:
                raise ValueError("closed more often than opened")
            open_parts[-1].append(" 0 ")  # the spaces keep it apart from digits beside it
    if len(open_parts) > 1:
        raise ValueError("not closed")
    _check("".join(open_parts[0]))


def is_strict_json_text(text: str) -> bool:
    """True when ``text`` is exactly one JSON value, white space around it allowed."""
    try:
        try:
            _check(text)
        except RecursionError:
            _check_by_level(text)
    except ValueError:
        return False
    return True


@pandas_udf(T.BooleanType())
def _valid_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else is_strict_json_text(t)).astype("boolean")


def is_valid_json(col: Column | str) -> Column:
    """True when the text is one valid JSON value, false when not, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return _valid_json(c)


# Executors import nothing from this package: the validator travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
