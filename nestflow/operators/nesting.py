"""Operators that fold relational rows into nested documents.

All of them are plain joins and aggregations, so Catalyst prunes columns, pushes
filters to the scans and shares shuffles between them:

* :func:`resolve_bridge` resolves link rows to their dimension (inner join);
* :func:`collect_distinct_objects` / :func:`collect_distinct_values` fold the
  resolved links of one key into a sorted array of distinct values;
* :func:`attach_children` attaches those arrays;
* :func:`attach_lookup` adds many-to-one lookups, broadcasting only a side whose
  row count was checked;
* :func:`embed_parent` embeds the document of a parent row one level deep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """A struct of named expressions, in the given order; values may be structs or arrays."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields])


def resolve_bridge(bridge: DataFrame, dim: DataFrame, bridge_key: str, dim_key: str) -> DataFrame:
    """Link rows joined to their dimension row; null and dangling links drop out.

    The dimension's key column is dropped from the result.  Hot keys on the
    link side (a celebrity account, a trending tag) are split by adaptive
    execution's skew-join handling, which this join leaves enabled.
    """
    d = dim.withColumnRenamed(dim_key, "_dim_key")
    return bridge.join(d, bridge[bridge_key] == d["_dim_key"], "inner").drop("_dim_key")


def collect_distinct_objects(df: DataFrame, key: str, obj_col: str, out_col: str) -> DataFrame:
    """Per key, the sorted array of distinct struct values of ``obj_col``.

    Distinctness is by value: two rows with equal structs give one element, even
    when they came from different source ids.  ``collect_set`` runs a map-side
    partial aggregation, so repeated links collapse before the shuffle.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_set(obj_col)).alias(out_col))


def collect_distinct_values(df: DataFrame, key: str, value_col: str, out_col: str) -> DataFrame:
    """Per key, the sorted array of distinct scalar values, a null value included once.

    ``collect_set`` skips nulls, so each value is wrapped in a struct first and
    unwrapped after; ``array_sort`` puts the null element last.
    """
    wrapped = F.collect_set(F.struct(F.col(value_col).alias("v")))
    return df.groupBy(key).agg(F.array_sort(F.transform(wrapped, lambda x: x["v"])).alias(out_col))


def attach_children(df: DataFrame, children: DataFrame, key: str, child_key: str) -> DataFrame:
    """Left join of a per-key child table; a row without children gets null, not []."""
    c = children.withColumnRenamed(child_key, "_child_key")
    return df.join(c, df[key] == c["_child_key"], "left").drop("_child_key")


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops reading after max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def attach_lookup(
    df: DataFrame,
    dim: DataFrame,
    fk: str,
    dim_key: str,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Many-to-one left join of a lookup table; repeated dimension keys multiply rows.

    With ``broadcast_max_rows`` the dimension is broadcast when its row count is
    at most that bound, checked before planning; otherwise Spark chooses the join
    (a shuffle join, or a broadcast when its own size estimate allows it).
    """
    d = dim.withColumnRenamed(dim_key, "_dim_key")
    if broadcast_max_rows is not None and fits_broadcast(d, broadcast_max_rows):
        d = F.broadcast(d)
    return df.join(d, df[fk] == d["_dim_key"], "left").drop("_dim_key")


def embed_parent(df: DataFrame, parents: DataFrame, parent_col: str, parent_key: str, doc_col: str, out_col: str) -> DataFrame:
    """Left join each row to the documents of its parent, one level deep.

    ``parents`` holds (``parent_key``, ``doc_col``) rows; a parent with several
    rows multiplies its children.  Rows without a parent (usually most of them)
    get a null ``out_col`` where they are; only the others are shuffled.  ``df`` is
    read once for either kind, so it should be a written table.  A hot parent is
    split by adaptive execution's skew-join handling.
    """
    right = parents.select(F.col(parent_key).alias("_rk"), F.col(doc_col).alias(out_col))
    children = df.where(F.col(parent_col).isNotNull())
    embedded = children.join(right, children[parent_col] == right["_rk"], "left").drop("_rk")
    alone = df.where(F.col(parent_col).isNull()).withColumn(out_col, F.lit(None).cast(right.schema[out_col].dataType))
    return alone.unionByName(embedded)
