"""Key checks: null or repeated keys in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.nesting import fits_broadcast

BAD_KEYS_BROADCAST_MAX_ROWS = 100_000


class KeyViolation(ValueError):
    """A key column holds a null or a repeated value."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per key value that is null or appears more than once: key, n_rows.

    A plain aggregation with map-side partial counts, so a hot key costs no more
    than any other.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Raise :class:`KeyViolation` when ``key`` has a null or a repeated value."""
    found = key_violations(df, key).limit(5).collect()
    if found:
        sample = ", ".join(f"{r[key]!r} x{r['n_rows']}" for r in found)
        raise KeyViolation(f"{table}.{key} must be unique and not null; found {sample}")


def key_violation_details(df: DataFrame, key: str) -> DataFrame:
    """Null or repeated keys with n_rows and n_distinct_rows (distinct whole rows).

    The bad keys are found from the key column alone, and only their rows are
    compared whole: in a sound table no other column is read.  The bad keys are
    broadcast when they are few, so that sound rows are never shuffled.  Exact
    copies collapse map-side before the shuffle.  Nulls compare equal to nulls.
    """
    bad = key_violations(df, key).select(F.col(key).alias("_bad_key"))
    if fits_broadcast(bad, BAD_KEYS_BROADCAST_MAX_ROWS):
        bad = F.broadcast(bad)
    suspects = df.join(bad, df[key].eqNullSafe(bad["_bad_key"]), "left_semi")
    per_row = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
