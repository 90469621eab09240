"""Intermediate tables, written once to shared storage and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestflow.session import scratch_path


def staged(df: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Cut the lineage like ``checkpoint()``, but in compressed columns, a fraction of its size.

    Readers take a row group at a time, so rows with large arrays need small ones.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if row_group_bytes is not None:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
