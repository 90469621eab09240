"""Reading the source tables by their declared schemas, and writing result tables.

The six relational inputs of the post documents are declared here.  Reading
checks each table's schema first, so a missing column or a changed type stops
a build before any Spark job runs; only the declared columns are selected, so
Parquet scans read nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of the six source tables of the post documents.
# "timestamp" accepts both timestamp and timestamp_ntz.
SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "accounts": {
        "id": "bigint",
        "screen_name": "string",
        "name": "string",
        "description": "string",
        "followers_count": "bigint",
        "friends_count": "bigint",
        "statuses_count": "bigint",
    },
    "tweets": {
        "id": "string",
        "content": "string",
        "location": "string",
        "retweet_count": "bigint",
        "favorite_count": "bigint",
        "happended_at": "timestamp",
        "author_id": "bigint",
        "country_id": "bigint",
        "parent_id": "string",
    },
    "tweet_mentions": {"tweet_id": "string", "account_id": "bigint"},
    "tweet_hashtags": {"tweet_id": "string", "hashtag_id": "bigint"},
    "hashtags": {"id": "bigint", "value": "string"},
    "countries": {"id": "bigint", "code": "string", "name": "string"},
}

# Export queue and response log: any table with an integer id and a JSON text
# column, and the log of bulk responses.
QUEUE_SCHEMA = {"id": "bigint", "jsn": "string", "queued_at": "timestamp"}
RESPONSES_SCHEMA = {"batch_id": "bigint", "sent_at": "timestamp", "status": "int", "content": "string"}

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or has it with another type."""


def _type_matches(actual: T.DataType, declared: str) -> bool:
    if declared == "timestamp":
        return isinstance(actual, _TIMESTAMPS)
    return actual.simpleString() == declared


def schema_problems(df: DataFrame, declared: Mapping[str, str]) -> list[str]:
    """Human-readable differences between a DataFrame and its declared columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, kind in declared.items():
        if name not in fields:
            problems.append(f"missing column {name} ({kind})")
        elif not _type_matches(fields[name], kind):
            problems.append(f"column {name} is {fields[name].simpleString()}, declared {kind}")
    return problems


def scan_table(spark: SparkSession, path: str, columns: Iterable[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table and keep only the named columns (pruned at the scan)."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns is not None else df


def table_file(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, source_dir: str, name: str, declared: Mapping[str, str]) -> DataFrame:
    """Read one table, refuse it when it does not match, and select its declared columns."""
    df = scan_table(spark, table_file(source_dir, name))
    problems = schema_problems(df, declared)
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*declared)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six source tables of the post documents, each checked against its schema."""
    return {name: read_declared(spark, source_dir, name, cols) for name, cols in SOURCE_SCHEMAS.items()}


def read_queue(spark: SparkSession, source_dir: str, name: str = "doc_queue") -> DataFrame:
    return read_declared(spark, source_dir, name, QUEUE_SCHEMA)


def read_responses(spark: SparkSession, source_dir: str, name: str = "bulk_responses") -> DataFrame:
    return read_declared(spark, source_dir, name, RESPONSES_SCHEMA)


def source_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source table: table_name, n_rows, and ok when its schema matches.

    The row counts of all tables are computed in one Spark job.  A table that is
    not ok still reports its row count.
    """
    parts = []
    for name, declared in SOURCE_SCHEMAS.items():
        df = scan_table(spark, table_file(source_dir, name))
        ok = not schema_problems(df, declared)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.col("n_rows"), F.lit(ok).alias("ok")
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Swap the folders ``new`` and ``path`` by renaming them; ``path`` need not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    live, spare, aside = folder(path), folder(new), folder(f"{path}-replaced")
    files = live.getFileSystem(spark._jsc.hadoopConfiguration())
    steps = [(spare, live), (aside, spare)]
    if files.exists(live):
        steps.insert(0, (live, aside))
    for source, target in steps:
        if files.exists(source) and not files.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")


def refresh_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back.

    The new table is written whole to ``<path>-spare`` and then put in place by renaming folders, so a reader or a
    run that stops finds the old table, the new one or none, never a part.  The table that was replaced becomes the
    spare folder, which the next refresh overwrites: there are never more than two copies.  The file system must
    rename folders in one step, as HDFS does.
    """
    path = path.rstrip("/")
    spare = f"{path}-spare"
    writer = df.write.mode("overwrite").format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(spare)
    _put_in_place(df.sparkSession, spare, path)
    return df.sparkSession.read.format(fmt).load(path)
