"""Column-level jobs over whole tables: text cleanup and location conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.geojson import geojson_type, has_z, is_convertible, point_coordinates, wkt_to_geojson_text
from nestflow.functions.text import clean_text
from nestflow.sources.tables import SOURCE_SCHEMAS, read_declared


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_declared(spark, source_dir, name, SOURCE_SCHEMAS[name])


def normalize_account_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """id and the cleaned screen_name, name and description of every account."""
    accounts = _read(spark, source_dir, "accounts")
    return accounts.select("id", *[clean_text(c).alias(c) for c in ("screen_name", "name", "description")])


def normalize_tweet_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """tweet_id and cleaned content of every post row."""
    tweets = _read(spark, source_dir, "tweets")
    return tweets.select(F.col("id").alias("tweet_id"), clean_text("content").alias("content"))


def located_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    tweets = _read(spark, source_dir, "tweets")
    return tweets.where(F.col("location").isNotNull()).select(F.col("id").alias("tweet_id"), "location")


def tweet_locations_geojson(spark: SparkSession, source_dir: str) -> DataFrame:
    """tweet_id and the GeoJSON text of every located post row."""
    return located_posts(spark, source_dir).select("tweet_id", wkt_to_geojson_text("location").alias("geojson"))


def unconvertible_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """tweet_id and location of the post rows whose location would be missing from their document, or stop the build."""
    return located_posts(spark, source_dir).where(~is_convertible("location"))


def geometry_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located post rows per GeoJSON type: geo_type, n_rows, n_with_z."""
    located = located_posts(spark, source_dir)
    return (
        located.select(geojson_type("location").alias("geo_type"), has_z("location").alias("z"))
        .where(F.col("geo_type").isNotNull())
        .groupBy("geo_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("z"), F.lit(1))).alias("n_with_z"))
    )


def point_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """tweet_id, lon and lat of the posts located by a two-dimensional point."""
    located = located_posts(spark, source_dir).select("tweet_id", point_coordinates("location").alias("p"))
    return located.where(F.col("p").isNotNull()).select("tweet_id", "p.lon", "p.lat")


# Reference SQL (DuckDB) for the text cleanup: trim double quotes from both
# ends, then replace the two characters backslash, n with a space.  DuckDB
# string literals take a backslash as it is.

NORMALIZE_ACCOUNT_TEXT_SQL = r"""
SELECT id,
       replace(trim(screen_name, '"'), '\n', ' ') AS screen_name,
       replace(trim(name, '"'), '\n', ' ') AS name,
       replace(trim(description, '"'), '\n', ' ') AS description
FROM accounts
"""

NORMALIZE_TWEET_CONTENT_SQL = r"""
SELECT id AS tweet_id, replace(trim(content, '"'), '\n', ' ') AS content
FROM tweets
"""
