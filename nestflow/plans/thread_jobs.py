"""Search documents of whole threads: an original post with the reach of its reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.json import json_timestamp, to_sparse_json
from nestflow.operators.nesting import nest_columns, resolve_bridge
from nestflow.operators.threads import thread_roots
from nestflow.plans.documents import DOCUMENT_FIELDS, PostDocuments
from nestflow.sources.tables import read_sources


def repost_reach(tables: dict[str, DataFrame], reposts: DataFrame) -> DataFrame:
    """Per thread of ``reposts`` (tweet_id, root_id): root_id, repost_count, reposter_count, last_repost_at, repost_hashtags.

    Reposts are combined per thread and author, and hashtags per thread and text, before a thread is folded, so a viral
    post's reposts are spread over many tasks.  The last two columns are null without any value.
    """
    posts = tables["tweets"].select(F.col("id").alias("tweet_id"), "author_id", "happended_at")
    per_author = posts.join(reposts, "tweet_id").groupBy("root_id", "author_id").agg(F.max("happended_at").alias("last"))
    authors = per_author.groupBy("root_id").agg(F.count("author_id").alias("reposter_count"), F.max("last").alias("last"))
    counts = reposts.groupBy("root_id").agg(F.count(F.lit(1)).alias("repost_count"))

    links = resolve_bridge(tables["tweet_hashtags"].select("tweet_id", "hashtag_id"), tables["hashtags"], "hashtag_id", "id")
    texts = links.join(reposts, "tweet_id").select("root_id", "value").distinct()
    # collect_list skips nulls, so each text is wrapped.
    folded = F.array_sort(F.transform(F.collect_list(F.struct("value")), lambda x: x["value"]))
    tags = texts.groupBy("root_id").agg(folded.alias("repost_hashtags"))

    last = json_timestamp("last", tables["tweets"].schema["happended_at"].dataType).alias("last_repost_at")
    return counts.join(authors, "root_id").join(tags, "root_id", "left").select("root_id", "repost_count", "reposter_count", last, "repost_hashtags")


def thread_search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per thread (tweet_id, jsn): that of the post at its top, with the reach of its reposts.

    A viral post is then a single hit instead of one per repost.  Reposts whose original is gone head a thread of their
    own; posts that repost each other in a circle have none.
    """
    tables = read_sources(spark, source_dir)
    threads = thread_roots(tables["tweets"].select("id", "parent_id")).where(F.col("root_id").isNotNull())
    tops = threads.where(F.col("tweet_id") == F.col("root_id")).select("root_id")
    reach = repost_reach(tables, threads.where(F.col("tweet_id") != F.col("root_id")).select("tweet_id", "root_id"))
    rows = PostDocuments(tables).documents(only=tops.join(reach, "root_id", "left"))
    members = [(f, F.col(f"doc.{f}")) for f in DOCUMENT_FIELDS]
    members += [(f, F.coalesce(f, F.lit(0))) for f in ("repost_count", "reposter_count")]
    members += [(f, F.col(f)) for f in ("last_repost_at", "repost_hashtags")]
    return rows.select("tweet_id", to_sparse_json(nest_columns(members)).alias("jsn"))
