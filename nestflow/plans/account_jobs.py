"""Jobs about accounts: the most mentioned ones, a search document for each, and how influential they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.json import to_sparse_json
from nestflow.operators.influence import influence
from nestflow.operators.keys import require_unique_key
from nestflow.operators.nesting import attach_children, nest_columns, resolve_bridge
from nestflow.plans.documents import ACCOUNT_FIELDS, account_profiles
from nestflow.sources.tables import read_sources


def ranked(df: DataFrame, by: str, *within: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a larger value; equal values share a rank.

    Rows are ranked among those with the same ``within`` columns, or among all.  Only the distinct values are put in
    order, with their numbers of rows, never the rows themselves.  None of these columns may be null.
    """
    values = df.groupBy(*within, by).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.partitionBy(*within).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(*within, by, (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).alias("rank"))
    return df.join(ranks, [*within, by])


def hot_mention_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mentioned account by the posts that mention it: rank, account_id, n_posts, n_links, share.

    These are the hot keys of the mention aggregation.  Links are counted per account and post first, so one
    account that holds a large part of them is spread over many tasks.
    """
    tables = read_sources(spark, source_dir)
    mentions = tables["tweet_mentions"]
    per_post = mentions.groupBy("account_id", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    per_account = per_post.groupBy("account_id").agg(F.count("tweet_id").alias("n_posts"), F.sum("n").alias("n_links"))
    known = per_account.join(tables["accounts"].select(F.col("id").alias("account_id")), "account_id", "left_semi")
    share = F.col("n_links") / mentions.agg(F.count(F.lit(1))).scalar()
    return ranked(known, "n_posts").select("rank", "account_id", "n_posts", "n_links", share.alias("share"))


def account_search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per account (id, jsn): its profile, the number of its posts and the hashtags it posts under.

    Posts and hashtag texts are made distinct per account before they are folded, so an account with millions of
    posts brings only its distinct hashtags into one row.
    """
    tables = read_sources(spark, source_dir)
    require_unique_key(tables["accounts"], "id", "accounts")
    posts = tables["tweets"].where(F.col("author_id").isNotNull()).select("author_id", F.col("id").alias("tweet_id")).distinct()
    counts = posts.groupBy("author_id").agg(F.count(F.lit(1)).alias("post_count"))
    texts = resolve_bridge(tables["tweet_hashtags"].select("tweet_id", "hashtag_id"), tables["hashtags"], "hashtag_id", "id")
    used = posts.join(texts.select("tweet_id", "value").distinct(), "tweet_id").select("author_id", "value").distinct()
    # collect_list skips nulls, so each text is wrapped.
    folded = F.array_sort(F.transform(F.collect_list(F.struct("value")), lambda x: x["value"]))
    rows = attach_children(account_profiles(tables["accounts"]), counts, "id", "author_id")
    rows = attach_children(rows, used.groupBy("author_id").agg(folded.alias("hashtags")), "id", "author_id")
    members = [(f, F.col(f"profile.{f}")) for f in ACCOUNT_FIELDS]
    members += [("post_count", F.coalesce("post_count", F.lit(0))), ("hashtags", F.col("hashtags"))]
    return rows.select("id", to_sparse_json(nest_columns(members)).alias("jsn"))


def endorsements(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct pairs of accounts (source, target): source mentions target in a post, or reposts one of its posts."""
    posts = tables["tweets"].where(F.col("author_id").isNotNull()).select("id", "parent_id", F.col("author_id").alias("source"))
    written = posts.select(F.col("id").alias("tweet_id"), "source").distinct()
    mentions = written.join(tables["tweet_mentions"].select("tweet_id", F.col("account_id").alias("target")).distinct(), "tweet_id")
    reposts = posts.where(F.col("parent_id").isNotNull()).select("source", F.col("parent_id").alias("tweet_id")).distinct()
    reposted = reposts.join(written.withColumnRenamed("source", "target"), "tweet_id")
    pairs = mentions.select("source", "target").union(reposted.select("source", "target")).where("source != target").distinct()
    known = tables["accounts"].select("id")
    return pairs.join(known, pairs["source"] == known["id"], "left_semi").join(known, pairs["target"] == known["id"], "left_semi")


def account_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account by who mentions and reposts it: id, n_endorsers, n_endorsed, score.

    Search can rank the posts of influential accounts higher by the score.
    """
    tables = read_sources(spark, source_dir)
    return influence(tables["accounts"].select("id").where(F.col("id").isNotNull()).distinct(), endorsements(tables))
