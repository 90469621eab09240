"""Jobs about hashtags: those used together, and those that trend on each day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators.nesting import resolve_bridge
from nestflow.plans.account_jobs import ranked
from nestflow.sources.tables import read_sources


def carried_hashtags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct hashtag texts of every post id: tweet_id, hashtag; neither is null."""
    links = tables["tweet_hashtags"].where(F.col("tweet_id").isNotNull()).select("tweet_id", "hashtag_id")
    texts = resolve_bridge(links, tables["hashtags"], "hashtag_id", "id")
    return texts.where(F.col("value").isNotNull()).select("tweet_id", F.col("value").alias("hashtag")).distinct()


def related_hashtags(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hashtag, those used together with it, so that search can suggest related topics.

    Columns: hashtag, related, n_both (post ids that carry both), similarity (that number divided by the post ids that
    carry at least one of the two) and rank.  Each pair is counted in one direction and then turned round.
    """
    carried = carried_hashtags(read_sources(spark, source_dir))
    uses = carried.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    pairs = carried.join(carried.select("tweet_id", F.col("hashtag").alias("related")), "tweet_id").where("hashtag < related")
    pairs = pairs.groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("n_both"))
    pairs = pairs.join(uses, "hashtag").join(uses.select(F.col("hashtag").alias("related"), F.col("n").alias("n_related")), "related")
    similarity = F.col("n_both") / (F.col("n") + F.col("n_related") - F.col("n_both"))
    directions = F.array(F.struct("hashtag", "related"), F.struct(F.col("related").alias("hashtag"), F.col("hashtag").alias("related")))
    both = pairs.select(F.explode(directions).alias("pair"), "n_both", similarity.alias("similarity")).select("pair.*", "n_both", "similarity")
    return ranked(both, "similarity", "hashtag").select("hashtag", "related", "n_both", "similarity", "rank")


def trending_hashtags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's hashtags, ranked by how far their posts exceed the daily average of the seven days before.

    Columns: day, hashtag, n_posts, n_week_before, growth, rank.  Days without posts count as 0.  Ranks compare
    seven times the growth, a whole number, so rounding cannot part equal growths.
    """
    tables = read_sources(spark, source_dir)
    posts = tables["tweets"].where(F.col("happended_at").isNotNull())
    posts = posts.select(F.col("id").alias("tweet_id"), F.to_date("happended_at").alias("day")).distinct()
    daily = posts.join(carried_hashtags(tables), "tweet_id").groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    # A hashtag has one row a day here, so these windows stay small.
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    daily = daily.withColumn("n_week_before", F.coalesce(F.sum("n_posts").over(week), F.lit(0)))
    trends = ranked(daily.withColumn("excess", 7 * F.col("n_posts") - F.col("n_week_before")), "excess", "day")
    growth = F.col("n_posts") - F.col("n_week_before") / 7
    return trends.select("day", "hashtag", "n_posts", "n_week_before", growth.alias("growth"), "rank")


_CARRIED_SQL = """carried AS (
    SELECT DISTINCT l.tweet_id, h.value AS hashtag
    FROM tweet_hashtags l JOIN hashtags h ON h.id = l.hashtag_id
    WHERE l.tweet_id IS NOT NULL AND h.value IS NOT NULL)"""

RELATED_HASHTAGS_SQL = f"""
WITH {_CARRIED_SQL},
uses AS (SELECT hashtag, count(*) AS n FROM carried GROUP BY hashtag),
pairs AS (
    SELECT a.hashtag, b.hashtag AS related, count(*) AS n_both
    FROM carried a JOIN carried b ON a.tweet_id = b.tweet_id AND a.hashtag <> b.hashtag
    GROUP BY a.hashtag, b.hashtag),
scored AS (
    SELECT p.hashtag, p.related, n_both, n_both / (u.n + v.n - n_both) AS similarity
    FROM pairs p JOIN uses u ON u.hashtag = p.hashtag JOIN uses v ON v.hashtag = p.related)
SELECT *, rank() OVER (PARTITION BY hashtag ORDER BY similarity DESC) AS rank FROM scored
"""

TRENDING_HASHTAGS_SQL = f"""
WITH {_CARRIED_SQL},
daily AS (
    SELECT CAST(t.happended_at AS DATE) AS day, c.hashtag, count(DISTINCT t.id) AS n_posts
    FROM tweets t JOIN carried c ON c.tweet_id = t.id
    WHERE t.happended_at IS NOT NULL GROUP BY 1, 2),
weeks AS (
    SELECT d.day, d.hashtag, d.n_posts, CAST(coalesce(sum(e.n_posts), 0) AS BIGINT) AS n_week_before
    FROM daily d LEFT JOIN daily e ON e.hashtag = d.hashtag AND e.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY d.day, d.hashtag, d.n_posts)
SELECT *, n_posts - n_week_before / 7 AS growth,
       rank() OVER (PARTITION BY day ORDER BY 7 * n_posts - n_week_before DESC) AS rank
FROM weeks
"""
