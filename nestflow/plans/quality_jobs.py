"""Checks and reports on the source tables and the documents built from them.

Aggregations here pre-aggregate before they shuffle: a value shared by a third
of all rows (a viral parent, a celebrity account) collapses into one partial
count per task before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.json import to_sparse_json
from nestflow.operators.keys import key_violation_details, key_violations
from nestflow.operators.threads import thread_roots as follow_threads
from nestflow.plans.documents import DOCUMENT_FIELDS, ROOT_FIELDS, PostDocuments, hashtag_arrays
from nestflow.sources.tables import (
    QUEUE_SCHEMA,
    SOURCE_SCHEMAS,
    read_declared,
    read_sources,
    scan_table,
    source_schema_report,
    table_file,
)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, n_rows and ok for each of the six source tables."""
    return source_schema_report(spark, source_dir)


def account_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account ids that are null or repeated, with their row counts."""
    accounts = read_declared(spark, source_dir, "accounts", SOURCE_SCHEMAS["accounts"])
    return key_violations(accounts.select("id"), "id")


# Key column of every table whose key is checked.
KEYED_TABLES = {"tweets": "id", "accounts": "id", "hashtags": "id", "countries": "id", "doc_queue": "id"}


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated keys per table: table_name, key_value, n_rows, n_distinct_rows."""
    parts = []
    for name, key in KEYED_TABLES.items():
        declared = QUEUE_SCHEMA if name == "doc_queue" else SOURCE_SCHEMAS[name]
        read_declared(spark, source_dir, name, declared)
        whole = scan_table(spark, table_file(source_dir, name))
        v = key_violation_details(whole, key)
        parts.append(
            v.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "n_rows",
                "n_distinct_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reference_counts(name: str, source: DataFrame, col: str, targets: DataFrame) -> DataFrame:
    """n_rows, n_null and n_dangling of one reference, with values counted before the join."""
    values = source.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = targets.select(F.col(targets.columns[0]).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = values.join(keys, values["_v"] == keys["_k"], "left")
    return joined.agg(
        F.lit(name).alias("ref"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(
            F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("n_dangling"),
    )


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each link the documents use: ref, n_rows, n_null, n_dangling (exact, untrimmed ids)."""
    t = read_sources(spark, source_dir)
    accounts, tweets, countries, hashtags = (t[n].select("id") for n in ("accounts", "tweets", "countries", "hashtags"))
    refs = [
        ("tweets.author_id", t["tweets"], "author_id", accounts),
        ("tweets.country_id", t["tweets"], "country_id", countries),
        ("tweets.parent_id", t["tweets"], "parent_id", tweets),
        ("tweet_mentions.tweet_id", t["tweet_mentions"], "tweet_id", tweets),
        ("tweet_hashtags.tweet_id", t["tweet_hashtags"], "tweet_id", tweets),
        ("tweet_mentions.account_id", t["tweet_mentions"], "account_id", accounts),
        ("tweet_hashtags.hashtag_id", t["tweet_hashtags"], "hashtag_id", hashtags),
    ]
    parts = [_reference_counts(name, src, col, tgt) for name, src, col, tgt in refs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiplied_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post ids with more than one document: n_rows, n_docs, n_distinct_docs.

    Documents serialise arrays in sorted order, so equal documents have equal
    text and distinct texts are distinct documents.  Texts are told apart by their
    digests, which are all that is shuffled.
    """
    b = PostDocuments(read_sources(spark, source_dir))
    docs = b.document_texts()
    per_text = docs.groupBy("tweet_id", F.unhex(F.sha2("jsn", 256)).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_text.groupBy("tweet_id").agg(
        F.sum("_n").cast("bigint").alias("n_docs"), F.count(F.lit(1)).alias("n_distinct_docs")
    )
    multiplied = per_id.where(F.col("n_docs") > 1)
    rows = b.tables["tweets"].groupBy(F.col("id").alias("tweet_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return multiplied.join(rows, "tweet_id", "left").select("tweet_id", "n_rows", "n_docs", "n_distinct_docs")


def document_field_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many documents carry each top-level key, plus empty_author, null_hashtag, empty_document and all."""
    author_empty = F.col("author").isNotNull() & (F.to_json("author") == F.lit("{}"))
    null_hashtag = F.coalesce(F.exists("hashtags", lambda h: h.isNull()), F.lit(False))
    held = {f: F.col(f).isNotNull() for f in ROOT_FIELDS} | {"empty_author": author_empty, "null_hashtag": null_hashtag}
    docs = PostDocuments(read_sources(spark, source_dir)).measured_documents(held)
    docs = docs.withColumn("parent", F.col("parent").isNotNull()).withColumn("all", F.lit(True))
    doc_empty = F.lit(True)
    for f in DOCUMENT_FIELDS:
        doc_empty = doc_empty & ~F.col(f)
    docs = docs.withColumn("empty_document", doc_empty)
    names = DOCUMENT_FIELDS + ["empty_author", "null_hashtag", "empty_document", "all"]
    wide = docs.agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (field, n_docs)").select(
        "field", F.col("n_docs").cast("bigint")
    )


def collapsed_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts whose distinct mentioned accounts outnumber their distinct mention documents."""
    b = PostDocuments(read_sources(spark, source_dir))
    links = b.tables["tweet_mentions"].join(b.profiles, b.tables["tweet_mentions"]["account_id"] == b.profiles["id"])
    per_post = links.groupBy("tweet_id").agg(
        F.count_distinct("account_id").alias("n_accounts"), F.size(F.collect_set("profile")).cast("bigint").alias("n_mentions")
    )
    return per_post.where(F.col("n_accounts") > F.col("n_mentions"))


def duplicate_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of at least two accounts with identical profile documents."""
    docs = PostDocuments(read_sources(spark, source_dir)).account_documents
    groups = docs.groupBy("jsn").agg(
        F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n_accounts"), F.max("id").alias("max_id")
    )
    return groups.where(F.col("n_accounts") >= 2).select("min_id", "jsn", "n_accounts", "max_id")


def eligible_root_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct ids of originals with a resolvable mention and a resolvable hashtag (no documents built)."""
    mentioned = tables["tweet_mentions"].join(
        tables["accounts"].select("id"), F.col("account_id") == F.col("id"), "left_semi"
    ).select("tweet_id")
    tagged = tables["tweet_hashtags"].join(
        tables["hashtags"].select("id"), F.col("hashtag_id") == F.col("id"), "left_semi"
    ).select("tweet_id")
    roots = tables["tweets"].where(F.col("parent_id").isNull()).select("id")
    roots = roots.join(mentioned, roots["id"] == mentioned["tweet_id"], "left_semi")
    roots = roots.join(tagged, roots["id"] == tagged["tweet_id"], "left_semi")
    return roots.distinct()


def parent_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repost with the fate of its parent: embedded, ineligible_root, not_root or dangling."""
    t = read_sources(spark, source_dir)
    per_id = t["tweets"].groupBy("id").agg(F.max(F.col("parent_id").isNull().cast("int")).alias("_has_root_row"))
    embedded = eligible_root_ids(t).withColumn("_embedded", F.lit(1))
    flags = per_id.join(embedded, "id", "left")
    reposts = t["tweets"].where(F.col("parent_id").isNotNull()).select(F.col("id").alias("tweet_id"), "parent_id")
    joined = reposts.join(flags, reposts["parent_id"] == flags["id"], "left")
    status = (
        F.when(F.col("_embedded") == 1, F.lit("embedded"))
        .when(F.col("_has_root_row") == 1, F.lit("ineligible_root"))
        .when(F.col("id").isNotNull(), F.lit("not_root"))
        .otherwise(F.lit("dangling"))
    )
    return joined.select("tweet_id", "parent_id", status.alias("status"))


TOP_PARENTS = 10


def top_parent_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most reposted parent ids: rank, parent_id, n_reposts, parent_exists."""
    tweets = read_declared(spark, source_dir, "tweets", SOURCE_SCHEMAS["tweets"])
    counts = tweets.where(F.col("parent_id").isNotNull()).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_reposts")
    )
    top = counts.orderBy(F.desc("n_reposts"), F.asc("parent_id")).limit(TOP_PARENTS)
    existing = (
        tweets.select("id")
        .join(F.broadcast(top.select("parent_id")), F.col("id") == F.col("parent_id"), "left_semi")
        .distinct()
        .withColumn("parent_exists", F.lit(True))
    )
    ranked = top.join(existing, top["parent_id"] == existing["id"], "left").select(
        F.row_number().over(Window.orderBy(F.desc("n_reposts"), F.asc("parent_id"))).cast("int").alias("rank"),
        "parent_id",
        "n_reposts",
        F.coalesce(F.col("parent_exists"), F.lit(False)).alias("parent_exists"),
    )
    return ranked


QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000


def document_sizes(builder: PostDocuments) -> DataFrame:
    """(size): UTF-8 bytes of the JSON text of every post document."""
    docs = builder.measured_documents({"size": F.octet_length(to_sparse_json(F.struct(*ROOT_FIELDS)))})
    # An embedded parent adds its own text, its key and, behind other members, a comma.
    member = F.col("parent.size") + len('"parent":') + (F.col("size") > len("{}")).cast("int")
    return docs.select((F.col("size") + F.coalesce(member, F.lit(0))).alias("size"))


def document_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the UTF-8 size of the post documents (q = 1.0 is the exact maximum)."""
    sizes = document_sizes(PostDocuments(read_sources(spark, source_dir)))
    agg = sizes.agg(
        F.percentile_approx("size", QUANTILES, QUANTILE_ACCURACY).alias("qs"), F.max("size").alias("max_size")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES + [1.0]])
    values = F.concat(F.col("qs"), F.array(F.col("max_size")))
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("size_q"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.size_q").cast("double").alias("size_q")
    )


def approx_distinct_hashtags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country_code of the documents, the approximate number of distinct hashtag texts.

    Only the members that decide the answer are joined (hashtag arrays and
    countries); HyperLogLog sketches are merged map-side, so the large group of
    posts without a country costs no more than any other.
    """
    t = read_sources(spark, source_dir)
    tags = hashtag_arrays(t["tweet_hashtags"], t["hashtags"])
    posts = t["tweets"].select("id", "country_id").join(tags, F.col("id") == tags["tweet_id"], "left")
    countries = t["countries"].select(F.col("id").alias("_cid"), F.col("code").alias("country_code"))
    with_country = posts.join(countries, posts["country_id"] == countries["_cid"], "left")
    values = with_country.select("country_code", F.explode_outer("hashtags").alias("tag"))
    return values.groupBy("country_code").agg(
        F.approx_count_distinct("tag", rsd=0.01).cast("double").alias("approx_values")
    )


def thread_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every distinct post id, the original at the top of its repost thread and the hops to it."""
    tweets = read_declared(spark, source_dir, "tweets", SOURCE_SCHEMAS["tweets"])
    return follow_threads(tweets.select("id", "parent_id"), "id", "parent_id")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the checks return; the tests compare each job with it.

ACCOUNT_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS n_rows FROM accounts GROUP BY id HAVING id IS NULL OR count(*) > 1
"""


def _key_violations_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, CAST(id AS VARCHAR) AS key_value, sum(copies)::BIGINT AS n_rows,
           count(*) AS n_distinct_rows
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    GROUP BY id
    HAVING id IS NULL OR sum(copies) > 1"""


SOURCE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _key_violations_sql(t) for t in ["tweets", "accounts", "hashtags", "countries", "doc_queue"]
)


def _reference_sql(ref: str, table: str, col: str, target: str) -> str:
    return f"""
    SELECT '{ref}' AS ref, count(*) AS n_rows,
           count(*) FILTER (WHERE s.{col} IS NULL) AS n_null,
           count(*) FILTER (WHERE s.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.id = s.{col}))
               AS n_dangling
    FROM {table} s"""


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _reference_sql("tweets.author_id", "tweets", "author_id", "accounts"),
        _reference_sql("tweets.country_id", "tweets", "country_id", "countries"),
        _reference_sql("tweets.parent_id", "tweets", "parent_id", "tweets"),
        _reference_sql("tweet_mentions.tweet_id", "tweet_mentions", "tweet_id", "tweets"),
        _reference_sql("tweet_hashtags.tweet_id", "tweet_hashtags", "tweet_id", "tweets"),
        _reference_sql("tweet_mentions.account_id", "tweet_mentions", "account_id", "accounts"),
        _reference_sql("tweet_hashtags.hashtag_id", "tweet_hashtags", "hashtag_id", "hashtags"),
    ]
)

TOP_PARENT_TWEETS_SQL = """
WITH counts AS (
    SELECT parent_id, count(*) AS n_reposts FROM tweets WHERE parent_id IS NOT NULL GROUP BY parent_id
)
SELECT CAST(row_number() OVER (ORDER BY n_reposts DESC, parent_id) AS INTEGER) AS rank, parent_id, n_reposts,
       EXISTS (SELECT 1 FROM tweets t WHERE t.id = counts.parent_id) AS parent_exists
FROM counts
ORDER BY n_reposts DESC, parent_id
LIMIT 10
"""

PARENT_STATUS_SQL = """
WITH mentioned AS (SELECT tm.tweet_id FROM tweet_mentions tm JOIN accounts a ON tm.account_id = a.id),
tagged AS (SELECT th.tweet_id FROM tweet_hashtags th JOIN hashtags h ON th.hashtag_id = h.id),
eligible AS (
    SELECT DISTINCT id FROM tweets
    WHERE parent_id IS NULL AND id IN (SELECT tweet_id FROM mentioned) AND id IN (SELECT tweet_id FROM tagged)
)
SELECT t.id AS tweet_id, t.parent_id,
       CASE WHEN t.parent_id IN (SELECT id FROM eligible) THEN 'embedded'
            WHEN EXISTS (SELECT 1 FROM tweets p WHERE p.id = t.parent_id AND p.parent_id IS NULL) THEN 'ineligible_root'
            WHEN EXISTS (SELECT 1 FROM tweets p WHERE p.id = t.parent_id) THEN 'not_root'
            ELSE 'dangling' END AS status
FROM tweets t
WHERE t.parent_id IS NOT NULL
"""
