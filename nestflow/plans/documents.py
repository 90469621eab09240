"""Post documents: the nested JSON search document of every post row.

The six source tables are folded into one document per ``tweets`` row::

    Account = {screen_name, name, description, followers_count, friends_count, statuses_count}
    Post    = {content, author: Account, parent: Root, hashtags: [text], mentions: [Account],
               location: GeoJSON, retweet_count, favorite_count, happended_at,
               country_code, country_name}
    Root    = Post without parent

Null members are left out at every depth.  Only an original post (null
``parent_id``) with at least one resolvable mention and one resolvable hashtag
is ever embedded as a parent, and nesting is one level deep.

Plan shape: authors and countries are joined while the post rows are still thin,
authors by shuffle (adaptive skew handling splits celebrity authors), countries
by a broadcast whose row count is checked.  The mention and hashtag links are
joined to their dimensions and aggregated per post, so a post's mentions and
hashtags never multiply each other, and both aggregates join the posts on the id
they are partitioned by.  A build writes these rows once and reads them as posts
and as parents.  Only posts with a parent are shuffled to embed it.

Documents are numbered before they are built: how many a post id will have follows
from a few narrow columns, so its first number joins the post with its links and
whole documents are never sorted.  Only ids with several documents, from repeated
posts, countries or parents, are numbered document by document.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.geojson import wkt_to_geojson
from nestflow.functions.json import json_timestamp, to_sparse_json
from nestflow.functions.text import clean_text
from nestflow.operators.batching import dense_ids
from nestflow.operators.keys import require_unique_key
from nestflow.operators.nesting import (
    attach_children,
    attach_lookup,
    collect_distinct_objects,
    collect_distinct_values,
    embed_parent,
    fits_broadcast,
    nest_columns,
    resolve_bridge,
)
from nestflow.session import scratch_path

# Profile fields of an account document, in output order; the first three are text.
ACCOUNT_FIELDS = ["screen_name", "name", "description", "followers_count", "friends_count", "statuses_count"]
ACCOUNT_TEXT_FIELDS = ["screen_name", "name", "description"]

# Top-level keys of a post document, in output order.
DOCUMENT_FIELDS = [
    "content",
    "author",
    "parent",
    "hashtags",
    "mentions",
    "location",
    "retweet_count",
    "favorite_count",
    "happended_at",
    "country_code",
    "country_name",
]
ROOT_FIELDS = [f for f in DOCUMENT_FIELDS if f != "parent"]

# Countries are a small fixed list; broadcast them only while this bound holds.
COUNTRY_BROADCAST_MAX_ROWS = 100_000
# Parents of posts with several documents are looked up by broadcast ids while these are few.
PARENT_IDS_BROADCAST_MAX_ROWS = 100_000


def account_profile(prefix: str = "") -> Column:
    """The cleaned profile struct of an account row."""
    return nest_columns(
        [(f, clean_text(F.col(prefix + f)) if f in ACCOUNT_TEXT_FIELDS else F.col(prefix + f)) for f in ACCOUNT_FIELDS]
    )


def account_profiles(accounts: DataFrame) -> DataFrame:
    """(id, profile) for every account."""
    return accounts.select("id", account_profile().alias("profile"))


def mention_arrays(tweet_mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """(tweet_id, mentions): distinct mentioned profiles per post, links to unknown accounts dropped."""
    resolved = resolve_bridge(tweet_mentions.select("tweet_id", "account_id"), profiles, "account_id", "id")
    return collect_distinct_objects(resolved, "tweet_id", "profile", "mentions")


def hashtag_arrays(tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """(tweet_id, hashtags): distinct hashtag texts per post, byte for byte, null kept once."""
    resolved = resolve_bridge(tweet_hashtags.select("tweet_id", "hashtag_id"), hashtags, "hashtag_id", "id")
    return collect_distinct_values(resolved, "tweet_id", "value", "hashtags")


def roots_of(rows: DataFrame, require_links: bool = True) -> DataFrame:
    """(tweet_id, root) of the original posts among enriched post rows.

    With ``require_links`` only originals with at least one resolvable mention
    and one resolvable hashtag are kept; these are the only embeddable parents.
    """
    originals = rows.where(F.col("parent_id").isNull())
    if require_links:
        originals = originals.where(F.col("mentions").isNotNull() & F.col("hashtags").isNotNull())
    return originals.select("tweet_id", nest_columns([(f, f) for f in ROOT_FIELDS]).alias("root"))


def with_parents(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Post rows with their whole document ``doc``, the parent embedded."""
    embedded = embed_parent(rows, roots, "parent_id", "tweet_id", "root", "parent")
    return embedded.withColumn("doc", nest_columns([(f, f) for f in DOCUMENT_FIELDS]))


@dataclass
class PostDocuments:
    """Builds the document tables from the six source DataFrames.

    ``tables`` maps accounts, tweets, tweet_mentions, tweet_hashtags, hashtags and
    countries to DataFrames with their declared columns.  A build writes the rows
    of its posts to ``scratch``, by default a new folder under the checkpoint
    folder; everything else is lazy.
    """

    tables: dict[str, DataFrame]
    check_account_key: bool = True
    scratch: str | None = None
    _checked: bool = field(default=False, init=False, repr=False)

    def _check(self) -> None:
        if self.check_account_key and not self._checked:
            require_unique_key(self.tables["accounts"], "id", "accounts")
            self._checked = True

    @cached_property
    def profiles(self) -> DataFrame:
        self._check()
        return account_profiles(self.tables["accounts"])

    @cached_property
    def account_documents(self) -> DataFrame:
        """(id, jsn) per account."""
        return self.profiles.select("id", to_sparse_json("profile").alias("jsn"))

    @cached_property
    def mentions(self) -> DataFrame:
        return mention_arrays(self.tables["tweet_mentions"], self.profiles)

    @cached_property
    def hashtags(self) -> DataFrame:
        return hashtag_arrays(self.tables["tweet_hashtags"], self.tables["hashtags"])

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows that are read more than once, and read them back."""
        path = f"{self.scratch or scratch_path(rows.sparkSession, 'posts')}/{name}"
        rows.write.option("compression", "zstd").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def document_numbers(self, require_links: bool = True) -> DataFrame:
        """(tweet_id, first_id, n_docs): how many documents each post id will have, and the first of their numbers.

        All documents are numbered 1..N in ascending post id.  A post has one for
        each matching country row and row of an embedded parent.
        """
        t = self.tables
        countries = t["countries"].groupBy(F.col("id").alias("country_id")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        posts = t["tweets"].select("id", "parent_id", "country_id").join(countries, "country_id", "left").fillna(1, ["_copies"])
        repeated = posts.where("parent_id IS NULL").groupBy(F.col("id").alias("_root")).agg(F.sum("_copies").alias("_roots"))
        repeated = self._write(repeated.where("_roots > 1 AND _root IS NOT NULL"), "repeated_roots")
        roots = repeated
        if require_links:
            for links, key, dim in (("tweet_mentions", "account_id", "accounts"), ("tweet_hashtags", "hashtag_id", "hashtags")):
                theirs = t[links].join(repeated, F.col("tweet_id") == F.col("_root"), "left_semi")
                resolved = theirs.join(t[dim].select("id"), F.col(key) == F.col("id"), "left_semi").select("tweet_id")
                roots = roots.join(resolved, F.col("_root") == F.col("tweet_id"), "left_semi")
        posts = posts.join(roots, F.col("parent_id") == F.col("_root"), "left").fillna(1, ["_roots"])
        times = F.sequence(F.lit(1).cast("bigint"), F.col("_copies") * F.col("_roots"))
        keys = posts.select(F.col("id").alias("tweet_id"), F.explode(times).alias("_time")).drop("_time")
        numbers = dense_ids(keys, "tweet_id", materialize=False, scratch=self.scratch and f"{self.scratch}/keys")
        return numbers.groupBy("tweet_id").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_docs"))

    def post_rows(
        self,
        tweets: DataFrame | None = None,
        only_their_links: bool = False,
        only: DataFrame | None = None,
        numbers: DataFrame | None = None,
    ) -> DataFrame:
        """Posts with every document member except parent, one row per post row and country row.

        Columns: tweet_id, parent_id, happended_at_ts (the raw timestamp) and the
        ROOT_FIELDS members, then first_id and n_docs when ``numbers`` has them.
        With ``only_their_links`` the link arrays are folded only for the ids of
        ``tweets`` (a semi-join that Catalyst pushes below the aggregation), for
        builds over a small part of the posts.  ``only`` (distinct ids and
        any columns to add) keeps those posts; it joins them with their links, so texts
        are not shuffled for it.
        """
        t = self.tables["tweets"] if tweets is None else tweets
        ts_type = t.schema["happended_at"].dataType
        mentions, hashtags = self.mentions, self.hashtags
        if only_their_links:
            ids = t.select(F.col("id").alias("_only"))
            mentions = mentions.join(ids, mentions["tweet_id"] == ids["_only"], "left_semi")
            hashtags = hashtags.join(ids, hashtags["tweet_id"] == ids["_only"], "left_semi")
        authors = self.profiles.withColumnRenamed("profile", "author")
        rows = attach_lookup(t, authors, "author_id", "id")
        countries = self.tables["countries"].select(
            "id", F.col("code").alias("country_code"), F.col("name").alias("country_name")
        )
        rows = attach_lookup(rows, countries, "country_id", "id", broadcast_max_rows=COUNTRY_BROADCAST_MAX_ROWS)
        if only is not None:
            rows = rows.join(only.withColumnRenamed(only.columns[0], "_only"), F.col("id") == F.col("_only"))
        rows = attach_children(rows, mentions, "id", "tweet_id")
        rows = attach_children(rows, hashtags, "id", "tweet_id")
        if numbers is not None:
            rows = attach_children(rows, numbers, "id", "tweet_id")
        return rows.select(
            F.col("id").alias("tweet_id"),
            "parent_id",
            F.col("happended_at").alias("happended_at_ts"),
            clean_text("content").alias("content"),
            "author",
            "hashtags",
            "mentions",
            wkt_to_geojson("location").alias("location"),
            "retweet_count",
            "favorite_count",
            json_timestamp("happended_at", ts_type).alias("happended_at"),
            "country_code",
            "country_name",
            *(["first_id", "n_docs"] if numbers is not None else []),
            *(only.columns[1:] if only is not None else []),
        )

    def roots(self, require_links: bool = True, among: DataFrame | None = None) -> DataFrame:
        """(tweet_id, root) for originals; with ``require_links`` only those with a mention and a hashtag.

        ``among`` (one column of ids) limits the build to those originals, for
        incremental runs that only need the parents of a few posts.
        """
        posts = self.tables["tweets"].where(F.col("parent_id").isNull())
        if among is not None:
            wanted = among.select(F.col(among.columns[0]).alias("_wanted")).distinct()
            wanted = self._write(wanted.join(posts.select("id"), F.col("_wanted") == F.col("id"), "left_semi"), "wanted_roots")
            if fits_broadcast(wanted, PARENT_IDS_BROADCAST_MAX_ROWS):
                wanted = F.broadcast(wanted)
            posts = posts.join(wanted, posts["id"] == wanted["_wanted"], "left_semi")
        return roots_of(self.post_rows(posts, only_their_links=among is not None), require_links)

    @cached_property
    def root_documents(self) -> DataFrame:
        """(tweet_id, jsn) of the originals that may be embedded as parents."""
        return self.roots().select("tweet_id", to_sparse_json("root").alias("jsn"))

    def documents(
        self, tweets: DataFrame | None = None, require_links: bool = True, only: DataFrame | None = None
    ) -> DataFrame:
        """(tweet_id, doc, happended_at_ts) per post row, times country and parent matches.

        ``tweets`` are the posts to build, by default all; ``only`` (distinct ids and any
        columns to add to the result) keeps some of them.
        """
        rows = self._write(self.post_rows(tweets, only_their_links=tweets is not None, only=only), "posts")
        if tweets is None and only is None:
            parents = roots_of(rows, require_links)
        else:
            parents = self.roots(require_links, among=rows.select("parent_id").where(F.col("parent_id").isNotNull()))
        return with_parents(rows, parents).select("tweet_id", "happended_at_ts", "doc", *(only.columns[1:] if only is not None else []))

    def measured_documents(self, measures: dict[str, Column]) -> DataFrame:
        """The measures of every document, and those of its embedded parent as the struct ``parent``.

        ``measures`` are named expressions over the ROOT_FIELDS of one post.  They are taken
        before parents are embedded, so only they are written and moved to embed them.
        """
        linked = F.col("mentions").isNotNull() & F.col("hashtags").isNotNull()
        taken = [column.alias(name) for name, column in measures.items()]
        rows = self._write(self.post_rows().select("tweet_id", "parent_id", linked.alias("_linked"), *taken), "measures")
        roots = rows.where("parent_id IS NULL AND _linked").select("tweet_id", F.struct(*measures).alias("_measures"))
        return embed_parent(rows, roots, "parent_id", "tweet_id", "_measures", "parent").select(*measures, "parent")

    def document_texts(self, tweets: DataFrame | None = None, require_links: bool = True) -> DataFrame:
        """(tweet_id, jsn) per post document."""
        return self.documents(tweets, require_links).select("tweet_id", to_sparse_json("doc").alias("jsn"))

    def numbered_rows(self, require_links: bool = True) -> DataFrame:
        """The written rows of all posts with the numbers of their documents."""
        return self._write(self.post_rows(numbers=self.document_numbers(require_links)), "posts")

    def numbered_texts(self, rows: DataFrame, roots: DataFrame) -> DataFrame:
        """(id, tweet_id, jsn): the documents of ``numbered_rows``, numbered 1..N in ascending post id."""
        text = to_sparse_json("doc").alias("jsn")
        single = with_parents(rows.where("n_docs = 1"), roots).select(F.col("first_id").alias("id"), "tweet_id", text)

        several = rows.where("n_docs IS NULL OR n_docs > 1")  # a null post id has no numbers to join; it comes first
        parent_ids = several.where("parent_id IS NOT NULL").select(F.col("parent_id").alias("_wanted")).distinct()
        if fits_broadcast(parent_ids, PARENT_IDS_BROADCAST_MAX_ROWS):
            roots = roots.join(F.broadcast(parent_ids), F.col("tweet_id") == F.col("_wanted"), "left_semi")
        texts = with_parents(several, roots).select("tweet_id", F.coalesce("first_id", F.lit(1)).alias("first_id"), text)
        texts = self._write(texts.withColumn("_text", F.monotonically_increasing_id()), "several/rows")
        keys = texts.select("tweet_id", "first_id", "_text")  # numbered alone, so texts are shuffled once
        ranked = dense_ids(keys, "tweet_id", "_rank", materialize=False, scratch=self.scratch and f"{self.scratch}/several")
        starts = ranked.groupBy(F.col("tweet_id").alias("_id")).agg(F.min("_rank").alias("_start"))
        ranked = ranked.join(starts, F.col("tweet_id").eqNullSafe(F.col("_id")))
        numbers = ranked.select("_text", (F.col("first_id") + F.col("_rank") - F.col("_start")).alias("id"))
        return single.unionByName(texts.join(numbers, "_text").select("id", "tweet_id", "jsn"))

    def staged(self, profiles: DataFrame, mentions: DataFrame, hashtags: DataFrame) -> PostDocuments:
        """A builder that reads profiles and link arrays from already written tables."""
        b = PostDocuments(self.tables, check_account_key=False, scratch=self.scratch)
        b.__dict__.update(profiles=profiles, mentions=mentions, hashtags=hashtags)
        return b
