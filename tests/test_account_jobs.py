"""Mentioned accounts and account documents against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from nestflow.plans.account_jobs import account_search_documents, hot_mention_accounts, ranked
from plain_builders import account_doc, rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def unique_accounts(folder: str) -> bool:
    ids = [a["id"] for a in rows(folder, "accounts")]
    return len(ids) == len(set(ids))


def test_ranks_share_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 1)], "k string, n long")
    assert {r["k"]: r["rank"] for r in ranked(df, "n").collect()} == {"b": 1, "a": 2, "c": 2, "d": 4}


def test_hot_mention_accounts(spark, folder):
    links = rows(folder, "tweet_mentions")
    known = {a["id"] for a in rows(folder, "accounts")}
    posts, counts = defaultdict(set), defaultdict(int)
    for link in links:
        if link["account_id"] in known:
            posts[link["account_id"]].add(link["tweet_id"])
            counts[link["account_id"]] += 1
    want = {
        (1 + sum(len(p) > len(posts[a]) for p in posts.values()), a, len(posts[a]), counts[a], counts[a] / len(links)) for a in posts
    }
    found = [tuple(r) for r in hot_mention_accounts(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want


def test_account_search_documents(spark, folder):
    assert unique_accounts(folder)
    values = defaultdict(list)
    for tag in rows(folder, "hashtags"):
        values[tag["id"]].append(tag["value"])
    tags = defaultdict(set)
    for link in rows(folder, "tweet_hashtags"):
        tags[link["tweet_id"]].update(values[link["hashtag_id"]])
    posts = defaultdict(set)
    for post in rows(folder, "tweets"):
        posts[post["author_id"]].add(post["id"])
    found = account_search_documents(spark, folder).collect()
    documents = {r["id"]: json.loads(r["jsn"]) for r in found}
    assert len(found) == len(documents) == len(rows(folder, "accounts"))
    for account in rows(folder, "accounts"):
        document = documents[account["id"]]
        used = {t for p in posts[account["id"]] for t in tags[p]}
        hashtags = document.pop("hashtags", [])
        assert len(hashtags) == len(used) and set(hashtags) == used
        assert document == {**account_doc(account), "post_count": len(posts[account["id"]])}
