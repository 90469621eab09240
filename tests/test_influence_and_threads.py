"""Influence of accounts and documents of threads against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from nestflow.operators.influence import influence
from nestflow.plans.account_jobs import account_influence
from nestflow.plans.thread_jobs import thread_search_documents
from plain_builders import build_documents, canonical, json_time, rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def solved(ids: list, pairs: set) -> dict:
    """Scores that solve all equations at once."""
    place = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[place[b], place[a]] = 1
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)).tolist()))


@pytest.mark.parametrize(
    "pairs",
    [set(), {(1, 2)}, {(1, 2), (2, 1)}, {(k, k % 9 + 1) for k in range(1, 10)} | {(k, 1) for k in range(2, 12)}],
    ids=["no links", "one link", "a circle of two", "a long circle and a centre"],
)
def test_influence_of_small_networks(spark, pairs):
    ids = list(range(1, 13))
    members = spark.createDataFrame([(k,) for k in ids], "id long")
    found = {r["id"]: r for r in influence(members, spark.createDataFrame(list(pairs), "source long, target long")).collect()}
    assert {k: r["score"] for k, r in found.items()} == pytest.approx(solved(ids, pairs), rel=1e-3)
    assert {k: (r["n_endorsers"], r["n_endorsed"]) for k, r in found.items()} == {
        k: (sum(b == k for _, b in pairs), sum(a == k for a, _ in pairs)) for k in ids
    }


def test_account_influence(spark, folder):
    ids = sorted({a["id"] for a in rows(folder, "accounts")})
    authors = defaultdict(set)
    for post in rows(folder, "tweets"):
        authors[post["id"]].add(post["author_id"])
    pairs = {(a, m["account_id"]) for m in rows(folder, "tweet_mentions") for a in authors.get(m["tweet_id"], ())}
    pairs |= {(p["author_id"], b) for p in rows(folder, "tweets") for b in authors.get(p["parent_id"], ())}
    pairs = {(a, b) for a, b in pairs if a != b and a in set(ids) and b in set(ids)}
    found = account_influence(spark, folder).collect()
    assert len(found) == len(ids) and sum(r["score"] for r in found) == pytest.approx(1)
    assert {r["id"]: r["score"] for r in found} == pytest.approx(solved(ids, pairs), rel=1e-3)
    assert sum(r["n_endorsers"] for r in found) == sum(r["n_endorsed"] for r in found) == len(pairs)


def top_of(post: str, parents: dict) -> str | None:
    seen = set()
    while parents[post] in parents and post not in seen:
        seen.add(post)
        post = parents[post]
    return None if post in seen else post


def test_thread_search_documents(spark, folder):
    posts = [p for p in rows(folder, "tweets") if p["id"] is not None]
    parents = {p["id"]: min((q["parent_id"] for q in posts if q["id"] == p["id"] and q["parent_id"] is not None), default=None) for p in posts}
    tops = {post: top_of(post, parents) for post in parents}
    texts = defaultdict(set)
    for tag in rows(folder, "hashtags"):
        texts[tag["id"]].add(tag["value"])
    tags = defaultdict(set)
    for link in rows(folder, "tweet_hashtags"):
        if link["hashtag_id"] is not None and tops.get(link["tweet_id"]) not in (None, link["tweet_id"]):
            tags[tops[link["tweet_id"]]] |= texts[link["hashtag_id"]]
    reposts = defaultdict(list)
    for post in posts:
        if tops[post["id"]] not in (None, post["id"]):
            reposts[tops[post["id"]]].append(post)

    want = []
    for post, document in build_documents(folder):
        if post is None or tops[post] != post:
            continue
        own = reposts[post]
        times = [p["happended_at"] for p in own if p["happended_at"] is not None]
        document = {**document, "repost_count": len({p["id"] for p in own}), "reposter_count": len({p["author_id"] for p in own} - {None})}
        if times:
            document["last_repost_at"] = json_time(max(times))
        want.append((post, canonical(document), frozenset(tags[post]) if post in tags and tags[post] else None))

    found = []
    for row in thread_search_documents(spark, folder).collect():
        document = json.loads(row["jsn"])
        used = document.pop("repost_hashtags", None)
        assert used is None or len(used) == len(set(used))
        found.append((row["tweet_id"], canonical(document), None if used is None else frozenset(used)))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert any(tag for _, _, tag in found)
