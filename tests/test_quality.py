"""Source checks and document reports compared with plain-Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nestflow.operators.threads import thread_roots
from nestflow.plans import quality_jobs, queue_jobs
from nestflow.plans.documents import PostDocuments
from nestflow.sources.tables import SchemaMismatch, read_sources
from plain_builders import account_doc, build_documents, rows


def _walk(parent_of: dict, tid: str):
    """(root_id, depth, status) by following parents one step at a time."""
    if parent_of[tid] is None:
        return tid, 0, "root"
    seen, node, depth = {tid}, tid, 0
    while True:
        nxt = parent_of[node]
        if nxt is None:
            return node, depth, "rooted"
        if nxt not in parent_of:
            return node, depth, "broken"
        if nxt in seen:
            return None, None, "cycle"
        seen.add(nxt)
        node, depth = nxt, depth + 1


def test_thread_roots(spark, odd):
    parents = defaultdict(list)
    for t in rows(odd, "tweets"):
        parents[t["id"]].append(t["parent_id"])
    parent_of = {tid: min((p for p in ps if p is not None), default=None) for tid, ps in parents.items()}
    expected = {tid: _walk(parent_of, tid) for tid in parent_of}
    got = {r["tweet_id"]: (r["root_id"], r["depth"], r["status"]) for r in quality_jobs.thread_roots(spark, odd).collect()}
    assert got == expected


def test_thread_roots_on_long_chains_and_cycles(spark, tmp_path):
    # Made-up threads: a chain of 300 posts, a cycle of three and a post whose parent is gone.
    chain = [(f"c{i:03d}", f"c{i - 1:03d}" if i else None) for i in range(300)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x4", "x1")]
    broken = [("b1", "gone"), ("b2", "b1")]
    df = spark.createDataFrame(chain + cycle + broken, "id string, parent_id string")
    got = {r["tweet_id"]: (r["root_id"], r["depth"], r["status"]) for r in thread_roots(df).collect()}
    assert got["c299"] == ("c000", 299, "rooted")
    assert got["c000"] == ("c000", 0, "root")
    assert got["x4"] == (None, None, "cycle") and got["x1"] == (None, None, "cycle")
    assert got["b1"] == ("b1", 0, "broken") and got["b2"] == ("b1", 1, "broken")


def _account_docs(folder):
    return {a["id"]: json.dumps(account_doc(a), sort_keys=True) for a in rows(folder, "accounts")}


def test_collapsed_mentions(spark, sf01):
    docs = _account_docs(sf01)
    accounts, objects = defaultdict(set), defaultdict(set)
    for m in rows(sf01, "tweet_mentions"):
        if m["account_id"] in docs:
            accounts[m["tweet_id"]].add(m["account_id"])
            objects[m["tweet_id"]].add(docs[m["account_id"]])
    expected = {t: (len(accounts[t]), len(objects[t])) for t in accounts if len(accounts[t]) > len(objects[t])}
    got = {r["tweet_id"]: (r["n_accounts"], r["n_mentions"]) for r in quality_jobs.collapsed_mentions(spark, sf01).collect()}
    assert got == expected


def test_duplicate_profiles(spark, sf01):
    groups = defaultdict(list)
    for i, d in _account_docs(sf01).items():
        groups[d].append(i)
    expected = {min(ids): (len(ids), max(ids), json.loads(d)) for d, ids in groups.items() if len(ids) >= 2}
    got = {
        r["min_id"]: (r["n_accounts"], r["max_id"], json.loads(r["jsn"]))
        for r in quality_jobs.duplicate_profiles(spark, sf01).collect()
    }
    assert got == expected


def _docs(folder):
    return [(tid, json.dumps(doc, sort_keys=True)) for tid, doc in build_documents(folder)]


def test_multiplied_documents(spark, odd):
    docs = _docs(odd)
    n_rows = Counter(t["id"] for t in rows(odd, "tweets"))
    per_id = defaultdict(list)
    for tid, d in docs:
        per_id[tid].append(d)
    expected = {t: (n_rows[t], len(ds), len(set(ds))) for t, ds in per_id.items() if len(ds) > 1}
    got = {
        r["tweet_id"]: (r["n_rows"], r["n_docs"], r["n_distinct_docs"])
        for r in quality_jobs.multiplied_documents(spark, odd).collect()
    }
    assert got == expected


def test_document_field_counts(spark, odd):
    docs = [doc for _, doc in build_documents(odd)]
    expected = Counter()
    for doc in docs:
        for k in doc:
            expected[k] += 1
        expected["empty_author"] += doc.get("author") == {}
        expected["null_hashtag"] += None in doc.get("hashtags", [])
        expected["empty_document"] += doc == {}
        expected["all"] += 1
    got = {r["field"]: r["n_docs"] for r in quality_jobs.document_field_counts(spark, odd).collect()}
    assert set(got) == set(quality_jobs.DOCUMENT_FIELDS) | {"empty_author", "null_hashtag", "empty_document", "all"}
    assert got == {k: expected.get(k, 0) for k in got}


def test_measures_are_taken_before_parents_are_embedded(spark, odd, tmp_path):
    tables = read_sources(spark, odd)
    docs = PostDocuments(tables).documents().selectExpr("doc.hashtags IS NOT NULL", "doc.parent.hashtags IS NOT NULL", "doc.parent IS NULL")
    measured = PostDocuments(tables, scratch=str(tmp_path)).measured_documents({"tagged": F.col("hashtags").isNotNull()})
    measured = measured.selectExpr("tagged", "coalesce(parent.tagged, false)", "parent IS NULL")
    assert Counter(map(tuple, measured.collect())) == Counter(map(tuple, docs.collect()))
    assert [p.name for p in tmp_path.iterdir()] == ["measures"]
    assert spark.read.parquet(f"{tmp_path}/measures").columns == ["tweet_id", "parent_id", "_linked", "tagged"]


def test_approx_distinct_hashtags_within_error(spark, sf01):
    exact = defaultdict(set)
    for _, doc in build_documents(sf01):
        group = exact[doc.get("country_code")]
        group.update(h for h in doc.get("hashtags", []) if h is not None)
    got = {r["country_code"]: r["approx_values"] for r in quality_jobs.approx_distinct_hashtags(spark, sf01).collect()}
    assert set(got) == set(exact)
    for code, values in exact.items():
        n = len(values)
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(got[code] - n) <= tolerance, code


def test_document_size_quantiles_within_error(spark, sf01):
    sizes = sorted(len(json.dumps(doc, ensure_ascii=False, separators=(",", ":")).encode("utf-8")) for _, doc in build_documents(sf01))
    got = {r["q"]: r["size_q"] for r in quality_jobs.document_size_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    for q, value in got.items():
        exact = sizes[max(0, math.ceil(q * len(sizes)) - 1)]
        assert abs(value - exact) <= 0.02 * exact, q


def test_document_sizes_are_exact_and_move_no_texts(spark, odd, tmp_path):
    tables = read_sources(spark, odd)
    texts = PostDocuments(tables).document_texts().collect()
    sizes = quality_jobs.document_sizes(PostDocuments(tables, scratch=str(tmp_path))).collect()
    assert Counter(r["size"] for r in sizes) == Counter(len(r["jsn"].encode("utf-8")) for r in texts)
    assert [p.name for p in tmp_path.iterdir()] == ["measures"]
    assert spark.read.parquet(f"{tmp_path}/measures").columns == ["tweet_id", "parent_id", "_linked", "size"]


def _refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def test_invalid_queue_documents(spark, sf01, tmp_path):
    expected = {}
    for r in rows(sf01, "doc_queue"):
        text = r["jsn"]
        if text is None:
            continue
        try:
            json.loads(text, parse_constant=_refuse)
        except ValueError:
            expected[r["id"]] = "not_json"
            continue
        if "\n" in text or "\r" in text:
            expected[r["id"]] = "multi_line"
    got = {r["id"]: r["problem"] for r in queue_jobs.invalid_queue_documents(spark, sf01, str(tmp_path / "q")).collect()}
    assert got == expected


def test_schema_check_refuses_changed_types(spark, sf001, tmp_path):
    report = {r["table_name"]: (r["n_rows"], r["ok"]) for r in quality_jobs.source_schema_check(spark, sf001).collect()}
    assert all(ok for _, ok in report.values()) and len(report) == 6
    # A copy of the tables where hashtags.id has become text.
    folder = tmp_path / "changed"
    folder.mkdir()
    for name in ["tweets", "accounts", "tweet_mentions", "tweet_hashtags", "countries"]:
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), folder / f"{name}.parquet")
    tags = pq.read_table(f"{sf001}/hashtags.parquet")
    tags = tags.set_column(0, "id", pa.array([str(v) for v in tags.column("id").to_pylist()]))
    pq.write_table(tags, folder / "hashtags.parquet")
    report = {r["table_name"]: r["ok"] for r in quality_jobs.source_schema_check(spark, str(folder)).collect()}
    assert report["hashtags"] is False and report["tweets"] is True
    with pytest.raises(SchemaMismatch, match="hashtags"):
        read_sources(spark, str(folder))
