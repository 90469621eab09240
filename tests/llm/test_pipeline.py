"""All stages of the corpus pipeline on a small corpus made up for the test, with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren") for b in ("sa", "ku", "del", "vor", "nim")]
    text = lambda n: " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))
    good = {i: text(90) for i in range(12)}
    passage, item = text(60), text(20)
    rows = list(good.items())
    rows += [(20, good[0]), (21, good[1] + " more"), (22, f"{text(70)}\n{passage}"), (23, f"{passage}\n{text(70)}"), (24, f"{text(60)} {item} {text(60)}")]
    rows += [(30, None), (31, ""), (32, "too short"), (33, "again and again " * 60), (5, good[5]), (None, text(80))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id string, runs int"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 1) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)] + [(33, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, f"Question: {item}\nAnswer: {item.split()[0]}")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(good) <= set(ids) and {22, 23, None} <= set(ids)
    assert not {20, 21, 30, 31, 32, 33} & set(ids)
    assert passage not in kept.where("doc_id = 23").first()["text"] and passage in kept.where("doc_id = 22").first()["text"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(ids)
