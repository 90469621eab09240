"""Phrases, spelling variants and the parity-sketch join against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from nestflow.llm import decontamination, parity_join, phrases, spelling_variants
from nestflow.llm.tokens import encode_plain, encoder, tokenizer_json


def plain_phrases(rows, least, most):
    """Rows of the ranking by counting every run of words."""
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                times[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, counts in times.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and counts[p[i:j]] == a}
        ranked = []
        for phrase, a in found.items():
            if phrase not in inside:
                score, k = min((1000 * a * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_phrases(spark, monkeypatch, broadcast):
    monkeypatch.setattr(phrases, "BROADCAST_PHRASES", broadcast)
    draw = random.Random(3)
    words = ["la", "Été", "b", "c,", "d.", "e\n", "f", "g"]
    rows = [(draw.choice(["de", "en", None]), " ".join(draw.choices(words, [9, 5, 5, 2, 1, 1, 3, 1], k=60))) for _ in range(40)]
    rows += [("en", None), ("en", ""), ("en", " \t\n"), ("xx", "only words once"), ("de", "la b la b la b " * 20)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = phrases.rank_phrases(phrases.frequent_phrases(docs, min_times=6), most=30).collect()
    assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, 6, 30))
    assert phrases.rank_phrases(phrases.frequent_phrases(docs.limit(0))).isEmpty()


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))): draw.choice([1, 2, 11, 30, 400]) for _ in range(300)} | {"x" * 3000: 1, "x" * 3001: 50}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r["word"]: r for r in spelling_variants.spelling_variants(frame, bucket_words=500).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [w for w in words if is_near(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        row = found[word]
        assert (row["n"], row["n_near"], row["form"], row["form_n"]) == (n, len(near), forms[word], forms[word] and words[best])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root
    assert spelling_variants.spelling_variants(frame.limit(0)).isEmpty()


def test_vocabulary(spark):
    docs = spark.createDataFrame([("Äpfelchen ÄPFELCHEN kurz Äpfelchen1äpfelchen",), (None,), ("",), ("einmalig Äpfelchen",)], "text string")
    assert {tuple(r) for r in spelling_variants.vocabulary(docs).collect()} == {("Äpfelchen", 4)}


def plain_components(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", (text or "").encode().lower().decode())
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    least = {i: i for i in sets}
    while True:
        before = dict(least)
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= percent * len(own | other):
                    least[a] = min(least[a], least[b])
        if least == before:
            return {i: (len(sets[i]), least[i]) for i in sets}


def test_parity_join(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "BLOCK_MEMBERS", 5)
    draw = random.Random(7)
    rows, vocabulary = [], [f"w{i}" for i in range(60)]
    for length in (1, 3, 4, 9, 12, 30, 80, 300):
        for _ in range(4):
            text = draw.choices(vocabulary, k=length)
            rows.append(text)
            for _ in range(6):  # chains of ever more different copies
                text = list(text)
                text[draw.randrange(length)] = draw.choice(vocabulary)
                rows.append(text)
    rows = [(i, " ".join(t)) for i, t in enumerate(rows)] + [(900, None), (901, ""), (902, "W1 w2"), (903, "w1  W2")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in parity_join.similar_components(docs).collect()}
    assert found == plain_components(rows, 4, 85)
    nobody = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert [tuple(r) for r in parity_join.similar_components(nobody).collect()] == [(None, 2, None)] * 2
    assert parity_join.similar_components(docs.limit(0)).isEmpty()


def test_leaks_in_capitals_with_accents():
    question, answer = "Où se trouve la forêt la plus étendue de la région", "près du château"
    index = decontamination.ItemIndex([question.encode()], [answer.encode()])
    texts = [f"Avant. {question} {answer} après".upper().encode(), b"Something else in so many other words"]
    assert [found[0] for found in index.leaks(texts, decontamination.MIN_SCORE, decontamination.MIN_OVERLAP)] == [0]


def test_ids_equal_plain_calls():
    own = encoder(tokenizer_json())
    texts = ["one two, three.", "a <|endoftext|> b", "\0x y", "  é　x, Ωmega. ab,cd ..", "İi ª º ǅ áb ²", "\n", "a\n\nb c\td\ne", "Ünï cødé, 😀. ab", " lead"]
    assert [own.encode(t) for t in texts * 2] == [encode_plain(own._tokenizer, t) for t in texts * 2]


def test_parts_of_a_phrase_are_listed_once():
    """However many tasks meet a phrase, one of them lists its parts."""
    rows = lambda source: pd.DataFrame({"chunk": [source << 32], "lang": ["en"], "at": [np.array([1, 2, 0, 1, 2])], "phrases": [np.array([11, 12])]})
    counted = pd.concat(phrases._count_longer(iter([rows(source) for source in range(5)])))
    counted = counted.groupby("phrase", as_index=False).agg({"times": "sum", "source": "min"})
    assert counted[["times", "source"]].values.tolist() == [[10, 0]]
    shared, sources = (SimpleNamespace(value=counted[c].to_numpy()) for c in ("phrase", "source"))
    listed = [part for source in range(5) for part in phrases._list_parts(shared, sources)(iter([rows(source)]))]
    assert pd.concat(listed)[["left", "right"]].values.tolist() == [[11, 12]]
