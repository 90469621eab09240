"""Spelling variants by composing the vocabulary, a one-edit transducer and the vocabulary again.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  The minimised
acceptor of a set of words is composed with a transducer that copies letters but makes exactly one edit,
and with the acceptor again; each path that both sides accept is a pair of near words.

A pair is equal before the edit or behind it, at least in one half of the shorter word.  So words are
dealt by their first half and, read backwards, by their last half: the words that share a half start in
the same state, and the edit is made behind it.  No task ever sees the whole vocabulary, and no pair is
written out: a task sends one row for each word, with the number of near words and the most frequent one.

A word's form is its most frequent near word, if that is used ten times as often.  Forms have forms in
turn; the last one is the root.

Defined cases: null texts have no words; rows that share an id are counted one by one; of equally
frequent near words the least is the form; a word without a form is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.staging import staged
from nestflow.llm.words import mix

MIN_LETTERS = 7
MIN_TIMES = 2
TIMES_AS_OFTEN = 10
BUCKET_WORDS = 500_000

_LABEL_BITS = np.int64(21)  # a code point
_FINAL = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(min_letters: int = MIN_LETTERS) -> re.Pattern[str]:
    """Whole runs of Latin letters, up to U+00FF, that are long enough."""
    return re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")


def lower_ascii(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """(word, n) for every run of letters that is long and frequent enough."""
    runs = letter_runs(min_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                if text:
                    found.update(runs.findall(lower_ascii(text)))
            if found:
                yield pd.DataFrame({"word": list(found.keys()), "times": list(found.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("n")).filter(F.col("n") >= min_times)


class Acceptor(NamedTuple):
    """Minimised acceptor of sorted words behind a shared beginning.

    ``nodes`` are all beginnings of words, as (state, first word); the arcs of a state are
    ``arcs[first_arc[state] : first_arc[state + 1]]``, state and label in one number, and lead to ``target``,
    past ``skipped`` words.
    """

    nodes: tuple[np.ndarray, np.ndarray]
    final: np.ndarray
    words: np.ndarray
    first_arc: np.ndarray
    arcs: np.ndarray
    target: np.ndarray
    skipped: np.ndarray


def build_acceptor(codes: np.ndarray, lengths: np.ndarray, shared: int) -> Acceptor:
    """The acceptor of the rows of ``codes`` (sorted, no row twice) behind their first ``shared`` letters."""
    new = np.append(True, (codes[1:, :shared] != codes[:-1, :shared]).any(axis=1))
    first, parent, label, size = [np.flatnonzero(new)], [], [], [np.diff(np.append(np.flatnonzero(new), len(new)))]
    for depth in range(shared, codes.shape[1]):
        new = new | np.append(True, codes[1:, depth] != codes[:-1, depth])
        borders = np.flatnonzero(new)
        inside = lengths[borders] > depth
        first.append(borders[inside])
        size.append(np.diff(np.append(borders, len(new)))[inside])
        parent.append(np.searchsorted(first[-2], first[-1], "right") - 1)
        label.append(codes[first[-1], depth].astype(np.int64))
    # Two beginnings are one state if the same endings follow, so states are told apart from the ends on.
    language = [np.zeros(len(f), np.uint64) for f in first]
    for k in range(len(first) - 1, -1, -1):
        language[k] += _FINAL * (lengths[first[k]] == shared + k).astype(np.uint64)
        if k:
            np.add.at(language[k - 1], parent[k - 1], mix(mix(language[k]) + label[k - 1].astype(np.uint64)))
    _, example, state = np.unique(np.concatenate(language), return_index=True, return_inverse=True)
    starts = np.concatenate(first)
    offsets = np.cumsum([0] + [len(f) for f in first])
    from_node = np.concatenate([p + offset for p, offset in zip(parent, offsets)] or [np.zeros(0, np.int64)]).astype(np.int64)
    to_node = np.arange(offsets[1], offsets[-1])
    arcs, one = np.unique((state[from_node] << _LABEL_BITS) | np.concatenate(label or [np.zeros(0, np.int64)]), return_index=True)
    depth_of = np.repeat(np.arange(len(first)), np.diff(offsets)) + shared
    return Acceptor(
        nodes=(state, starts),
        final=(lengths[starts] == depth_of)[example],
        words=np.concatenate(size)[example],
        first_arc=np.searchsorted(arcs >> _LABEL_BITS, np.arange(len(example) + 1)),
        arcs=arcs,
        target=state[to_node[one]],
        skipped=starts[to_node[one]] - starts[from_node[one]],
    )


def _spread(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as many times as said, and the numbers from 0 within an index."""
    row = np.repeat(np.arange(len(times)), times)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)


def near_pairs(own: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words on both sides of each path with one edit; a path may be found twice."""
    state, start = own.nodes
    degree = np.diff(own.first_arc)
    node, k = _spread(degree[state])
    arc = own.first_arc[state[node]] + k
    after, word = own.target[arc], start[node] + own.skipped[arc]
    # The edit: a letter more on the right side, or this letter on the left and a later one on the right.
    left, later = _spread(degree[state[node]] - k - 1)
    right = left + later + 1
    a, b = np.concatenate([state[node], after[left]]), np.concatenate([after, after[right]])
    u, v = np.concatenate([start[node], word[left]]), np.concatenate([word, word[right]])
    found = []
    while len(a):
        same = a == b
        row, k = _spread(np.where(same, own.words[a], own.final[a] & own.final[b]))
        found.append((u[row] + k, v[row] + k))
        a, b, u, v = a[~same], b[~same], u[~same], v[~same]
        row, k = _spread(degree[a])
        arc = own.first_arc[a[row]] + k
        wanted = (b[row] << _LABEL_BITS) | (own.arcs[arc] & ((np.int64(1) << _LABEL_BITS) - 1))
        other = np.minimum(np.searchsorted(own.arcs, wanted), max(len(own.arcs) - 1, 0))
        both = own.arcs[other] == wanted
        row, arc, other = row[both], arc[both], other[both]
        a, b, u, v = own.target[arc], own.target[other], u[row] + own.skipped[arc], v[row] + own.skipped[other]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def near_words(group: pd.DataFrame, letters: int, backwards: bool) -> pd.DataFrame:
    """(word, n_near, form_n, form) for the words of a bucket, which have ``letters`` letters or one more.

    Pairs of two longer words are left to the bucket of their own length, and pairs that share the first half to
    the words read forwards.
    """
    words = group["word"].to_numpy(object)
    codes = np.array(words, dtype=f"U{letters + 1}").view(np.uint32).reshape(len(words), letters + 1)
    longer = codes[:, -1] != 0
    half = letters // 2
    read = codes
    if backwards:
        read = np.where(longer[:, None], codes[:, ::-1], np.roll(codes[:, ::-1], -1, axis=1))
    order = np.lexsort(read.T[::-1])
    words, codes, read, longer, n = words[order], codes[order], read[order], longer[order], group["n"].to_numpy(np.int64)[order]
    u, v = near_pairs(build_acceptor(read, letters + longer, letters - half if backwards else half))
    keep = ~(longer[u] & longer[v])
    if backwards:
        keep &= (codes[u, :half] != codes[v, :half]).any(axis=1)
    pairs = np.unique(np.minimum(u, v)[keep] * len(words) + np.maximum(u, v)[keep])
    u, v = pairs // max(len(words), 1), pairs % max(len(words), 1)
    word, near = np.concatenate([u, v]), np.concatenate([v, u])
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words)] = np.arange(len(words))
    best = np.lexsort((rank[near], -n[near], word))
    word, near = word[best], near[best]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    counts = np.diff(np.append(first, len(word)))
    return pd.DataFrame({"word": words[word[first]], "n_near": counts, "form_n": n[near[first]], "form": words[near[first]]})


def spelling_variants(words: DataFrame, times_as_often: int = TIMES_AS_OFTEN, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words``, which has each word once and its count n."""
    words = staged(words.select("word", "n"), "vocabulary")
    buckets = max(1, words.count() * 4 // bucket_words)
    # A word meets those of its own length and one letter longer, and those one letter shorter.
    letters = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("letters")
    dealt = words.select("word", "n", letters).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    half = F.expr("if(backwards, right(word, letters - letters div 2), left(word, letters div 2))")
    dealt = dealt.filter("letters > 0").withColumn("bucket", F.pmod(F.xxhash64(half), F.lit(buckets)))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return near_words(group, int(key[0]), bool(key[1]))

    near = dealt.groupBy("letters", "backwards", "bucket").applyInPandas(compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    is_form = F.col("form_n") >= times_as_often * F.col("n")
    found = staged(found.select("word", "n", "n_near", *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]), "forms")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """(word, root) for each word that has a form.

    Every form is used several times as often as its word, so chains are short and have no circles.
    """
    forms = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = staged(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = followed.select("word", "root")
        if followed.filter("moved").isEmpty():
            return forms
