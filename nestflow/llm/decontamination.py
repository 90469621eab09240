"""Benchmark decontamination: BM25 search of the test items with every passage of the training texts.

An inverted index holds the words of the test items.  Each training text is cut into overlapping
passages, long enough that a copied item lies whole in one of them, and each passage is a query.  The
score of an item is its BM25 score divided by the score of its own text, so 1 means that the passage
has all its words.  All items at MIN_SCORE or above are found by block-max WAND: upper bounds for the
whole index, then for blocks of items, rule out what cannot reach the threshold, and only the rest is
scored.  The bounds are taken for a whole batch of passages at a time.  An item found is confirmed if
the passage has 80 % of its question's five-word shingles (all words as one shingle if it is shorter) and 80 % of its answer's words.

Items are indexed in blocks of at most INDEX_ITEMS, each searched by all passages, so the index sent
to the executors has a bounded size.

Defined cases: an item or text without words matches nothing; an item without an answer needs only
its question; rows that share an id are searched one by one; repeated items are all reported.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.words import Words, as_bytes, slices, split_words, windows

MIN_SCORE = 0.7
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
INDEX_ITEMS = 10_000
BLOCK_ITEMS = 8
PASSAGE_STEP = 64
K1, B = 1.2, 0.75


_SIGNS = bytes(32 if chr(c) in string.punctuation else c for c in range(256))


def _lower_case(text: bytes) -> bytes:
    """All letters in lower case, those with accents too."""
    return text.lower() if text.isascii() else text.decode("utf-8", "surrogatepass").lower().encode("utf-8", "surrogatepass")


def _lower(texts: list[bytes]) -> Words:
    """Words in lower case; ASCII punctuation counts as white space, so marks stuck to a word don't hide it."""
    return split_words([_lower_case(t).translate(_SIGNS) for t in texts])


def _shingle_size(n_words: int) -> int:
    return min(SHINGLE_WORDS, max(n_words, 1))


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each range, one range after the other."""
    return np.arange(int(counts.sum())) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


class ItemIndex:
    """Postings (item, weight) of each word, with the greatest weight per word and per block of items."""

    def __init__(self, questions: list[bytes], answers: list[bytes]) -> None:
        asked, answered = _lower(questions), _lower(answers)
        per_item = lambda w: [w.hashes[a:b] for a, b in zip(w.offsets[:-1], w.offsets[1:])]
        self.questions = [(_shingle_size(len(h)), np.unique(windows(h, _shingle_size(len(h))))) for h in per_item(asked)]
        self.answers = [np.unique(h) for h in per_item(answered)]
        words = [np.concatenate(pair) for pair in zip(per_item(asked), per_item(answered))]
        lengths = np.array([len(w) for w in words])
        self.step = max(PASSAGE_STEP, int(lengths.max(initial=0)))

        item = np.repeat(np.arange(len(words)), lengths)
        self.vocabulary, word = np.unique(np.concatenate(words), return_inverse=True)
        pairs, times = np.unique(word * len(words) + item, return_counts=True)
        word, item = pairs // len(words), pairs % len(words)
        having = np.bincount(word, minlength=len(self.vocabulary))
        rarity = np.log(1 + (len(words) - having + 0.5) / (having + 0.5))
        weight = rarity[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / max(lengths.mean(), 1)))
        weight /= np.bincount(item, weight, len(words))[item]
        self.item, self.weight = item, weight
        self.begin = np.searchsorted(word, np.arange(len(self.vocabulary) + 1))
        self.most = np.maximum.reduceat(weight, self.begin[:-1]) if len(weight) else weight
        new = np.flatnonzero(np.diff(word * len(words) + item // BLOCK_ITEMS, prepend=-1))
        self.block, self.block_first = item[new] // BLOCK_ITEMS, np.append(new, len(item))
        self.block_most = np.maximum.reduceat(weight, new) if len(weight) else weight
        self.block_begin = np.searchsorted(word[new], np.arange(len(self.vocabulary) + 1))
        self.blocks = -(-len(words) // BLOCK_ITEMS)

    def search(self, passage: np.ndarray, word: np.ndarray, n_passages: int, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, item, score) that reach the score, from distinct pairs of passage and known word."""
        least = min_score - 1e-9
        near = np.bincount(passage, self.most[word], n_passages) >= least
        passage, word = passage[near[passage]], word[near[passage]]

        count = self.block_begin[word + 1] - self.block_begin[word]
        entry = _spread(self.block_begin[word], count)
        place = np.repeat(passage, count) * self.blocks + self.block[entry]
        near = np.bincount(place, self.block_most[entry], n_passages * self.blocks) >= least
        entry, place = entry[near[place]], place[near[place]]

        count = self.block_first[entry + 1] - self.block_first[entry]
        posting = _spread(self.block_first[entry], count)
        pair = np.repeat(place // self.blocks, count) * (self.blocks * BLOCK_ITEMS) + self.item[posting]
        pairs, back = np.unique(pair, return_inverse=True)
        score = np.bincount(back, self.weight[posting], len(pairs))
        found = score >= least
        return pairs[found] // (self.blocks * BLOCK_ITEMS), pairs[found] % (self.blocks * BLOCK_ITEMS), score[found]

    def leaks(self, texts: list[bytes], min_score: float, min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Text, item, score and overlaps of question and answer, the best passage of each text and item."""
        words = _lower(texts)
        if not len(words.hashes) or not len(self.vocabulary):
            return
        text = words.text_index()
        steps = -(-np.diff(words.offsets) // self.step)
        first_step = np.cumsum(steps) - steps
        word = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[word] == words.hashes)
        within = (known - words.offsets[text[known]]) // self.step
        passage = first_step[text[known]] + within
        # A passage is two steps long, so each word is in the one that starts at its step and the one before.
        passage = np.concatenate([passage, passage[within > 0] - 1])
        pairs = np.unique(passage * len(self.vocabulary) + np.concatenate([word[known], word[known[within > 0]]]))
        owner = np.repeat(np.arange(len(texts)), steps)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p, i, score in zip(*self.search(pairs // len(self.vocabulary), pairs % len(self.vocabulary), int(steps.sum()), min_score)):
            t = int(owner[p])
            start = words.offsets[t] + (p - first_step[t]) * self.step
            own = words.hashes[start : min(start + 2 * self.step, words.offsets[t + 1])]
            size, shingles = self.questions[i]
            question = np.isin(shingles, windows(own, size)).mean() if len(shingles) else 1.0
            answer = np.isin(self.answers[i], own).mean() if len(self.answers[i]) else 1.0
            if question >= min_overlap and answer >= min_overlap:
                best[t, int(i)] = max(best.get((t, int(i)), (0.0, 0.0, 0.0)), (float(score), float(question), float(answer)))
        for (t, i), found in best.items():
            yield (t, i, *found)


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap) for each text that holds an item.

    ``items`` has item_id, question and answer; ``docs`` an id and a text.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[id_col].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(shared):
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, item_ids = shared.value
            for batch in batches:
                whole, ids = as_bytes(batch["text"]), batch["id"].tolist()
                found = [
                    (ids[a + t], item_ids[i], *scores)
                    for a, b in slices(whole)
                    for t, i, *scores in index.leaks(whole[a:b], min_score, min_overlap)
                ]
                yield pd.DataFrame(found, columns=["id", "item_id", "score", "question_overlap", "answer_overlap"])

        return rows

    leaks = spark.createDataFrame([], schema)
    block: list = []
    for row in [*items.select("item_id", "question", "answer").toLocalIterator(), None]:
        if row is not None:
            block.append(row)
        if block and (row is None or len(block) == INDEX_ITEMS):
            index = ItemIndex(as_bytes([r["question"] for r in block]), as_bytes([r["answer"] for r in block]))
            shared = spark.sparkContext.broadcast((index, [r["item_id"] for r in block]))
            leaks = leaks.union(texts.mapInPandas(search(shared), schema))
            block = []
    return leaks.withColumnRenamed("id", id_col)


def question_and_answer(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Items given as one text: the last sentence is the answer, what comes before it the question."""
    last = r"(?s)^(.*[.?!:]\s+)(\S.*)$"
    whole = F.coalesce(F.col(text_col), F.lit(""))
    split = whole.rlike(last)
    return items.select(
        "item_id",
        F.when(split, F.regexp_extract(whole, last, 1)).otherwise(whole).alias("question"),
        F.when(split, F.regexp_extract(whole, last, 2)).alias("answer"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with that item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), question_and_answer(items))
