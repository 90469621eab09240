"""Phrases whose words occur together more often than by chance, by relational mining (SETM).

The occurrences of phrases are a relation: text, position and phrase, kept in that order.  Joining it with
itself at the next position gives the occurrences of phrases one word longer, which are grouped and counted;
a semi-join keeps those of frequent phrases, and they are the relation for the next length.

The relation has a row for each chunk of texts, with the phrases of all its positions in an array and a gap
between two pieces of text, so joining at the next position is a merge of neighbours in one row.  Only the
counts of a chunk's distinct phrases are shuffled.  Up to BROADCAST_PHRASES frequent phrases are broadcast for the
semi-join; if there are more, each chunk gets back those of its own phrases that are frequent.

A phrase is scored by where it falls apart most easily: the cut into two parts for which it is least more
frequent than two parts in any order would be.

Defined cases: a null text has no words; a null language is UND; repeated rows count each time; equally good
phrases are ranked by frequency, then by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.staging import staged
from nestflow.llm.words import as_bytes, byte_set, mix, slices, split_words

MAX_WORDS = 5
MIN_TIMES = 100
MOST_PER_LANGUAGE = 2000
UND = "und"
CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
BROADCAST_PHRASES = 1_000_000
ROW_GROUP_BYTES = 16 << 20

_BORDERS = byte_set(b".,;:!?\n\v\f\r")
_NO_WORD = _BORDERS | byte_set(b" \t")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash_of(lang: str) -> np.uint64:
    return split_words([b"language" + lang.encode("utf-8", "surrogatepass").hex().encode()]).hashes[0]


def _word_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each chunk of texts of a language: its distinct words and the word at each position."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = as_bytes(rows["text"])
            for a, b in slices(texts, CHUNK_BYTES):
                words = split_words([t.lower() for t in texts[a:b]], _NO_WORD)
                if not len(words.hashes):
                    continue
                pieces = np.cumsum(_BORDERS[np.frombuffer(words.blob, np.uint8)])[words.starts]
                gaps = np.cumsum(np.append(0, pieces[1:] != pieces[:-1]))
                own = words.hashes ^ _hash_of(lang)  # so that a phrase's number stands for its language too
                phrases, first, place, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
                at = np.zeros(len(place) + gaps[-1], np.int32)
                at[np.arange(len(place)) + gaps] = place + 1
                texts_of = [words.blob[s:e].decode("utf-8", "replace") for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pd.DataFrame({"chunk": [number], "lang": [lang], "at": [at], "phrases": [phrases.view(np.int64)], "words": [texts_of], "times": [times]})
                number += 1


def _longer(at: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions where a phrase and the one at the next position overlap, the phrase that both make, and both."""
    here = np.flatnonzero((at[:-1] > 0) & (at[1:] > 0))
    left, right = phrases[at[here] - 1], phrases[at[here + 1] - 1]
    return here, mix(left.view(np.uint64) * _BASE + right.view(np.uint64)).view(np.int64), left, right


def _count_longer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each chunk holds each phrase one word longer, and the part of the texts that the chunk is from."""
    for batch in batches:
        for chunk, at, phrases in zip(batch["chunk"], batch["at"], batch["phrases"]):
            found, times = np.unique(_longer(at, phrases)[1], return_counts=True)
            yield pd.DataFrame({"phrase": found, "times": times, "source": chunk >> 32})


def _is_in(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted list, and where."""
    place = np.minimum(np.searchsorted(sorted_values, values), max(len(sorted_values) - 1, 0))
    return (sorted_values[place] == values if len(sorted_values) else np.zeros(len(values), bool)), place


def _list_longer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The phrases one word longer that each chunk holds."""
    for batch in batches:
        for chunk, lang, at, phrases in zip(batch["chunk"], batch["lang"], batch["at"], batch["phrases"]):
            _, found, left, right = _longer(at, phrases)
            if len(found):
                found, first = np.unique(found, return_index=True)
                yield pd.DataFrame({"chunk": chunk, "lang": lang, "phrase": found, "left": left[first], "right": right[first]})


def _list_parts(shared: Broadcast, sources: Broadcast):
    """The broadcast phrases with both their parts, each from the one source that is named for it."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        new = np.ones(len(shared.value) + 1, bool)
        for batch in batches:
            for chunk, lang, at, phrases in zip(batch["chunk"], batch["lang"], batch["at"], batch["phrases"]):
                _, found, left, right = _longer(at, phrases)
                wanted = new[:-1] & (sources.value == chunk >> 32)
                known, place = _is_in(shared.value[wanted], found)
                place = np.flatnonzero(wanted)[place] if wanted.any() else place
                place, first = np.unique(place[known], return_index=True)
                new[place] = False
                if len(place):
                    yield pd.DataFrame({"lang": lang, "phrase": shared.value[place], "left": left[known][first], "right": right[known][first]})

    return rows


def _keep_frequent(extend: bool, shared: Broadcast | None):
    """Occurrences of frequent phrases, of the same length or one word longer; what lies between them shrinks to a gap."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = batch["frequent"] if shared is None else [shared.value] * len(batch)
            for chunk, lang, at, phrases, frequent in zip(batch["chunk"], batch["lang"], batch["at"], batch["phrases"], lists):
                frequent = np.sort(frequent) if shared is None else frequent
                if extend:
                    here, found, _, _ = _longer(at, phrases)
                    known, _ = _is_in(frequent, found)
                    own, place = np.unique(found[known], return_inverse=True)
                    kept = np.zeros(len(at), np.int32)
                    kept[here[known]] = place + 1
                else:
                    known, _ = _is_in(frequent, phrases)
                    own = phrases[known]
                    kept = np.append(0, np.cumsum(known) * known).astype(np.int32)[at]
                kept = kept[(kept > 0) | (np.append(0, kept[:-1]) > 0)]
                yield pd.DataFrame({"chunk": [chunk], "lang": [lang], "at": [kept], "phrases": [own]})

    return rows


def _broadcast(counted: DataFrame) -> Broadcast | None:
    """The frequent phrases of a staged table in order, unless they are too many."""
    if counted.count() > BROADCAST_PHRASES:
        return None
    return counted.sparkSession.sparkContext.broadcast(np.sort(counted.select("phrase").toPandas()["phrase"].to_numpy(np.int64)))


def _semi_join(occurrences: DataFrame, held: DataFrame, extend: bool, shared: Broadcast | None) -> DataFrame:
    """Keep the frequent phrases: those that are broadcast, or those that ``held`` (chunk, phrase) lists for each chunk."""
    rows = occurrences.select("chunk", "lang", "at", "phrases")
    if shared is None:
        rows = rows.join(held.groupBy("chunk").agg(F.collect_list("phrase").alias("frequent")), "chunk")
    kept = rows.mapInPandas(_keep_frequent(extend, shared), "chunk long, lang string, at array<int>, phrases array<long>")
    return staged(kept, "occurrences", ROW_GROUP_BYTES)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers BATCH_BYTES at a time within the block, since a row holds a whole chunk."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _mine(docs: DataFrame, max_words: int, min_times: int, text_col: str, lang_col: str) -> list[DataFrame]:
    """The frequent phrases of each length, as written tables."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UND)).alias("lang"), F.col(text_col).alias("text"))
    schema = "chunk long, lang string, at array<int>, phrases array<long>, words array<string>, times array<long>"
    occurrences = staged(texts.mapInPandas(_word_chunks, schema), "words", ROW_GROUP_BYTES)
    in_chunk = occurrences.select("chunk", "lang", F.explode(F.arrays_zip("phrases", "words", "times")).alias("w"))
    in_chunk = in_chunk.select("chunk", "lang", F.col("w.phrases").alias("phrase"), F.col("w.words").alias("text"), F.col("w.times").alias("times"))
    totals = in_chunk.groupBy("lang").agg(F.sum("times").alias("n"))
    words = in_chunk.groupBy("lang", "phrase", "text").agg(F.sum("times").alias("a")).filter(F.col("a") >= min_times)
    itself = F.array("a")
    none = F.lit(None).cast("long")
    words = words.select("lang", "phrase", F.lit(1).alias("size"), "text", F.col("text").alias("last_word"), "a", itself.alias("firsts"), itself.alias("lasts"), none.alias("left"), none.alias("right"))
    levels = [staged(words.join(totals, "lang"), "phrases")]
    held = in_chunk.select("chunk", "phrase").join(levels[0].select("phrase"), "phrase", "left_semi")
    occurrences = _semi_join(occurrences, held, False, _broadcast(levels[0]))
    for size in range(2, max_words + 1):
        counts = occurrences.mapInPandas(_count_longer, "phrase long, times long, source int").groupBy("phrase")
        counts = staged(counts.agg(F.sum("times").alias("a"), F.min("source").alias("source")).filter(F.col("a") >= min_times), "counts")
        shared = _broadcast(counts)
        if shared is None:
            held = occurrences.mapInPandas(_list_longer, "chunk long, lang string, phrase long, left long, right long")
            held = staged(held.join(counts, "phrase", "left_semi"), "held")
        else:
            sources = docs.sparkSession.sparkContext.broadcast(counts.select("phrase", "source").toPandas().sort_values("phrase")["source"].to_numpy(np.int64))
            held = occurrences.mapInPandas(_list_parts(shared, sources), "lang string, phrase long, left long, right long")
        found = held.groupBy("lang", "phrase").agg(F.max("left").alias("left"), F.max("right").alias("right")).join(counts, "phrase")
        left = levels[-1].select("lang", F.col("phrase").alias("left"), "text", "firsts", "n")
        right = levels[-1].select("lang", F.col("phrase").alias("right"), "last_word", "lasts")
        found = found.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        found = found.select(
            "lang", "phrase", F.lit(size).alias("size"), F.concat_ws(" ", "text", "last_word").alias("text"), "last_word", "a",
            F.concat("firsts", itself).alias("firsts"), F.concat("lasts", itself).alias("lasts"), "left", "right", "n",
        )
        levels.append(staged(found, "phrases"))
        if size < max_words:
            occurrences = _semi_join(occurrences, held, True, shared)
    return levels


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_times: int = MIN_TIMES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of one word up to ``max_words`` that occur ``min_times`` or more in a language.

    Columns: lang, phrase (a hash), size, text, a (occurrences), firsts and lasts (occurrences of its first and last
    1, 2, ... words, itself included), left and right (the phrase without its last and first word), n (words of the language).
    """
    with _small_batches(docs.sparkSession):
        levels = _mine(docs, max_words, min_times, text_col, lang_col)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.drop("last_word")


def rank_phrases(phrases: DataFrame, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that always occurs inside the same longer phrase is left out.  The score is 1000 * a * n / (l * r),
    rounded down, where l and r count the two parts of the phrase's weakest cut.
    """
    # A longer phrase as frequent as one inside it is as frequent as every phrase in between.
    parts = phrases.select("lang", F.explode(F.array("left", "right")).alias("phrase"), "a").distinct()
    own = phrases.filter("size > 1").join(parts, ["lang", "phrase", "a"], "left_anti")
    wide = "decimal(38, 0)"
    cuts = F.expr(f"""transform(sequence(1, size - 1), k -> struct(
        (cast(1000 * cast(a AS decimal(19, 0)) AS decimal(24, 0)) * cast(n AS decimal(14, 0))) div
        cast(cast(firsts[k - 1] AS {wide}) * lasts[size - k - 1] AS {wide}) AS score,
        k AS k, firsts[k - 1] AS l, lasts[size - k - 1] AS r))""")
    scored = own.select("lang", F.col("text").alias("phrase"), "a", "n", F.array_min(cuts).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return rank_phrases(frequent_phrases(spark.read.parquet(f"{source_dir}/documents.parquet")))
