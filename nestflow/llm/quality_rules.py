"""Quality rules: a decision list learned from labelled text statistics.

``text_statistics`` measures each whole text.  ``learn_rules`` covers the rejected examples one rule
at a time: it grows a conjunction of thresholds by information gain on two thirds of the examples,
prunes it on the rest, drops the rejected examples it covers, and goes on until a rule no longer
pays.  The rules come out as one Spark conditional expression that can be read, stored and applied
without Python.

Defined cases: a null or blank text has no words and fails the base rule; rows that share an id are
judged one by one; examples whose label is null are left out; without any rejected example the list
is empty and keeps everything.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.words import WHITE_SPACE, as_bytes, slices, split_words, windows_within
from nestflow.session import ensure_checkpoint_dir

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_distinct long"
SYMBOLS = b"#*$%&|<>"
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}
MAX_EXAMPLES = 50_000


def _measure(texts: list[bytes]) -> pd.DataFrame:
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    hashes, first, text = windows_within(words, 3)
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    for k in range(3):
        repeated[first[order[again]] + k] = 1
    covered = np.concatenate([[0], np.cumsum(repeated)])
    of = words.text_index()
    order = np.lexsort((words.hashes, of))
    new = np.ones(len(order), np.int64)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order], new, len(texts))
    rows = []
    for text in texts:
        lines = [x for x in text.split(b"\n") if x.strip(WHITE_SPACE)]
        in_words = text.translate(None, WHITE_SPACE)
        rows.append((
            len(in_words.decode("utf-8", "surrogatepass")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        ))
    out = pd.DataFrame(rows, columns=["word_chars", "n_symbols", "n_dup_lines", "n_upper"])
    out["n_words"] = n_words
    out["n_repeat_words"] = covered[words.offsets[1:]] - covered[words.offsets[:-1]]
    out["n_distinct"] = distinct.astype(np.int64)
    return out[[c.split()[0] for c in STATISTICS.split(", ")]]


def _statistics(column: pd.Series) -> pd.DataFrame:
    texts = as_bytes(column)
    parts = [_measure(texts[a:b]) for a, b in slices(texts)]
    return pd.concat(parts, ignore_index=True) if parts else _measure([])


def text_statistics(column: Column) -> Column:
    """Counts over the whole text.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words inside three-word windows
    that the text has twice or more), n_upper (capitals A-Z), n_distinct (distinct words).
    """
    return F.pandas_udf(_statistics, STATISTICS)(column)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    found = np.ones(len(table), bool)
    for condition in rule:
        found &= condition.holds(table)
    return found


def _thresholds(table: pd.DataFrame, steps: int) -> Iterator[Condition]:
    for name in FEATURES:
        for cut in np.unique(np.quantile(table[name], np.linspace(0, 1, steps + 1)[:-1], method="lower")):
            yield Condition(name, True, float(cut))
            yield Condition(name, False, float(cut))


def _grow(table: pd.DataFrame, bad: np.ndarray, steps: int) -> Rule:
    """Add the condition with the highest information gain until only rejected examples are left."""
    rule: Rule = ()
    inside = np.ones(len(table), bool)
    while bad[inside].sum() < inside.sum():
        p0, n0 = bad[inside].sum(), inside.sum()
        best, gain = None, 0.0
        for condition in _thresholds(table[inside & bad], steps):
            kept = inside & condition.holds(table)
            p, n = bad[kept].sum(), kept.sum()
            if p and (g := p * (np.log2(p / n) - np.log2(p0 / n0))) > gain + 1e-9:
                best, gain = condition, g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _worth(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> float:
    found = covers(rule, table)
    p, n = bad[found].sum(), found.sum()
    return (2 * p - n) / n if n else -1.0


def learn_rules(examples: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95, steps: int = 24, seed: int = 7) -> list[Rule]:
    """Sequential covering: an ordered list of rules, each meant for rejected examples.

    A rule stays only if at least ``min_precision`` of the examples it covers are rejected ones,
    both where it was grown and where it was pruned.
    """
    rules: list[Rule] = []
    draw = np.random.default_rng(seed)
    while bad.any():
        grows = draw.random(len(examples)) < 2 / 3
        if not bad[grows].any() or not bad[~grows].any():
            break
        rule = _grow(examples[grows], bad[grows], steps)
        held = examples[~grows]
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, held, bad[~grows]))
        found = covers(rule, examples)
        right = min(bad[found].mean(), (1 + _worth(rule, held, bad[~grows])) / 2) if found.any() else 0
        if right < min_precision:
            break
        rules.append(rule)
        examples, bad = examples[~found], bad[~found]
    return rules


def keep_expression(rules: Sequence[Rule]) -> Column:
    """The decision list over the columns of ``text_statistics``: the first rule that holds rejects."""
    if not rules:
        return F.lit(True)
    branches = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {branches} ELSE true END")


def base_failed() -> Column:
    """Too short, or more than half of it repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Add base_failed and kept to documents measured by ``text_statistics``.

    The rules are learned from at most ``max_examples`` labelled documents that pass the base rule,
    chosen by a hash of their id; a label of 0 marks a document to reject.
    """
    labelled = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col), (F.col(label_col) == 0).alias("bad"))
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    examples = (
        measured.filter(~base_failed())
        .join(labelled, id_col)
        .select(F.xxhash64(F.col(id_col)).alias("draw"), "bad", *features)
        .orderBy("draw", *FEATURES)
        .limit(max_examples)
        .toPandas()
    )
    rules = learn_rules(examples[list(FEATURES)], examples["bad"].to_numpy(bool))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & keep_expression(rules))


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and statistics of every row, kept in the checkpoint folder since they are read twice."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(F.col(id_col), text_statistics(F.col(text_col)).alias("s")).select(id_col, "s.*").checkpoint()


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measure_documents(docs), labels).select(*columns)
