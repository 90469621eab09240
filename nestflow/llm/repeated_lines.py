"""Line deduplication by winnowing: later copies of a run of lines are deleted.

The shortest run of lines with MIN_WORDS words that starts at a line is a window, and so is the shortest
one that ends there.  The least line hash in a window is its fingerprint, so two texts that share such a
run share a fingerprint, and neighbouring windows mostly have the same one.  Positions with equal
fingerprints are joined, and where whole windows agree too, every one but the earliest is deleted.

A line of a longer repeated run has MIN_WORDS words up to itself, or else the window from the start of
the run reaches it.  So what goes is exactly each line in a run of MIN_WORDS words or more that also
occurs earlier.

Defined cases: a null text stays null; a text with fewer words keeps all lines; a row without an id is
never cut; rows that share an id are cut at the same lines, so different texts need different ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.staging import staged
from nestflow.llm.words import as_bytes
from nestflow.session import ensure_checkpoint_dir

MIN_WORDS = 50


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _windows(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["id"], as_bytes(batch["text"])):
                lines = text.split(b"\n")
                hashes = [_digest(line) for line in lines]
                words = np.cumsum([0] + [len(line.split()) for line in lines])
                ends = np.searchsorted(words, words[:-1] + min_words)
                starts = np.searchsorted(words, words[1:] - min_words, "right") - 1
                runs = {(first, end) for first, end in enumerate(ends.tolist()) if end < len(words)}
                runs.update((first, end) for end, first in enumerate(starts.tolist(), 1) if first >= 0)
                for first, end in runs:
                    run = hashes[first:end]
                    found.append((min(run), _digest(np.array(run).tobytes()), doc_id, first, end - 1))
            yield pd.DataFrame(found, columns=["fingerprint", "window", "id", "first", "last"])

    return rows


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows (id, first, last), by line number from 0, that also occur earlier: at a smaller id or line."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    windows = texts.mapInPandas(_windows(min_words), f"fingerprint long, window long, id {kind}, first int, last int").checkpoint()
    shared = windows.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    place = F.struct("id", "first")
    earliest = windows.join(shared, "fingerprint").groupBy("fingerprint", "window").agg(F.min(place).alias("keeper"), F.count("*").alias("n"))
    later = windows.join(earliest.filter("n > 1"), ["fingerprint", "window"]).filter(place > F.col("keeper"))
    return later.select("id", "first", "last")


def _joined(runs: pd.Series) -> pd.Series:
    """The same lines in as few runs as possible: windows that overlap or adjoin become one."""
    out = []
    for found in runs:
        joined = []
        for first, last in sorted((run["first"], run["last"]) for run in found):
            if joined and first <= joined[-1]["last"] + 1:
                joined[-1]["last"] = max(joined[-1]["last"], last)
            else:
                joined.append({"first": first, "last": last})
        out.append(joined)
    return pd.Series(out, dtype=object)


def _cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, runs):
        if text is None or found is None:
            out.append(text)
            continue
        lines = text.split("\n")
        change = np.zeros(len(lines) + 1, np.int64)
        for run in found:
            change[min(run["first"], len(lines))] += 1
            change[min(run["last"] + 1, len(lines))] -= 1
        out.append("\n".join(line for line, inside in zip(lines, np.cumsum(change)) if not inside))
    return pd.Series(out, dtype=object)


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, the later copies of repeated runs of lines cut out of the text."""
    windows = repeated_runs(docs, min_words, id_col, text_col).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    runs = windows.select("id", F.pandas_udf(_joined, "array<struct<first: int, last: int>>")("runs").alias("runs"))
    # Written first, so that Spark knows their size: few runs are broadcast, and the texts stay where they are.
    rows = docs.select(F.struct("*").alias("row")).join(staged(runs, "runs"), F.col(f"row.`{id_col}`") == F.col("id"), "left")
    text, found = F.col(f"row.`{text_col}`"), F.col("runs").isNotNull()
    cut = F.when(found, F.pandas_udf(_cut, "string")(F.when(found, text), F.col("runs"))).otherwise(text)
    return rows.select(*[cut.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the lines that it keeps."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
