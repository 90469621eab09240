"""Secret scan: credential patterns, and automata that recognise credentials without their context.

Patterns find credentials that announce themselves: ``password = ...``, access key ids and long
hexadecimal strings.  Their values serve as labelled examples from which one probabilistic automaton
per kind is inferred, and one more from ordinary strings.  Then every string of eight or more
credential characters in every text is scored, and it is a secret too when one of the credential
formats makes it far likelier than ordinary text does.

Defined cases: a null or empty text has no spans; without enough labelled credentials of a kind only
its pattern is used; rows that share an id are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.automata import Automaton, infer
from nestflow.llm.words import as_bytes, mix, slices
from nestflow.session import ensure_checkpoint_dir

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
KEYWORDS = (b"passw", b"secret", b"token", b"api")
KINDS = ("assign", "access", "hex", "format")
ORDINARY = "ordinary"

SPAN_TYPE = "array<struct<kind: string, start: bigint, end: bigint, log_odds: double>>"
MIN_LENGTH = 8
MIN_EXAMPLES = 20
MAX_EXAMPLES = 2_000
MIN_LOG_ODDS = 20.0

_CANDIDATE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"))
_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of credential characters, MIN_LENGTH or longer."""
    edges = np.flatnonzero(np.diff(_CANDIDATE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= MIN_LENGTH
    return starts[long], ends[long]


def _pattern_spans(texts: list[bytes], blob: bytes, starts: np.ndarray, ends: np.ndarray) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the value, by start, for each credential that a pattern finds.

    ``blob`` is the texts joined by line feeds, ``starts`` and ``ends`` are its runs.
    """
    found = [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(blob) if m.end() - m.start() >= 16]
    for i in np.flatnonzero(ends - starts >= 32):
        found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(blob, starts[i], ends[i]) if m.end() - m.start() >= 32]
    at = 0
    for text in texts:
        if (b"=" in text or b":" in text) and any(word in (lower := text.lower()) for word in KEYWORDS):
            found += [("assign", at + m.start(), at + m.end(), at + m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
        at += len(text) + 1
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _ordinary_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[str, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The runs that no span overlaps; digits and signs alone are a number and no credential."""
    free = np.ones(len(starts), bool)
    for _, start, end, _ in spans:
        free[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = False
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    free &= letters[ends] > letters[starts]
    return starts[free], ends[free]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct labelled strings (kind, value, draw): all that patterns find, and one ordinary run per text."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in as_bytes(batch[text_col]):
                data = np.frombuffer(text, np.uint8)
                starts, ends = _runs(data)
                spans = _pattern_spans([text], text, starts, ends)
                rows += [(kind, text[value:end]) for kind, _, end, value in spans]
                starts, ends = _ordinary_runs(data, starts, ends, spans)
                if len(starts):
                    k = int(mix(np.array([len(text)], np.uint64))[0]) % len(starts)
                    rows.append((ORDINARY, text[starts[k] : ends[k]]))
            yield pd.DataFrame(rows, columns=["kind", "value"])

    found = docs.select(text_col).mapInPandas(examples, "kind string, value binary").distinct()
    return found.withColumn("draw", F.xxhash64("value"))


def learn_formats(docs: DataFrame, text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> dict[str, Automaton]:
    """One automaton for each kind, from at most ``max_examples`` strings each (ten times that of ordinary ones)."""
    ensure_checkpoint_dir(docs.sparkSession)
    strings = labelled_strings(docs, text_col).checkpoint()
    formats = {}
    for kind in (*KINDS[:3], ORDINARY):
        most = max_examples * (10 if kind == ORDINARY else 1)
        chosen = strings.filter(F.col("kind") == kind).orderBy("draw", "value").limit(most).collect()
        if len(chosen) >= MIN_EXAMPLES:
            formats[kind] = infer([bytes(row["value"]) for row in chosen])
    return formats


def secret_spans(column: Column, formats: dict[str, Automaton], min_log_odds: float = MIN_LOG_ODDS) -> Column:
    """Secrets of each whole text as spans in code points, the end exclusive, by start and kind.

    Spans of kind ``format`` come from the automata and never overlap one that a pattern found.
    """
    ordinary = formats.get(ORDINARY)
    credentials = [f for kind, f in formats.items() if kind != ORDINARY] if ordinary else []

    def scan(texts: list[bytes]) -> list[list[dict]]:
        blob = b"\n".join(texts)
        data = np.frombuffer(blob, np.uint8)
        starts, ends = _runs(data)
        spans = _pattern_spans(texts, blob, starts, ends)
        found = [(start, KINDS.index(kind), end, None) for kind, start, end, _ in spans]
        starts, ends = _ordinary_runs(data, starts, ends, spans)
        if credentials and len(starts):
            odds = np.max([f.log_probability(data, starts, ends) for f in credentials], axis=0) - ordinary.log_probability(data, starts, ends)
            found += [(int(starts[i]), 3, int(ends[i]), float(odds[i])) for i in np.flatnonzero(odds >= min_log_odds)]
        borders = np.cumsum([0] + [len(t) + 1 for t in texts])
        out: list[list[dict]] = [[] for _ in texts]
        for start, kind, end, odds in sorted(found, key=lambda f: f[:3]):
            i = int(np.searchsorted(borders, start, "right")) - 1
            before = len(texts[i][: start - borders[i]].decode("utf-8", "surrogatepass"))
            out[i].append({"kind": KINDS[kind], "start": before, "end": before + end - start, "log_odds": odds})
        return out

    def spans_of(texts: pd.Series) -> pd.Series:
        whole = as_bytes(texts)
        return pd.Series([found for a, b in slices(whole) for found in scan(whole[a:b])], dtype=object)

    return F.pandas_udf(spans_of, SPAN_TYPE)(column)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of those that patterns find."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_formats(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(_joined(F.filter("found", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        count("format"),
    )
