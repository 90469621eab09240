"""Exact removal of repeated byte strings by a depth-limited radix sort of text windows.

Every string of DEPTH bytes that also starts earlier in the corpus is removed.  A suffix array would
order all suffixes by those bytes; only the groups of equal prefixes matter, so the sort goes by the
most significant digit first and drops whatever is alone in its group after each pass:

1. The first digit of a window is its least run of DIGIT bytes (by hash).  Neighbouring windows mostly
   share it, so one row stands for a whole stretch of windows, about 40 of them.
2. The second digit is the full text of the stretch.  Stretches that are equal hold the same windows,
   and only the earliest keeps them.
3. The next digit is the DIGIT bytes on either side of the first: a window that holds the first digit
   holds one of those too, so stretches that share neither have no window in common.
4. The last digit is a whole window, for the few stretches that are left.

Equal groups are exactly the repeated windows.  The first three passes need one shuffle, by the first digit, and
the last one another.  Within a partition Spark sorts the rows, spilling them to disk where a group is large.

Defined cases: a null text is empty; a text shorter than DEPTH keeps all bytes; a row without an id is neither cut nor compared;
rows that share an id are cut at the same places, so different texts need different ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.staging import staged
from nestflow.llm.words import as_bytes, mix, slices

DEPTH = 100
DIGIT = 32  # a power of two
SLICE_BYTES = 1 << 16
SPAN_BITS = 7  # a stretch has at most DEPTH - DIGIT + 1 windows

_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
# One factor for each doubling; 3 modulo 4, so that swapped halves never cancel out.
_FACTORS = np.random.default_rng(6).integers(1, 2**62, 8, dtype=np.uint64) * np.uint64(4) + np.uint64(3)
#: Digits at these places cover a whole window.
_COVER = [*range(0, DEPTH - DIGIT, DIGIT), DEPTH - DIGIT]


def digit_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of DIGIT bytes, made by doubling the length from single bytes."""
    hashes, half = _BYTES[data], 1
    for factor in _FACTORS[: DIGIT.bit_length() - 1]:
        joined = hashes[:-half] * factor
        joined += hashes[half:]
        hashes, half = joined, 2 * half
    return hashes


def window_hashes(digits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each window of DEPTH bytes from the given starts."""
    hashes = np.zeros(len(starts), np.uint64)
    for place in _COVER:
        hashes = mix(hashes + digits[starts + place])
    return hashes


def _first_least(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the least value (the first of equals) in each run of ``span`` values."""
    place = np.uint64(len(values).bit_length())
    keys = (values >> place << place) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < span:
        keys = np.minimum(keys[: len(keys) - (span - width)], keys[span - width :])
    return (keys & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Each stretch of windows of one text: first digit, first and last window, text, left and right digit.

    A side is 0 where no window of the stretch reaches that far.
    """
    if len(text) < DEPTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none.astype(np.int32), none.astype(np.int32)
    parts = []
    for at in range(0, len(text) - DEPTH + 1, SLICE_BYTES):
        digits = digit_hashes(np.frombuffer(text, np.uint8)[at : at + SLICE_BYTES + DEPTH - 1])
        least = _first_least(digits, DEPTH - DIGIT + 1)
        starts = np.flatnonzero(np.diff(least, prepend=-1))
        ends = np.append(starts[1:], len(least)) - 1
        # The first and the last window of a stretch cover its text.
        full = mix(window_hashes(digits, starts) * _FACTORS[0] + mix(window_hashes(digits, ends) + (ends - starts).astype(np.uint64)))
        middle = least[starts]
        left = np.where(middle - DIGIT >= starts, digits[middle - DIGIT], 0)
        right = np.where(middle + 2 * DIGIT <= ends + DEPTH, digits[np.minimum(middle + DIGIT, len(digits) - 1)], 0)
        sides = ((side >> np.uint64(32)).astype(np.int32) | (side != 0) for side in (left, right))  # 0 only where there is none
        parts.append((digits[middle], starts + at, ends + at, full, *sides))
    return tuple(np.concatenate(column) for column in zip(*parts))


def first_and_last(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of stretches, which one number holds: the first and, in SPAN_BITS bits, how many follow."""
    first = place >> SPAN_BITS
    return first, first + (place & ((1 << SPAN_BITS) - 1))


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of all texts, with both sides in one number."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        for a, b in slices(texts, 4 << 20):
            found = [stretches(t) for t in texts[a:b]]
            digit, first, last, full, left, right = (np.concatenate([f[k] for f in found]) for k in range(6))
            ids = np.repeat(batch["id"].to_numpy()[a:b], [len(f[0]) for f in found])
            place = first << SPAN_BITS | (last - first)
            sides = left.astype(np.int64) << 32 | right.view(np.uint32)
            yield pd.DataFrame({"digit": digit.view(np.int64), "full": full.view(np.int64), "id": ids, "place": place, "sides": sides})


def open_windows(text: bytes, digit: np.ndarray, place: np.ndarray, on_left: np.ndarray, on_right: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Half the first digit, hash and first byte of the windows of one text that another text may hold too.

    The arguments name its stretches, by half their first digit and their place, that are still to be
    compared, and on which sides another stretch has the same digit.
    """
    order = np.lexsort((digit, place))
    digit, place = digit[order], place[order]
    new = np.append(True, (place[1:] != place[:-1]) | (digit[1:] != digit[:-1]))
    stretch = np.cumsum(new) - 1
    left_shared, right_shared = (np.bincount(stretch, side[order]) > 0 for side in (on_left, on_right))
    digit, (first, last) = digit[new], first_and_last(place[new])
    for number in np.unique(first // SLICE_BYTES):
        at = int(number) * SLICE_BYTES
        if at + DEPTH > len(text):
            continue  # places of another text with the same id
        digits = digit_hashes(np.frombuffer(text, np.uint8)[at : at + SLICE_BYTES + DEPTH - 1])
        least = _first_least(digits, DEPTH - DIGIT + 1)
        here = np.flatnonzero((first // SLICE_BYTES == number) & (last - at < len(least)))
        here = here[digits[least[first[here] - at]].view(np.int64) >> 32 == digit[here]]
        times = last[here] - first[here] + 1
        row = np.repeat(here, times)
        starts = first[row] - at + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        middle = least[first[row] - at]
        has_left, has_right = starts <= middle - DIGIT, starts + DEPTH >= middle + 2 * DIGIT
        shared = (~has_left | left_shared[row]) & (~has_right | right_shared[row])
        yield digit[row[shared]], window_hashes(digits, starts[shared]).view(np.int64), at + starts[shared]


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        for a, b in slices(texts):
            part = batch.iloc[a:b]
            places = zip(*(part[c] for c in ("digit", "place", "on_left", "on_right")))
            found = [(i, *w) for i, text, p in zip(range(a, b), texts[a:b], places) for w in open_windows(text, *p)]
            if found:
                digit, window, first = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
                ids = batch["id"].to_numpy()[np.repeat([f[0] for f in found], [len(f[1]) for f in found])]
                yield pd.DataFrame({"digit": digit, "window": window, "id": ids, "first": first})


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs (id, place) of windows that also start earlier; ``texts`` has id and text."""
    kind = texts.schema["id"].dataType.simpleString()
    texts = texts.filter("id IS NOT NULL")
    rows = texts.mapInPandas(_stretch_rows, f"digit long, full long, id {kind}, place long, sides long").repartition("digit")

    # All groups below lie within one first digit, so they need no further shuffle.
    equal = Window.partitionBy("digit", "full").orderBy("id", "place")
    rows = rows.withColumn("copy", F.struct("id", "place") > F.first(F.struct("id", "place")).over(equal))
    rows = rows.withColumn("n", F.count("*").over(Window.partitionBy("digit"))).filter("n > 1")
    for name, side in (("on_left", F.shiftright("sides", 32)), ("on_right", F.col("sides").bitwiseAND(0xFFFFFFFF))):
        rows = rows.withColumn("side", side)
        others = F.count_if(~F.col("copy")).over(Window.partitionBy("digit", "side"))
        rows = rows.withColumn(name, ~F.col("copy") & (F.col("side") != 0) & (others > 1))
    half = F.when(~F.col("copy"), F.shiftright("digit", 32)).cast("int").alias("digit")
    found = staged(rows.filter("copy OR on_left OR on_right").select(half, "id", "place", "copy", "on_left", "on_right"), "stretches")

    names = ("digit", "place", "on_left", "on_right")
    compared = found.filter("NOT copy").groupBy("id").agg(F.collect_list(F.struct(*names)).alias("open"))
    compared = compared.select("id", *(F.col(f"open.{c}").alias(c) for c in names))
    windows = texts.join(compared, "id").mapInPandas(_single_windows, f"digit int, window long, id {kind}, first long")
    equal = Window.partitionBy("digit", "window").orderBy("id", "first")
    single = windows.withColumn("copy", F.struct("id", "first") > F.first(F.struct("id", "first")).over(equal)).filter("copy")
    return found.filter("copy").select("id", "place").union(single.select("id", F.shiftleft("first", SPAN_BITS)))


def _merged(places: np.ndarray, depth: int, size: int) -> list[tuple[int, int]]:
    """Bytes covered by the windows as maximal runs, the end exclusive."""
    runs: list[tuple[int, int]] = []
    for first, last in zip(*(ends.tolist() for ends in first_and_last(np.sort(places)))):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + depth))
        else:
            runs.append((first, last + depth))
    return [(min(a, size), min(b, size)) for a, b in runs]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, removed) per document: the bytes left, the size before, and the runs removed."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = repeated_windows(texts).groupBy("id").agg(F.collect_list("place").alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["id"], as_bytes(batch["text"]), batch["found"]):
                removed = _merged(found, DEPTH, len(text)) if found is not None else []
                borders = [0, *(x for run in removed for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
                rows.append((doc_id, kept, len(text), [{"start": a, "end": b} for a, b in removed]))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "removed"])

    schema = f"id {kind}, kept binary, n_bytes long, removed array<struct<start: long, end: long>>"
    return texts.join(runs, "id", "left").mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from and left of every document."""
    found = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
