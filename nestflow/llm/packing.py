"""Best-fit packing of documents into sequences of a fixed length, with certified sequence counts.

Pieces of documents are dealt to groups and each group is packed by best-fit decreasing.  Dual
feasible functions give a lower bound on the sequences that a group needs.  A group that meets its
bound is done.  The others give up the pieces of their sequences that have room left; these are dealt
anew to fewer groups and packed again, as long as that saves sequences.

Defined cases: a null length counts as 0, and such pieces take no room; equal pieces and rows that
share an id are packed one by one; a piece longer than a sequence stops the job.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tokens import encode_all, tokenizer_json
from nestflow.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 50_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins, by best-fit decreasing."""
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(f"a piece of {lengths.max()} tokens does not fit a sequence of {capacity}")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, count
            count += 1
        bins[i], offsets[i] = own, capacity - room
        with_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return bins, offsets, count


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Least number of bins, the best of two families of dual feasible functions.

    The first rounds items above ``capacity - a`` up to a whole bin and drops those below ``a``; the
    second rounds each item to a multiple of ``1 / k``.
    """
    found = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    size = np.arange(capacity + 1)
    best = 0
    for a in range(capacity // 2 + 1):
        value = np.where(size > capacity - a, capacity, np.where(size < a, 0, size))
        best = max(best, -(-int(found @ value) // capacity))
    for k in range(1, 101):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(found @ value) // (capacity * k)))
    return best


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each group; ``gap`` is its number of sequences above the bound, ``room`` what a sequence has left."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, count = best_fit(lengths, capacity)
        own = (turn << 56) + (int(group["group"].iloc[0]) << 24)
        filled = np.bincount(bins, lengths, count).astype(np.int64)
        return group[["piece_no", "length"]].assign(
            sequence_id=own + bins, offset=offsets, gap=count - lower_bound(lengths, capacity), room=capacity - filled[bins]
        )

    dealt = pieces.select("piece_no", "length", F.pmod(F.xxhash64("piece_no", F.lit(turn)), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandas(pack, "piece_no long, length long, sequence_id long, offset long, gap long, room long")


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that are no longer than a sequence."""
    ensure_checkpoint_dir(pieces.sparkSession)
    whole = pieces.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("piece_no")).checkpoint()
    left = whole.select("piece_no", F.coalesce(F.col(f"row.`{length_col}`"), F.lit(0)).cast("long").alias("length"))
    n_left, n_sequences, turn, done = left.count(), None, 0, []
    while n_left:
        groups = -(-n_left // group_pieces)
        packed = _pack_groups(left, groups, turn, capacity).checkpoint()
        count = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if n_sequences is not None and count >= n_sequences:
            break
        if turn:
            done[-1] = done[-1].filter(~_open())
        done.append(packed)
        left = packed.filter(_open())
        n_left, n_sequences = left.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        turn += 1
        if groups == 1:
            break
    places = None
    for packed in done:
        part = packed.select("piece_no", "sequence_id", "offset")
        places = part if places is None else places.unionByName(part)
    if places is None:
        return whole.select("row.*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.join(places, "piece_no").select("row.*", "sequence_id", "offset")


def _open():
    """Sequences that have room left, in groups that may need fewer."""
    return (F.col("gap") > 0) & (F.col("room") > 0)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of each document's token ids: (id, piece, start, length, ids_crc32).

    Only documents longer than a sequence are cut; then the first piece takes what is left over from
    full sequences.
    """
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["id"], encode_all(batch["text"].tolist(), json.value, end_id)):
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for k, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, k, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with the sequence and offset where they are packed."""
    return pack_pieces(token_pieces(spark.read.parquet(f"{source_dir}/documents.parquet")))
