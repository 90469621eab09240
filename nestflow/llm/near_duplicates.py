"""Near duplicates by MinHash with tensored banding.

A text is the set of its distinct five-word shingles.  Small collections of four minhashes are computed
per set, and a table key joins two of them, so the 64 minhashes of sixteen collections give the 120
tables of eight that would otherwise take 960.  Texts that share a key in any table form a family; within a family all sets
are compared in full and linked at the wanted similarity, and linked texts form a component.

Equal sets are collapsed before any table is built.  A large family is split into blocks, and every
pair of blocks is compared as one matrix product, so no task holds more than two blocks and no pairs
are written out.  The lower the wanted similarity, the more collections are computed, so that two texts
which just reach it share no table with a probability of MOST_MISSED at most.  A component is only split
when all links between its parts are missed.

Defined cases: a text without words is linked with nothing; a row without an id stands alone and is
kept; rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.components import connected_components
from nestflow.llm.words import as_bytes, mix, slices, split_words, windows
from nestflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
MOST_MISSED = 2e-4
COLLECTION_HASHES = 4
BLOCK_DOCUMENTS = 512
_MATRIX_COLUMNS = 4096


def collections_for(percent: int) -> int:
    """How many collections find all but MOST_MISSED of the pairs that are just similar enough."""
    equal = (percent / 100) ** COLLECTION_HASHES
    if not equal:
        raise ValueError("texts that share nothing cannot be found by their minhashes")
    n = 2
    while (1 - equal) ** n + n * equal * (1 - equal) ** (n - 1) > MOST_MISSED:
        n += 1
    return n


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, letters A-Z in lower case."""
    for a, b in slices(texts):
        words = split_words([t.lower() for t in texts[a:b]])
        joined = windows(words.hashes, size)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= size:
                yield np.unique(joined[start : end - size + 1])
            else:
                yield windows(words.hashes[start:end], max(end - start, 1))


def _signatures(collections: int):
    draw = np.random.default_rng(64)
    factors = draw.integers(1, 2**63, collections * COLLECTION_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**63, collections * COLLECTION_HASHES, dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(as_bytes(batch["text"])):
                if not len(shingles):
                    rows.append((0, 0, 0, []))
                    continue
                least = np.array([(shingles * f + s).min() for f, s in zip(factors, shifts)]).reshape(collections, COLLECTION_HASHES)
                keys = np.arange(collections, dtype=np.uint64)
                for column in least.T:
                    keys = mix(keys * np.uint64(31) + column)
                first, second = mix(shingles).sum(), mix(shingles ^ shifts[0]).sum()
                rows.append((len(shingles), first.astype(np.int64), second.astype(np.int64), keys.astype(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "keys"])
            yield out.assign(id=batch["id"].to_numpy())

    return sign


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links from each of the given sets (id, keys) to the least id that shares a table key with it."""
    parts = sets.select("id", F.posexplode("keys").alias("slot", "key"))
    # A table key needs both of its halves to be shared, so halves that only one set has drop out first.
    shared = parts.groupBy("slot", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    halves = parts.join(shared, ["slot", "key"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("slot", "key"))).alias("h"))
    pairs = "flatten(transform(h, (x, i) -> transform(slice(h, i + 2, size(h)), y -> struct(x.slot AS s, y.slot AS t, xxhash64(x.key, y.key) AS k))))"
    tables = halves.select("id", F.explode(F.expr(pairs)).alias("p")).select("id", "p.*")
    leads = tables.groupBy("s", "t", "k").agg(F.min("id").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    return tables.join(leads, ["s", "t", "k"]).filter("id > lead").select("id", "lead").distinct()


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one in its component, after comparing all of them in full."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + _MATRIX_COLUMNS])
        has = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has @ has.T
    link = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - both.astype(np.int64))
    np.fill_diagonal(link, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(link, first[None, :], len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def confirmed_links(members: DataFrame, percent: int, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Links (id, lead) between the members (id, family, text) of each family that are similar enough."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        first = _linked(list(shingle_sets(as_bytes(group["text"]))), percent)
        out = pd.DataFrame({"id": group["id"], "lead": group["id"].to_numpy()[first]})
        return out[out["id"] != out["lead"]]

    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.expr("sequence(0, blocks - 1)"), F.col("own")))
    dealt = (
        members.join(blocks, "family")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(others))
        .select("id", "text", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    kind = members.schema["id"].dataType.simpleString()
    return dealt.groupBy("family", "low", "high").applyInPandas(compare, f"id {kind}, lead {kind}")


def near_duplicate_components(docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row; the component's least id is the one kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInPandas(_signatures(collections_for(percent)), f"id {kind}, n_shingles long, set_a long, set_b long, keys array<long>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("first"), F.any_value("keys").alias("keys")).checkpoint()
    families = connected_components(candidate_links(sets.select(F.col("first").alias("id"), "keys")))
    members = texts.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id")
    components = connected_components(confirmed_links(members, percent))
    found = sets.select(*same, "first").join(components, F.col("first") == F.col("node"), "left")
    found = found.select(*same, F.coalesce("component", "first").alias("component_id"))
    rows = signed.drop("keys").join(found, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
