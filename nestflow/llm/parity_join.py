"""Similarity join of word n-grams by parity sketches.

A text is the set of its distinct runs of SHINGLE_WORDS words.  Each shingle flips one bit of the text's sketch, so
the sketches of two texts differ in no more bits than their sets differ in shingles.  How many that may be for
similar sets follows from the smaller one's size.  The sketches of a size band are cut into more parts than that,
so two similar texts have an equal part: texts are joined on equal parts.  No link is missed.

An empty part says nothing.  A sketch with so many that they could be all that two texts share also joins
by the parts of a further sketch, and so on.

A text that shares a part with others is first compared with the least of them, which settles groups of copies.
Where a part is still shared by several components, the texts outside its largest one are compared with all
others by whole sketches, and those that may be similar are compared in full.

Equal sets are one member.  Defined cases: a text with fewer words is one shingle; a text without words has an
empty set and is linked with nothing; a row without an id stands alone; rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.components import connected_components
from nestflow.llm.near_duplicates import shingle_sets
from nestflow.llm.staging import staged
from nestflow.llm.words import as_bytes, mix, slices

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
BAND_RATIO = 1.6
SKETCH_BITS = 2048
BLOCK_MEMBERS = 2048
BUCKET_ROWS = 50_000
COMPARED_AT_ONCE = 200_000
_PART_BITS = 16
_TURNS = 64


def size_bands(longest: int, percent: int) -> np.ndarray:
    """Least set size of each band, up to one beyond ``longest``; smaller sets have no similar set but their equals."""
    bands = [-(-percent // (100 - percent))]
    while bands[-1] <= longest:
        bands.append(int(np.ceil(bands[-1] * BAND_RATIO)))
    return np.array(bands)


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles in one of two similar sets only, by the size of the smaller set."""
    return size * (100 - percent) // percent


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and key of the sketch parts of all sets; a key stands for band, part and bits."""
    sizes = np.array([len(s) for s in sets], np.int64)
    bands = size_bands(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(bands, sizes, "right") - 1
    # The smaller of two similar sets decides on the band, so larger ones may also have to look in the band before.
    before = (own > 0) & (most_different(bands[own] - 1, percent) >= sizes - (bands[own] - 1))
    number = np.concatenate([np.flatnonzero(own >= 0), np.flatnonzero(before)])
    band = np.concatenate([own[own >= 0], own[before] - 1])
    limit = most_different(bands[np.minimum(band + 1, len(bands) - 1)] - 1, percent)
    parts = limit + 1 + limit // 12
    starts = np.cumsum(sizes) - sizes
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for turn in range(_TURNS):
        if not len(number):
            break
        times = sizes[number]
        entry = np.repeat(np.arange(len(number)), times)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times) + starts[number][entry]
        salt = mix(np.array([turn + 1], np.uint64))
        drawn = mix(shingles[place] + salt)
        part = ((drawn >> np.uint64(32)) * parts[entry].astype(np.uint64)) >> np.uint64(32)
        bit = mix((part << np.uint64(_PART_BITS)) | (drawn & np.uint64((1 << _PART_BITS) - 1)))
        first = np.cumsum(parts) - parts
        slot = first[entry] + part.astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, bit = slot[order], bit[order]
        new = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        values = np.zeros(int(parts.sum()), np.uint64)
        values[slot[new]] = np.bitwise_xor.reduceat(bit, new)  # equal bits cancel out, as in the sketch itself
        owner = np.repeat(np.arange(len(number)), parts)
        empty = values == 0
        kind = mix((band[owner].astype(np.uint64) << np.uint64(40)) + (np.arange(len(owner)) - first[owner]).astype(np.uint64) + salt)
        keys = mix(values ^ kind)
        use = ~empty if turn < _TURNS - 1 else np.ones(len(empty), bool)
        found.append((number[owner[use]], keys[use]))
        sparse = np.bincount(owner[empty], minlength=len(number)) >= parts - limit
        number, band, limit, parts = number[sparse], band[sparse], limit[sparse], parts[sparse]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _measure(size: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(s), int(mix(s).sum().view(np.int64)), int(mix(s ^ np.uint64(size)).sum().view(np.int64))) if len(s) else (0, 0, 0) for s in shingle_sets(as_bytes(batch["text"]), size)]
            yield pd.DataFrame(sets, columns=["n_shingles", "set_a", "set_b"]).assign(id=batch["id"].to_numpy())

    return rows


def _keys(size: int, percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = as_bytes(batch["text"]), batch["id"].to_numpy()
            for a, b in slices(texts):
                number, keys = part_keys(list(shingle_sets(texts[a:b], size)), percent)
                yield pd.DataFrame({"key": keys.view(np.int64), "id": ids[a:b][number]})

    return rows


def _similar(size: int, percent: int):
    """Pairs (a, b) of those with both texts that are similar enough."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lead, lead_set, kept = None, None, []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if lead != b:
                    lead, lead_set = b, next(shingle_sets(as_bytes([text_b]), size))
                own = next(shingle_sets(as_bytes([text_a]), size))
                both = len(np.intersect1d(own, lead_set, assume_unique=True))
                kept.append(100 * both >= percent * (len(own) + len(lead_set) - both))
            yield batch.loc[kept, ["a", "b"]]

    return rows


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts (id, text) are similar enough, compared in full."""
    kind = texts.schema["id"].dataType.simpleString()
    one, other = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInPandas(_similar(size, percent), f"a {kind}, b {kind}")


def _sketches(size: int):
    """The whole sketch of each text and the size of its set."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for s in shingle_sets(as_bytes(batch["text"]), size):
                odd = np.bincount((mix(s + np.uint64(1)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                out.append((len(s), np.packbits(odd.astype(np.uint8)).tobytes()))
            yield pd.DataFrame(out, columns=["size", "sketch"]).assign(id=batch["id"].to_numpy())

    return rows


def _spread(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as many times as said, and the numbers from 0 within an index."""
    row = np.repeat(np.arange(len(times)), times)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)


def _across(percent: int):
    """Pairs of a guest and a member of another component whose sketches are close enough to be similar."""

    def rows(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "block", "guest"], ignore_index=True)
        bits = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
        sizes, ids = group["size"].to_numpy(np.int64), group["id"].to_numpy()
        component, guest = pd.factorize(group["component"])[0], group["guest"].to_numpy(bool)
        place = group.groupby(["key", "block"], sort=False).ngroup().to_numpy()  # members of a place come before its guests
        start = np.searchsorted(place, place[guest])
        members = np.bincount(place[~guest], minlength=place[-1] + 1)[place[guest]]
        guests, found = np.flatnonzero(guest), []
        turns = np.cumsum(members) // COMPARED_AT_ONCE
        for own in np.split(np.arange(len(guests)), np.flatnonzero(np.diff(turns)) + 1):
            row, k = _spread(members[own])
            one, other = guests[own][row], start[own][row] + k
            most = (sizes[one] + sizes[other]) * (100 - percent) // (100 + percent)
            open_pair = (component[one] != component[other]) & (abs(sizes[one] - sizes[other]) <= most)
            for words in (slice(0, 4), slice(None)):  # most pairs already differ too much in a few words
                one, other, most = one[open_pair], other[open_pair], most[open_pair]
                open_pair = np.bitwise_count(bits[one, words] ^ bits[other, words]).sum(axis=1) <= most
            one, other = ids[one[open_pair]], ids[other[open_pair]]
            found.append(pd.DataFrame({"a": np.maximum(one, other), "b": np.minimum(one, other)}))
        return pd.concat(found).drop_duplicates()

    return rows


def pairs_across(shared: DataFrame, components: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that share a key (key, id), may be similar, and are in different components so far.

    Two such texts are not both in the key's largest component.  So only the texts outside it are guests in the
    blocks to which the members of the key are dealt.
    """
    kind = texts.schema["id"].dataType.simpleString()
    placed = shared.join(components.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("members"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = mixed.select("key", F.col("most.component").alias("largest"), F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    open_members = staged(placed.join(mixed, "key"), "open")
    wanted = texts.join(open_members.select("id").distinct(), "id", "left_semi")
    sketches = staged(wanted.mapInPandas(_sketches(size), f"size int, sketch binary, id {kind}"), "sketches")
    member = open_members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("guest", F.lit(False))
    guests = open_members.filter(~F.col("component").eqNullSafe(F.col("largest"))).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("guest", F.lit(True))
    dealt_rows = open_members.agg(F.count("*") + F.coalesce(F.sum(F.when(~F.col("component").eqNullSafe(F.col("largest")), F.col("blocks"))), F.lit(0))).first()[0]
    dealt = member.unionByName(guests).join(sketches, "id").select("key", "block", "guest", "id", "component", "size", "sketch")
    bucket = F.pmod(F.xxhash64("key", "block"), F.lit(1 + dealt_rows // BUCKET_ROWS))
    return dealt.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(_across(percent), f"a {kind}, b {kind}").distinct()


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row; the component is the least id that links lead to."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = staged(texts.mapInPandas(_measure(size), f"n_shingles long, set_a long, set_b long, id {kind}"), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    sets = staged(measured.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("first")), "firsts")
    firsts = sets.select(F.col("first").alias("id"))
    equal = measured.join(sets, same).filter("id > first").select("id", "first")
    single = texts.filter("id IS NOT NULL").join(equal.join(firsts, "id", "left_anti").select("id"), "id", "left_anti")
    one_id = equal.join(firsts, "id", "left_semi")  # only where rows with different texts share an id
    keys = staged(single.mapInPandas(_keys(size, percent), f"key long, id {kind}"), "keys")
    leads = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    shared = staged(keys.join(leads, "key"), "shared")
    lead = shared.groupBy("key").agg(F.min("id").alias("b"))
    pairs = shared.join(lead, "key").filter("id > b").groupBy(F.col("id").alias("a")).agg(F.min("b").alias("b"))
    links = staged(confirmed(pairs, single, size, percent).union(one_id), "links")
    across = pairs_across(shared, connected_components(links), single, size, percent)
    components = connected_components(links.union(confirmed(across, single, size, percent)))
    found = sets.join(components, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    rows = measured.join(found, same, "left")
    return rows.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of similar texts for every document."""
    return similar_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
