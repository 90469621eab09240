"""How influential each member of a network is, by who endorses it.

An endorsement from an influential member counts for more, and less the more others that member endorses.  So scores
depend on each other and are found by passing them along the links again and again, a join and an aggregation each time.
Sums are combined before the shuffle, so a member that a large part of all others endorses is no hot key.

Members that endorse nobody would spread their score evenly over all.  That raises every score by the same factor, so it
is left out of the steps, and the scores are divided by their sum at the end.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.session import scratch_path

PASSED_ON = 0.85
STEPS_PER_WRITE = 8


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def influence(members: DataFrame, links: DataFrame, accuracy: float = 1e-3) -> DataFrame:
    """(id, n_endorsers, n_endorsed, score) for each member; the scores add up to 1.

    ``members`` has distinct ids and ``links`` distinct pairs (source, target) of two of them: source endorses target.
    The steps end once STEPS_PER_WRITE of them change no score by more than a fiftieth of ``accuracy``, relative to the
    score.  What is missing shrinks to PASSED_ON or less with each step, so the rest is far below ``accuracy``.
    """
    links = _written(links.select("source", "target"), "endorsements")
    endorsed = links.groupBy(F.col("source").alias("id")).agg(F.count("*").alias("n_endorsed"))
    endorsers = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("n_endorsers"))
    shares = links.join(endorsed, links["source"] == endorsed["id"]).select("source", "target", (PASSED_ON / F.col("n_endorsed")).alias("share"))
    shares = _written(shares, "shares")

    # Only endorsed members have a row here: the score of all others stays 1.
    scores = endorsers.select("id", F.lit(1.0).alias("score"))
    for turn in count():
        before = scores
        for _ in range(STEPS_PER_WRITE):
            passed = shares.join(scores, shares["source"] == scores["id"], "left").select("target", (F.col("share") * F.coalesce("score", F.lit(1.0))).alias("part"))
            scores = passed.groupBy(F.col("target").alias("id")).agg((1 + F.sum("part")).alias("score"))
        scores = _written(scores, f"scores-{turn}")
        change = F.max(F.abs(1 - F.col("earlier") / F.col("score")))
        largest = scores.join(before.select("id", F.col("score").alias("earlier")), "id").agg(change).first()[0]
        if largest is None or largest <= accuracy / 50:
            break

    rows = members.select("id").join(endorsers, "id", "left").join(endorsed, "id", "left").join(scores, "id", "left")
    rows = _written(rows.fillna(0, ["n_endorsers", "n_endorsed"]).fillna(1.0, ["score"]), "influence")
    return rows.withColumn("score", F.col("score") / rows.agg(F.sum("score")).scalar())
