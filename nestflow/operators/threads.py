"""Following parent links to the top of each thread, in O(log depth) join rounds.

Every id points to its parent.  Pointer jumping resolves the whole forest with
joins only: in each round, every unresolved id looks up the row its pointer
names; if that row is resolved, the id inherits its root (adding the distance),
otherwise the id jumps to that row's pointer, doubling the distance it covers.
A chain of length d is resolved in about log2(d) rounds, and a round that
resolves nothing proves that every id still open leads into a cycle.

The driver only sees one row count per round.  Each round's state is written
to the checkpoint folder and read back, which cuts the lineage so a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.session import scratch_path


def _persist(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def thread_roots(links: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """For every distinct id: tweet_id, root_id, depth and status.

    The parent of an id is the smallest non-null parent among its rows.  status
    is ``root`` (no parent; itself at depth 0), ``rooted`` (the walk ends at an
    id without parent), ``broken`` (the walk reaches a parent that is not an id;
    root_id is the last existing id) or ``cycle`` (root_id and depth null).
    """
    nodes = links.groupBy(F.col(id_col).alias("id")).agg(F.min(parent_col).alias("parent"))
    known = nodes.select(F.col("id").alias("_pid"), F.lit(True).alias("_exists"))
    nodes = nodes.join(known, nodes["parent"] == known["_pid"], "left")
    nodes = _persist(
        nodes.select(
            "id",
            "parent",
            F.when(F.col("parent").isNull(), F.lit("root"))
            .when(F.col("_exists").isNull(), F.lit("broken"))
            .alias("terminal"),
        ),
        "thread-nodes",
    )

    resolved_parts = [
        nodes.where(F.col("terminal").isNotNull()).select(
            "id", F.col("id").alias("root_id"), F.lit(0).alias("depth"), F.col("terminal").alias("status")
        )
    ]
    # Both terminal kinds lend their status to the ids that reach them.
    anchors = nodes.where(F.col("terminal").isNotNull()).select(
        F.col("id").alias("_t"),
        F.col("id").alias("_root"),
        F.lit(0).alias("_tdepth"),
        F.when(F.col("terminal") == "root", F.lit("rooted")).otherwise(F.lit("broken")).alias("_tstatus"),
    )
    pending = nodes.where(F.col("terminal").isNull()).select("id", F.col("parent").alias("ptr"), F.lit(1).alias("dist"))

    for round_no in count():
        if pending.limit(1).count() == 0:
            break
        id_type = nodes.schema["id"].dataType
        anchor_targets = anchors.select(
            "_t", "_root", "_tdepth", "_tstatus", F.lit(None).cast(id_type).alias("_next"), F.lit(None).cast("int").alias("_step")
        )
        hop_targets = pending.select(
            F.col("id").alias("_t"),
            F.lit(None).cast(id_type).alias("_root"),
            F.lit(None).cast("int").alias("_tdepth"),
            F.lit(None).cast("string").alias("_tstatus"),
            F.col("ptr").alias("_next"),
            F.col("dist").alias("_step"),
        )
        targets = anchor_targets.unionByName(hop_targets)
        stepped = pending.join(targets, pending["ptr"] == targets["_t"], "left")
        stepped = _persist(
            stepped.select(
                "id",
                F.when(F.col("_root").isNull(), F.col("_next")).alias("ptr"),
                (F.col("dist") + F.coalesce(F.col("_tdepth"), F.col("_step"))).alias("dist"),
                "_root",
                "_tstatus",
            ),
            f"thread-round-{round_no}",
        )
        newly = stepped.where(F.col("_root").isNotNull()).select(
            "id", F.col("_root").alias("root_id"), F.col("dist").alias("depth"), F.col("_tstatus").alias("status")
        )
        if newly.limit(1).count() == 0:
            break
        resolved_parts.append(newly)
        anchors = anchors.unionByName(
            newly.select(
                F.col("id").alias("_t"),
                F.col("root_id").alias("_root"),
                F.col("depth").alias("_tdepth"),
                F.col("status").alias("_tstatus"),
            )
        )
        pending = stepped.where(F.col("_root").isNull()).select("id", "ptr", "dist")

    cycles = pending.select(
        "id",
        F.lit(None).cast(nodes.schema["id"].dataType).alias("root_id"),
        F.lit(None).cast("int").alias("depth"),
        F.lit("cycle").alias("status"),
    )
    out = resolved_parts[0]
    for part in resolved_parts[1:] + [cycles]:
        out = out.unionByName(part)
    return out.select(
        F.col("id").alias("tweet_id"), "root_id", F.col("depth").cast("int").alias("depth"), "status"
    )
