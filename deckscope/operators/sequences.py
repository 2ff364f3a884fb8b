"""Ordered per-player sequences without a window over a player's whole history.

One player may own a large share of all participations, so a window partitioned
by player alone could put that share in one task.  Sequences are cut into
(player, day) chunks: each chunk is ordered with a small window, summarised,
and the chunk summaries (at most one per player and day) are combined in order
with a second, small window.  The result is the same as one scan of the whole
ordered sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("battle_time", "battle_id")


def longest_win_runs(p: DataFrame, key: str = "player_id", chunk: str = "battle_date") -> DataFrame:
    """key, games, wins, max_win_streak: the longest run of consecutive wins in
    the sequence ordered by (battle_time, battle_id).  Draws and losses break runs."""
    in_chunk = Window.partitionBy(key, chunk).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = p.select(key, chunk, *ORDER, F.when(F.col("is_winner"), 1).otherwise(0).alias("win"))
    # Runs of wins between breaks share the running count of breaks.
    rows = rows.withColumn("breaks", F.sum(1 - F.col("win")).over(in_chunk))
    segs = rows.groupBy(key, chunk, "breaks").agg(F.sum("win").alias("run"), F.count(F.lit(1)).alias("n"))
    chunks = segs.groupBy(key, chunk).agg(
        F.max("run").alias("inner"),
        F.sum(F.when(F.col("breaks") == 0, F.col("run")).otherwise(0)).alias("prefix"),
        F.max_by("run", "breaks").alias("suffix"),
        F.max("breaks").alias("losses"),
        F.sum("run").alias("wins"),
        F.sum("n").alias("games"),
    )
    by_day = Window.partitionBy(key).orderBy(chunk)
    chunks = chunks.withColumn(
        "grp", F.sum(F.when(F.col("losses") > 0, 1).otherwise(0)).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Run still open at the end of each chunk: suffix of the last chunk with a
    # break plus every all-win chunk after it.
    contrib = F.when(F.col("losses") > 0, F.col("suffix")).otherwise(F.col("games"))
    chunks = chunks.withColumn(
        "open_run",
        F.sum(contrib).over(Window.partitionBy(key, "grp").orderBy(chunk).rowsBetween(Window.unboundedPreceding, 0)),
    )
    chunks = chunks.withColumn("prev_open", F.coalesce(F.lag("open_run").over(by_day), F.lit(0)))
    best = F.greatest(F.col("inner"), F.col("prev_open") + F.col("prefix"), F.col("open_run"))
    return chunks.groupBy(key).agg(
        F.sum("games").cast("long").alias("games"),
        F.sum("wins").cast("long").alias("wins"),
        F.max(best).cast("int").alias("max_win_streak"),
    )


def with_predecessor(p: DataFrame, cols: list[str], key: str = "player_id", chunk: str = "battle_date") -> DataFrame:
    """Each row with ``prev_<col>`` for ``battle_id`` and ``cols``: the values of the
    preceding row of the same key in (battle_time, battle_id) order (null for the first)."""
    carry = ["battle_id", *cols]
    in_chunk = Window.partitionBy(key, chunk).orderBy(*ORDER)
    rows = p.select(key, chunk, *ORDER, *[c for c in cols if c not in ORDER])
    for c in carry:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(in_chunk))
    rows = rows.withColumn("_rn", F.row_number().over(in_chunk))
    last = rows.groupBy(key, chunk).agg(
        F.max_by(F.struct(*[F.col(c).alias(f"prev_{c}") for c in carry]), F.struct(*ORDER)).alias("_last")
    )
    by_day = Window.partitionBy(key).orderBy(chunk)
    handover = last.select(
        key, F.lead(chunk).over(by_day).alias(chunk), F.col("_last").alias("_from_prev")
    ).where(F.col(chunk).isNotNull())
    firsts = rows.where(F.col("_rn") == 1).drop(*[f"prev_{c}" for c in carry]).join(handover, [key, chunk], "left")
    firsts = firsts.select(
        *[c for c in rows.columns if not c.startswith("prev_")],
        *[F.col("_from_prev").getField(f"prev_{c}").alias(f"prev_{c}") for c in carry],
    )
    rest = rows.where(F.col("_rn") > 1)
    return rest.unionByName(firsts.select(*rest.columns)).drop("_rn")
