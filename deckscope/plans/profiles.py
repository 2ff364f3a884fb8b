"""Player profiles kept up to date by upserts.

A profile holds a player's battle count, last battle time, latest nickname and
latest known trophies.  Each batch of raw battles is first merged into the
warehouse (:mod:`deckscope.plans.merge`), which reports the loaded sides it
added and removed.  Added sides are folded into the stored profiles: counts
add, and the latest values are a max-by on the (battle_time, ingest_seq,
team-first) order, so a row only wins if it is later.  Players touched by a
removal (an earlier copy of a battle replaced a stored one) are recomputed from
their participations.  Merging batches in any order, or twice, ends in the same
table as one computation over all battles.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.plans.merge import MergeResult, Steps, merge_raw_batch
from deckscope.plans.warehouse import raw_path, scratch_folder
from deckscope.sources import files
from deckscope.sources.raw_batches import read_raw_batches
from deckscope.sources.warehouse_store import read_table

ORDER = "struct<battle_time: timestamp_ntz, ingest_seq: bigint, team_first: int>"
STORED = (
    f"player_id string, battles bigint, last_key {ORDER}, latest_nick string, "
    f"trophy_key {ORDER}, latest_trophies int"
)


def _order() -> F.Column:
    return F.struct("battle_time", "ingest_seq", (-F.col("side")).cast("int").alias("team_first"))


def profile_rows(sides: DataFrame) -> DataFrame:
    """Stored profile rows computed from participations (or loaded sides)."""
    key = _order()
    trophy_key = F.when(F.col("trophies_after").isNotNull(), key)
    return sides.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("battles"),
        F.max(key).alias("last_key"),
        F.max_by("player_name", key).alias("latest_nick"),
        F.max(trophy_key).alias("trophy_key"),
        F.max_by("trophies_after", trophy_key).alias("latest_trophies"),
    )


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_id").agg(
        F.sum("battles").cast("long").alias("battles"),
        F.max("last_key").alias("last_key"),
        F.max_by("latest_nick", "last_key").alias("latest_nick"),
        F.max("trophy_key").alias("trophy_key"),
        F.max_by("latest_trophies", "trophy_key").alias("latest_trophies"),
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.schema(STORED).parquet(path)
    return spark.createDataFrame([], STORED)


def upsert_profiles(spark: SparkSession, path: str, change: MergeResult, participations: DataFrame,
                    steps: Steps) -> None:
    """Apply one merge's changes to the profile table at ``path``: the new table
    is computed once (staged), then published, so a replay never folds the same
    changes in twice."""
    redo = change.removed.select("player_id").distinct()

    def updated() -> DataFrame:
        existing = read_profiles(spark, path)
        folded = _fold(
            existing.join(redo, "player_id", "left_anti")
            .unionByName(profile_rows(change.added.join(redo, "player_id", "left_anti")))
        )
        return folded.unionByName(profile_rows(participations.join(redo, "player_id", "left_semi")))

    staged = steps.stage("profiles", updated)
    steps.run("publish-profiles", lambda: staged.write.mode("overwrite").parquet(path))


def merge_batch_into_profiles(spark: SparkSession, raw: DataFrame, warehouse: str, profiles: str,
                              batch_key: str | None = None) -> None:
    """Merge one raw batch into the warehouse and upsert the player profiles.
    With a ``batch_key`` (a stream's batch id), a replay completes exactly once."""
    key = batch_key or uuid.uuid4().hex
    change = merge_raw_batch(spark, raw, warehouse, batch_key=key)
    upsert_profiles(spark, profiles, change, read_table(spark, warehouse, "participations"),
                    Steps(spark, f"{warehouse.rstrip('/')}/_profiles/{key}"))


def player_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile table: player_id, battles, last_battle_time, latest_nick, latest_trophies."""
    return read_profiles(spark, path).select(
        "player_id", "battles", F.col("last_key.battle_time").alias("last_battle_time"), "latest_nick",
        "latest_trophies",
    )


def upsert_player_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profiles by merging the raw batches in three steps: the batch
    files of the first half (in name order), then the rest, then the first half
    again, which changes nothing."""
    raw = read_raw_batches(spark, raw_path(data_dir))
    # One row per batch file name: the split point of the two merges.
    names = sorted(r[0] for r in raw.select("batch_file").distinct().collect())
    first = names[: len(names) // 2]
    root = scratch_folder(spark, "profiles")
    warehouse, profiles = f"{root}/warehouse", f"{root}/profiles"
    in_first = F.col("batch_file").isin(first)
    for part in (raw.where(in_first), raw.where(~in_first), raw.where(in_first)):
        merge_batch_into_profiles(spark, part, warehouse, profiles)
    return player_profiles(spark, profiles)
