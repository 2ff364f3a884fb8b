"""Exactly-once streams of distinct battles.

The battle id is made of the battle time text and the two first tags, so every
copy of a battle carries the same id parts and any copy may stand for it.  Two
memories recognise copies:

* the stream's state holds the ids that arrived lately.  Most copies come soon,
  in the next log of either player, and are dropped there.  Ids leave the state
  after a while, so it doesn't grow with the history;
* the sink itself is the memory of all others.  It is partitioned by battle day,
  and a micro-batch reads only the ids of the days that its own battles fall on.
  A copy that comes months late is found there.

What a stopped micro-batch already wrote counts as emitted when it is replayed, so
nothing is written twice and nothing has to be withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.functions.ids import battle_id
from deckscope.functions.times import parse_battle_time
from deckscope.plans.collection import logged_battles
from deckscope.sources import files

ID_COLUMNS = ["battle_id", "battle_time_text", "team_tag", "opponent_tag"]
DAY = "battle_date"
# How long the stream's state remembers an id after its arrival.
RECENT = "1 day"


def raw_battle_ids(raw: DataFrame) -> DataFrame:
    """Id and id parts of every raw battle that has them all."""
    # Extract tags before indexing so the scan reads only the tags of each side.
    t, o = F.get(F.col("team.tag"), 0), F.get(F.col("opponent.tag"), 0)
    ids = raw.select(
        battle_id(F.col("battle_time"), t, o).alias("battle_id"),
        F.col("battle_time").alias("battle_time_text"), t.alias("team_tag"), o.alias("opponent_tag"),
    )
    return ids.where(F.col("battle_id").isNotNull())


def logged_raw_battles(pages: DataFrame) -> DataFrame:
    """Every battle of the successful battle-log responses as a raw battle row
    (snake-case columns) with its id parts."""
    return logged_battles(pages).where(F.col("battle_id").isNotNull()).select(
        *ID_COLUMNS,
        (F.unix_micros("fetched_at") * 32 + F.col("position")).alias("ingest_seq"),
        "type", "battle_time", "is_ladder_tournament", "arena_id", "arena_name", "game_mode_id",
        "game_mode_name", "deck_selection", "league_number", "team", "opponent",
    )


def without_recent(battles: DataFrame, memory: str = RECENT) -> DataFrame:
    """A stream without the copies of battles that arrived within ``memory`` before.
    Time is that of arrival, so no battle is ever too late."""
    return (battles.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", memory)
            .dropDuplicatesWithinWatermark(["battle_id"]).drop("arrived_at"))


def append_unseen(battles: DataFrame, sink: str, max_rows: int = 0) -> None:
    """Append the battles that ``sink`` lacks, partitioned by day, in files of at most
    ``max_rows`` rows (0: any number).  ``battles`` has each id once."""
    spark = battles.sparkSession
    # Times that can't be read share one partition, that of the null day.
    battles = battles.withColumn(DAY, F.to_date(parse_battle_time("battle_time_text"))).persist()
    try:
        new = battles
        if files.exists(spark, sink):
            days = [row[0] for row in battles.select(DAY).distinct().collect()]
            stored = _stored(spark, sink, "battle_id string").where(
                F.col(DAY).isin([day for day in days if day]) | (F.col(DAY).isNull() & F.lit(None in days)))
            new = battles.join(stored.select("battle_id"), "battle_id", "left_anti")
        (new.hint("rebalance", DAY).write.mode("append").option("maxRecordsPerFile", int(max_rows))
         .partitionBy(DAY).parquet(sink))
    finally:
        battles.unpersist()


def _stored(spark: SparkSession, sink: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, {DAY} date").parquet(sink)


def emitted_ids(spark: SparkSession, sink: str) -> DataFrame:
    """Id and id parts of every battle written to ``sink`` so far."""
    columns = ", ".join(f"{name} string" for name in ID_COLUMNS)
    if not files.exists(spark, sink):
        return spark.createDataFrame([], columns)
    return _stored(spark, sink, columns).select(*ID_COLUMNS)
