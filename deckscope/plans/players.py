"""Player reports: trophy trends, win streaks, trophy continuity, nickname
history and deck loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.functions.rates import pct, ratio
from deckscope.operators.sequences import longest_win_runs, with_predecessor
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse


def player_trophy_history(wh: Warehouse) -> DataFrame:
    """Per player and day: games, mean and largest trophies after battle."""
    return wh.participations.groupBy("player_id", F.col("battle_date").alias("day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("trophies_after").alias("avg_trophies"),
        F.max("trophies_after").cast("int").alias("max_trophies"),
    )


def player_win_streaks(wh: Warehouse) -> DataFrame:
    """Per player: games, wins and the longest run of consecutive wins."""
    return longest_win_runs(wh.participations)


def trophy_continuity_audit(wh: Warehouse) -> DataFrame:
    """Consecutive battles of a player whose starting trophies differ from the
    trophies after the previous battle."""
    rows = with_predecessor(wh.participations, ["trophies_before", "trophies_after"])
    return rows.where(
        F.col("prev_trophies_after").isNotNull()
        & F.col("trophies_before").isNotNull()
        & (F.col("prev_trophies_after") != F.col("trophies_before"))
    ).select(
        "player_id", "battle_id", F.col("prev_battle_id"),
        F.col("prev_trophies_after").alias("expected"),
        F.col("trophies_before").alias("actual"),
        (F.col("trophies_before") - F.col("prev_trophies_after")).cast("int").alias("gap"),
    )


def player_nick_history(wh: Warehouse) -> DataFrame:
    """Players seen under two or more distinct nicknames, with first and latest."""
    named = wh.participations.where(F.col("player_name").isNotNull())
    return (
        named.groupBy("player_id")
        .agg(
            F.countDistinct("player_name").alias("distinct_nicks"),
            F.min_by("player_name", F.struct("battle_time", "ingest_seq", "side")).alias("first_nick"),
            F.max_by("player_name", F.struct("battle_time", "ingest_seq", "side")).alias("latest_nick"),
        )
        .where(F.col("distinct_nicks") >= 2)
    )


def player_deck_loyalty(wh: Warehouse) -> DataFrame:
    """Per player: games, distinct decks, most used deck and its share of games."""
    per_deck = wh.participations.groupBy("player_id", "deck_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_deck.groupBy("player_id")
        .agg(
            F.sum("n").alias("games"),
            F.count(F.lit(1)).alias("distinct_decks"),
            F.max_by(F.struct("deck_id", "n"), F.struct(F.col("n"), -F.col("deck_id"))).alias("top"),
        )
        .select(
            "player_id", F.col("games").cast("long").alias("games"), "distinct_decks",
            F.col("top.deck_id").alias("top_deck_id"), pct("top.n", "games").alias("top_deck_share"),
        )
    )


def player_progression_rate(wh: Warehouse) -> DataFrame:
    """Per player and week (Monday start): battles, battles with known trophies,
    net trophies gained over those, and the mean gain per such battle (rounded
    half away from zero to 2 decimals), for matchmaking checks."""
    p = wh.participations.withColumn("gain", F.col("trophies_after") - F.col("trophies_before"))
    return (
        p.groupBy("player_id", F.trunc("battle_date", "week").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("battles"),
            F.count("gain").alias("rated_battles"),
            F.sum("gain").cast("long").alias("trophies_gained"),
        )
        .select("player_id", "week_start", "battles", "rated_battles", "trophies_gained",
                ratio("trophies_gained", "rated_battles", 2).alias("gain_per_battle"))
    )


def player_rematch_rate(wh: Warehouse) -> DataFrame:
    """Per player and week (Monday start): battles, rematches (battles against an
    opponent already met that week) and their share, to spot matchmaking loops.
    Each (player, week, opponent) with n meetings adds n - 1 rematches."""
    meetings = wh.participations.groupBy(
        "player_id", F.trunc("battle_date", "week").alias("week_start"), "rival_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        meetings.groupBy("player_id", "week_start")
        .agg(F.sum("n").cast("long").alias("battles"), F.sum(F.col("n") - 1).cast("long").alias("rematches"))
        .select("player_id", "week_start", "battles", "rematches", pct("rematches", "battles").alias("rematch_pct"))
    )


def player_trophy_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_trophy_history(warehouse_for(spark, data_dir))


def player_win_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_win_streaks(warehouse_for(spark, data_dir))


def trophy_continuity_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trophy_continuity_audit(warehouse_for(spark, data_dir))


def player_nick_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_nick_history(warehouse_for(spark, data_dir))


def player_progression_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_progression_rate(warehouse_for(spark, data_dir))


def player_rematch_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rematch_rate(warehouse_for(spark, data_dir))


def player_deck_loyalty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_deck_loyalty(warehouse_for(spark, data_dir))
