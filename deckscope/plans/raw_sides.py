"""Reports on what only the raw sides of a battle tell: clans and card levels.

The warehouse doesn't keep these fields, so the reports read the raw batches.  Each row
is cut down to the few values a report needs before the earliest arrival of every
battle is chosen, so no card list is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.functions.rates import pct, ratio
from deckscope.functions.times import parse_battle_time
from deckscope.operators.dedup import earliest_row
from deckscope.operators.validate import with_checks
from deckscope.plans.warehouse import raw_path
from deckscope.sources.raw_batches import first_side, read_raw_batches


def _loaded(raw: DataFrame, **values: Column) -> DataFrame:
    """These values of the loaded copy of every battle."""
    rows = with_checks(raw).where(F.col("_reason").isNull()).select(
        F.col("_bid").alias("battle_id"), "ingest_seq", *[value.alias(name) for name, value in values.items()])
    return earliest_row(rows, "battle_id", "ingest_seq").select(*values)


def _won(own: str, rival: str) -> Column:
    return first_side(own)["crowns"] > first_side(rival)["crowns"]


def clan_activity(raw: DataFrame) -> DataFrame:
    """Per week (Monday start) and clan: games of its members, wins, win rate and the
    members who played.  A side counts for the clan it carries in that battle; sides
    without a clan are left out."""
    def side(own: str, rival: str) -> Column:
        return F.struct(first_side(own)["clan"]["tag"].alias("clan_tag"), first_side(own)["tag"].alias("player_tag"),
                        _won(own, rival).alias("won"))

    week = F.trunc(F.to_date(parse_battle_time("battle_time")), "week")
    sides = _loaded(raw, week_start=week, sides=F.array(side("team", "opponent"), side("opponent", "team")))
    # Counting per member first keeps a very active clan or player out of one task.
    members = (
        sides.select("week_start", F.inline("sides")).where(F.col("clan_tag").isNotNull())
        .groupBy("week_start", "clan_tag", "player_tag")
        .agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("won").cast("long")).alias("wins"))
    )
    return (
        members.groupBy("week_start", "clan_tag")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.count(F.lit(1)).alias("active_members"))
        .select("week_start", "clan_tag", "games", "wins", pct("wins", "games").alias("win_pct"), "active_members")
    )


def _levels(side: str) -> Column:
    """Sum and number of the side's card levels, each counted from the card's highest."""
    known = F.filter(F.transform(first_side(side)["cards"], lambda c: c["level"] - c["max_level"]), lambda x: x.isNotNull())
    return F.struct(F.aggregate(known, F.lit(0).cast("long"), lambda total, x: total + x).alias("sum"),
                    F.size(known).cast("long").alias("n"))


def card_level_advantage(raw: DataFrame) -> DataFrame:
    """Win rate by how far the mean card level of a deck lies above the rival deck's,
    to one decimal.  Every battle counts from both sides; battles in which a side has no
    card of known level are left out."""
    battles = _loaded(raw, team=_levels("team"), opponent=_levels("opponent"),
                      team_won=_won("team", "opponent"), opponent_won=_won("opponent", "team"))

    def seen_from(own: str, rival: str) -> Column:
        own_level, rival_level = F.col(own), F.col(rival)
        above = own_level["sum"] * rival_level["n"] - rival_level["sum"] * own_level["n"]
        return F.struct(ratio(above, own_level["n"] * rival_level["n"], 1).alias("level_gap"),
                        F.col(f"{own}_won").alias("won"))

    return (
        battles.where((F.col("team.n") > 0) & (F.col("opponent.n") > 0))
        .select(F.inline(F.array(seen_from("team", "opponent"), seen_from("opponent", "team"))))
        .groupBy("level_gap").agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("won").cast("long")).alias("wins"))
        .select("level_gap", "games", "wins", pct("wins", "games").alias("win_pct"))
    )


def clan_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clan_activity(read_raw_batches(spark, raw_path(data_dir)))


def card_level_advantage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_level_advantage(read_raw_batches(spark, raw_path(data_dir)))
