"""Normalisation of loaded battles into the six warehouse tables.

A loaded battle is the earliest arrival (smallest ``ingest_seq``) of each valid
battle id.  Each battle is unpivoted into two *sides* (the first player of the
team and of the opponent) from which all six tables are projected:

* ``battles``        one row per battle: parsed time, arena, game mode
* ``participations`` two rows per battle: player, deck, trophies, win flag
* ``players``        one row per tag, nickname of the earliest appearance
* ``decks``          one row per distinct card-id fingerprint
* ``cards``          one row per card id, name and rarity of the earliest appearance
* ``deck_cards``     one row per deck and distinct card

``battles`` and ``participations`` also carry ``battle_date`` (their partition
column) and ``ingest_seq``.  ``participations`` is stored wide: it also carries
the battle's time, arena and game mode, the player's nickname in that battle and
the rival's tag and deck.  All of these are known on the one raw row a battle
comes from, so period, arena and matchup reports run without a join, or a
shuffle by battle id, back to ``battles``.  It also keeps the deck's card list
as played, which makes it the complete record of the loaded sides: merges of
later batches compare against it and the other tables can be rebuilt from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckscope.functions.ids import deck_hash, deck_id_from_hash
from deckscope.operators.dedup import earliest_row

TEAM = 0
OPPONENT = 1
# Parts that a day's battles are dealt to, so that no task gets a whole day.
DAY_PARTS = 8


def dealt_by_day(battles: DataFrame) -> DataFrame:
    """Battles with their day in ``_day``, shuffled by it and by the part of the day (``_part``)."""
    part = F.pmod(F.xxhash64("battle_id"), F.lit(DAY_PARTS))
    return battles.withColumn("_part", part).repartition("_day", "_part")


def loaded_battles(valid: DataFrame) -> DataFrame:
    """Earliest arrival of every valid battle id.

    All copies of a battle fall on one day, so the battles are dealt by day and part of
    the day: they can then be stored by day without being shuffled again."""
    dealt = dealt_by_day(valid.withColumn("_day", F.to_date("battle_time")))
    return earliest_row(dealt, ["_day", "_part", "battle_id"], "ingest_seq").drop("_day", "_part")


def changed_battles(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Like :func:`loaded_battles`, but only battles that ``stored`` (battle_id, battle_date,
    ingest_seq) lacks or holds in a later copy; ``stored_seq`` is the arrival of that copy.

    The stored ids are dealt together with the battles, so the wide rows are shuffled once."""
    arriving = valid.withColumn("_day", F.to_date("battle_time")).withColumn("stored_seq", F.lit(None).cast("long"))
    known = stored.select("battle_id", F.col("battle_date").alias("_day"), F.col("ingest_seq").alias("stored_seq"))
    keys = ["_day", "_part", "battle_id"]
    both = dealt_by_day(arriving.unionByName(known, allowMissingColumns=True)).withColumn(
        "stored_seq", F.min("stored_seq").over(Window.partitionBy(*keys)))
    earliest = earliest_row(both.where(F.col("ingest_seq").isNotNull()), keys, "ingest_seq")
    news = F.col("stored_seq").isNull() | (F.col("stored_seq") > F.col("ingest_seq"))
    return earliest.where(news).drop("_day", "_part")


def _side_struct(own: str, rival: str, side: int):
    o, r = F.col(own), F.col(rival)
    return F.struct(
        F.lit(side).alias("side"),
        o.getField("tag").alias("player_id"),
        o.getField("name").alias("player_name"),
        o.getField("starting_trophies").alias("starting_trophies"),
        o.getField("trophy_change").alias("trophy_change"),
        o.getField("crowns").alias("crowns"),
        r.getField("crowns").alias("rival_crowns"),
        r.getField("tag").alias("rival_id"),
        o.getField("cards").alias("cards"),
        F.col(f"{own}_ids").alias("card_ids"),
        F.col(f"{own}_hash").alias("deck_hash"),
        F.col(f"{rival}_hash").alias("rival_deck_hash"),
    )


def battle_sides(loaded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two rows per loaded battle, one per first player, with deck fingerprint,
    trophies and win flag, plus the rival's tag and deck.  A draw makes both
    sides non-winners.  Both carry the battle's columns in ``keep`` too."""
    with_decks = loaded
    for side in ("team", "opponent"):
        ids = F.col(side).getField("cards").getField("id").cast("array<int>")
        with_decks = with_decks.withColumn(f"{side}_ids", ids).withColumn(f"{side}_hash", deck_hash(F.col(f"{side}_ids")))
    sides = with_decks.select(
        "battle_id", "ingest_seq", "battle_time", "arena", "game_mode", *keep,
        F.inline(F.array(_side_struct("team", "opponent", TEAM), _side_struct("opponent", "team", OPPONENT))),
    )
    before = F.col("starting_trophies").cast("int")
    return sides.select(
        "battle_id", "ingest_seq", "side", "battle_time",
        F.to_date("battle_time").alias("battle_date"),
        "arena", "game_mode", "player_id", "player_name",
        before.alias("trophies_before"),
        (before + F.coalesce(F.col("trophy_change").cast("int"), F.lit(0))).alias("trophies_after"),
        (F.col("crowns") > F.col("rival_crowns")).alias("is_winner"),
        "crowns", "rival_crowns", "rival_id", "card_ids", "cards", "deck_hash",
        deck_id_from_hash(F.col("deck_hash")).alias("deck_id"),
        deck_id_from_hash(F.col("rival_deck_hash")).alias("rival_deck_id"), *keep,
    )


def battles_table(sides: DataFrame) -> DataFrame:
    return sides.where(F.col("side") == TEAM).select(
        "battle_id", "battle_time", "arena", "game_mode", "ingest_seq", "battle_date"
    )


def participations_table(sides: DataFrame) -> DataFrame:
    return sides.select(
        "player_id", "battle_id", "deck_id", "trophies_before", "trophies_after", "is_winner",
        "battle_time", "side", "ingest_seq", "player_name", "arena", "game_mode", "rival_id",
        "rival_deck_id", "crowns", "rival_crowns", "deck_hash", "card_ids", "cards", "battle_date",
    )


def player_candidates(sides: DataFrame) -> DataFrame:
    """Every appearance of a player with its arrival order (ingest_seq, side)."""
    return sides.select("player_id", F.col("player_name").alias("nick"), "ingest_seq", "side")


def players_table(candidates: DataFrame) -> DataFrame:
    """Nickname of each player's earliest appearance; later renames do not change it."""
    return (
        candidates.groupBy("player_id")
        .agg(
            F.min_by(F.struct("nick", "ingest_seq", "side"), F.struct("ingest_seq", "side")).alias("first"),
        )
        .select(
            "player_id", F.col("first.nick").alias("nick"), F.lit(None).cast("int").alias("level"),
            F.col("first.ingest_seq").alias("first_seq"), F.col("first.side").alias("first_side"),
        )
    )


def card_candidates(sides: DataFrame) -> DataFrame:
    """Every card appearance with its arrival order (ingest_seq, side, position)."""
    return sides.select(
        "ingest_seq", "side", F.posexplode("cards").alias("pos", "card")
    ).select(
        F.col("card.id").cast("int").alias("card_id"),
        F.col("card.name").alias("name"),
        F.col("card.rarity").alias("rarity"),
        "ingest_seq", "side", "pos",
    )


def cards_table(candidates: DataFrame) -> DataFrame:
    """Name and rarity of each card's earliest appearance."""
    order = F.struct("ingest_seq", "side", "pos")
    return (
        candidates.groupBy("card_id")
        .agg(F.min_by(F.struct("name", "rarity", "ingest_seq", "side", "pos"), order).alias("first"))
        .select(
            "card_id", "first.name", "first.rarity",
            F.col("first.ingest_seq").alias("first_seq"), F.col("first.side").alias("first_side"),
            F.col("first.pos").alias("first_pos"),
        )
    )


def deck_rows(sides: DataFrame) -> DataFrame:
    """One row per distinct fingerprint with its distinct card ids, sorted."""
    return (
        sides.groupBy("deck_hash")
        .agg(F.any_value("deck_id").alias("deck_id"), F.any_value("card_ids").alias("card_ids"))
        .select("deck_id", "deck_hash", F.array_sort(F.array_distinct("card_ids")).alias("card_ids"))
    )


def decks_table(decks: DataFrame) -> DataFrame:
    return decks.select("deck_id", "deck_hash")


def deck_cards_table(decks: DataFrame) -> DataFrame:
    return decks.select("deck_id", F.explode("card_ids").alias("card_id"))


def warehouse_tables(sides: DataFrame) -> dict[str, DataFrame]:
    """All six tables from materialised sides, parents first."""
    decks = deck_rows(sides)
    return {
        "players": players_table(player_candidates(sides)),
        "battles": battles_table(sides),
        "decks": decks_table(decks),
        "cards": cards_table(card_candidates(sides)),
        "deck_cards": deck_cards_table(decks),
        "participations": participations_table(sides),
    }
