"""Validation of raw battles.

Every raw row is checked once; the first failing check names the reason.  A bad
battle is quarantined on its own, both sides together, and never blocks the
load of other battles.  Only the first player of each side is checked: 2v2
partners are not loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckscope.functions.ids import battle_id
from deckscope.functions.times import parse_battle_time
from deckscope.sources.raw_batches import arena_name, game_mode_name

# Reject reasons, in the order the checks run.
MISSING_SIDE = "missing_side"
BAD_TIME = "bad_time"
NULL_CROWNS = "null_crowns"
NULL_CARD = "null_card"
TOO_LONG = "too_long"

# Column length limits of the warehouse, in characters.
MAX_BATTLE_ID = 100
MAX_TAG = 20
MAX_NICK = 50
MAX_ARENA = 50
MAX_MODE = 50
MAX_CARD_NAME = 50
MAX_RARITY = 20


def _first(name: str, field: str) -> Column:
    """A field of the first player of a side.

    It is extracted from the array before indexing (``team.tag``, then the first
    element) so that the Parquet scan reads only the nested fields in use."""
    return F.get(F.col(f"{name}.{field}"), 0)


def _side(name: str) -> Column:
    """The first player of a side, reduced to the fields the warehouse reads."""

    def first(field: str) -> Column:
        return _first(name, field)

    return F.struct(
        first("tag").alias("tag"),
        first("name").alias("name"),
        first("starting_trophies").alias("starting_trophies"),
        first("trophy_change").alias("trophy_change"),
        first("crowns").alias("crowns"),
        _card_fields(first("cards")).alias("cards"),
    )


def _card_fields(cards: Column) -> Column:
    """A card list reduced to id, name and rarity.  Zipping the extracted field
    arrays runs as generated code, unlike a per-element lambda."""
    return F.arrays_zip(
        cards.getField("id").alias("id"), cards.getField("name").alias("name"),
        cards.getField("rarity").alias("rarity"),
    )


def _longer(c: Column, limit: int) -> Column:
    return F.coalesce(F.length(c) > limit, F.lit(False))


def _card_problem(cards: Column) -> Column:
    """The card list is null or holds a null id.  Ids are numbers, so joining them
    as text with nulls written as "N" finds a null without a per-card lambda."""
    ids = F.array_join(cards.getField("id").cast("array<string>"), ",", "N")
    return cards.isNull() | F.coalesce(ids.contains("N"), F.lit(False))


def _card_too_long(cards: Column) -> Column:
    def any_longer(field: str, limit: int) -> Column:
        return F.coalesce(F.exists(cards.getField(field), lambda text: _longer(text, limit)), F.lit(False))

    return any_longer("name", MAX_CARD_NAME) | any_longer("rarity", MAX_RARITY)


def _reason(t: Column, o: Column, battle: Column, time: Column, arena: Column, mode: Column) -> Column:
    # The landed card lists: the reduced ones would be put together anew for every check.
    team_cards, opponent_cards = _first("team", "cards"), _first("opponent", "cards")
    return (
        F.when(t.getField("tag").isNull() | o.getField("tag").isNull(), F.lit(MISSING_SIDE))
        .when(time.isNull(), F.lit(BAD_TIME))
        .when(t.getField("crowns").isNull() | o.getField("crowns").isNull(), F.lit(NULL_CROWNS))
        .when(_card_problem(team_cards) | _card_problem(opponent_cards), F.lit(NULL_CARD))
        .when(
            _longer(battle, MAX_BATTLE_ID)
            | _longer(t.getField("tag"), MAX_TAG)
            | _longer(o.getField("tag"), MAX_TAG)
            | _longer(t.getField("name"), MAX_NICK)
            | _longer(o.getField("name"), MAX_NICK)
            | _longer(arena, MAX_ARENA)
            | _longer(mode, MAX_MODE)
            | _card_too_long(team_cards)
            | _card_too_long(opponent_cards),
            F.lit(TOO_LONG),
        )
    )


def with_checks(raw: DataFrame) -> DataFrame:
    """Raw rows with ``battle_id`` and ``reason`` (null when the row can be loaded)
    appended, all raw columns kept."""
    t, o = _side("team"), _side("opponent")
    time = parse_battle_time("battle_time")
    bid = battle_id(F.col("battle_time"), t.getField("tag"), o.getField("tag"))
    return raw.withColumn("_bid", bid).withColumn(
        "_reason", _reason(t, o, F.col("_bid"), time, arena_name(raw), game_mode_name(raw))
    )


def checked_battles(raw: DataFrame) -> DataFrame:
    """Project raw rows to what loading needs and attach ``reason`` (null when valid).

    Columns: ingest_seq, batch_file, battle_time_text, battle_time, arena,
    game_mode, battle_id, team (first team player), opponent (first opponent
    player), reason."""
    t, o = _side("team"), _side("opponent")
    time, arena, mode = parse_battle_time("battle_time"), arena_name(raw), game_mode_name(raw)
    battle = battle_id("battle_time", t.getField("tag"), o.getField("tag"))
    return raw.select(
        "ingest_seq",
        "batch_file",
        F.col("battle_time").alias("battle_time_text"),
        time.alias("battle_time"),
        arena.alias("arena"),
        mode.alias("game_mode"),
        t.alias("team"),
        o.alias("opponent"),
        battle.alias("battle_id"),
        _reason(t, o, battle, time, arena, mode).alias("reason"),
    )


def battle_rejects(checked: DataFrame) -> DataFrame:
    """Quarantined rows: one per distinct ingest_seq (replayed copies are one row),
    with batch_file, battle_id (null when a part is missing) and reason."""
    bad = checked.where(F.col("reason").isNotNull())
    return (
        bad.groupBy("ingest_seq")
        .agg(
            F.any_value("batch_file").alias("batch_file"),
            F.any_value("battle_id").alias("battle_id"),
            F.any_value("reason").alias("reason"),
        )
        .select("ingest_seq", "batch_file", "battle_id", "reason")
    )


def valid_battles(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")
