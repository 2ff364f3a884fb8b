"""Per-deck and per-card outcome counts.

Counts and wins are additive, so every card-level statistic is computed by
first reducing the facts to one row per deck (a map-side combined aggregation
that absorbs popular decks) and only then fanning out to the deck's cards.
Nothing joins a participation to eight card rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.config import Period
from deckscope.sources.warehouse_store import Warehouse


def period_facts(wh: Warehouse, period: Period | None) -> DataFrame:
    """Participations whose battle time lies in the closed period (all when None).

    The date predicate prunes ``battle_date`` partitions; the time predicate is
    pushed down to the Parquet scan."""
    p = wh.participations
    if period is None:
        return p
    return p.where(period.date_range(F.col("battle_date")) & period.contains(F.col("battle_time")))


def outcome_counts(*group_cols) -> list:
    """games, wins, losses (non-winners, draws included) aggregations."""
    return [
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(~F.col("is_winner"), 1).otherwise(0)).cast("long").alias("losses"),
    ]


def deck_outcomes(facts: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """deck_id (+ extra keys), games, wins, losses."""
    return facts.groupBy("deck_id", *extra_keys).agg(*outcome_counts())


def card_outcomes(deck_counts: DataFrame, deck_cards: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """card_id (+ extra keys), uses, wins, losses from per-deck counts: each deck's
    counts are added to every distinct card it holds."""
    keys = list(extra_keys)
    return (
        deck_counts.join(deck_cards, "deck_id")
        .groupBy("card_id", *keys)
        .agg(
            F.sum("games").cast("long").alias("uses"),
            F.sum("wins").cast("long").alias("wins"),
            F.sum("losses").cast("long").alias("losses"),
        )
    )


def decks_with_combo(deck_cards: DataFrame, card_ids: Iterable[int], n: int | None = None) -> DataFrame:
    """Decks holding exactly ``n`` distinct ids of the list (relational division).

    ``n`` defaults to the number of distinct listed ids, i.e. containment of the
    whole combo; other cards are allowed."""
    ids = sorted(set(int(c) for c in card_ids))
    need = len(ids) if n is None else int(n)
    return (
        deck_cards.where(F.col("card_id").isin(ids))
        .groupBy("deck_id")
        .agg(F.countDistinct("card_id").alias("held"))
        .where(F.col("held") == need)
        .select("deck_id")
    )


def decks_with_card(deck_cards: DataFrame, card_id: int) -> DataFrame:
    return deck_cards.where(F.col("card_id") == int(card_id)).select("deck_id").distinct()


def deck_card_lists(deck_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """deck_id, cards (names), card_ids: aligned lists ordered by name (binary), then id."""
    named = deck_cards.join(cards.select("card_id", "name"), "card_id")
    return (
        named.groupBy("deck_id")
        .agg(F.array_sort(F.collect_list(F.struct("name", "card_id"))).alias("_l"))
        .select(
            "deck_id",
            F.col("_l").getField("name").alias("cards"),
            F.col("_l").getField("card_id").alias("card_ids"),
        )
    )
