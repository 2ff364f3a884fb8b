"""Card pairs within decks and their joint outcomes.

A deck with k distinct cards holds k(k-1)/2 pairs.  Pairs are generated from the
deck's sorted card list with JVM higher-order functions, one deck row at a
time, so no self-join of the bridge table is needed.

Pair *games* count distinct battles.  A battle has exactly two participations,
so the distinct battles holding a pair equal the participations holding it
minus the battles where both decks hold it.  The latter come from the rival
deck stored on each participation: battles are reduced to (deck, rival deck)
counts, and each deck pair contributes the pairs of the cards both decks share.
This replaces an exact distinct count over 28 rows per participation with two
small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.functions.arrays import sorted_pairs


def deck_card_arrays(deck_cards: DataFrame) -> DataFrame:
    """deck_id, ids: sorted distinct card ids of each deck with at least one card."""
    return deck_cards.groupBy("deck_id").agg(F.array_sort(F.collect_set("card_id")).alias("ids"))


def deck_card_pairs(deck_cards: DataFrame) -> DataFrame:
    """deck_id, card1_id, card2_id for every pair of distinct cards in a deck."""
    return deck_card_arrays(deck_cards).select("deck_id", F.inline(sorted_pairs(F.col("ids"))))


def matchup_counts(facts: DataFrame) -> DataFrame:
    """deck_id, rival_deck_id, side, games, wins: the one aggregation of the facts
    that pair and single-card statistics are derived from."""
    return facts.groupBy("deck_id", "rival_deck_id", "side").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).cast("long").alias("wins"),
    )


def deck_totals(matchups: DataFrame) -> DataFrame:
    """deck_id, games, wins from matchup counts."""
    return matchups.groupBy("deck_id").agg(
        F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins")
    )


def single_outcomes(per_deck: DataFrame, arrays: DataFrame) -> DataFrame:
    """card_id, uses, wins from per-deck totals and deck card arrays."""
    return (
        per_deck.join(arrays, "deck_id")
        .select("games", "wins", F.explode("ids").alias("card_id"))
        .groupBy("card_id")
        .agg(F.sum("games").cast("long").alias("uses"), F.sum("wins").cast("long").alias("wins"))
    )


def pair_outcomes(facts: DataFrame, deck_cards: DataFrame, matchups: DataFrame | None = None,
                  arrays: DataFrame | None = None) -> DataFrame:
    """card1_id, card2_id, games (distinct battles), wins (winning participations)."""
    matchups = matchup_counts(facts) if matchups is None else matchups
    arrays = deck_card_arrays(deck_cards) if arrays is None else arrays
    holding = (
        deck_totals(matchups).join(arrays, "deck_id")
        .select("games", "wins", F.inline(sorted_pairs(F.col("ids"))))
        .groupBy("card1_id", "card2_id")
        .agg(F.sum("games").alias("participations"), F.sum("wins").alias("wins"))
    )
    # Battles in which both decks hold the pair: once per battle, from the team side.
    deck_pairs = matchups.where(F.col("side") == 0).select(
        F.col("deck_id").alias("a"), F.col("rival_deck_id").alias("b"), F.col("games").alias("battles")
    )
    a_ids = arrays.select(F.col("deck_id").alias("a"), F.col("ids").alias("a_ids"))
    b_ids = arrays.select(F.col("deck_id").alias("b"), F.col("ids").alias("b_ids"))
    shared = (
        deck_pairs.join(a_ids, "a")
        .join(b_ids, "b")
        .select("battles", F.inline(sorted_pairs(F.array_sort(F.array_intersect("a_ids", "b_ids")))))
        .groupBy("card1_id", "card2_id")
        .agg(F.sum("battles").alias("both_sides"))
    )
    return (
        holding.join(shared, ["card1_id", "card2_id"], "left")
        .select(
            "card1_id", "card2_id",
            (F.col("participations") - F.coalesce(F.col("both_sides"), F.lit(0))).cast("long").alias("games"),
            F.col("wins").cast("long").alias("wins"),
        )
    )


def pair_outcomes_distinct(facts: DataFrame, deck_cards: DataFrame) -> DataFrame:
    """The same as :func:`pair_outcomes` by an exact distinct count of battle ids.

    For warehouses where a battle may not have exactly two participations."""
    pairs = deck_card_pairs(deck_cards)
    return (
        facts.join(pairs, "deck_id")
        .groupBy("card1_id", "card2_id")
        .agg(
            F.countDistinct("battle_id").alias("games"),
            F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).cast("long").alias("wins"),
        )
    )
