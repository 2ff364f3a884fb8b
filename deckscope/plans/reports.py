"""The balance reports: win rates of cards and decks, combos and synergies.

Every report takes a :class:`Warehouse` and parameters and returns a lazy
DataFrame; ``*_job(spark, data_dir)`` runs it with the standard parameters on
the warehouse loaded from ``data_dir``.  Rates are exact and rounded half away
from zero (see :mod:`deckscope.functions.rates`).

Joins to the dimension tables (``cards``) are left to adaptive execution, which
broadcasts them when their measured size is small.  One-row values (a total,
the reported card's name) are scalar subqueries: computed once, no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.config import APRIL_2026, H1_2026, Period
from deckscope.functions.labels import arena_status, balance_status, relation
from deckscope.functions.rates import half_away_units_of_halves, pct, rounded_units, units_to_double
from deckscope.operators.pairs import (
    deck_card_arrays,
    deck_card_pairs,
    deck_totals,
    matchup_counts,
    pair_outcomes,
    single_outcomes,
)
from deckscope.operators.stats import (
    card_outcomes,
    deck_card_lists,
    deck_outcomes,
    decks_with_card,
    decks_with_combo,
    period_facts,
)
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse

# Parameters of the standard monthly reports.
REPORT_CARD = 41000003
COMBO_CARDS = (41000000, 41000001)
DIVISION_CARDS = (41000000, 41000001, 41000002)
REPORT_PLAYER = "#03E3KB4X5"


def _above(wins, games, min_pct) -> F.Column:
    """Exact ``100 * wins / games > min_pct``."""
    m = Decimal(str(min_pct))
    return (F.col(wins).cast("decimal(38,0)") * 100) > (F.col(games).cast("decimal(38,0)") * F.lit(m))


# -------------------------------------------------------------- statistics


def deck_stats(wh: Warehouse, period: Period | None = APRIL_2026) -> DataFrame:
    """deck_id, deck_hash, games, wins, win_pct of every deck played in the period."""
    counts = deck_outcomes(period_facts(wh, period))
    return counts.join(wh.decks, "deck_id").select(
        "deck_id", "deck_hash", "games", "wins", pct("wins", "games").alias("win_pct")
    )


def card_stats(wh: Warehouse, period: Period | None = APRIL_2026) -> DataFrame:
    """card_id, uses, wins, win_pct of every card held by a deck played in the period."""
    counts = card_outcomes(deck_outcomes(period_facts(wh, period)), wh.deck_cards)
    return counts.select("card_id", "uses", "wins", pct("wins", "uses").alias("win_pct"))


# ------------------------------------------------------------------ reports


def _card_totals(wh: Warehouse, card_id: int, period: Period | None) -> DataFrame:
    """wins, losses, total of the card's decks in one row, from counts per deck."""
    decks = deck_outcomes(period_facts(wh, period)).join(decks_with_card(wh.deck_cards, card_id), "deck_id", "left_semi")
    return decks.agg(
        F.sum("wins").cast("long").alias("wins"), F.sum("losses").cast("long").alias("losses"),
        F.coalesce(F.sum("games"), F.lit(0)).cast("long").alias("total"),
    )


def card_winrate(wh: Warehouse, card_id: int = REPORT_CARD, period: Period | None = APRIL_2026) -> DataFrame:
    """Outcomes of participations whose deck holds the card.  Always one row; with
    no participation, total is 0 and the other columns are null."""
    return _card_totals(wh, card_id, period).select(
        "wins", "losses", "total", pct("wins", "total").alias("win_pct"), pct("losses", "total").alias("loss_pct")
    )


def named_card_winrate(wh: Warehouse, card_id: int = REPORT_CARD, period: Period | None = APRIL_2026) -> DataFrame:
    """card_winrate grouped by the card's name: one row when anything matches, else none."""
    # The card's name: a scalar subquery over its single row (card_id is the key).
    name = wh.cards.where(F.col("card_id") == int(card_id)).select("name").scalar()
    return _card_totals(wh, card_id, period).where(F.col("total") > 0).select(
        name.alias("name"), "wins", "losses", "total", pct("wins", "total").alias("win_pct")
    )


def top_decks(wh: Warehouse, min_pct: float = 55, period: Period | None = APRIL_2026) -> DataFrame:
    """Decks whose unrounded win rate is strictly above ``min_pct``, with their card
    names, most played first.  Card lists are built only for surviving decks."""
    counts = deck_outcomes(period_facts(wh, period)).where(_above("wins", "games", min_pct))
    names = (
        wh.deck_cards.join(counts.select("deck_id"), "deck_id", "left_semi")
        .join(wh.cards.select("card_id", "name"), "card_id")
        .groupBy("deck_id")
        .agg(F.array_sort(F.collect_list("name")).alias("cards"))
    )
    return (
        counts.join(names, "deck_id")
        .select("deck_id", "games", "wins", pct("wins", "games").alias("win_pct"), "cards")
        .orderBy(F.col("games").desc(), F.col("deck_id").asc())
    )


def combo_losses(
    wh: Warehouse, card_ids: Sequence[int] = COMBO_CARDS, period: Period | None = APRIL_2026, n: int | None = None
) -> DataFrame:
    """Non-winning participations whose deck holds exactly ``n`` of the listed cards
    (default: all of them).  One row, 0 when none."""
    decks = decks_with_combo(wh.deck_cards, card_ids, n)
    counts = deck_outcomes(period_facts(wh, period)).join(decks, "deck_id", "left_semi")
    return counts.agg(F.coalesce(F.sum("losses"), F.lit(0)).cast("long").alias("losses"))


def card_balance(wh: Warehouse, period: Period | None = APRIL_2026, min_uses: int = 10) -> DataFrame:
    """Per card with at least ``min_uses`` uses: usage share of all participations,
    win rate and a balance label on the rounded values."""
    per_deck = deck_outcomes(period_facts(wh, period))
    # The usage denominator: a scalar subquery over the same per-deck counts.
    total = per_deck.agg(F.sum("games").cast("long").alias("all_games")).scalar()
    cards = card_outcomes(per_deck, wh.deck_cards).where(F.col("uses") >= int(min_uses))
    rates = cards.select("card_id", "uses", rounded_units("uses", total).alias("usage_u"), rounded_units("wins", "uses").alias("win_u"))
    return rates.select(
        "card_id", "uses",
        units_to_double("usage_u").alias("usage_pct"),
        units_to_double("win_u").alias("win_pct"),
        balance_status(F.col("usage_u"), F.col("win_u")).alias("balance_status"),
    )


def card_usage_vs_winrate(wh: Warehouse, period: Period | None = APRIL_2026, min_uses: int = 10) -> DataFrame:
    """:func:`card_balance` with the cards' names, most used first."""
    return (
        card_balance(wh, period, min_uses).join(wh.cards.select("card_id", "name", "rarity"), "card_id")
        .select("name", "rarity", "uses", "usage_pct", "win_pct", "balance_status")
        .orderBy(F.col("usage_pct").desc(), F.col("win_pct").desc(), F.col("name").asc())
    )


def _rounded_mean(total: str, count: str) -> F.Column:
    """Integer mean rounded half away from zero; null when count is 0."""
    return rounded_units(total, count, digits=0, scale=1)


def card_winrate_by_arena(
    wh: Warehouse, card_id: int = REPORT_CARD, period: Period | None = APRIL_2026, min_games: int = 10
) -> DataFrame:
    """One card's results per non-null arena with at least ``min_games`` games,
    mean starting trophies and a strength label; strongest arenas (by trophies) first."""
    per_deck = (
        period_facts(wh, period)
        .where(F.col("arena").isNotNull())
        .groupBy("deck_id", "arena")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).alias("wins"),
            F.sum("trophies_before").alias("trophy_sum"),
            F.count("trophies_before").alias("trophy_n"),
        )
    )
    per_arena = (
        per_deck.join(decks_with_card(wh.deck_cards, card_id), "deck_id", "left_semi")
        .groupBy("arena")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("games", "wins", "trophy_sum", "trophy_n")])
        .where(F.col("games") >= int(min_games))
    )
    # The card's name and rarity as scalar subqueries; an unknown card gives no rows.
    card = wh.cards.where(F.col("card_id") == int(card_id))
    win_u = rounded_units("wins", "games")
    return (
        per_arena.where(card.exists())
        .select(
            card.select("name").scalar().alias("card"), card.select("rarity").scalar().alias("rarity"), "arena",
            _rounded_mean("trophy_sum", "trophy_n").alias("avg_trophies"),
            "games", "wins",
            units_to_double(win_u).alias("win_pct"),
            arena_status(win_u).alias("arena_status"),
        )
        .orderBy(F.col("avg_trophies").desc_nulls_first(), F.col("arena").asc())
    )


def card_pair_relations(wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 20) -> DataFrame:
    """Every card pair with at least ``min_games`` battles: joint and single-card
    win rates, synergy bonus and relation label."""
    facts = period_facts(wh, period)
    matchups = matchup_counts(facts)
    arrays = deck_card_arrays(wh.deck_cards)
    pairs = pair_outcomes(facts, wh.deck_cards, matchups, arrays).where(F.col("games") >= int(min_games))
    singles = single_outcomes(deck_totals(matchups), arrays).select(
        "card_id", rounded_units("wins", "uses").alias("u")
    )
    c1 = singles.select(F.col("card_id").alias("card1_id"), F.col("u").alias("u1"))
    c2 = singles.select(F.col("card_id").alias("card2_id"), F.col("u").alias("u2"))
    joined = pairs.join(c1, "card1_id").join(c2, "card2_id").withColumn("uc", rounded_units("wins", "games"))
    twice_bonus = F.col("uc") * 2 - F.col("u1") - F.col("u2")
    return joined.select(
        "card1_id", "card2_id", "games", "wins",
        units_to_double("uc").alias("combo_pct"),
        units_to_double("u1").alias("card1_pct"),
        units_to_double("u2").alias("card2_pct"),
        units_to_double(half_away_units_of_halves(twice_bonus)).alias("synergy_bonus"),
        relation(twice_bonus).alias("relation"),
        twice_bonus.alias("twice_bonus_hundredths"),
    )


def card_synergy(
    wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 20, limit: int = 20
) -> DataFrame:
    """The ``limit`` pairs with the largest synergy bonus among those whose
    unrounded bonus exceeds 5 points, with card names."""
    rel = card_pair_relations(wh, period, min_games).where(F.col("twice_bonus_hundredths") > 1000)
    top = rel.orderBy(F.col("synergy_bonus").desc(), "card1_id", "card2_id").limit(int(limit))
    names = wh.cards.select("card_id", "name")
    n1 = names.select(F.col("card_id").alias("card1_id"), F.col("name").alias("card1"))
    n2 = names.select(F.col("card_id").alias("card2_id"), F.col("name").alias("card2"))
    return (
        top.join(n1, "card1_id", "left")
        .join(n2, "card2_id", "left")
        .orderBy(F.col("synergy_bonus").desc(), "card1_id", "card2_id")
        .select("card1", "card2", "games", "combo_pct", "card1_pct", "card2_pct", "synergy_bonus", "relation")
    )


def deck_leaderboard(
    wh: Warehouse, period: Period | None = H1_2026, min_games: int = 10, min_pct: float = 60, limit: int = 10
) -> DataFrame:
    """Top decks by win rate among decks with at least ``min_games`` games and an
    unrounded rate above ``min_pct``."""
    counts = deck_outcomes(period_facts(wh, period)).where(
        (F.col("games") >= int(min_games)) & _above("wins", "games", min_pct)
    )
    return (
        counts.select("deck_id", "games", "wins", pct("wins", "games").alias("win_pct"))
        .orderBy(F.col("win_pct").desc(), F.col("games").desc(), F.col("deck_id").asc())
        .limit(int(limit))
    )


def player_daily_trophies(wh: Warehouse, player_id: str = REPORT_PLAYER) -> DataFrame:
    """One player's mean trophies after battle per calendar day of battle time."""
    return (
        wh.participations.where(F.col("player_id") == player_id)
        .groupBy(F.col("battle_date").alias("day"))
        .agg(F.avg("trophies_after").alias("avg_trophies"))
        .orderBy("day")
    )


# ------------------------------------------------------------------- jobs


def deck_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_stats(warehouse_for(spark, data_dir))


def card_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_stats(warehouse_for(spark, data_dir))


def deck_card_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return deck_card_lists(wh.deck_cards, wh.cards)


def deck_card_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_card_pairs(warehouse_for(spark, data_dir).deck_cards)


def decks_with_combo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decks_with_combo(warehouse_for(spark, data_dir).deck_cards, DIVISION_CARDS)


def card_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_winrate(warehouse_for(spark, data_dir))


def named_card_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_card_winrate(warehouse_for(spark, data_dir))


def top_decks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_decks(warehouse_for(spark, data_dir))


def combo_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combo_losses(warehouse_for(spark, data_dir))


def card_usage_vs_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_usage_vs_winrate(warehouse_for(spark, data_dir))


def card_winrate_by_arena_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_winrate_by_arena(warehouse_for(spark, data_dir))


def card_pair_relations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_pair_relations(warehouse_for(spark, data_dir)).drop("twice_bonus_hundredths")


def card_synergy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_synergy(warehouse_for(spark, data_dir))


def deck_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_leaderboard(warehouse_for(spark, data_dir))


def player_daily_trophies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_daily_trophies(warehouse_for(spark, data_dir))
