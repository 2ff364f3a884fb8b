"""Graph reports: deck archetypes and player communities as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.functions.rates import pct
from deckscope.operators.graph import connected_components
from deckscope.operators.pairs import deck_card_arrays
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse

SHARED_CARDS = 6


def card_subsets(arrays: DataFrame, size: int) -> DataFrame:
    """deck_id, subset: every choice of ``size`` cards of each deck, as text.  One card is
    added per step, so a row holds one subset however many cards its deck has."""
    rows = arrays.select("deck_id", "ids", F.lit(0).alias("at"), F.lit("").alias("subset"))
    for left in range(int(size), 0, -1):
        # The last place that leaves enough cards for the steps to come.
        last = F.size("ids") - (left - 1)
        places = F.when(F.col("at") < last, F.sequence(F.col("at") + 1, last))
        rows = rows.select("deck_id", "ids", "subset", F.explode(places).alias("at")).select(
            "deck_id", "ids", "at", F.concat("subset", F.lit(","), F.element_at("ids", F.col("at"))).alias("subset"))
    return rows.select("deck_id", "subset")


def deck_similarity_edges(deck_cards: DataFrame, shared: int = SHARED_CARDS) -> DataFrame:
    """Edges linking decks that share at least ``shared`` distinct cards.

    Two decks share that many cards exactly when they hold a common
    ``shared``-card subset.  Each deck lists its subsets; every deck is linked to
    the smallest deck holding the same subset.  That preserves connectivity with
    one edge per (deck, subset) instead of every pair of decks in a group."""
    subsets = card_subsets(deck_card_arrays(deck_cards), shared)
    anchor = subsets.groupBy("subset").agg(F.min("deck_id").alias("anchor"))
    return subsets.join(anchor, "subset").where(F.col("deck_id") != F.col("anchor")).select(
        F.col("deck_id").alias("u"), F.col("anchor").alias("v")
    )


def deck_archetypes(wh: Warehouse, shared: int = SHARED_CARDS) -> DataFrame:
    """deck_id, archetype_id (smallest deck of its component), archetype_size."""
    nodes = deck_card_arrays(wh.deck_cards).select(F.col("deck_id").alias("node"))
    cc = connected_components(nodes, deck_similarity_edges(wh.deck_cards, shared))
    return cc.select(F.col("node").alias("deck_id"), F.col("component").alias("archetype_id"),
                     F.col("size").alias("archetype_size"))


def deck_archetype_share(wh: Warehouse, shared: int = SHARED_CARDS) -> DataFrame:
    """Per week (Monday start) and archetype: games and share of the week's
    participations (decks without cards form no archetype and count only in
    the week's total)."""
    arche = deck_archetypes(wh, shared).select("deck_id", "archetype_id", "archetype_size")
    weekly = wh.participations.groupBy(F.trunc("battle_date", "week").alias("week_start"), "deck_id").agg(
        F.count(F.lit(1)).alias("games"))
    totals = weekly.groupBy("week_start").agg(F.sum("games").alias("week_games"))
    per_arche = weekly.join(arche, "deck_id").groupBy("week_start", "archetype_id", "archetype_size").agg(
        F.sum("games").cast("long").alias("games"))
    return per_arche.join(totals, "week_start").select(
        "week_start", "archetype_id", "archetype_size", "games", pct("games", "week_games").alias("share_pct"))


def deck_archetype_winrate(wh: Warehouse, shared: int = SHARED_CARDS) -> DataFrame:
    """Per week (Monday start) and archetype: games, wins and win rate of its decks."""
    arche = deck_archetypes(wh, shared).select("deck_id", "archetype_id")
    weekly = wh.participations.groupBy(F.trunc("battle_date", "week").alias("week_start"), "deck_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).alias("wins"))
    return (
        weekly.join(arche, "deck_id")
        .groupBy("week_start", "archetype_id")
        .agg(F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"))
        .select("week_start", "archetype_id", "games", "wins", pct("wins", "games").alias("win_pct"))
    )


def player_match_components(wh: Warehouse) -> DataFrame:
    """player_id, component_id (smallest tag of its community), component_size."""
    p = wh.participations
    nodes = p.select(F.col("player_id").alias("node"))
    edges = p.where(F.col("side") == 0).select(F.col("player_id").alias("u"), F.col("rival_id").alias("v"))
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("player_id"), F.col("component").alias("component_id"),
                     F.col("size").alias("component_size"))


def deck_archetypes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_archetypes(warehouse_for(spark, data_dir))


def deck_archetype_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_archetype_share(warehouse_for(spark, data_dir))


def deck_archetype_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_archetype_winrate(warehouse_for(spark, data_dir))


def player_match_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_match_components(warehouse_for(spark, data_dir))
