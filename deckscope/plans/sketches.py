"""Approximate reports: cheaper distinct counts and quantiles with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.config import APRIL_2026, Period
from deckscope.operators.pairs import deck_card_arrays
from deckscope.functions.arrays import sorted_pairs
from deckscope.operators.stats import deck_outcomes, period_facts
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse

# HyperLogLog++ relative standard deviation: 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_daily_active_players(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of the distinct first players."""
    return wh.participations.groupBy(F.col("battle_date").alias("day")).agg(
        F.approx_count_distinct("player_id", rsd).alias("players_estimate")
    )


def approx_trophy_quantiles_by_arena(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per arena: exact count and approximate 50th, 90th and 99th percentiles of
    starting trophies (Greenwald-Khanna summaries merged across partitions)."""
    v = wh.participations.where(F.col("arena").isNotNull() & F.col("trophies_before").isNotNull())
    q = F.percentile_approx("trophies_before", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("arena").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "arena", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_card_pairs(wh: Warehouse, period: Period | None = APRIL_2026, k: int = 50) -> DataFrame:
    """The ``k`` card pairs held by the most in-period participations.

    Participations are first reduced to one count per deck, so the pair counts
    are summed from at most 28 rows per distinct deck: exact, and cheaper than a
    sketch over every participation."""
    per_deck = deck_outcomes(period_facts(wh, period)).join(deck_card_arrays(wh.deck_cards), "deck_id")
    counts = (
        per_deck.select("games", F.inline(sorted_pairs(F.col("ids"))))
        .groupBy("card1_id", "card2_id")
        .agg(F.sum("games").cast("long").alias("count_estimate"))
    )
    return counts.orderBy(F.col("count_estimate").desc(), "card1_id", "card2_id").limit(int(k))


def approx_daily_active_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_players(warehouse_for(spark, data_dir))


def approx_trophy_quantiles_by_arena_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_trophy_quantiles_by_arena(warehouse_for(spark, data_dir))


def approx_top_card_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_card_pairs(warehouse_for(spark, data_dir))
