"""Meta reports: how cards and decks fare over time, by arena, rarity, game mode
and against each other, plus deck audits.

All card-level figures are pre-aggregated per deck (or per deck and rival deck)
before fanning out to cards, so the fan-out works on aggregated rows rather than
on participations.  Per-group top-k uses ``row_number`` filters, which Spark
plans with a partial window group limit before the shuffle, so a large group
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckscope.config import APRIL_2026, Period
from deckscope.functions.labels import arena_status
from deckscope.functions.rates import pct, ratio, rounded_units, units_to_double
from deckscope.operators.pairs import deck_card_arrays
from deckscope.operators.stats import card_outcomes, deck_outcomes, period_facts
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse

def _win() -> F.Column:
    return F.when(F.col("is_winner"), 1).otherwise(0)


def _draw() -> F.Column:
    return F.when(F.col("crowns") == F.col("rival_crowns"), 1).otherwise(0)


def card_daily_winrate(wh: Warehouse) -> DataFrame:
    """Per calendar day and card: uses, wins, win_pct over all loaded battles."""
    per_deck = deck_outcomes(wh.participations, ["battle_date"])
    return card_outcomes(per_deck, wh.deck_cards, ["battle_date"]).select(
        F.col("battle_date").alias("day"), "card_id", "uses", "wins", pct("wins", "uses").alias("win_pct")
    )


def card_winrate_trend(wh: Warehouse) -> DataFrame:
    """Per week (Monday start) and card: uses, wins, win rate, the card's win rate
    the week before and the change in points, to flag balance shifts early.
    The previous week comes from an equi-join on the shifted week, not a window."""
    per_deck = deck_outcomes(wh.participations.withColumn("week_start", F.trunc("battle_date", "week")),
                             ["week_start"])
    weekly = card_outcomes(per_deck, wh.deck_cards, ["week_start"]).select(
        "week_start", "card_id", "uses", "wins", rounded_units("wins", "uses").alias("u"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "card_id", F.col("u").alias("pu"))
    return weekly.join(prev, ["week_start", "card_id"], "left").select(
        "week_start", "card_id", "uses", "wins",
        units_to_double("u").alias("win_pct"),
        units_to_double("pu").alias("prev_win_pct"),
        units_to_double(F.col("u") - F.col("pu")).alias("change_pct"),
    )


def deck_weekly_meta(wh: Warehouse, top: int = 10) -> DataFrame:
    """Weekly top decks by games (weeks start on Monday) with usage share, win
    rate, rank and the deck's rank in the previous week."""
    weekly = (
        wh.participations.withColumn("week_start", F.trunc("battle_date", "week"))
        .groupBy("week_start", "deck_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum(_win()).cast("long").alias("wins"))
    )
    totals = weekly.groupBy("week_start").agg(F.sum("games").alias("week_games"))
    order = Window.partitionBy("week_start").orderBy(F.col("games").desc(), F.col("deck_id").asc())
    leaders = weekly.withColumn("week_rank", F.row_number().over(order)).where(F.col("week_rank") <= int(top))
    # Rank of each leader one week earlier: 1 + decks of that week ordered before it.
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "deck_id", F.col("games").alias("prev_games")
    )
    probes = leaders.select("week_start", "deck_id").join(prev, ["week_start", "deck_id"])
    # At most `top` probes per week: a bounded table, safe to broadcast.
    ahead = (
        weekly.select(F.date_add("week_start", 7).alias("week_start"), F.col("deck_id").alias("other"), "games")
        .join(F.broadcast(probes), "week_start")
        .where(
            (F.col("games") > F.col("prev_games"))
            | ((F.col("games") == F.col("prev_games")) & (F.col("other") < F.col("deck_id")))
        )
        .groupBy("week_start", "deck_id")
        .agg(F.count(F.lit(1)).alias("ahead"))
    )
    prev_rank = probes.join(ahead, ["week_start", "deck_id"], "left").select(
        "week_start", "deck_id", (F.coalesce(F.col("ahead"), F.lit(0)) + 1).cast("int").alias("prev_week_rank")
    )
    return (
        leaders.join(totals, "week_start")
        .join(prev_rank, ["week_start", "deck_id"], "left")
        .select(
            "week_start", "deck_id", "games",
            pct("games", "week_games").alias("usage_pct"),
            pct("wins", "games").alias("win_pct"),
            F.col("week_rank").cast("int").alias("week_rank"),
            "prev_week_rank",
        )
    )


def _arena_card_counts(wh: Warehouse, period: Period | None) -> DataFrame:
    facts = period_facts(wh, period).where(F.col("arena").isNotNull())
    per_deck = facts.groupBy("deck_id", "arena").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(_win()).cast("long").alias("wins"),
        F.sum("trophies_before").cast("long").alias("trophy_sum"),
        F.count("trophies_before").alias("trophy_n"),
    )
    return (
        per_deck.join(wh.deck_cards, "deck_id")
        .groupBy("card_id", "arena")
        .agg(
            F.sum("games").cast("long").alias("games"),
            F.sum("wins").cast("long").alias("wins"),
            F.sum("trophy_sum").cast("long").alias("trophy_sum"),
            F.sum("trophy_n").cast("long").alias("trophy_n"),
        )
    )


def card_arena_matrix(wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 10) -> DataFrame:
    """Every card in every arena with at least ``min_games`` games: win rate, mean
    starting trophies and strength label."""
    counts = _arena_card_counts(wh, period).where(F.col("games") >= int(min_games))
    win_u = rounded_units("wins", "games")
    return counts.select(
        "card_id", "arena", "games", "wins",
        units_to_double(win_u).alias("win_pct"),
        rounded_units("trophy_sum", "trophy_n", digits=0, scale=1).alias("avg_trophies"),
        arena_status(win_u).alias("arena_status"),
    )


def top_cards_per_arena(wh: Warehouse, period: Period | None = APRIL_2026, k: int = 5) -> DataFrame:
    """The ``k`` most used cards of each arena (ties by card id) with win rate."""
    counts = _arena_card_counts(wh, period).withColumnRenamed("games", "uses")
    order = Window.partitionBy("arena").orderBy(F.col("uses").desc(), F.col("card_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= int(k))
        .select("arena", F.col("rank").cast("int").alias("rank"), "card_id", "uses", pct("wins", "uses").alias("win_pct"))
    )


def card_pick_rate_by_trophy_band(wh: Warehouse, period: Period | None = APRIL_2026, band: int = 1000) -> DataFrame:
    """Per trophy band (starting trophies floored to a multiple of ``band``; null
    trophies are their own band) and card: participations whose deck holds the
    card, the band's participations, the pick rate and the win rate, to see how
    the meta changes with skill."""
    facts = period_facts(wh, period).withColumn(
        "band_start", (F.floor(F.col("trophies_before") / int(band)) * int(band)).cast("int"))
    per_deck = deck_outcomes(facts, ["band_start"])
    totals = per_deck.groupBy("band_start").agg(F.sum("games").cast("long").alias("band_games"))
    cards = card_outcomes(per_deck, wh.deck_cards, ["band_start"])
    return cards.join(totals, cards["band_start"].eqNullSafe(totals["band_start"])).select(
        cards["band_start"], "card_id", "uses", "band_games",
        pct("uses", "band_games").alias("pick_pct"), pct("wins", "uses").alias("win_pct"),
    )


# Balance patch date of the standard before/after comparison.
PATCH_TIME = "2026-04-15 00:00:00"


def card_balance_changes(wh: Warehouse, patch_time: str = PATCH_TIME) -> DataFrame:
    """Per card: uses and win rate of battles before the patch time and from it
    on, and the shift in points, to check what a balance patch did."""
    after = F.col("battle_time") >= F.lit(patch_time).cast("timestamp_ntz")
    per_deck = deck_outcomes(wh.participations.withColumn("after", after), ["after"])
    cards = card_outcomes(per_deck, wh.deck_cards, ["after"]).withColumn("u", rounded_units("wins", "uses"))
    before_ = cards.where(~F.col("after")).select("card_id", F.col("uses").alias("uses_before"), F.col("u").alias("ub"))
    after_ = cards.where(F.col("after")).select("card_id", F.col("uses").alias("uses_after"), F.col("u").alias("ua"))
    both = before_.join(after_, "card_id", "full_outer")
    return both.select(
        "card_id",
        F.coalesce("uses_before", F.lit(0)).cast("long").alias("uses_before"),
        units_to_double("ub").alias("win_pct_before"),
        F.coalesce("uses_after", F.lit(0)).cast("long").alias("uses_after"),
        units_to_double("ua").alias("win_pct_after"),
        units_to_double(F.col("ua") - F.col("ub")).alias("shift_pct"),
    )


def rarity_winrate(wh: Warehouse, period: Period | None = APRIL_2026) -> DataFrame:
    """Per card rarity: distinct cards, appearances, wins and win rate."""
    cards = card_outcomes(deck_outcomes(period_facts(wh, period)), wh.deck_cards)
    return (
        cards.join(wh.cards.select("card_id", "rarity"), "card_id")
        .groupBy("rarity")
        .agg(F.count(F.lit(1)).alias("cards"), F.sum("uses").cast("long").alias("uses"),
             F.sum("wins").cast("long").alias("wins"))
        .select("rarity", "cards", "uses", "wins", pct("wins", "uses").alias("win_pct"))
    )


def mode_outcomes(wh: Warehouse) -> DataFrame:
    """Per game mode: battles, draws (no winner), draw rate and distinct players."""
    p = wh.participations
    battles = (
        p.where(F.col("side") == 0)
        .groupBy("game_mode")
        .agg(F.count(F.lit(1)).alias("battles"), F.sum(_draw()).cast("long").alias("draws"))
    )
    players = p.groupBy("game_mode").agg(F.countDistinct("player_id").alias("players"))
    return battles.join(players, battles["game_mode"].eqNullSafe(players["game_mode"])).select(
        battles["game_mode"], "battles", "draws", pct("draws", "battles").alias("draw_pct"), "players"
    )


def _matchup_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("deck_id", "rival_deck_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(_win()).cast("long").alias("wins"),
        F.sum(_draw()).cast("long").alias("draws"),
    )


def deck_matchups(wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 5) -> DataFrame:
    """Head-to-head results per ordered (deck, rival deck) with at least ``min_games``."""
    return (
        _matchup_counts(period_facts(wh, period))
        .where(F.col("games") >= int(min_games))
        .select("deck_id", "rival_deck_id", "games", "wins", "draws", pct("wins", "games").alias("win_pct"))
    )


def deck_counter_picks(wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 5,
                       k: int = 3) -> DataFrame:
    """For each deck, the ``k`` rival decks with the best record against it (at
    least ``min_games`` meetings in the period, a different deck): deck_id, rank,
    counter_deck_id, games, counter_win_pct.  Ties: more games, then smaller id."""
    m = _matchup_counts(period_facts(wh, period)).where(
        (F.col("games") >= int(min_games)) & (F.col("deck_id") != F.col("rival_deck_id")))
    # Seen from the counter deck: its wins against the target deck.
    seen = m.select(F.col("rival_deck_id").alias("target"), F.col("deck_id").alias("counter_deck_id"), "games",
                    rounded_units("wins", "games").alias("u"))
    order = Window.partitionBy("target").orderBy(F.col("u").desc(), F.col("games").desc(),
                                                 F.col("counter_deck_id").asc())
    return (
        seen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k))
        .select(F.col("target").alias("deck_id"), F.col("rank").cast("int").alias("rank"), "counter_deck_id",
                "games", units_to_double("u").alias("counter_win_pct"))
    )


def card_counter_matrix(wh: Warehouse, period: Period | None = APRIL_2026, min_games: int = 50) -> DataFrame:
    """Win rate of each own card against each card of the rival deck."""
    matchups = _matchup_counts(period_facts(wh, period))
    arrays = deck_card_arrays(wh.deck_cards)
    rival = arrays.select(F.col("deck_id").alias("rival_deck_id"), F.col("ids").alias("rival_ids"))
    # The card lists travel whole; pairs of cards appear only after the last join.
    return (
        matchups.join(arrays, "deck_id")
        .join(rival, "rival_deck_id")
        .select("games", "wins", "rival_ids", F.explode("ids").alias("card_id"))
        .select("games", "wins", "card_id", F.explode("rival_ids").alias("rival_card_id"))
        .groupBy("card_id", "rival_card_id")
        .agg(F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"))
        .where(F.col("games") >= int(min_games))
        .select("card_id", "rival_card_id", "games", "wins", pct("wins", "games").alias("win_pct"))
    )


def deck_first_seen(wh: Warehouse) -> DataFrame:
    """When and by whom each deck was first played, with its games and players."""
    p = wh.participations
    return p.groupBy("deck_id").agg(
        F.min_by(F.struct("battle_time", "player_id"), F.struct("battle_time", "battle_id", "player_id")).alias("f"),
        F.count(F.lit(1)).alias("games"),
        F.countDistinct("player_id").alias("players"),
    ).select(
        "deck_id", F.col("f.battle_time").alias("first_battle_time"), F.col("f.player_id").alias("first_player_id"),
        "games", "players",
    )


def deck_size_audit(wh: Warehouse, size: int = 8) -> DataFrame:
    """Decks whose card list does not hold ``size`` distinct cards, with all-time games."""
    held = wh.deck_cards.groupBy("deck_id").agg(F.count(F.lit(1)).alias("n"))
    games = wh.participations.groupBy("deck_id").agg(F.count(F.lit(1)).alias("games"))
    return (
        wh.decks.join(held, "deck_id", "left")
        .select("deck_id", "deck_hash", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("distinct_cards"))
        .where(F.col("distinct_cards") != int(size))
        .join(games, "deck_id", "left")
        .select("deck_id", "deck_hash", "distinct_cards", F.coalesce(F.col("games"), F.lit(0)).alias("games"))
    )


def deck_elixir_winrate(wh: Warehouse, catalogue: DataFrame, period: Period | None = APRIL_2026) -> DataFrame:
    """Win rate by the deck's mean catalogue elixir cost (rounded to 0.1)."""
    costs = catalogue.where(F.col("elixir_cost").isNotNull()).select(
        F.col("id").cast("int").alias("card_id"), F.col("elixir_cost").cast("long").alias("cost")
    )
    elixir = (
        wh.deck_cards.join(costs, "card_id")
        .groupBy("deck_id")
        .agg(F.sum("cost").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("deck_id", ratio("s", "n", 1).alias("avg_elixir"))
    )
    counts = deck_outcomes(period_facts(wh, period))
    return (
        elixir.join(counts, "deck_id", "left")
        .groupBy("avg_elixir")
        .agg(
            F.count(F.lit(1)).alias("decks"),
            F.coalesce(F.sum("games"), F.lit(0)).cast("long").alias("games"),
            F.coalesce(F.sum("wins"), F.lit(0)).cast("long").alias("wins"),
        )
        .where(F.col("games") > 0)
        .select("avg_elixir", "decks", "games", "wins", pct("wins", "games").alias("win_pct"))
    )


def catalogue_coverage(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Cards missing from the catalogue, catalogue cards never played, and cards
    whose names differ between the two."""
    played = wh.cards.select(F.col("card_id").cast("long").alias("card_id"), F.col("name").alias("battle_name"))
    listed = catalogue.select(F.col("id").cast("long").alias("card_id"), F.col("name").alias("catalogue_name"))
    status = (
        F.when(~F.col("_in_cat"), F.lit("missing_from_catalogue"))
        .when(~F.col("_in_battles"), F.lit("never_played"))
        .when(~F.col("battle_name").eqNullSafe(F.col("catalogue_name")), F.lit("name_differs"))
    )
    flagged = (
        played.withColumn("_in_battles", F.lit(True))
        .join(listed.withColumn("_in_cat", F.lit(True)), "card_id", "full_outer")
        .fillna(False, subset=["_in_battles", "_in_cat"])
        .withColumn("status", status)
    )
    return flagged.where(F.col("status").isNotNull()).select("card_id", "status", "battle_name", "catalogue_name")


# ------------------------------------------------------------------- jobs

CATALOGUE_TABLE = "card_catalogue.parquet"


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{CATALOGUE_TABLE}")


def card_daily_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_daily_winrate(warehouse_for(spark, data_dir))


def card_winrate_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_winrate_trend(warehouse_for(spark, data_dir))


def deck_weekly_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_weekly_meta(warehouse_for(spark, data_dir))


def card_arena_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_arena_matrix(warehouse_for(spark, data_dir))


def top_cards_per_arena_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cards_per_arena(warehouse_for(spark, data_dir))


def card_pick_rate_by_trophy_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_pick_rate_by_trophy_band(warehouse_for(spark, data_dir))


def card_balance_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_balance_changes(warehouse_for(spark, data_dir))


def rarity_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rarity_winrate(warehouse_for(spark, data_dir))


def mode_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mode_outcomes(warehouse_for(spark, data_dir))


def deck_matchups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_matchups(warehouse_for(spark, data_dir))


def deck_counter_picks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_counter_picks(warehouse_for(spark, data_dir))


def card_counter_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_counter_matrix(warehouse_for(spark, data_dir))


def deck_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_first_seen(warehouse_for(spark, data_dir))


def deck_size_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_size_audit(warehouse_for(spark, data_dir))


def deck_elixir_winrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_elixir_winrate(warehouse_for(spark, data_dir), read_catalogue(spark, data_dir))


def catalogue_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_coverage(warehouse_for(spark, data_dir), read_catalogue(spark, data_dir))
