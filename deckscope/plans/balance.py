"""A balance review: which cards and card pairs the game's designers should look at.

Collected batches and newly landed battle logs are loaded into one warehouse, in the
order they arrived, so that a battle found in both counts once.  The findings of the
separate reports then come as one list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.config import APRIL_2026, Period
from deckscope.functions.labels import OVERUSED_STRONG, SYNERGY_STRONG, UNDERUSED_WEAK
from deckscope.functions.rates import rounded_units, units_to_double
from deckscope.operators.running import running_total
from deckscope.operators.stats import card_outcomes, deck_outcomes, period_facts
from deckscope.plans.collection import API_TABLE
from deckscope.plans.reports import card_balance, card_pair_relations
from deckscope.plans.warehouse import load_warehouse, raw_path, scratch_folder
from deckscope.sources.api_pages import log_battles, raw_battle_columns, read_api_pages, succeeded
from deckscope.sources.raw_batches import read_raw_batches, write_raw_batches
from deckscope.sources.warehouse_store import Warehouse

MIN_USES = 10


def landed_battles(pages: DataFrame, after: int) -> DataFrame:
    """Battles of the landed logs as raw battle rows.  ``ingest_seq`` goes on from
    ``after`` by fetch time, key, page and position in the log; only repeated responses
    share their numbers."""
    logs = succeeded(pages).where(F.col("kind") == "battlelog").withColumn("content", F.xxhash64("body"))
    order = ["fetched_at", "key", "page", "content"]
    # A log has fewer battles than characters, so its length keeps enough numbers free.
    room = logs.select(*order, F.coalesce(F.length("body"), F.lit(0)).alias("room")).distinct()
    hour = F.coalesce(F.date_trunc("hour", "fetched_at"), F.timestamp_seconds(F.lit(-62135596800)))
    starts = running_total(room, "room", order, hour, out="end").select(
        F.struct(*order).alias("log"), (F.col("end") - F.col("room")).alias("start"))
    battles = log_battles(logs.withColumn("log", F.struct(*order)).join(starts, "log"))
    return battles.select(
        (F.col("start") + F.col("position") + 1 + int(after)).alias("ingest_seq"),
        F.lit("landed logs").alias("batch_file"), *raw_battle_columns(F.col("battle")))


def skill_gaps(wh: Warehouse, period: Period | None = APRIL_2026, min_uses: int = MIN_USES) -> DataFrame:
    """Cards that win below the mean of the players' starting trophies and lose above it
    (``pub_stomper``), or the reverse (``technical``), with the difference in points."""
    facts = period_facts(wh, period).where(F.col("trophies_before").isNotNull())
    trophies = facts.agg(F.sum(F.col("trophies_before").cast("long"))).scalar()
    players = facts.agg(F.count(F.lit(1))).scalar()
    low = F.col("trophies_before").cast("long") * players < trophies
    counts = card_outcomes(deck_outcomes(facts.withColumn("low", low), ["low"]), wh.deck_cards, ["low"])
    halves = counts.groupBy("card_id").agg(*[
        F.sum(F.when(F.col("low") == is_low, F.col(c))).alias(f"{half}_{c}")
        for half, is_low in (("low", True), ("high", False)) for c in ("uses", "wins")])
    rates = halves.where((F.col("low_uses") >= int(min_uses)) & (F.col("high_uses") >= int(min_uses))).select(
        "card_id", rounded_units("low_wins", "low_uses").alias("low"), rounded_units("high_wins", "high_uses").alias("high"))
    kind = (F.when((F.col("low") > 5500) & (F.col("high") < 4500), "pub_stomper")
            .when((F.col("low") < 4500) & (F.col("high") > 5500), "technical"))
    return rates.select(kind.alias("finding"), "card_id", units_to_double(F.col("high") - F.col("low")).alias("value")).where(
        F.col("finding").isNotNull())


def balance_review(wh: Warehouse, period: Period | None = APRIL_2026) -> DataFrame:
    """``finding``, ``card1_id``, ``card2_id`` (pairs only) and ``value``.

    ``nerf`` and ``buff``: much used cards that win too often and little used ones that
    win too rarely, with the win rate.  ``combo``: pairs that win far more often than their cards do,
    with the bonus.  ``pub_stomper`` and ``technical``: see :func:`skill_gaps`."""
    status = F.col("balance_status")
    cards = card_balance(wh, period).select(
        F.when(status == OVERUSED_STRONG, "nerf").when(status == UNDERUSED_WEAK, "buff").alias("finding"),
        "card_id", F.col("win_pct").alias("value")).where(F.col("finding").isNotNull())
    pairs = card_pair_relations(wh, period).where(F.col("relation") == SYNERGY_STRONG).select(
        F.lit("combo").alias("finding"), "card1_id", "card2_id", F.col("synergy_bonus").alias("value"))
    single = [found.select("finding", F.col("card_id").alias("card1_id"), F.lit(None).cast("int").alias("card2_id"), "value")
              for found in (cards, skill_gaps(wh, period))]
    return reduce(DataFrame.union, single, pairs)


def load_with_logs(spark: SparkSession, raw: DataFrame, pages: DataFrame, folder: str) -> Warehouse:
    """A warehouse in ``folder`` of the raw batches and, after them, the landed logs.
    Battles that can't be loaded are in its ``rejects`` with the reason."""
    last = raw.agg(F.max("ingest_seq")).first()[0] or 0
    write_raw_batches(landed_battles(pages, last), f"{folder}/logs")
    logs = read_raw_batches(spark, f"{folder}/logs")
    return load_warehouse(spark, raw.unionByName(logs), f"{folder}/warehouse")


def balance_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance findings of the reporting month from batches and landed logs."""
    raw = read_raw_batches(spark, raw_path(data_dir))
    pages = read_api_pages(spark, f"{data_dir.rstrip('/')}/{API_TABLE}")
    return balance_review(load_with_logs(spark, raw, pages, scratch_folder(spark, "balance")))
