"""Aggregates maintained from signed deltas of loaded battle sides.

A merge of a micro-batch (see :mod:`deckscope.plans.merge`) reports the sides it
added and the sides it removed when an earlier copy of a battle replaced a
stored one.  Aggregates are sums, so each is kept exact by adding the added
sides and subtracting the removed ones:

* card stats: uses and wins per card;
* daily players: participations per (day, player), partitioned by day, and
  battles per day; a player is active on a day while the count is positive;
* hourly battles: battles and draws per one-hour event-time window.

A stream that only counts hours needs no loaded sides: :func:`update_hours` keeps the id,
arrival and outcome of each battle instead.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.operators.normalize import dealt_by_day
from deckscope.operators.validate import valid_battles
from deckscope.sources import files


def signed(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))


def without_decks(checked: DataFrame) -> DataFrame:
    """Checked battles without names and cards, most of a battle's bytes, for aggregates that
    only count players or battles."""
    for side in ("team", "opponent"):
        fields = checked.schema[side].dataType
        for name in ("name", "cards"):
            checked = checked.withColumn(side, F.col(side).withField(name, F.lit(None).cast(fields[name].dataType)))
    return checked.withColumns({name: F.lit(None).cast("string") for name in ("arena", "game_mode")})


def _replace_small(steps, name: str, build, path: str) -> None:
    """Compute the new table once (staged), then publish it; a replay after a
    crash publishes the staged result again instead of adding the change twice."""
    staged = steps.stage(name, build)
    steps.run(f"publish-{name}", lambda: staged.write.mode("overwrite").parquet(path))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


CARD_STATS = "card_id int, uses long, wins long"
DAY_PLAYERS = "player_id string, n long, day date"
DAY_BATTLES = "day date, battles long"
HOURLY = "window_start timestamp_ntz, battles long, draws long"
OUTCOMES = "battle_id string, window_start timestamp_ntz, draw boolean, ingest_seq long, batch long, day date"


def update_card_stats(spark: SparkSession, delta: DataFrame, root: str, steps) -> None:
    win = F.when(F.col("is_winner"), 1).otherwise(0)
    change = (
        delta.select("sign", win.alias("win"), F.explode(F.array_distinct("card_ids")).alias("card_id"))
        .groupBy("card_id")
        .agg(F.sum("sign").alias("uses"), F.sum(F.col("sign") * F.col("win")).alias("wins"))
    )
    path = f"{root}/card_stats"

    def merged() -> DataFrame:
        current = _read_or_empty(spark, path, CARD_STATS)
        return (
            current.unionByName(change.select("card_id", F.col("uses").cast("long"), F.col("wins").cast("long")))
            .groupBy("card_id")
            .agg(F.sum("uses").cast("long").alias("uses"), F.sum("wins").cast("long").alias("wins"))
            .where(F.col("uses") > 0)
        )

    _replace_small(steps, "card_stats", merged, path)


def update_daily_players(spark: SparkSession, delta: DataFrame, root: str, steps) -> None:
    change = delta.groupBy(F.col("battle_date").alias("day"), "player_id").agg(F.sum("sign").cast("long").alias("n"))
    days = [r[0] for r in change.select("day").distinct().collect()]
    if days:
        path = f"{root}/day_players"

        def merged() -> DataFrame:
            current = _read_or_empty(spark, path, DAY_PLAYERS).where(F.col("day").isin(days))
            return (
                current.unionByName(change.select("player_id", "n", "day"))
                .groupBy("day", "player_id")
                .agg(F.sum("n").cast("long").alias("n"))
            )

        staged = steps.stage("day_players", merged)
        steps.run("publish-day_players", lambda: (
            staged.select("player_id", "n", "day").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)))
    battles = delta.where(F.col("side") == 0).groupBy(F.col("battle_date").alias("day")).agg(
        F.sum("sign").cast("long").alias("battles"))
    bpath = f"{root}/day_battles"

    def merged_b() -> DataFrame:
        return (
            _read_or_empty(spark, bpath, DAY_BATTLES).unionByName(battles)
            .groupBy("day").agg(F.sum("battles").cast("long").alias("battles")).where(F.col("battles") > 0)
        )

    _replace_small(steps, "day_battles", merged_b, bpath)


def update_hourly_battles(spark: SparkSession, delta: DataFrame, root: str, steps) -> None:
    team = delta.where(F.col("side") == 0)
    draw = F.when(F.col("crowns") == F.col("rival_crowns"), 1).otherwise(0)
    change = team.groupBy(F.window("battle_time", "1 hour").start.alias("window_start")).agg(
        F.sum("sign").cast("long").alias("battles"), F.sum(F.col("sign") * draw).cast("long").alias("draws")
    )
    path = f"{root}/hourly"

    def merged() -> DataFrame:
        return (
            _read_or_empty(spark, path, HOURLY).unionByName(change)
            .groupBy("window_start")
            .agg(F.sum("battles").cast("long").alias("battles"), F.sum("draws").cast("long").alias("draws"))
            .where(F.col("battles") > 0)
        )

    _replace_small(steps, "hourly", merged, path)


def battle_outcomes(checked: DataFrame) -> DataFrame:
    """battle_id, ingest_seq, battle_time and whether it was a draw, of battles that can be loaded."""
    draw = F.col("team.crowns") == F.col("opponent.crowns")
    return valid_battles(checked).select("battle_id", "ingest_seq", "battle_time", draw.alias("draw"))


def _earliest_outcomes(outcomes: DataFrame, *keys: str) -> DataFrame:
    return outcomes.groupBy(*keys, "battle_id", "window_start").agg(
        F.min_by("draw", "ingest_seq").alias("draw"), F.min("ingest_seq").alias("ingest_seq"))


def update_hours(outcomes: DataFrame, root: str, batch_id: int) -> None:
    """Keep the outcomes of a micro-batch, by day, and count the hours of its days anew.

    Nothing is added to earlier counts, so a replayed micro-batch changes nothing."""
    spark, path = outcomes.sparkSession, f"{root}/outcomes"
    arriving = outcomes.select(
        "battle_id", "ingest_seq", "draw", F.window("battle_time", "1 hour").start.alias("window_start"),
        F.to_date("battle_time").alias("_day"))
    # The copies of a battle meet where its day is written: one shuffle does for both.
    _earliest_outcomes(dealt_by_day(arriving), "_day", "_part").drop("_part").withColumnRenamed("_day", "day").write.mode(
        "overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{path}/batch={batch_id}")
    days = [folder.rsplit("day=", 1)[1] for folder in files.list_dirs(spark, f"{path}/batch={batch_id}") if "day=" in folder]
    if not days:
        return
    kept = spark.read.schema(OUTCOMES).parquet(path).where(F.col("day").isin([datetime.date.fromisoformat(d) for d in days]))
    if len(files.list_dirs(spark, path)) > 1:
        kept = _earliest_outcomes(kept, "day")
    kept.groupBy("day", "window_start").agg(
        F.count(F.lit(1)).alias("battles"), F.count_if("draw").alias("draws"),
    ).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/hourly")


def read_card_stats(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, f"{root}/card_stats", CARD_STATS)


def read_daily_players(spark: SparkSession, root: str) -> DataFrame:
    # Counts that fell to zero stay stored so that their day is rewritten; skip them.
    players = _read_or_empty(spark, f"{root}/day_players", DAY_PLAYERS).where(F.col("n") > 0).groupBy("day").agg(
        F.count(F.lit(1)).alias("players"))
    battles = _read_or_empty(spark, f"{root}/day_battles", DAY_BATTLES)
    return players.join(battles, "day").select("day", "players", "battles")


def read_hourly_battles(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, f"{root}/hourly", HOURLY).select("window_start", "battles", "draws")
