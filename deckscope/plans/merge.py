"""Exact merge of new raw batches into a warehouse.

A merged warehouse equals one load of all batches merged so far, in whatever
order and however often they arrive: for every battle id the earliest arrival
(smallest ``ingest_seq``) wins, even when it comes after a later copy, and
first-seen nicknames and card names follow arrival order.  This is the MERGE
that Parquet lacks, written with DataFrame operations and kept append-first:

* incoming battles are compared with the stored ``battle_id`` and ``ingest_seq``
  columns of the days they fall on (a narrow, pruned read) while they are dealt by
  day, so the wide rows are shuffled once: new ids are *appended* to ``participations`` (the loaded sides) and
  ``battles``; ids already stored with an earlier or equal arrival are
  dropped; only an id whose stored copy arrived later forces its day to be
  rewritten (dynamic partition overwrite of that day alone);
* ``players`` and ``cards`` keep their first-seen order key: new keys are
  appended, and the table is rewritten (a min-by over old rows and new
  candidates) only when a candidate is earlier than a stored first sighting;
* ``decks``, ``deck_cards`` and ``rejects`` are content-keyed: insert-if-absent.

When an earlier copy replaces a stored battle, the dimension tables are rebuilt
from the loaded sides, so nothing from the replaced copy survives.  Each merge
returns the sides it added and removed, so downstream aggregates can be
maintained by signed deltas.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckscope.operators.dedup import insert_if_absent
from deckscope.operators.normalize import (
    TEAM,
    battle_sides,
    battles_table,
    card_candidates,
    cards_table,
    changed_battles,
    deck_cards_table,
    deck_rows,
    decks_table,
    loaded_battles,
    player_candidates,
    players_table,
    warehouse_tables,
)
from deckscope.operators.validate import battle_rejects, checked_battles, valid_battles
from deckscope.plans.warehouse import derived_tables, sides_path, write_sides, write_tables
from deckscope.sources import files
from deckscope.sources.warehouse_store import PARTITION_COLUMN, SCHEMAS, read_table, table_path, write_table

# Sides as staged: ``stored_seq`` is the arrival of the stored copy that they replace.
ARRIVING = T.StructType([T.StructField("stored_seq", T.LongType()), *SCHEMAS["participations"].fields])


@dataclass
class MergeResult:
    added: DataFrame
    removed: DataFrame


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _write_days(df: DataFrame, target: str, name: str, mode: str) -> None:
    """Append to, or overwrite the days present in ``df`` of, a day-partitioned table."""
    cols = [f.name for f in SCHEMAS[name].fields]
    writer = df.select(*cols).hint("rebalance", PARTITION_COLUMN[name]).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN[name]).parquet(table_path(target, name))


def _append_absent(spark: SparkSession, incoming: DataFrame, target: str, name: str, keys, staging: str) -> None:
    existing = read_table(spark, target, name)
    added = _stage(spark, insert_if_absent(existing, incoming, keys), f"{staging}/{name}")
    write_table(added, target, name, mode="append")


def _stage_sides(steps: "Steps", build) -> DataFrame:
    """Sides of the arriving battles, staged in the layout that they are stored in."""
    path = f"{steps.root}/incoming"
    steps.run("incoming", lambda: (
        build().select(*ARRIVING.fieldNames()).sortWithinPartitions("battle_date", "player_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy("battle_date").parquet(path)))
    return steps.spark.read.schema(ARRIVING).parquet(path)


def _together(*steps) -> list:
    """Run independent Spark jobs concurrently; they share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


class Steps:
    """Replay-safe steps of one merge, kept under ``root``.

    Staged snapshots and decisions are written once and read back on a replay;
    steps that are not idempotent (appends) leave a marker when done, so a
    replay after a crash skips them.  A stream passes its batch id as the key,
    so the replay of a batch finds the same folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _marker(self, name: str) -> str:
        return f"{self.root}/_done/{name}"

    def done(self, name: str) -> bool:
        return files.exists(self.spark, self._marker(name))

    def mark(self, name: str) -> None:
        files.touch(self.spark, self._marker(name))

    def stage(self, name: str, build) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self.done(name):
            build().write.mode("overwrite").parquet(path)
            self.mark(name)
        return self.spark.read.parquet(path)

    def run(self, name: str, action) -> None:
        if not self.done(name):
            action()
            self.mark(name)


def _store_sides(steps: "Steps", merged: DataFrame, target: str, mode: str, tables: bool = True) -> None:
    """Write sides to the warehouse.  Those to append lie by day already."""

    def store(name: str, rows: DataFrame, keys: list[str], write) -> None:
        begun = f"{mode}-{name}-begun"
        dealt = mode == "append"
        if dealt and steps.done(begun):
            # A crash may have left some of the rows behind: only the others are added.
            rows, dealt = rows.join(read_table(steps.spark, target, name).select(*keys), keys, "left_anti"), False
        steps.mark(begun)
        write(rows, dealt)

    todo = [lambda: steps.run(f"{mode}-sides", lambda: store(
        "participations", merged, ["battle_id", "side"],
        lambda rows, dealt: write_sides(rows, sides_path(target), mode, dealt=dealt)))]
    if tables:
        todo.append(lambda: steps.run(f"{mode}-battles", lambda: store(
            "battles", battles_table(merged), ["battle_id"],
            lambda rows, dealt: _write_days(rows, target, "battles", mode))))
    _together(*todo)


def merge_raw_batch(spark: SparkSession, raw: DataFrame, target: str, tables: bool = True,
                    batch_key: str | None = None) -> MergeResult:
    """Merge one batch of raw battle rows into the warehouse at ``target``: see
    :func:`merge_checked_batch`."""
    return merge_checked_batch(spark, checked_battles(raw), target, tables, batch_key)


def merge_checked_batch(spark: SparkSession, checked: DataFrame, target: str, tables: bool = True,
                        batch_key: str | None = None) -> MergeResult:
    """Merge one batch of checked battles into the warehouse at ``target``.

    With ``tables=False`` only the loaded sides are kept (no quarantine, no
    warehouse tables): enough state for consumers of the returned changes, which
    are to be read before the next merge.
    ``batch_key`` names the batch (a stream's batch id); merging the same key
    again, after a crash at any point, completes the merge exactly once."""
    staging = f"{target.rstrip('/')}/_merge/{batch_key or uuid.uuid4().hex}"
    steps = Steps(spark, staging)
    valid = valid_battles(checked)
    empty = spark.createDataFrame([], SCHEMAS["participations"])

    def quarantine() -> None:
        if tables:
            _append_absent(spark, battle_rejects(checked), target, "rejects", ["ingest_seq"], f"{staging}/rejects_new")

    fresh = steps.done("fresh") or (not steps.done("merging") and not files.exists(spark, sides_path(target)))
    if fresh:
        # First batch of a new warehouse: the incoming sides are the merged state.
        # They are put in place last, so a warehouse that has them is whole.
        steps.run("fresh", lambda: None)
        if not files.exists(spark, sides_path(target)):
            new = F.lit(None).cast("long").alias("stored_seq")
            incoming = _together(
                lambda: _stage_sides(steps, lambda: battle_sides(loaded_battles(valid)).select("*", new)), quarantine)[0]
            if tables:
                steps.run("fresh-tables", lambda: write_tables(derived_tables(incoming), target))
            files.rename(spark, f"{staging}/incoming", sides_path(target))
        return MergeResult(added=read_table(spark, target, "participations"), removed=empty)
    steps.run("merging", lambda: None)

    # Arriving ids are compared with the stored arrivals of the same days, reading only
    # the id and arrival columns.  The days a batch touches: at most one row per calendar day.
    days = [r[0] for r in steps.stage("days", lambda: valid.select(
        F.to_date("battle_time").alias("battle_date")).distinct()).collect()]
    existing = read_table(spark, target, "participations").where(F.col("battle_date").isin(days))
    incoming = _together(
        lambda: _stage_sides(steps, lambda: battle_sides(
            changed_battles(valid, existing.where(F.col("side") == TEAM)), keep=["stored_seq"])),
        quarantine)[0]
    rewrite_days = [
        r[0] for r in incoming.where(F.col("stored_seq").isNotNull()).select("battle_date").distinct().collect()]
    incoming = incoming.drop("stored_seq")

    in_rewrite = F.col("battle_date").isin(rewrite_days) if rewrite_days else F.lit(False)
    appended = incoming.where(~in_rewrite)
    added, removed = appended, empty
    if rewrite_days:
        # An earlier copy of a stored battle arrived: rewrite its days only.
        old = existing.where(in_rewrite)
        both = old.unionByName(incoming.where(in_rewrite))
        earliest = both.groupBy("battle_id").agg(F.min("ingest_seq").alias("ingest_seq"))
        merged = steps.stage(
            "merged",
            lambda: both.join(earliest, ["battle_id", "ingest_seq"], "left_semi").dropDuplicates(["battle_id", "side"]),
        )
        keys = ["battle_id", "ingest_seq"]
        removed, changed = _together(
            lambda: steps.stage("removed", lambda: old.join(merged.select(*keys).distinct(), keys, "left_anti")),
            lambda: steps.stage("changed", lambda: merged.join(old.select(*keys).distinct(), keys, "left_anti")),
        )
        added = appended.unionByName(changed)
        _store_sides(steps, merged, target, "overwrite", tables)
    _store_sides(steps, appended, target, "append", tables)

    if not tables:
        return MergeResult(added=added, removed=removed)
    if rewrite_days and removed.limit(1).count() > 0:
        _rebuild_dimensions(spark, target, staging)
    else:
        _merge_dimensions(steps, added, target)
    return MergeResult(added=added, removed=removed)


def _merge_first_seen(steps: "Steps", name: str, key: str, stored: DataFrame, candidates: DataFrame,
                      order: list, build, target: str) -> None:
    """Append keys seen for the first time; rewrite the table only when a
    candidate precedes a stored first sighting.  What a rewrite needs is staged before
    the table is touched, so a crash in the middle of it loses nothing."""
    first = F.struct(*order)
    best = candidates.groupBy(key).agg(F.min(first).alias("cand"))
    current = stored.select(key, F.struct(*order).alias("have"))
    earlier = steps.stage(f"{name}-earlier", lambda: best.join(current, key).where(F.col("cand") < F.col("have")).select(key))
    if earlier.limit(1).count() > 0:
        merged = steps.stage(f"{name}-merged", lambda: build(stored.unionByName(candidates)))
        steps.run(f"{name}-written", lambda: write_table(merged, target, name))
        return
    fresh = candidates.join(stored.select(key), key, "left_anti")
    write_table(_stage(steps.spark, build(fresh), f"{steps.root}/{name}"), target, name, mode="append")


def _merge_dimensions(steps: "Steps", added: DataFrame, target: str) -> None:
    spark, staging = steps.spark, steps.root

    def players() -> None:
        stored = read_table(spark, target, "players").select(
            "player_id", "nick", F.col("first_seq").alias("ingest_seq"), F.col("first_side").alias("side")
        )
        _merge_first_seen(steps, "players", "player_id", stored, player_candidates(added),
                          ["ingest_seq", "side"], players_table, target)

    def cards() -> None:
        stored = read_table(spark, target, "cards").select(
            "card_id", "name", "rarity", F.col("first_seq").alias("ingest_seq"),
            F.col("first_side").alias("side"), F.col("first_pos").alias("pos"),
        )
        _merge_first_seen(steps, "cards", "card_id", stored, card_candidates(added),
                          ["ingest_seq", "side", "pos"], cards_table, target)

    def decks() -> None:
        rows = _stage(spark, deck_rows(added), f"{staging}/deck_rows")
        _append_absent(spark, decks_table(rows), target, "decks", ["deck_hash"], f"{staging}/decks_new")
        _append_absent(spark, deck_cards_table(rows), target, "deck_cards", ["deck_id", "card_id"],
                       f"{staging}/deck_cards_new")

    _together(players, cards, decks)


def _rebuild_dimensions(spark: SparkSession, target: str, staging: str) -> None:
    tables = warehouse_tables(read_table(spark, target, "participations"))

    def rebuild(name: str):
        return lambda: write_table(_stage(spark, tables[name], f"{staging}/{name}"), target, name)

    _together(*[rebuild(n) for n in ("players", "decks", "cards", "deck_cards")])
