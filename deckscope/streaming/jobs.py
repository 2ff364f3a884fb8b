"""Streaming jobs with checkpoints in the shared folder.

Each job takes a streaming DataFrame, a sink or state folder and a checkpoint
folder.  ``*_job(spark, data_dir)`` entries stream the landed tables of
``data_dir`` to completion (``availableNow``) into a new folder and return the
sink's content; run without ``availableNow`` they keep up with new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckscope.operators.validate import checked_battles
from deckscope.plans.collection import API_TABLE, RAW_FILE_ROWS
from deckscope.plans.merge import Steps, merge_checked_batch
from deckscope.plans.warehouse import raw_path, scratch_folder, table_counts
from deckscope.sources.raw_batches import RAW_BATTLE
from deckscope.sources.warehouse_store import TABLES, read_warehouse
from deckscope.streaming import aggregates as A
from deckscope.streaming.dedup import (
    RECENT,
    append_unseen,
    emitted_ids,
    logged_raw_battles,
    raw_battle_ids,
    without_recent,
)
from deckscope.streaming.sources import adaptive_batches, parquet_stream, use_rocksdb_state

# Landed bytes in one micro-batch.  Each has fixed costs and looks at what is stored, so a
# backlog of many small files is taken in few large steps.
STEP_BYTES = 4 << 30


def run_key(checkpoint: str) -> str:
    """A stable name for one stream (its checkpoint), so a replayed batch id
    maps to the same merge folder."""
    import hashlib

    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _emit_once(battles: DataFrame, sink: str, checkpoint: str, available_now: bool, memory: str, max_rows: int = 0):
    use_rocksdb_state(battles.sparkSession)

    def append(batch: DataFrame, batch_id: int) -> None:
        with adaptive_batches(batch.sparkSession):
            append_unseen(batch, sink, max_rows)

    writer = without_recent(battles, memory).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def dedup_battles_to(spark: SparkSession, raw_stream: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, memory: str = RECENT):
    """Append each distinct raw battle id once to Parquet files at ``sink``, by day.
    ``memory`` is how long the stream's state keeps an id; it changes no result."""
    return _emit_once(raw_battle_ids(raw_stream), sink, checkpoint, available_now, memory)


def ingest_battle_logs_to(spark: SparkSession, page_stream: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, max_rows: int = RAW_FILE_ROWS, memory: str = RECENT):
    """Append each distinct battle of the landed battle logs once, as raw batch
    files of at most ``max_rows`` rows, by day."""
    return _emit_once(logged_raw_battles(page_stream), sink, checkpoint, available_now, memory, max_rows)


def load_warehouse_stream(spark: SparkSession, raw_stream: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True):
    """Merge every micro-batch into the warehouse at ``target``.  A replayed
    micro-batch merges to the same tables."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        with adaptive_batches(batch.sparkSession):
            merge_checked_batch(batch.sparkSession, batch, target, batch_key=f"{run_key(checkpoint)}-{batch_id}")

    # Checked within the stream, whose scan then reads only the fields that loading needs.
    writer = checked_battles(raw_stream).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def maintain_aggregates(spark: SparkSession, raw_stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, which=("card_stats", "daily_players", "hourly")):
    """Merge micro-batches into a private loaded-sides state under ``root`` (no
    warehouse tables) and keep the chosen aggregates up to date from the signed
    changes."""
    state = f"{root}/state"

    def update(batch: DataFrame, batch_id: int) -> None:
        with adaptive_batches(batch.sparkSession):
            merge(batch.sparkSession, batch, batch_id)

    def merge(s: SparkSession, batch: DataFrame, batch_id: int) -> None:
        key = f"{run_key(checkpoint)}-{batch_id}"
        result = merge_checked_batch(s, batch, state, tables=False, batch_key=key)
        delta = A.signed(result.added, result.removed)
        steps = Steps(s, f"{root}/_updates/{key}")
        if "card_stats" in which:
            A.update_card_stats(s, delta, root, steps)
        if "daily_players" in which:
            A.update_daily_players(s, delta, root, steps)
        if "hourly" in which:
            A.update_hourly_battles(s, delta, root, steps)

    # Checked within the stream, whose scan then reads only the fields that loading needs.
    checked = checked_battles(raw_stream)
    if "card_stats" not in which:
        checked = A.without_decks(checked)
    writer = checked.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def count_hours(spark: SparkSession, raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep battles and draws per hour of battle time under ``root``, late battles included,
    with no more of each battle than its outcome."""

    def update(batch: DataFrame, batch_id: int) -> None:
        with adaptive_batches(batch.sparkSession):
            A.update_hours(batch, root, batch_id)

    outcomes = A.battle_outcomes(checked_battles(raw_stream))
    return _run(outcomes.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now)


# ------------------------------------------------------------------- jobs


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, raw_path(data_dir), RAW_BATTLE, max_bytes_per_trigger=STEP_BYTES)


def stream_dedup_battles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/dedup")
    dedup_battles_to(spark, _raw_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return emitted_ids(spark, f"{root}/out")


def stream_ingest_battle_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/ingest")
    pages = parquet_stream(spark, f"{data_dir.rstrip('/')}/{API_TABLE}", max_bytes_per_trigger=STEP_BYTES)
    ingest_battle_logs_to(spark, pages, f"{root}/out", f"{root}/checkpoint")
    return emitted_ids(spark, f"{root}/out")


def stream_load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/warehouse")
    load_warehouse_stream(spark, _raw_stream(spark, data_dir), f"{root}/warehouse", f"{root}/checkpoint")
    return table_counts(read_warehouse(spark, f"{root}/warehouse"), (*TABLES, "rejects"))


def stream_card_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/card_stats")
    maintain_aggregates(spark, _raw_stream(spark, data_dir), root, f"{root}/checkpoint", which=("card_stats",))
    return A.read_card_stats(spark, root)


def stream_daily_active_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/daily_players")
    maintain_aggregates(spark, _raw_stream(spark, data_dir), root, f"{root}/checkpoint", which=("daily_players",))
    return A.read_daily_players(spark, root)


def stream_hourly_battles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_folder(spark, "streams/hourly")
    count_hours(spark, _raw_stream(spark, data_dir), root, f"{root}/checkpoint")
    return A.read_hourly_battles(spark, root)
