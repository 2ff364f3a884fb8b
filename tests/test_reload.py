"""Loading into a folder that holds a warehouse, and batches of different forms."""

import pytest
from pyspark.sql import functions as F

from deckscope.plans import warehouse
from deckscope.plans.warehouse import load_warehouse, raw_path, scratch_folder, table_counts
from deckscope.sources import files
from deckscope.sources.raw_batches import arena_name, read_raw_batches
from deckscope.sources.warehouse_store import TABLES, read_warehouse, write_table
from deckscope.streaming.jobs import _raw_stream, load_warehouse_stream
from tests.conftest import data_dir


def _counts(warehouse):
    return {r.table_name: r.row_count for r in table_counts(warehouse).collect()}


def test_repeated_split_and_replacing_loads(spark):
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001")))
    whole = _counts(load_warehouse(spark, raw, scratch_folder(spark, "reload")))
    first = F.xxhash64("batch_file") % 2 == 0
    target = scratch_folder(spark, "reload")
    part = _counts(load_warehouse(spark, raw.where(first), target))
    assert 0 < part["battles"] < whole["battles"]
    assert _counts(load_warehouse(spark, raw.where(~first), target)) == whole
    assert _counts(load_warehouse(spark, raw, target)) == whole
    assert _counts(load_warehouse(spark, raw.where(first), target, replace=True)) == part


def test_a_batch_of_rejects_loads(spark):
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001"))).limit(20).withColumn("battle_time", F.lit(None).cast("string"))
    counts = _counts(load_warehouse(spark, raw, scratch_folder(spark, "rejects")))
    assert counts["battles"] == 0 and counts["rejects"] > 0


def _write_both_forms(raw, folder):
    """Some rows with the flat arena, the others with the struct, in separate files."""
    flat = raw.drop("arena", "game_mode").where("xxhash64(ingest_seq) % 2 = 0")
    nested = raw.where("xxhash64(ingest_seq) % 2 != 0").withColumn(
        "arena", F.struct(F.col("arena_id").alias("id"), F.col("arena_name").alias("name"))).drop("arena_id", "arena_name")
    assert flat.count() and nested.count()
    flat.write.mode("append").parquet(folder)
    nested.write.mode("append").parquet(folder)


def test_files_with_either_form_keep_the_arena(spark):
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001"))).where("arena_name != '' and arena.name is null").limit(200)
    folder = f"{scratch_folder(spark, 'forms')}/battle_batches.parquet"
    _write_both_forms(raw, folder)
    mixed = read_raw_batches(spark, folder)
    assert mixed.count() == raw.count() and mixed.where(arena_name(mixed).isNull()).count() == 0
    streamed = scratch_folder(spark, "forms")
    load_warehouse_stream(spark, _raw_stream(spark, folder.rsplit("/", 1)[0]), f"{streamed}/warehouse", f"{streamed}/checkpoint")
    battles = read_warehouse(spark, f"{streamed}/warehouse").battles
    assert battles.count() > 100 and battles.where("arena is null").count() == 0


@pytest.mark.parametrize("table", [*TABLES, "rejects"])
def test_a_first_load_that_stopped_is_completed_by_the_next(spark, monkeypatch, table):
    """The load stops just before the table is written."""
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001"))).limit(300).checkpoint()
    target = scratch_folder(spark, "stopped")

    def stop(*args):
        raise RuntimeError("stopped")

    def write(df, path, name, mode="overwrite"):
        stop() if name == table else write_table(df, path, name, mode)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "write_table", write)
        if table == "participations":
            patch.setattr(files, "rename", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load_warehouse(spark, raw, target)
    done = load_warehouse(spark, raw, target)
    whole = load_warehouse(spark, raw, scratch_folder(spark, "stopped"))
    for name in (*TABLES, "rejects"):
        assert sorted(done.table(name).collect(), key=str) == sorted(whole.table(name).collect(), key=str)
