"""Merging batches: an earlier copy replaces a stored later one; new battles are
appended without rewriting other days.  Rows are made up for the test."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deckscope.plans import merge as M
from deckscope.plans.merge import merge_raw_batch
from deckscope.plans.warehouse import scratch_folder
from deckscope.sources.raw_batches import RAW_BATTLE
from deckscope.sources.warehouse_store import read_warehouse


def side(tag, nick, crowns, cards):
    return (tag, nick, 4000, 30, crowns, None, None, None,
            [(f"card {c}", c, 11, 14, "common", 3, None, None) for c in cards], [], [])


def battle(seq, time, team, opponent, batch="battles_raw_part1.parquet"):
    return (seq, batch, "ladder", time, False, None, "x", None, "Ladder", "collection", None, [team], [opponent],
            None, None)


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_earlier_copy_replaces_stored_one(spark):
    target = scratch_folder(spark, "test-merge")
    late = battle(10, "20260105T100000.000Z", side("#A", "late name", 3, [1, 2]), side("#B", "b", 0, [3, 4]))
    other = battle(11, "20260106T100000.000Z", side("#C", "c", 1, [1, 5]), side("#D", "d", 0, [6, 7]))
    merge_raw_batch(spark, spark.createDataFrame([late, other], RAW_BATTLE), target)

    early = battle(5, "20260105T100000.000Z", side("#A", "early name", 0, [1, 9]), side("#B", "b", 3, [3, 4]),
                   batch="battles_raw_part0.parquet")
    result = merge_raw_batch(spark, spark.createDataFrame([early], RAW_BATTLE), target)
    wh = read_warehouse(spark, target)
    a = wh.participations.where("player_id = '#A'").first()
    assert a["is_winner"] is False and a["ingest_seq"] == 5
    assert wh.players.where("player_id = '#A'").first()["nick"] == "early name"
    # Card 2 was only in the replaced copy; card 9 only in the earlier one.
    cards = {r[0] for r in wh.cards.select("card_id").collect()}
    assert 2 not in cards and 9 in cards
    assert result.removed.count() == 2 and result.added.count() == 2
    assert wh.battles.count() == 2 and wh.participations.count() == 4


def test_new_battles_are_appended_without_rewriting_other_days(spark):
    target = scratch_folder(spark, "test-merge-append")
    first = battle(1, "20260105T100000.000Z", side("#A", "a", 1, [1, 2]), side("#B", "b", 0, [3, 4]))
    merge_raw_batch(spark, spark.createDataFrame([first], RAW_BATTLE), target)
    day = os.path.join(target.replace("file:", ""), "participations", "battle_date=2026-01-05")
    before = _files(day)
    second = battle(2, "20260107T100000.000Z", side("#A", "a", 0, [1, 2]), side("#E", "e", 2, [3, 8]))
    replay = battle(1, "20260105T100000.000Z", side("#A", "a", 1, [1, 2]), side("#B", "b", 0, [3, 4]))
    merge_raw_batch(spark, spark.createDataFrame([second, replay], RAW_BATTLE), target)
    assert _files(day) == before
    wh = read_warehouse(spark, target)
    assert wh.battles.count() == 2
    assert {r[0] for r in wh.players.select("player_id").collect()} == {"#A", "#B", "#E"}
    assert wh.deck_cards.where(F.col("card_id") == 8).count() == 1


def test_replayed_batch_after_a_crash_completes_exactly_once(spark, monkeypatch):
    from deckscope.plans.warehouse import raw_path, warehouse_for
    from deckscope.sources.raw_batches import read_raw_batches
    from tests.conftest import data_dir

    d = data_dir("odd")
    raw = read_raw_batches(spark, raw_path(d))
    names = sorted(r[0] for r in raw.select("batch_file").distinct().collect())
    first = F.col("batch_file").isin(names[::2])
    target = scratch_folder(spark, "test-merge-crash")
    M.merge_raw_batch(spark, raw.where(first), target, batch_key="b1")

    real = M._write_days

    def crash(df, tgt, name, mode):
        if name == "battles" and mode == "append":
            raise RuntimeError("simulated crash during the append")
        return real(df, tgt, name, mode)

    monkeypatch.setattr(M, "_write_days", crash)
    with pytest.raises(RuntimeError):
        M.merge_raw_batch(spark, raw.where(~first), target, batch_key="b2")
    monkeypatch.setattr(M, "_write_days", real)
    M.merge_raw_batch(spark, raw.where(~first), target, batch_key="b2")
    M.merge_raw_batch(spark, raw.where(~first), target, batch_key="b2")

    merged, whole = read_warehouse(spark, target), warehouse_for(spark, d)
    for name in ("players", "battles", "decks", "cards", "deck_cards", "participations", "rejects"):
        a, b = merged.public(name), whole.public(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("table", ["players", "cards", "decks", "deck_cards", "participations", "battles"])
def test_a_crash_after_half_of_any_table_write_loses_nothing(spark, monkeypatch, table):
    def late_and_early(batch):
        days = ("20260105", "20260106", "20260107")
        return [battle(100 * batch + i, f"{day}T1{batch}0000.000Z", side("#A", f"name {batch}", 1, [1, 2 + batch]),
                       side(f"#B{i}", "b", 0, [3, 4 + i])) for i, day in enumerate(days)]

    batches = [spark.createDataFrame(late_and_early(k), RAW_BATTLE) for k in (2, 1)]
    target = scratch_folder(spark, "test-merge-crash")
    M.merge_raw_batch(spark, batches[0], target, batch_key="b0")
    writes = {name: getattr(M, name) for name in ("write_table", "write_sides", "_write_days")}

    def half(df, name):
        if name == table:
            return df.where(F.pmod(F.xxhash64(df.columns[0]), F.lit(2)) == 0), True
        return df, False

    def crashing(real, name_of):
        def write(df, *args, **options):
            part, crash = half(df, name_of(args))
            real(part, *args, **options)
            if crash:
                raise RuntimeError("simulated crash")
        return write

    monkeypatch.setattr(M, "write_table", crashing(writes["write_table"], lambda args: args[1]))
    monkeypatch.setattr(M, "write_sides", crashing(writes["write_sides"], lambda args: "participations"))
    monkeypatch.setattr(M, "_write_days", crashing(writes["_write_days"], lambda args: args[1]))
    with pytest.raises(RuntimeError):
        M.merge_raw_batch(spark, batches[1], target, batch_key="b1")
    for name, real in writes.items():
        monkeypatch.setattr(M, name, real)
    M.merge_raw_batch(spark, batches[1], target, batch_key="b1")

    once = scratch_folder(spark, "test-merge-once")
    M.merge_raw_batch(spark, batches[0].union(batches[1]), once)
    merged, whole = read_warehouse(spark, target), read_warehouse(spark, once)
    for name in ("players", "battles", "decks", "cards", "deck_cards", "participations"):
        assert sorted(merged.public(name).collect(), key=repr) == sorted(whole.public(name).collect(), key=repr), name


def test_battles_are_moved_once_on_their_way_into_the_warehouse(spark):
    """Only the staged copy of a later batch lies beside the stored sides, and it holds no battle known before."""
    target = scratch_folder(spark, "test-merge-copies")

    def copies():
        paths = [p for p in _files(target.replace("file:", "")) if "cards" in pq.read_schema(p).names]
        return sum(pq.ParquetFile(p).metadata.num_rows for p in paths)

    first = battle(1, "20260105T100000.000Z", side("#A", "a", 1, [1, 2]), side("#B", "b", 0, [3, 4]))
    second = battle(2, "20260105T110000.000Z", side("#A", "a", 1, [1, 2]), side("#B", "b", 0, [3, 4]))
    merge_raw_batch(spark, spark.createDataFrame([first], RAW_BATTLE), target)
    assert copies() == 2
    merge_raw_batch(spark, spark.createDataFrame([first, second], RAW_BATTLE), target)
    assert read_warehouse(spark, target).participations.count() == 4
    assert copies() == 4 + 2
