"""Streams end where the batch statements are, across stops, restarts,
replays and any arrival order."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from deckscope.plans.warehouse import scratch_folder, warehouse_for
from deckscope.sources.raw_batches import RAW_BATTLE
from deckscope.sources.warehouse_store import TABLES, read_warehouse
from deckscope.streaming import aggregates as A
from deckscope.streaming import jobs as J
from deckscope.streaming import streaming_sql as Q
from deckscope.streaming.dedup import ID_COLUMNS, append_unseen, emitted_ids
from deckscope.streaming.sources import parquet_stream
from tests.compare import duck, same_rows
from tests.conftest import data_dir


def _split_raw(folder: str, groups: int = 6):
    """Write the raw table as one file per group of batch files, newest batch
    files first, and return the file paths in arrival order."""
    table = pq.read_table(os.path.join(data_dir(folder), "battle_batches.parquet"))
    names = sorted(set(table.column("batch_file").to_pylist()), reverse=True)
    out = tempfile.mkdtemp(prefix="raw-split-")
    paths = []
    for i in range(groups):
        part = names[i::groups]
        path = os.path.join(out, f"part{i:02d}.parquet")
        pq.write_table(table.filter(pc.is_in(table.column("batch_file"), value_set=pa.array(part))), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return out, paths


def _land(paths, upto, dest):
    """Move the first ``upto`` files into the landing folder ``dest``."""
    os.makedirs(dest, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(dest, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def odd_split():
    return _split_raw("odd")


def _run_twice(spark, split, start, **kw):
    """Stream half the files, stop, land the rest, restart from the checkpoint."""
    src, paths = split
    landing = tempfile.mkdtemp(prefix="landing-")
    root = scratch_folder(spark, "test-stream")
    schema = spark.read.parquet(paths[0]).schema
    _land(paths, len(paths) // 2, landing)
    start(spark, parquet_stream(spark, landing, schema, max_files_per_trigger=1), root, **kw)
    _land(paths, len(paths), landing)
    start(spark, parquet_stream(spark, landing, schema, max_files_per_trigger=2), root, **kw)
    return root


def test_dedup_survives_restart(spark, odd_split):
    root = _run_twice(spark, odd_split, lambda s, st, r: J.dedup_battles_to(s, st, f"{r}/out", f"{r}/ck"))
    out = spark.read.parquet(f"{root}/out")
    cols, rows = duck(data_dir("odd"), Q.STREAM_DEDUP_BATTLES_SQL)
    same_rows(out, cols, rows)


def test_forgotten_ids_are_found_in_the_sink(spark, odd_split):
    """The state lets go of every id after its micro-batch, yet each copy that comes later is dropped."""
    src, paths = odd_split
    landing = tempfile.mkdtemp(prefix="landing-twice-")
    root = scratch_folder(spark, "test-stream-late")
    for turn in range(2):
        for i, path in enumerate(paths):
            os.link(path, os.path.join(landing, f"{turn}-{i}.parquet"))
        query = J.dedup_battles_to(spark, parquet_stream(spark, landing, RAW_BATTLE, 2), f"{root}/out", f"{root}/ck",
                                   memory="0 seconds")
    held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    out = emitted_ids(spark, f"{root}/out")
    assert held < out.count() / 2
    cols, rows = duck(data_dir("odd"), Q.STREAM_DEDUP_BATTLES_SQL)
    same_rows(out, cols, rows)


def test_a_backlog_of_small_files_takes_one_step(spark, odd_split):
    src, paths = odd_split
    data = tempfile.mkdtemp(prefix="backlog-")
    _land(paths, len(paths), os.path.join(data, "battle_batches.parquet"))
    root = scratch_folder(spark, "test-stream-backlog")
    steps = []
    J._raw_stream(spark, data).writeStream.foreachBatch(lambda batch, i: steps.append(batch.count())).trigger(
        availableNow=True).option("checkpointLocation", f"{root}/count").start().awaitTermination()
    assert len(steps) == 1
    J.dedup_battles_to(spark, J._raw_stream(spark, data), f"{root}/out", f"{root}/ck")
    days = spark.read.parquet(f"{root}/out").select("battle_date", "_metadata.file_path").distinct().groupBy("battle_date").count()
    assert {r["count"] for r in days.collect()} == {1}


def test_replayed_batch_adds_only_what_is_missing(spark):
    sink = scratch_folder(spark, "test-stream-replay") + "/out"
    # Made-up ids; the last two have times that can't be read.
    ids = [(f"{t}_A_B", t, "A", "B") for t in
           ("20260401T120000.000Z", "20260401T130000.000Z", "2026-05-01T00:00:00Z", "soon", "later")]
    battles = spark.createDataFrame(ids, ", ".join(f"{name} string" for name in ID_COLUMNS))
    assert emitted_ids(spark, sink).count() == 0
    append_unseen(battles.limit(0), sink)
    append_unseen(battles.where("battle_time_text in ('20260401T130000.000Z', 'soon')"), sink)
    append_unseen(battles, sink)
    append_unseen(battles, sink)
    assert sorted(map(tuple, emitted_ids(spark, sink).collect())) == sorted(ids)


def test_warehouse_stream_equals_batch_load(spark, odd_split):
    root = _run_twice(spark, odd_split, lambda s, st, r: J.load_warehouse_stream(s, st, f"{r}/wh", f"{r}/ck"))
    streamed = read_warehouse(spark, f"{root}/wh")
    batch = warehouse_for(spark, data_dir("odd"))
    for name in (*TABLES, "rejects"):
        a, b = streamed.public(name), batch.public(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_stream_aggregates_equal_batch(spark, odd_split):
    root = _run_twice(spark, odd_split, lambda s, st, r: J.maintain_aggregates(s, st, r, f"{r}/ck"))
    d = data_dir("odd")
    for read, sql in [
        (A.read_card_stats, Q.STREAM_CARD_STATS_SQL),
        (A.read_daily_players, Q.STREAM_DAILY_ACTIVE_PLAYERS_SQL),
        (A.read_hourly_battles, Q.STREAM_HOURLY_BATTLES_SQL),
    ]:
        cols, rows = duck(d, sql)
        same_rows(read(spark, root), cols, rows)


@pytest.mark.parametrize("which,read,sql", [
    ("daily_players", A.read_daily_players, Q.STREAM_DAILY_ACTIVE_PLAYERS_SQL),
    ("hourly", A.read_hourly_battles, Q.STREAM_HOURLY_BATTLES_SQL),
])
def test_counting_streams_keep_no_decks(spark, odd_split, which, read, sql):
    root = _run_twice(spark, odd_split, lambda s, st, r: J.maintain_aggregates(s, st, r, f"{r}/ck", which=(which,)))
    kept = read_warehouse(spark, f"{root}/state").participations
    assert kept.count() > 0
    assert kept.where("cards is not null or card_ids is not null or player_name is not null").count() == 0
    cols, rows = duck(data_dir("odd"), sql)
    same_rows(read(spark, root), cols, rows)


def test_hour_counts_keep_one_narrow_row_for_each_battle(spark, odd_split):
    root = _run_twice(spark, odd_split, lambda s, st, r: J.count_hours(s, st, r, f"{r}/ck"))
    cols, rows = duck(data_dir("odd"), Q.STREAM_HOURLY_BATTLES_SQL)
    same_rows(A.read_hourly_battles(spark, root), cols, rows)
    kept = spark.read.parquet(f"{root}/outcomes")
    assert set(kept.columns) == {"battle_id", "ingest_seq", "draw", "window_start", "batch", "day"}
    assert kept.groupBy("batch", "battle_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize(
    "name,job,sql,tables",
    [
        ("stream_dedup_battles", J.stream_dedup_battles_job, Q.STREAM_DEDUP_BATTLES_SQL, ("battle_batches",)),
        ("stream_ingest_battle_logs", J.stream_ingest_battle_logs_job, Q.STREAM_INGEST_BATTLE_LOGS_SQL, ("api_pages",)),
        ("stream_load_warehouse", J.stream_load_warehouse_job, Q.STREAM_LOAD_WAREHOUSE_SQL, ("battle_batches",)),
        ("stream_card_stats", J.stream_card_stats_job, Q.STREAM_CARD_STATS_SQL, ("battle_batches",)),
        ("stream_daily_active_players", J.stream_daily_active_players_job, Q.STREAM_DAILY_ACTIVE_PLAYERS_SQL,
         ("battle_batches",)),
        ("stream_hourly_battles", J.stream_hourly_battles_job, Q.STREAM_HOURLY_BATTLES_SQL, ("battle_batches",)),
    ],
)
def test_stream_jobs_match_sql(spark, name, job, sql, tables):
    d = data_dir("sf0.01")
    cols, rows = duck(d, sql, tables)
    same_rows(job(spark, d), cols, rows)


def test_collector_stream_survives_restart(spark):
    table = pq.read_table(os.path.join(data_dir("odd"), "api_pages.parquet"))
    out = tempfile.mkdtemp(prefix="pages-split-")
    paths = []
    n = table.num_rows
    for i, start in enumerate(range(0, n, max(1, n // 4))):
        path = os.path.join(out, f"pages{i:02d}.parquet")
        pq.write_table(table.slice(start, max(1, n // 4)), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    landing = tempfile.mkdtemp(prefix="landing-pages-")
    root = scratch_folder(spark, "test-stream-pages")
    schema = spark.read.parquet(paths[0]).schema
    _land(paths, 2, landing)
    J.ingest_battle_logs_to(spark, parquet_stream(spark, landing, schema, 1), f"{root}/out", f"{root}/ck")
    _land(paths, len(paths), landing)
    J.ingest_battle_logs_to(spark, parquet_stream(spark, landing, schema, 1), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").select(*ID_COLUMNS)
    cols, rows = duck(data_dir("odd"), Q.STREAM_INGEST_BATTLE_LOGS_SQL, ("api_pages",))
    same_rows(got, cols, rows)
