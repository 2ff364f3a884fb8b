"""Physical plans: filters and pruning reach the scans, and no report runs
Python code per row."""

import pytest
from pyspark.sql import functions as F

from deckscope.plans import meta, players, reports, warehouse
from deckscope.plans.warehouse import raw_path, warehouse_for
from deckscope.operators.normalize import DAY_PARTS, battle_sides, loaded_battles
from deckscope.operators.validate import checked_battles, valid_battles
from deckscope.sources.raw_batches import read_raw_batches
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_report_prunes_days_and_pushes_time(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    plan = _plan(reports.card_winrate(wh))
    assert "PartitionFilters: [isnotnull(battle_date" in plan
    assert "GreaterThanOrEqual(battle_time" in plan and "LessThanOrEqual(battle_time" in plan
    assert "ReadSchema: struct<deck_id:bigint,is_winner:boolean,battle_time:timestamp_ntz>" in plan


def test_raw_scan_reads_only_needed_side_fields(spark):
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.01")))
    plan = _plan(battle_sides(loaded_battles(valid_battles(checked_battles(raw)))))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "team:array<struct<tag:string" in read
    for skipped in ("support_cards", "clan", "princess_towers_hit_points", "king_tower_hit_points",
                    "elixir_leaked", "deck_selection", "league_number"):
        assert skipped not in read, skipped


@pytest.mark.parametrize("job", [
    reports.card_winrate_job, reports.top_decks_job, reports.card_usage_vs_winrate_job,
    reports.card_winrate_by_arena_job, reports.card_synergy_job, reports.deck_leaderboard_job,
    meta.card_counter_matrix_job, meta.deck_weekly_meta_job, players.player_win_streaks_job,
    warehouse.battle_rejects_job,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_per_group_limits_before_the_shuffle(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    assert "WindowGroupLimit" in _plan(meta.top_cards_per_arena(wh))


def test_loaded_battles_of_a_day_lie_in_few_tasks(spark):
    """So that they can be stored by day without another shuffle."""
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001")))
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        sides = battle_sides(loaded_battles(valid_battles(checked_battles(raw))))
        found = sides.select("battle_date", F.spark_partition_id().alias("task")).groupBy("battle_date").agg(
            F.count_distinct("task").alias("tasks"), F.count("*").alias("n")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(r.n for r in found) > 2 * DAY_PARTS and max(r.tasks for r in found) <= DAY_PARTS
