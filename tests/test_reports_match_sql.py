"""Each report equals its plain-SQL statement in DuckDB over the same raw tables."""

import pytest

from deckscope.plans import reports as R
from deckscope.plans import reports_sql as Q
from deckscope.plans import warehouse_sql as WQ
from deckscope.plans import warehouse as W
from tests.compare import duck, same_rows
from tests.conftest import data_dir

CASES = [
    ("warehouse_players", W.warehouse_players_job, WQ.WAREHOUSE_PLAYERS_SQL, False),
    ("warehouse_battles", W.warehouse_battles_job, WQ.WAREHOUSE_BATTLES_SQL, False),
    ("warehouse_decks", W.warehouse_decks_job, WQ.WAREHOUSE_DECKS_SQL, False),
    ("warehouse_cards", W.warehouse_cards_job, WQ.WAREHOUSE_CARDS_SQL, False),
    ("warehouse_deck_cards", W.warehouse_deck_cards_job, WQ.WAREHOUSE_DECK_CARDS_SQL, False),
    ("warehouse_participations", W.warehouse_participations_job, WQ.WAREHOUSE_PARTICIPATIONS_SQL, False),
    ("battle_rejects", W.battle_rejects_job, WQ.REJECTS_SQL, False),
    ("deck_stats", R.deck_stats_job, Q.DECK_STATS_SQL, False),
    ("card_stats", R.card_stats_job, Q.CARD_STATS_SQL, False),
    ("deck_card_lists", R.deck_card_lists_job, Q.DECK_CARD_LISTS_SQL, False),
    ("deck_card_pairs", R.deck_card_pairs_job, Q.DECK_CARD_PAIRS_SQL, False),
    ("decks_with_combo", R.decks_with_combo_job, Q.DECKS_WITH_COMBO_SQL, False),
    ("card_winrate", R.card_winrate_job, Q.CARD_WINRATE_SQL, False),
    ("named_card_winrate", R.named_card_winrate_job, Q.NAMED_CARD_WINRATE_SQL, False),
    ("top_decks", R.top_decks_job, Q.TOP_DECKS_SQL, True),
    ("combo_losses", R.combo_losses_job, Q.COMBO_LOSSES_SQL, False),
    ("card_usage_vs_winrate", R.card_usage_vs_winrate_job, Q.CARD_USAGE_VS_WINRATE_SQL, True),
    ("card_winrate_by_arena", R.card_winrate_by_arena_job, Q.CARD_WINRATE_BY_ARENA_SQL, True),
    ("card_pair_relations", R.card_pair_relations_job, Q.CARD_PAIR_RELATIONS_SQL, False),
    ("card_synergy", R.card_synergy_job, Q.CARD_SYNERGY_SQL, True),
    ("deck_leaderboard", R.deck_leaderboard_job, Q.DECK_LEADERBOARD_SQL, True),
    ("player_daily_trophies", R.player_daily_trophies_job, Q.PLAYER_DAILY_TROPHIES_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, ordered):
    d = data_dir(folder)
    cols, rows = duck(d, sql)
    same_rows(job(spark, d), cols, rows, ordered=ordered)


def test_reports_ignore_the_session_time_zone(spark):
    d = data_dir("sf0.01")
    before = R.card_winrate_job(spark, d).collect()
    days = R.player_daily_trophies_job(spark, d).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert R.card_winrate_job(spark, d).collect() == before
        assert R.player_daily_trophies_job(spark, d).collect() == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
