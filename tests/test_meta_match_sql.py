"""Meta and player jobs equal their plain-SQL statements in DuckDB."""

import pytest

from deckscope.plans import meta as M
from deckscope.plans import meta_sql as Q
from deckscope.plans import players as P
from tests.compare import duck, same_rows
from tests.conftest import data_dir

TABLES = ("battle_batches", "card_catalogue")
CASES = [
    ("card_daily_winrate", M.card_daily_winrate_job, Q.CARD_DAILY_WINRATE_SQL),
    ("deck_weekly_meta", M.deck_weekly_meta_job, Q.DECK_WEEKLY_META_SQL),
    ("card_winrate_trend", M.card_winrate_trend_job, Q.CARD_WINRATE_TREND_SQL),
    ("card_arena_matrix", M.card_arena_matrix_job, Q.CARD_ARENA_MATRIX_SQL),
    ("top_cards_per_arena", M.top_cards_per_arena_job, Q.TOP_CARDS_PER_ARENA_SQL),
    ("rarity_winrate", M.rarity_winrate_job, Q.RARITY_WINRATE_SQL),
    ("card_balance_changes", M.card_balance_changes_job, Q.CARD_BALANCE_CHANGES_SQL),
    ("card_pick_rate_by_trophy_band", M.card_pick_rate_by_trophy_band_job, Q.CARD_PICK_RATE_BY_TROPHY_BAND_SQL),
    ("mode_outcomes", M.mode_outcomes_job, Q.MODE_OUTCOMES_SQL),
    ("deck_matchups", M.deck_matchups_job, Q.DECK_MATCHUPS_SQL),
    ("card_counter_matrix", M.card_counter_matrix_job, Q.CARD_COUNTER_MATRIX_SQL),
    ("deck_counter_picks", M.deck_counter_picks_job, Q.DECK_COUNTER_PICKS_SQL),
    ("deck_first_seen", M.deck_first_seen_job, Q.DECK_FIRST_SEEN_SQL),
    ("deck_size_audit", M.deck_size_audit_job, Q.DECK_SIZE_AUDIT_SQL),
    ("deck_elixir_winrate", M.deck_elixir_winrate_job, Q.DECK_ELIXIR_WINRATE_SQL),
    ("catalogue_coverage", M.catalogue_coverage_job, Q.CATALOGUE_COVERAGE_SQL),
    ("player_trophy_history", P.player_trophy_history_job, Q.PLAYER_TROPHY_HISTORY_SQL),
    ("player_win_streaks", P.player_win_streaks_job, Q.PLAYER_WIN_STREAKS_SQL),
    ("trophy_continuity_audit", P.trophy_continuity_audit_job, Q.TROPHY_CONTINUITY_AUDIT_SQL),
    ("player_nick_history", P.player_nick_history_job, Q.PLAYER_NICK_HISTORY_SQL),
    ("player_deck_loyalty", P.player_deck_loyalty_job, Q.PLAYER_DECK_LOYALTY_SQL),
    ("player_progression_rate", P.player_progression_rate_job, Q.PLAYER_PROGRESSION_RATE_SQL),
    ("player_rematch_rate", P.player_rematch_rate_job, Q.PLAYER_REMATCH_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    cols, rows = duck(d, sql, TABLES)
    same_rows(job(spark, d), cols, rows)
