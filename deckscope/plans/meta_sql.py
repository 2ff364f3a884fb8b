"""Meta and player reports as plain DuckDB SQL over ``battle_batches`` (and
``card_catalogue``), in direct form, for the tests to check the Spark jobs."""

from deckscope.plans.reports_sql import FACTS, _pct, _pct_units
from deckscope.plans.warehouse_sql import WAREHOUSE_CTES

_ALL_CARD_FACTS = """
, all_card_facts AS (SELECT p.*, dc.card_id FROM w_participations p JOIN w_deck_cards dc USING (deck_id))
"""

CARD_DAILY_WINRATE_SQL = WAREHOUSE_CTES + _ALL_CARD_FACTS + f"""
, c AS (SELECT CAST(battle_time AS DATE) AS day, card_id, count(*) AS uses,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM all_card_facts GROUP BY 1, 2)
SELECT day, card_id, uses, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'uses')} AS win_pct FROM c"""

DECK_WEEKLY_META_SQL = WAREHOUSE_CTES + f"""
, w AS (SELECT CAST(date_trunc('week', battle_time) AS DATE) AS week_start, deck_id, count(*) AS games,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM w_participations GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY games DESC, deck_id) AS week_rank,
               sum(games) OVER (PARTITION BY week_start) AS week_games FROM w)
SELECT a.week_start, a.deck_id, a.games, {_pct('a.games', 'a.week_games')} AS usage_pct,
       {_pct('a.wins', 'a.games')} AS win_pct, CAST(a.week_rank AS INTEGER) AS week_rank,
       CAST(b.week_rank AS INTEGER) AS prev_week_rank
FROM r a LEFT JOIN r b ON b.deck_id = a.deck_id AND b.week_start = a.week_start - INTERVAL 7 DAY
WHERE a.week_rank <= 10"""

_ARENA_CARDS = WAREHOUSE_CTES + FACTS + """
, ac AS (SELECT card_id, arena, count(*) AS games, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins,
                sum(trophies_before) AS ts, count(trophies_before) AS tn
         FROM card_facts WHERE arena IS NOT NULL GROUP BY 1, 2)
"""

CARD_ARENA_MATRIX_SQL = _ARENA_CARDS + f"""
SELECT card_id, arena, games, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'games')} AS win_pct,
       CAST(CASE WHEN tn = 0 THEN NULL WHEN ts >= 0 THEN (2 * ts + tn) // (2 * tn)
                 ELSE -((2 * (-ts) + tn) // (2 * tn)) END AS BIGINT) AS avg_trophies,
       CASE WHEN {_pct_units('wins', 'games')} > 5500 THEN 'FORTE'
            WHEN {_pct_units('wins', 'games')} < 4500 THEN 'FRACA' ELSE 'EQUILIBRADA' END AS arena_status
FROM ac WHERE games >= 10"""

TOP_CARDS_PER_ARENA_SQL = _ARENA_CARDS + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY arena ORDER BY games DESC, card_id) AS rank FROM ac)
SELECT arena, CAST(rank AS INTEGER) AS rank, card_id, games AS uses, {_pct('wins', 'games')} AS win_pct
FROM r WHERE rank <= 5"""

RARITY_WINRATE_SQL = WAREHOUSE_CTES + FACTS + f"""
, r AS (SELECT c.rarity, count(DISTINCT f.card_id) AS cards, count(*) AS uses,
               sum(CASE WHEN f.is_winner THEN 1 ELSE 0 END) AS wins
        FROM card_facts f JOIN w_cards c USING (card_id) GROUP BY c.rarity)
SELECT rarity, cards, uses, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'uses')} AS win_pct FROM r"""

MODE_OUTCOMES_SQL = WAREHOUSE_CTES + f"""
, b AS (SELECT battle_id, any_value(game_mode) AS game_mode,
               max(CASE WHEN is_winner THEN 1 ELSE 0 END) AS has_winner FROM w_participations GROUP BY battle_id)
, m AS (SELECT game_mode, count(*) AS battles, sum(1 - has_winner) AS draws FROM b GROUP BY game_mode)
, pl AS (SELECT game_mode, count(DISTINCT player_id) AS players FROM w_participations GROUP BY game_mode)
SELECT m.game_mode, m.battles, CAST(m.draws AS BIGINT) AS draws, {_pct('m.draws', 'm.battles')} AS draw_pct, pl.players
FROM m JOIN pl ON m.game_mode IS NOT DISTINCT FROM pl.game_mode"""

_MATCH = WAREHOUSE_CTES + FACTS + """
, mf AS (SELECT a.*, b.deck_id AS rival_deck, b.is_winner AS rival_won
         FROM facts a JOIN facts b ON a.battle_id = b.battle_id AND a.side <> b.side)
"""

DECK_MATCHUPS_SQL = _MATCH + f"""
, m AS (SELECT deck_id, rival_deck AS rival_deck_id, count(*) AS games,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins,
               sum(CASE WHEN NOT is_winner AND NOT rival_won THEN 1 ELSE 0 END) AS draws FROM mf GROUP BY 1, 2)
SELECT deck_id, rival_deck_id, games, CAST(wins AS BIGINT) AS wins, CAST(draws AS BIGINT) AS draws,
       {_pct('wins', 'games')} AS win_pct FROM m WHERE games >= 5"""

CARD_COUNTER_MATRIX_SQL = _MATCH + f"""
, cm AS (SELECT x.card_id, y.card_id AS rival_card_id, count(*) AS games,
                sum(CASE WHEN mf.is_winner THEN 1 ELSE 0 END) AS wins
         FROM mf JOIN w_deck_cards x ON x.deck_id = mf.deck_id JOIN w_deck_cards y ON y.deck_id = mf.rival_deck
         GROUP BY 1, 2)
SELECT card_id, rival_card_id, games, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'games')} AS win_pct
FROM cm WHERE games >= 50"""

DECK_FIRST_SEEN_SQL = WAREHOUSE_CTES + """
SELECT deck_id, min(battle_time) AS first_battle_time,
       arg_min(player_id, (battle_time, battle_id, player_id)) AS first_player_id,
       count(*) AS games, count(DISTINCT player_id) AS players
FROM w_participations GROUP BY deck_id"""

DECK_SIZE_AUDIT_SQL = WAREHOUSE_CTES + """
, n AS (SELECT d.deck_id, d.deck_hash, CAST(count(dc.card_id) AS INTEGER) AS distinct_cards
        FROM w_decks d LEFT JOIN w_deck_cards dc USING (deck_id) GROUP BY 1, 2)
SELECT n.deck_id, n.deck_hash, n.distinct_cards, (SELECT count(*) FROM w_participations p WHERE p.deck_id = n.deck_id) AS games
FROM n WHERE distinct_cards <> 8"""

DECK_ELIXIR_WINRATE_SQL = WAREHOUSE_CTES + FACTS + f"""
, e AS (SELECT dc.deck_id, sum(k.elixir_cost) AS s, count(*) AS n
        FROM w_deck_cards dc JOIN card_catalogue k ON k.id = dc.card_id WHERE k.elixir_cost IS NOT NULL GROUP BY 1)
, ev AS (SELECT deck_id, CAST((20 * s + n) // (2 * n) AS DOUBLE) / 10 AS avg_elixir FROM e)
, g AS (SELECT ev.avg_elixir, count(DISTINCT ev.deck_id) AS decks, count(f.deck_id) AS games,
               sum(CASE WHEN f.is_winner THEN 1 ELSE 0 END) AS wins
        FROM ev LEFT JOIN facts f USING (deck_id) GROUP BY 1)
SELECT avg_elixir, decks, games, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'games')} AS win_pct FROM g WHERE games > 0"""

CATALOGUE_COVERAGE_SQL = WAREHOUSE_CTES + """
SELECT COALESCE(CAST(c.card_id AS BIGINT), k.id) AS card_id,
       CASE WHEN k.id IS NULL THEN 'missing_from_catalogue' WHEN c.card_id IS NULL THEN 'never_played'
            ELSE 'name_differs' END AS status,
       c.name AS battle_name, k.name AS catalogue_name
FROM w_cards c FULL OUTER JOIN card_catalogue k ON k.id = c.card_id
WHERE k.id IS NULL OR c.card_id IS NULL OR c.name IS DISTINCT FROM k.name"""

PLAYER_TROPHY_HISTORY_SQL = WAREHOUSE_CTES + """
SELECT player_id, CAST(battle_time AS DATE) AS day, count(*) AS games, avg(trophies_after) AS avg_trophies,
       max(trophies_after) AS max_trophies FROM w_participations GROUP BY 1, 2"""

PLAYER_WIN_STREAKS_SQL = WAREHOUSE_CTES + """
, o AS (SELECT player_id, is_winner,
               sum(CASE WHEN is_winner THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY battle_time, battle_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks FROM w_participations)
, s AS (SELECT player_id, breaks, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS run, count(*) AS n FROM o GROUP BY 1, 2)
SELECT player_id, CAST(sum(n) AS BIGINT) AS games, CAST(sum(run) AS BIGINT) AS wins, CAST(max(run) AS INTEGER) AS max_win_streak
FROM s GROUP BY player_id"""

TROPHY_CONTINUITY_AUDIT_SQL = WAREHOUSE_CTES + """
, o AS (SELECT player_id, battle_id, trophies_before,
               lag(battle_id) OVER w AS prev_battle_id, lag(trophies_after) OVER w AS expected
        FROM w_participations WINDOW w AS (PARTITION BY player_id ORDER BY battle_time, battle_id))
SELECT player_id, battle_id, prev_battle_id, expected, trophies_before AS actual,
       CAST(trophies_before - expected AS INTEGER) AS gap
FROM o WHERE expected IS NOT NULL AND trophies_before IS NOT NULL AND expected <> trophies_before"""

PLAYER_NICK_HISTORY_SQL = WAREHOUSE_CTES + """
SELECT player_id, count(DISTINCT player_name) AS distinct_nicks,
       arg_min(player_name, (battle_time, ingest_seq, side)) AS first_nick,
       arg_max(player_name, (battle_time, ingest_seq, side)) AS latest_nick
FROM w_participations WHERE player_name IS NOT NULL GROUP BY player_id HAVING count(DISTINCT player_name) >= 2"""

PLAYER_DECK_LOYALTY_SQL = WAREHOUSE_CTES + f"""
, d AS (SELECT player_id, deck_id, count(*) AS n FROM w_participations GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, deck_id) AS rk,
               sum(n) OVER (PARTITION BY player_id) AS games,
               count(*) OVER (PARTITION BY player_id) AS distinct_decks FROM d)
SELECT player_id, CAST(games AS BIGINT) AS games, distinct_decks, deck_id AS top_deck_id,
       {_pct('n', 'games')} AS top_deck_share FROM r WHERE rk = 1"""

CARD_WINRATE_TREND_SQL = WAREHOUSE_CTES + _ALL_CARD_FACTS + f"""
, w AS (SELECT CAST(date_trunc('week', battle_time) AS DATE) AS week_start, card_id, count(*) AS uses,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM all_card_facts GROUP BY 1, 2)
, u AS (SELECT *, {_pct_units('wins', 'uses')} AS u FROM w)
SELECT a.week_start, a.card_id, a.uses, CAST(a.wins AS BIGINT) AS wins, CAST(a.u AS DOUBLE) / 100 AS win_pct,
       CAST(b.u AS DOUBLE) / 100 AS prev_win_pct, CAST(a.u - b.u AS DOUBLE) / 100 AS change_pct
FROM u a LEFT JOIN u b ON b.card_id = a.card_id AND b.week_start = a.week_start - INTERVAL 7 DAY"""

PLAYER_PROGRESSION_RATE_SQL = WAREHOUSE_CTES + """
, g AS (SELECT player_id, CAST(date_trunc('week', battle_time) AS DATE) AS week_start,
               trophies_after - trophies_before AS gain FROM w_participations)
, a AS (SELECT player_id, week_start, count(*) AS battles, count(gain) AS rated_battles,
               CAST(sum(gain) AS BIGINT) AS trophies_gained FROM g GROUP BY 1, 2)
SELECT player_id, week_start, battles, rated_battles, trophies_gained,
       CAST(CASE WHEN rated_battles = 0 THEN NULL
                 WHEN trophies_gained >= 0 THEN (200 * trophies_gained + rated_battles) // (2 * rated_battles)
                 ELSE -((200 * (-trophies_gained) + rated_battles) // (2 * rated_battles)) END AS DOUBLE) / 100
         AS gain_per_battle
FROM a"""

CARD_PICK_RATE_BY_TROPHY_BAND_SQL = WAREHOUSE_CTES + FACTS + f"""
, b AS (SELECT f.*, CAST(floor(trophies_before / 1000) * 1000 AS INTEGER) AS band_start FROM card_facts f)
, t AS (SELECT CAST(floor(trophies_before / 1000) * 1000 AS INTEGER) AS band_start, count(*) AS band_games
        FROM facts GROUP BY 1)
, c AS (SELECT band_start, card_id, count(*) AS uses, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins
        FROM b GROUP BY 1, 2)
SELECT c.band_start, c.card_id, c.uses, t.band_games, {_pct('c.uses', 't.band_games')} AS pick_pct,
       {_pct('c.wins', 'c.uses')} AS win_pct
FROM c JOIN t ON c.band_start IS NOT DISTINCT FROM t.band_start"""

CARD_BALANCE_CHANGES_SQL = WAREHOUSE_CTES + _ALL_CARD_FACTS + f"""
, c AS (SELECT card_id, battle_time >= TIMESTAMP '2026-04-15 00:00:00' AS after, count(*) AS uses,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM all_card_facts GROUP BY 1, 2)
, u AS (SELECT *, {_pct_units('wins', 'uses')} AS u FROM c)
, b AS (SELECT * FROM u WHERE NOT after), a AS (SELECT * FROM u WHERE after)
SELECT COALESCE(b.card_id, a.card_id) AS card_id, COALESCE(b.uses, 0) AS uses_before,
       CAST(b.u AS DOUBLE) / 100 AS win_pct_before, COALESCE(a.uses, 0) AS uses_after,
       CAST(a.u AS DOUBLE) / 100 AS win_pct_after, CAST(a.u - b.u AS DOUBLE) / 100 AS shift_pct
FROM b FULL OUTER JOIN a ON a.card_id = b.card_id"""

DECK_COUNTER_PICKS_SQL = _MATCH + f"""
, m AS (SELECT deck_id, rival_deck AS rival_deck_id, count(*) AS games,
               sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM mf GROUP BY 1, 2)
, s AS (SELECT rival_deck_id AS target, deck_id AS counter_deck_id, games, {_pct_units('wins', 'games')} AS u
        FROM m WHERE games >= 5 AND deck_id <> rival_deck_id)
, r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY u DESC, games DESC, counter_deck_id) AS rank FROM s)
SELECT target AS deck_id, CAST(rank AS INTEGER) AS rank, counter_deck_id, games,
       CAST(u AS DOUBLE) / 100 AS counter_win_pct FROM r WHERE rank <= 3"""

PLAYER_REMATCH_RATE_SQL = WAREHOUSE_CTES + f"""
, m AS (SELECT player_id, CAST(date_trunc('week', battle_time) AS DATE) AS week_start, rival_id, count(*) AS n
        FROM w_participations GROUP BY 1, 2, 3)
, a AS (SELECT player_id, week_start, CAST(sum(n) AS BIGINT) AS battles, CAST(sum(n - 1) AS BIGINT) AS rematches
        FROM m GROUP BY 1, 2)
SELECT player_id, week_start, battles, rematches, {_pct('rematches', 'battles')} AS rematch_pct FROM a"""
