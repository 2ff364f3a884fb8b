"""Final results of the streaming jobs as plain DuckDB SQL over the landed
tables: a stream, however split and restarted, must end where these batch
statements are."""

from deckscope.plans.collection_sql import COLLECT_BATTLE_LOGS_SQL
from deckscope.plans.warehouse_sql import TABLE_COUNTS_SQL, WAREHOUSE_CTES

STREAM_DEDUP_BATTLES_SQL = """
SELECT DISTINCT battle_time || '_' || team[1].tag || '_' || opponent[1].tag AS battle_id,
       battle_time AS battle_time_text, team[1].tag AS team_tag, opponent[1].tag AS opponent_tag
FROM battle_batches WHERE battle_time || '_' || team[1].tag || '_' || opponent[1].tag IS NOT NULL"""

STREAM_INGEST_BATTLE_LOGS_SQL = (
    "SELECT battle_id, battle_time_text, team_tag, opponent_tag FROM (" + COLLECT_BATTLE_LOGS_SQL + ")"
)

STREAM_LOAD_WAREHOUSE_SQL = TABLE_COUNTS_SQL

STREAM_CARD_STATS_SQL = WAREHOUSE_CTES + """
SELECT dc.card_id, count(*) AS uses, CAST(sum(CASE WHEN p.is_winner THEN 1 ELSE 0 END) AS BIGINT) AS wins
FROM w_participations p JOIN w_deck_cards dc USING (deck_id) GROUP BY dc.card_id"""

STREAM_DAILY_ACTIVE_PLAYERS_SQL = WAREHOUSE_CTES + """
SELECT CAST(battle_time AS DATE) AS day, count(DISTINCT player_id) AS players, count(DISTINCT battle_id) AS battles
FROM w_participations GROUP BY 1"""

STREAM_HOURLY_BATTLES_SQL = WAREHOUSE_CTES + """
SELECT date_trunc('hour', battle_time) AS window_start, count(*) AS battles,
       count(*) FILTER (WHERE t.crowns = o.crowns) AS draws
FROM loaded GROUP BY 1"""
