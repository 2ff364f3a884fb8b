"""The final player profile table as plain DuckDB SQL over ``battle_batches``."""

from deckscope.plans.warehouse_sql import WAREHOUSE_CTES

PLAYER_PROFILES_SQL = WAREHOUSE_CTES + """
SELECT player_id, count(*) AS battles, max(battle_time) AS last_battle_time,
       arg_max(player_name, (battle_time, ingest_seq, -side)) AS latest_nick,
       arg_max(trophies_after, (battle_time, ingest_seq, -side)) FILTER (WHERE trophies_after IS NOT NULL)
         AS latest_trophies
FROM w_participations GROUP BY player_id"""
