"""Clan and card-level reports as plain DuckDB SQL over ``battle_batches``, for the
tests to check the Spark jobs."""

from deckscope.plans.reports_sql import _pct
from deckscope.plans.warehouse_sql import WAREHOUSE_CTES

CLAN_ACTIVITY_SQL = WAREHOUSE_CTES + f"""
, s AS (SELECT battle_time, t.clan.tag AS clan_tag, t.tag AS player_tag, t.crowns > o.crowns AS won FROM loaded
        UNION ALL SELECT battle_time, o.clan.tag, o.tag, o.crowns > t.crowns FROM loaded)
, c AS (SELECT CAST(date_trunc('week', battle_time) AS DATE) AS week_start, clan_tag, count(*) AS games,
               CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
               count(DISTINCT player_tag) AS active_members FROM s WHERE clan_tag IS NOT NULL GROUP BY 1, 2)
SELECT week_start, clan_tag, games, wins, {_pct('wins', 'games')} AS win_pct, active_members FROM c"""

CARD_LEVEL_ADVANTAGE_SQL = WAREHOUSE_CTES + f"""
, l AS (SELECT t.crowns - o.crowns AS lead,
               list_filter(list_transform(t.cards, lambda c: c.level - c.max_level), lambda x: x IS NOT NULL) AS a,
               list_filter(list_transform(o.cards, lambda c: c.level - c.max_level), lambda x: x IS NOT NULL) AS b
        FROM loaded)
, g AS (SELECT list_sum(a) * len(b) - list_sum(b) * len(a) AS num, len(a) * len(b) AS den, lead FROM l
        WHERE len(a) > 0 AND len(b) > 0)
, r AS (SELECT num, den, lead FROM g UNION ALL SELECT -num, den, -lead FROM g)
, c AS (SELECT CAST(sign(num) * ((20 * abs(num) + den) // (2 * den)) AS BIGINT) AS tenths, count(*) AS games,
               CAST(sum(CASE WHEN lead > 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins FROM r GROUP BY 1)
SELECT CAST(tenths AS DOUBLE) / 10 AS level_gap, games, wins, {_pct('wins', 'games')} AS win_pct FROM c"""
