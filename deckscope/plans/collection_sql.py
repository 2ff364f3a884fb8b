"""Collection jobs as plain DuckDB SQL over ``api_pages`` and ``member_tags``,
for the tests to check the Spark jobs."""

_ITEMS = """
WITH ok AS (SELECT * FROM api_pages WHERE status = 200),
env AS (
  SELECT kind, key, page, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_transform(body, '{"items": [{"id": "VARCHAR", "tag": "VARCHAR", "name": "VARCHAR",
                    "eloRating": "BIGINT", "clan": {"tag": "VARCHAR"}}]}') END AS j
  FROM ok),
items AS (
  SELECT kind, key, page, fetched_at, unnest(j.items) AS item, generate_subscripts(j.items, 1) - 1 AS position
  FROM env WHERE j.items IS NOT NULL)
"""

FAILED_RESPONSES_SQL = """
SELECT kind, key, page, status, fetched_at FROM api_pages WHERE status IS NULL OR status <> 200"""

API_PAGE_ITEMS_SQL = _ITEMS + """
SELECT kind, key, page, fetched_at, CAST(position AS INTEGER) AS position,
       CASE WHEN kind IN ('seasons', 'cards') THEN item.id ELSE item.tag END AS item_id
FROM items WHERE kind IN ('seasons', 'rankings', 'clan_members', 'cards')"""

SEED_SEASONS_SQL = _ITEMS + """
, f AS (SELECT item.id AS season_id, min((fetched_at, page, position)) AS o
        FROM items WHERE kind = 'seasons' AND item.id IS NOT NULL AND item.id <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY o DESC) AS INTEGER) AS position, season_id FROM f"""

_TOP = """
, rk AS (SELECT key, page, arg_min(body, fetched_at) AS body FROM api_pages
         WHERE status = 200 AND kind = 'rankings' GROUP BY 1, 2)
, rj AS (SELECT key, page, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_transform(body, '{"items": [{"tag": "VARCHAR", "name": "VARCHAR",
                    "eloRating": "BIGINT", "clan": {"tag": "VARCHAR"}}]}') END AS j FROM rk)
, ri AS (SELECT key, page, unnest(j.items) AS item, generate_subscripts(j.items, 1) AS pos FROM rj WHERE j.items IS NOT NULL)
, top AS (SELECT key AS ranking_key, CAST(row_number() OVER (PARTITION BY key ORDER BY page, pos) AS INTEGER) AS position,
                 item.tag AS tag, item.name AS name, item.eloRating AS elo_rating, item.clan.tag AS clan_tag FROM ri
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY page, pos) <= 5000)
"""

SEED_TOP_PLAYERS_SQL = _ITEMS + _TOP + "SELECT * FROM top"

RANKED_CLAN_SUMMARY_SQL = _ITEMS + _TOP + """
SELECT ranking_key, clan_tag, count(*) AS ranked_players, CAST(min(position) AS INTEGER) AS best_position,
       avg(elo_rating) AS avg_elo FROM top WHERE clan_tag IS NOT NULL GROUP BY 1, 2"""

SEED_CLAN_MEMBERS_SQL = _ITEMS + _TOP + """
, clans AS (SELECT DISTINCT replace(clan_tag, '#', '') AS clan FROM top WHERE clan_tag IS NOT NULL)
, ro AS (SELECT replace(key, '#', '') AS clan, key, arg_min(body, fetched_at) AS body FROM api_pages
         WHERE status = 200 AND kind = 'clan_members' GROUP BY 1, 2)
, ro1 AS (SELECT * FROM ro QUALIFY row_number() OVER (PARTITION BY clan ORDER BY key) = 1)
, mj AS (SELECT clan, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_transform(body, '{"items": [{"tag": "VARCHAR"}]}') END AS j FROM ro1
         WHERE clan IN (SELECT clan FROM clans))
, m AS (SELECT clan, unnest(j.items).tag AS player_tag FROM mj WHERE j.items IS NOT NULL)
, m2 AS (SELECT * FROM m WHERE player_tag IS NOT NULL)
, fc AS (SELECT player_tag, min(clan) AS clan FROM m2 GROUP BY 1)
, pc AS (SELECT c.clan, (SELECT count(*) FROM fc WHERE fc.clan = c.clan) AS new FROM (SELECT DISTINCT clan FROM m2) c)
, cum AS (SELECT clan, new, sum(new) OVER (ORDER BY clan ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM pc)
SELECT DISTINCT player_tag FROM m2 WHERE clan IN (SELECT clan FROM cum WHERE c - new < 50000)"""

BATTLELOG_WORK_LIST_SQL = """
SELECT player_tag AS tag, replace(player_tag, '#', '') AS bare_tag,
       'players/%23' || replace(player_tag, '#', '') || '/battlelog' AS path FROM member_tags"""

_LOGS = """
WITH lj AS (
  SELECT key, page, fetched_at, json_transform(body,
         '[{"battleTime": "VARCHAR", "team": [{"tag": "VARCHAR"}], "opponent": [{"tag": "VARCHAR"}]}]') AS j
  FROM api_pages WHERE status = 200 AND kind = 'battlelog' AND json_valid(body) AND json_type(body) = 'ARRAY')
, lb AS (SELECT key, page, fetched_at, unnest(j) AS b FROM lj)
, ids AS (SELECT key, page, fetched_at, b.battleTime AS t, b.team[1].tag AS tt, b.opponent[1].tag AS ot,
                 b.battleTime || '_' || b.team[1].tag || '_' || b.opponent[1].tag AS battle_id FROM lb)
"""

COLLECT_BATTLE_LOGS_SQL = _LOGS + """
SELECT battle_id, any_value(t) AS battle_time_text, any_value(tt) AS team_tag, any_value(ot) AS opponent_tag,
       min(fetched_at) AS first_fetched_at, arg_min(key, (fetched_at, key)) AS source_key
FROM ids WHERE battle_id IS NOT NULL GROUP BY battle_id"""

CAP_BATTLES_BY_PLAYER_SQL = _LOGS + """
, pg AS (SELECT DISTINCT fetched_at, key, page FROM api_pages WHERE status = 200 AND kind = 'battlelog')
, fp AS (SELECT battle_id, min({'fetched_at': fetched_at, 'key': key, 'page': page}) AS p FROM ids WHERE battle_id IS NOT NULL GROUP BY 1)
, np AS (SELECT p.fetched_at AS fetched_at, p.key AS key, p.page AS page, count(*) AS n FROM fp GROUP BY 1, 2, 3)
, w AS (SELECT pg.*, COALESCE(np.n, 0) AS new_ids FROM pg LEFT JOIN np USING (fetched_at, key, page))
, c AS (SELECT *, sum(new_ids) OVER (ORDER BY fetched_at, key, page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM w)
SELECT key, fetched_at, page, CAST(new_ids AS BIGINT) AS new_ids, CAST(cum AS BIGINT) AS cumulative_ids
FROM c WHERE cum - new_ids < 1000000"""

FAILED_CLAN_ROSTERS_SQL = _ITEMS + _TOP + """
SELECT DISTINCT replace(clan_tag, '#', '') AS clan FROM top WHERE clan_tag IS NOT NULL
  AND replace(clan_tag, '#', '') NOT IN (
    SELECT replace(key, '#', '') FROM api_pages WHERE status = 200 AND kind = 'clan_members')"""

BATTLELOG_REFETCH_PLAN_SQL = _LOGS + r"""
, tm AS (SELECT DISTINCT replace(key, '#', '') AS player, fetched_at, page, key, battle_id,
                CASE WHEN regexp_full_match(t, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z') THEN try_strptime(t, '%Y%m%dT%H%M%S.%gZ')
                     WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                     THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END AS time FROM ids WHERE battle_id IS NOT NULL)
, lg AS (SELECT player, fetched_at, page, key, list(battle_id) AS b, date_trunc('second', max(time)) AS newest,
                date_trunc('second', min(time)) AS oldest FROM tm WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4)
, o AS (SELECT *, lag(b) OVER w AS prev, row_number() OVER (PARTITION BY player ORDER BY fetched_at DESC, page DESC, key DESC) AS back
        FROM lg WINDOW w AS (PARTITION BY player ORDER BY fetched_at, page, key))
, g AS (SELECT player, count(*) FILTER (prev IS NOT NULL AND NOT list_has_any(b, prev)) AS gaps FROM o GROUP BY 1)
SELECT '#' || player AS player_tag, len(b) AS battles, newest AS newest_battle,
       CASE WHEN len(b) > 1 THEN newest + to_seconds(25 * date_diff('second', oldest, newest) // (len(b) - 1)) END AS due_at, gaps
FROM o JOIN g USING (player) WHERE back = 1"""
