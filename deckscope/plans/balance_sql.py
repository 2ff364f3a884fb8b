"""The balance review as plain DuckDB SQL over ``battle_batches`` and ``api_pages``."""

from deckscope.plans.reports_sql import CARD_PAIR_CTES, _pct_units
from deckscope.plans.warehouse_sql import WAREHOUSE_CTES


def _sides(trophies: str, change: str) -> str:
    """Both first players with the fields that loading needs."""
    return ", ".join(
        f"[{{'tag': {s}[1].tag, 'name': {s}[1].name, 'starting_trophies': {s}[1].{trophies},"
        f" 'trophy_change': {s}[1].{change}, 'crowns': {s}[1].crowns, 'cards': list_transform({s}[1].cards,"
        f" lambda c: {{'id': c.id, 'name': c.name, 'rarity': c.rarity}})}}] AS {s}" for s in ("team", "opponent"))


_SIDE = """[{"tag": "VARCHAR", "name": "VARCHAR", "startingTrophies": "BIGINT", "trophyChange": "BIGINT",
  "crowns": "BIGINT", "cards": [{"id": "BIGINT", "name": "VARCHAR", "rarity": "VARCHAR"}]}]"""
_ARRIVALS = f"""
WITH logs AS (
  SELECT fetched_at, key, page, json_transform(body, '[{{"battleTime": "VARCHAR", "arena": {{"name": "VARCHAR"}},
         "gameMode": {{"name": "VARCHAR"}}, "team": {_SIDE}, "opponent": {_SIDE}}}]') AS j
  FROM api_pages WHERE status = 200 AND kind = 'battlelog' AND json_valid(body) AND json_type(body) = 'ARRAY'
), elements AS (
  SELECT fetched_at, key, page, unnest(j) AS b, generate_subscripts(j, 1) AS position FROM logs
), landed AS (
  SELECT row_number() OVER (ORDER BY fetched_at, key, page, position) AS n, b.battleTime AS battle_time,
         b.team AS team, b.opponent AS opponent, b.arena.name AS arena_name, b.gameMode.name AS game_mode_name FROM elements
), arrivals AS (
  SELECT ingest_seq, batch_file, battle_time, arena_name, game_mode_name, {{'name': arena.name}} AS arena,
         {{'name': game_mode.name}} AS game_mode, {_sides('starting_trophies', 'trophy_change')}
  FROM battle_batches
  UNION ALL BY NAME
  SELECT (SELECT max(ingest_seq) FROM battle_batches) + n AS ingest_seq, 'landed logs' AS batch_file, battle_time,
         arena_name, game_mode_name, {_sides('startingTrophies', 'trophyChange')}
  FROM landed
), raw AS"""

# The usual load, over both kinds of arrivals.
_LOADED = WAREHOUSE_CTES.replace("FROM battle_batches", "FROM arrivals").replace("WITH raw AS", _ARRIVALS, 1)

BALANCE_REVIEW_SQL = _LOADED + CARD_PAIR_CTES + f"""
, total AS (SELECT count(*) AS n FROM facts)
, usage AS (SELECT card_id, {_pct_units('uses', 'n')} AS uu, {_pct_units('wins', 'uses')} AS wu
            FROM card_counts, total WHERE uses >= 10)
, mean AS (SELECT sum(trophies_before) AS s, count(*) AS n FROM facts WHERE trophies_before IS NOT NULL)
, halves AS (SELECT card_id, trophies_before * n < s AS low, count(*) AS uses, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins
             FROM card_facts, mean WHERE trophies_before IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10)
, rates AS (SELECT card_id, low, {_pct_units('wins', 'uses')} AS u FROM halves)
, gaps AS (SELECT a.card_id, a.u AS lo, b.u AS hi FROM rates a JOIN rates b USING (card_id) WHERE a.low AND NOT b.low)
SELECT 'nerf' AS finding, card_id AS card1_id, NULL AS card2_id, CAST(wu AS DOUBLE) / 100 AS value
FROM usage WHERE uu > 2000 AND wu > 5500
UNION ALL SELECT 'buff', card_id, NULL, CAST(wu AS DOUBLE) / 100 FROM usage WHERE uu < 500 AND wu < 4500
UNION ALL SELECT 'combo', c1, c2, bonus FROM rel3 WHERE relation = 'SINERGIA_FORTE'
UNION ALL SELECT CASE WHEN lo > 5500 THEN 'pub_stomper' ELSE 'technical' END, card_id, NULL, CAST(hi - lo AS DOUBLE) / 100
FROM gaps WHERE lo > 5500 AND hi < 4500 OR lo < 4500 AND hi > 5500"""
