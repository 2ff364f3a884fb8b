"""Raw-batch audits and warehouse checks as plain DuckDB SQL over
``battle_batches``, for the tests to check the Spark jobs."""

from deckscope.plans.warehouse_sql import WAREHOUSE_CTES

INGEST_SUMMARY_SQL = WAREHOUSE_CTES + """
, firsts AS (SELECT battle_id, arg_min(batch_file, ingest_seq) AS batch_file FROM checked WHERE reason IS NULL GROUP BY 1)
, l AS (SELECT batch_file, count(*) AS loaded FROM firsts GROUP BY 1)
, r AS (SELECT batch_file, count(*) AS read, sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS rejected
        FROM checked GROUP BY 1)
SELECT r.batch_file, r.read, COALESCE(l.loaded, 0) AS loaded,
       CAST(r.read - r.rejected - COALESCE(l.loaded, 0) AS BIGINT) AS duplicate, CAST(r.rejected AS BIGINT) AS rejected
FROM r LEFT JOIN l USING (batch_file)"""

RAW_FIELD_FORMS_SQL = r"""
WITH f AS (
  SELECT batch_file,
    CASE WHEN arena_name IS NOT NULL AND arena_name <> '' THEN 'flat' WHEN arena.name IS NOT NULL THEN 'struct' ELSE 'none' END AS a,
    CASE WHEN game_mode_name IS NOT NULL AND game_mode_name <> '' THEN 'flat' WHEN game_mode.name IS NOT NULL THEN 'struct' ELSE 'none' END AS m,
    CASE WHEN regexp_full_match(battle_time, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z')
              AND try_strptime(battle_time, '%Y%m%dT%H%M%S.%gZ') IS NOT NULL THEN 'compact'
         WHEN regexp_full_match(battle_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              AND try_strptime(battle_time, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'extended'
         ELSE 'bad' END AS t
  FROM battle_batches)
SELECT batch_file, count(*) AS rows,
  count(*) FILTER (WHERE a = 'flat') AS flat_arena, count(*) FILTER (WHERE a = 'struct') AS struct_arena,
  count(*) FILTER (WHERE a = 'none') AS no_arena,
  count(*) FILTER (WHERE m = 'flat') AS flat_mode, count(*) FILTER (WHERE m = 'struct') AS struct_mode,
  count(*) FILTER (WHERE m = 'none') AS no_mode,
  count(*) FILTER (WHERE t = 'compact') AS compact_time, count(*) FILTER (WHERE t = 'extended') AS extended_time,
  count(*) FILTER (WHERE t = 'bad') AS bad_time
FROM f GROUP BY batch_file"""

CANONICAL_BATTLE_IDS_SQL = WAREHOUSE_CTES + """
SELECT time_text || '_' || least(t.tag, o.tag) || '_' || greatest(t.tag, o.tag) AS canonical_id,
       count(*) AS copies, min(battle_time) AS battle_time
FROM loaded GROUP BY 1"""

CHECK_UNIQUE_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'players_pk' AS "constraint",
       (SELECT count(*) FROM w_players WHERE player_id IS NULL)
     + (SELECT count(*) FROM (SELECT player_id FROM w_players WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'battles_pk', (SELECT count(*) FROM (SELECT battle_id FROM w_battles GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'decks_pk', (SELECT count(*) FROM (SELECT deck_id FROM w_decks GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'decks_hash_unique', (SELECT count(*) FROM (SELECT deck_hash FROM w_decks GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'cards_pk', (SELECT count(*) FROM (SELECT card_id FROM w_cards GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'deck_cards_pk', (SELECT count(*) FROM (SELECT deck_id, card_id FROM w_deck_cards GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'participations_pk',
       (SELECT count(*) FROM (SELECT player_id, battle_id FROM w_participations GROUP BY 1, 2 HAVING count(*) > 1))"""

CHECK_FOREIGN_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'deck_cards_deck' AS "constraint", (SELECT count(*) FROM w_deck_cards WHERE deck_id NOT IN (SELECT deck_id FROM w_decks)) AS violations
UNION ALL SELECT 'deck_cards_card', (SELECT count(*) FROM w_deck_cards WHERE card_id NOT IN (SELECT card_id FROM w_cards))
UNION ALL SELECT 'participations_player', (SELECT count(*) FROM w_participations WHERE player_id NOT IN (SELECT player_id FROM w_players))
UNION ALL SELECT 'participations_battle', (SELECT count(*) FROM w_participations WHERE battle_id NOT IN (SELECT battle_id FROM w_battles))
UNION ALL SELECT 'participations_deck', (SELECT count(*) FROM w_participations WHERE deck_id NOT IN (SELECT deck_id FROM w_decks))"""

CASCADE_DELETE_PLAYERS_SQL = WAREHOUSE_CTES + """
SELECT 'players' AS table_name, (SELECT count(*) FROM w_players WHERE player_id = '#03E3KB4X5') AS rows_removed,
       (SELECT count(*) FROM w_players WHERE player_id <> '#03E3KB4X5') AS rows_left
UNION ALL SELECT 'battles', 0, (SELECT count(*) FROM w_battles)
UNION ALL SELECT 'decks', 0, (SELECT count(*) FROM w_decks)
UNION ALL SELECT 'cards', 0, (SELECT count(*) FROM w_cards)
UNION ALL SELECT 'deck_cards', 0, (SELECT count(*) FROM w_deck_cards)
UNION ALL SELECT 'participations', (SELECT count(*) FROM w_participations WHERE player_id = '#03E3KB4X5'),
       (SELECT count(*) FROM w_participations WHERE player_id <> '#03E3KB4X5')"""

SAMPLE_POPULATION_SQL = WAREHOUSE_CTES + "SELECT battle_id, battle_time FROM w_battles"


def _withdrawn(table: str, keys: str, rest: str, rows: str) -> str:
    """The changes of one table between a load of all files and one without the file."""
    kept = WAREHOUSE_CTES.replace("FROM battle_batches", "FROM battle_batches WHERE batch_file IS DISTINCT FROM 'battles_raw_part1.parquet'")
    return f"""
SELECT '{table}' AS table_name, count(a.own) AS rows_before, count(*) FILTER (b.own IS NULL) AS rows_removed,
       count(*) FILTER (a.own IS NULL) AS rows_added,
       count(*) FILTER (a.own AND b.own AND a.rest IS DISTINCT FROM b.rest) AS rows_changed, count(b.own) AS rows_left
FROM ({WAREHOUSE_CTES} SELECT {keys}, true AS own, {{{rest}}} AS rest FROM {rows}) a
FULL JOIN ({kept} SELECT {keys}, true AS own, {{{rest}}} AS rest FROM {rows}) b USING ({keys})"""


WITHDRAW_BATCH_SQL = " UNION ALL ".join([
    _withdrawn("players", "player_id", "'nick': nick", "w_players"),
    _withdrawn("battles", "battle_id", "'t': battle_time, 'a': arena, 'm': game_mode", "w_battles"),
    _withdrawn("decks", "deck_hash", "'id': deck_id", "w_decks"),
    _withdrawn("cards", "card_id", "'n': name, 'r': rarity", "w_cards"),
    _withdrawn("deck_cards", "deck_id, card_id", "'none': 0", "w_deck_cards"),
    _withdrawn("participations", "player_id, battle_id",
               "'d': deck_id, 'b': trophies_before, 'a': trophies_after, 'w': is_winner", "w_participations"),
    _withdrawn("rejects", "ingest_seq", "'f': batch_file, 'b': battle_id, 'r': reason",
               "(SELECT DISTINCT ingest_seq, batch_file, battle_id, reason FROM checked WHERE reason IS NOT NULL)"),
])
