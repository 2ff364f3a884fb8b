"""The warehouse load written as plain DuckDB SQL over the raw table
``battle_batches``: an independent statement of what the Spark load computes,
used by the tests to check it.  ``WAREHOUSE_CTES`` defines the CTEs
``checked``, ``loaded``, ``sides``, ``w_battles``, ``w_participations``,
``w_players``, ``w_decks``, ``w_cards`` and ``w_deck_cards``; queries append
their own SELECT."""

WAREHOUSE_CTES = r"""
WITH raw AS (
  SELECT ingest_seq, batch_file, battle_time AS time_text,
         team[1] AS t, opponent[1] AS o,
         COALESCE(NULLIF(arena_name, ''), arena.name) AS arena,
         COALESCE(NULLIF(game_mode_name, ''), game_mode.name) AS game_mode
  FROM battle_batches
), parsed AS (
  SELECT *,
         time_text || '_' || t.tag || '_' || o.tag AS battle_id,
         CASE WHEN regexp_full_match(time_text, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z')
                THEN try_strptime(time_text, '%Y%m%dT%H%M%S.%gZ')
              WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS battle_time
  FROM raw
), checked AS (
  SELECT *, CASE
    WHEN t.tag IS NULL OR o.tag IS NULL THEN 'missing_side'
    WHEN battle_time IS NULL THEN 'bad_time'
    WHEN t.crowns IS NULL OR o.crowns IS NULL THEN 'null_crowns'
    WHEN t.cards IS NULL OR o.cards IS NULL
      OR len(list_filter(t.cards, lambda c: c.id IS NULL)) > 0
      OR len(list_filter(o.cards, lambda c: c.id IS NULL)) > 0 THEN 'null_card'
    WHEN length(battle_id) > 100 OR length(t.tag) > 20 OR length(o.tag) > 20
      OR length(t.name) > 50 OR length(o.name) > 50
      OR length(arena) > 50 OR length(game_mode) > 50
      OR len(list_filter(t.cards, lambda c: length(c.name) > 50 OR length(c.rarity) > 20)) > 0
      OR len(list_filter(o.cards, lambda c: length(c.name) > 50 OR length(c.rarity) > 20)) > 0 THEN 'too_long'
  END AS reason
  FROM parsed
), loaded AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY battle_id ORDER BY ingest_seq) = 1
), sides0 AS (
  SELECT battle_id, ingest_seq, 0 AS side, battle_time, arena, game_mode, t.tag AS player_id,
         t.name AS player_name, t.starting_trophies AS st, t.trophy_change AS tc, t.crowns AS crowns,
         o.crowns AS rival_crowns, t.cards AS cards, o.tag AS rival_id, o.cards AS rival_cards
  FROM loaded
  UNION ALL
  SELECT battle_id, ingest_seq, 1, battle_time, arena, game_mode, o.tag, o.name, o.starting_trophies,
         o.trophy_change, o.crowns, t.crowns, o.cards, t.tag, t.cards
  FROM loaded
), sides AS (
  SELECT *, CAST(st AS INTEGER) AS trophies_before,
         CAST(st + COALESCE(tc, 0) AS INTEGER) AS trophies_after,
         crowns > rival_crowns AS is_winner,
         sha256(array_to_string(list_sort(list_transform(cards, lambda c: CAST(c.id AS VARCHAR))), ',')) AS deck_hash,
         sha256(array_to_string(list_sort(list_transform(rival_cards, lambda c: CAST(c.id AS VARCHAR))), ',')) AS rival_hash
  FROM sides0
), w_battles AS (
  SELECT battle_id, battle_time, arena, game_mode FROM loaded
), w_participations AS (
  SELECT player_id, battle_id, CAST(('0x' || substr(deck_hash, 1, 15)) AS BIGINT) AS deck_id,
         trophies_before, trophies_after, is_winner,
         battle_time, arena, game_mode, side, ingest_seq, player_name, rival_id,
         CAST(('0x' || substr(rival_hash, 1, 15)) AS BIGINT) AS rival_deck_id
  FROM sides
), w_players AS (
  SELECT player_id, first(player_name ORDER BY ingest_seq, side) AS nick, CAST(NULL AS INTEGER) AS level
  FROM sides GROUP BY player_id
), w_decks AS (
  SELECT DISTINCT CAST(('0x' || substr(deck_hash, 1, 15)) AS BIGINT) AS deck_id, deck_hash FROM sides
), card_rows AS (
  SELECT ingest_seq, side, unnest(cards) AS c, generate_subscripts(cards, 1) AS pos, deck_hash FROM sides
), w_cards AS (
  SELECT CAST(c.id AS INTEGER) AS card_id,
         first(c.name ORDER BY ingest_seq, side, pos) AS name,
         first(c.rarity ORDER BY ingest_seq, side, pos) AS rarity
  FROM card_rows GROUP BY 1
), w_deck_cards AS (
  SELECT DISTINCT CAST(('0x' || substr(deck_hash, 1, 15)) AS BIGINT) AS deck_id, CAST(c.id AS INTEGER) AS card_id
  FROM card_rows
)
"""

REJECTS_SQL = WAREHOUSE_CTES + """
SELECT ingest_seq, any_value(batch_file) AS batch_file, any_value(battle_id) AS battle_id, any_value(reason) AS reason
FROM checked WHERE reason IS NOT NULL GROUP BY ingest_seq
"""

WAREHOUSE_BATTLES_SQL = WAREHOUSE_CTES + "SELECT * FROM w_battles"
WAREHOUSE_PLAYERS_SQL = WAREHOUSE_CTES + "SELECT * FROM w_players"
WAREHOUSE_DECKS_SQL = WAREHOUSE_CTES + "SELECT * FROM w_decks"
WAREHOUSE_CARDS_SQL = WAREHOUSE_CTES + "SELECT * FROM w_cards"
WAREHOUSE_DECK_CARDS_SQL = WAREHOUSE_CTES + "SELECT * FROM w_deck_cards"
WAREHOUSE_PARTICIPATIONS_SQL = WAREHOUSE_CTES + """
SELECT player_id, battle_id, deck_id, trophies_before, trophies_after, is_winner FROM w_participations"""
TABLE_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'players' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM w_players
UNION ALL SELECT 'battles', count(*) FROM w_battles
UNION ALL SELECT 'decks', count(*) FROM w_decks
UNION ALL SELECT 'cards', count(*) FROM w_cards
UNION ALL SELECT 'deck_cards', count(*) FROM w_deck_cards
UNION ALL SELECT 'participations', count(*) FROM w_participations
UNION ALL SELECT 'rejects', count(DISTINCT ingest_seq) FROM checked WHERE reason IS NOT NULL
"""
