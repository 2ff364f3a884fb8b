"""Deck suggestions as plain DuckDB SQL over ``battle_batches``, for the tests."""

from deckscope.plans.warehouse_sql import WAREHOUSE_CTES

PLAYER_DECK_SUGGESTIONS_SQL = WAREHOUSE_CTES + """
, good AS (
  SELECT deck_id, count(*) AS games, count(*) FILTER (is_winner) AS wins,
         (20000 * count(*) FILTER (is_winner) + count(*)) // (2 * count(*)) / 100 AS win_pct
  FROM w_participations
  WHERE battle_time BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-30 00:00:00'
  GROUP BY deck_id HAVING count(*) >= 10 AND 100 * count(*) FILTER (is_winner) > 60 * count(*)
), needed AS (SELECT deck_id, list(card_id) AS cards FROM w_deck_cards GROUP BY deck_id)
, own AS (SELECT DISTINCT player_id, deck_id FROM w_participations)
, owned AS (SELECT player_id, list(DISTINCT card_id) AS cards FROM own JOIN w_deck_cards USING (deck_id) GROUP BY player_id)
, suitable AS (
  SELECT player_id, deck_id, games, win_pct FROM good JOIN needed USING (deck_id) JOIN owned ON list_has_all(owned.cards, needed.cards)
  ANTI JOIN own USING (player_id, deck_id))
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY win_pct DESC, games DESC, deck_id) AS INTEGER)
         AS suggestion_rank, deck_id, games, win_pct
FROM suitable QUALIFY suggestion_rank <= 3"""
