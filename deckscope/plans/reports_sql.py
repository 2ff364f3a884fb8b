"""The reports written as plain DuckDB SQL over ``battle_batches`` (with the
warehouse CTEs of :mod:`deckscope.plans.warehouse_sql`), in the direct join form:
participations joined to every card of their deck, pair games by an exact
distinct count of battle ids.  The tests check the Spark reports, which
pre-aggregate per deck and avoid the distinct count, against these statements.
Percentages use integer hundredths: ``(20000 * a + b) // (2 * b)``."""

from deckscope.plans.warehouse_sql import WAREHOUSE_CTES


def _pct_units(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE (20000 * ({a}) + ({b})) // (2 * ({b})) END)"


def _pct(a: str, b: str) -> str:
    return f"CAST({_pct_units(a, b)} AS DOUBLE) / 100"


APRIL = "TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-30 00:00:00'"
FACTS = f""", facts AS (SELECT * FROM w_participations WHERE battle_time BETWEEN {APRIL})
, deck_counts AS (
  SELECT deck_id, count(*) AS games, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM facts GROUP BY deck_id)
, card_facts AS (SELECT f.*, dc.card_id FROM facts f JOIN w_deck_cards dc USING (deck_id))
, card_counts AS (
  SELECT card_id, count(*) AS uses, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM card_facts GROUP BY card_id)
"""

DECK_STATS_SQL = WAREHOUSE_CTES + FACTS + f"""
SELECT deck_id, deck_hash, games, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'games')} AS win_pct
FROM deck_counts JOIN w_decks USING (deck_id)"""

CARD_STATS_SQL = WAREHOUSE_CTES + FACTS + f"""
SELECT card_id, uses, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'uses')} AS win_pct FROM card_counts"""

DECK_CARD_LISTS_SQL = WAREHOUSE_CTES + """
SELECT deck_id, list(name ORDER BY name, card_id) AS cards, list(card_id ORDER BY name, card_id) AS card_ids
FROM w_deck_cards JOIN w_cards USING (card_id) GROUP BY deck_id"""

DECK_CARD_PAIRS_SQL = WAREHOUSE_CTES + """
SELECT a.deck_id, a.card_id AS card1_id, b.card_id AS card2_id
FROM w_deck_cards a JOIN w_deck_cards b ON a.deck_id = b.deck_id AND a.card_id < b.card_id"""

DECKS_WITH_COMBO_SQL = WAREHOUSE_CTES + """
SELECT deck_id FROM w_deck_cards WHERE card_id IN (41000000, 41000001, 41000002)
GROUP BY deck_id HAVING count(DISTINCT card_id) = 3"""

CARD_WINRATE_SQL = WAREHOUSE_CTES + FACTS + f"""
, m AS (SELECT * FROM facts WHERE deck_id IN (SELECT deck_id FROM w_deck_cards WHERE card_id = 41000003))
, c AS (SELECT CAST(sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS BIGINT) AS wins,
               CAST(sum(CASE WHEN NOT is_winner THEN 1 ELSE 0 END) AS BIGINT) AS losses,
               count(*) AS total FROM m)
SELECT wins, losses, total, {_pct('wins', 'total')} AS win_pct, {_pct('losses', 'total')} AS loss_pct FROM c"""

NAMED_CARD_WINRATE_SQL = WAREHOUSE_CTES + FACTS + f"""
, m AS (SELECT c.name, f.is_winner FROM card_facts f JOIN w_cards c USING (card_id) WHERE card_id = 41000003)
, c AS (SELECT name, CAST(sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS BIGINT) AS wins,
               CAST(sum(CASE WHEN NOT is_winner THEN 1 ELSE 0 END) AS BIGINT) AS losses,
               count(*) AS total FROM m GROUP BY name)
SELECT name, wins, losses, total, {_pct('wins', 'total')} AS win_pct FROM c"""

TOP_DECKS_SQL = WAREHOUSE_CTES + FACTS + f"""
, kept AS (SELECT * FROM deck_counts WHERE 100 * wins > 55 * games)
SELECT k.deck_id, k.games, CAST(k.wins AS BIGINT) AS wins, {_pct('k.wins', 'k.games')} AS win_pct,
       list(c.name ORDER BY c.name) AS cards
FROM kept k JOIN w_deck_cards dc USING (deck_id) JOIN w_cards c USING (card_id)
GROUP BY k.deck_id, k.games, k.wins ORDER BY k.games DESC, k.deck_id"""

COMBO_LOSSES_SQL = WAREHOUSE_CTES + FACTS + """
, combo AS (SELECT deck_id FROM w_deck_cards WHERE card_id IN (41000000, 41000001)
            GROUP BY deck_id HAVING count(DISTINCT card_id) = 2)
SELECT count(*) AS losses FROM facts WHERE NOT is_winner AND deck_id IN (SELECT deck_id FROM combo)"""

CARD_USAGE_VS_WINRATE_SQL = WAREHOUSE_CTES + FACTS + f"""
, t AS (SELECT count(*) AS n FROM facts)
, u AS (SELECT c.card_id, c.uses, {_pct_units('c.uses', 't.n')} AS uu, {_pct_units('c.wins', 'c.uses')} AS wu
        FROM card_counts c, t WHERE c.uses >= 10)
SELECT k.name, k.rarity, u.uses, CAST(uu AS DOUBLE) / 100 AS usage_pct, CAST(wu AS DOUBLE) / 100 AS win_pct,
  CASE WHEN uu > 2000 AND wu < 4500 THEN 'OVERUSED_WEAK' WHEN uu > 2000 AND wu > 5500 THEN 'OVERUSED_STRONG'
       WHEN uu < 500 AND wu > 5500 THEN 'UNDERUSED_STRONG' WHEN uu < 500 AND wu < 4500 THEN 'UNDERUSED_WEAK'
       ELSE 'BALANCED' END AS balance_status
FROM u JOIN w_cards k USING (card_id) ORDER BY usage_pct DESC, win_pct DESC, k.name"""

CARD_WINRATE_BY_ARENA_SQL = WAREHOUSE_CTES + FACTS + f"""
, a AS (SELECT f.arena, count(*) AS games, sum(CASE WHEN f.is_winner THEN 1 ELSE 0 END) AS wins,
               sum(f.trophies_before) AS ts, count(f.trophies_before) AS tn
        FROM card_facts f WHERE f.card_id = 41000003 AND f.arena IS NOT NULL GROUP BY f.arena HAVING count(*) >= 10)
SELECT c.name AS card, c.rarity, a.arena,
       CAST(CASE WHEN tn = 0 THEN NULL WHEN ts >= 0 THEN (2 * ts + tn) // (2 * tn)
                 ELSE -((2 * (-ts) + tn) // (2 * tn)) END AS BIGINT) AS avg_trophies,
       a.games, CAST(a.wins AS BIGINT) AS wins, {_pct('a.wins', 'a.games')} AS win_pct,
       CASE WHEN {_pct_units('a.wins', 'a.games')} > 5500 THEN 'FORTE'
            WHEN {_pct_units('a.wins', 'a.games')} < 4500 THEN 'FRACA' ELSE 'EQUILIBRADA' END AS arena_status
FROM a, (SELECT * FROM w_cards WHERE card_id = 41000003) c
ORDER BY avg_trophies DESC NULLS FIRST, a.arena"""

CARD_PAIR_CTES = FACTS + f"""
, pairs AS (SELECT a.deck_id, a.card_id AS c1, b.card_id AS c2
            FROM w_deck_cards a JOIN w_deck_cards b ON a.deck_id = b.deck_id AND a.card_id < b.card_id)
, ps AS (SELECT c1, c2, count(DISTINCT f.battle_id) AS games, sum(CASE WHEN f.is_winner THEN 1 ELSE 0 END) AS wins
         FROM facts f JOIN pairs p USING (deck_id) GROUP BY c1, c2 HAVING count(DISTINCT f.battle_id) >= 20)
, cs AS (SELECT card_id, {_pct_units('wins', 'uses')} AS u FROM card_counts)
, rel AS (SELECT ps.c1, ps.c2, ps.games, ps.wins, {_pct_units('ps.wins', 'ps.games')} AS uc, x.u AS u1, y.u AS u2
          FROM ps JOIN cs x ON x.card_id = ps.c1 JOIN cs y ON y.card_id = ps.c2)
, rel2 AS (SELECT *, 2 * uc - u1 - u2 AS tb FROM rel)
, rel3 AS (SELECT *, CAST(CASE WHEN tb >= 0 THEN (tb + 1) // 2 ELSE -((-tb + 1) // 2) END AS DOUBLE) / 100 AS bonus,
           CASE WHEN tb > 2000 THEN 'SINERGIA_FORTE' WHEN tb > 1000 THEN 'SINERGIA_MODERADA'
                WHEN tb < -1000 THEN 'ANTI_SINERGIA' ELSE 'NEUTRO' END AS relation FROM rel2)
"""

CARD_PAIR_RELATIONS_SQL = WAREHOUSE_CTES + CARD_PAIR_CTES + """
SELECT c1 AS card1_id, c2 AS card2_id, games, CAST(wins AS BIGINT) AS wins, CAST(uc AS DOUBLE) / 100 AS combo_pct,
       CAST(u1 AS DOUBLE) / 100 AS card1_pct, CAST(u2 AS DOUBLE) / 100 AS card2_pct, bonus AS synergy_bonus, relation
FROM rel3"""

CARD_SYNERGY_SQL = WAREHOUSE_CTES + CARD_PAIR_CTES + """
SELECT a.name AS card1, b.name AS card2, games, CAST(uc AS DOUBLE) / 100 AS combo_pct,
       CAST(u1 AS DOUBLE) / 100 AS card1_pct, CAST(u2 AS DOUBLE) / 100 AS card2_pct, bonus AS synergy_bonus, relation
FROM rel3 JOIN w_cards a ON a.card_id = c1 JOIN w_cards b ON b.card_id = c2
WHERE tb > 1000 ORDER BY bonus DESC, c1, c2 LIMIT 20"""

DECK_LEADERBOARD_SQL = WAREHOUSE_CTES + f"""
, f AS (SELECT * FROM w_participations
        WHERE battle_time BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00')
, d AS (SELECT deck_id, count(*) AS games, sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS wins FROM f GROUP BY deck_id)
SELECT deck_id, games, CAST(wins AS BIGINT) AS wins, {_pct('wins', 'games')} AS win_pct FROM d
WHERE games >= 10 AND 100 * wins > 60 * games ORDER BY win_pct DESC, games DESC, deck_id LIMIT 10"""

PLAYER_DAILY_TROPHIES_SQL = WAREHOUSE_CTES + """
SELECT CAST(battle_time AS DATE) AS day, avg(trophies_after) AS avg_trophies
FROM w_participations WHERE player_id = '#03E3KB4X5' GROUP BY 1 ORDER BY 1"""
