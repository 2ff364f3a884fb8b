"""Graph components against brute force, sketches against exact counts."""

import math

from pyspark.sql import functions as F

from deckscope.plans import graphs as G
from deckscope.plans import sketches as S
from deckscope.plans.warehouse import warehouse_for
from deckscope.plans.warehouse_sql import WAREHOUSE_CTES
from deckscope.streaming.streaming_sql import STREAM_DAILY_ACTIVE_PLAYERS_SQL
from tests.compare import duck
from tests.conftest import data_dir


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_deck_archetypes_equal_brute_force(spark):
    d = data_dir("odd")
    _, rows = duck(d, WAREHOUSE_CTES + "SELECT deck_id, list(card_id) FROM w_deck_cards GROUP BY 1")
    decks = {r[0]: set(r[1]) for r in rows}
    ids = sorted(decks)
    # Every pair of decks, compared directly: fine for a small test table.
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if len(decks[a] & decks[b]) >= 6]
    want = _components(ids, edges)
    got = {r["deck_id"]: (r["archetype_id"], r["archetype_size"]) for r in G.deck_archetypes_job(spark, d).collect()}
    assert got == want


def test_player_components_equal_brute_force(spark):
    d = data_dir("odd")
    _, rows = duck(d, WAREHOUSE_CTES + "SELECT t.tag, o.tag FROM loaded")
    nodes = sorted({x for r in rows for x in r})
    want = _components(nodes, rows)
    got = {r["player_id"]: (r["component_id"], r["component_size"])
           for r in G.player_match_components_job(spark, d).collect()}
    assert got == want


def test_chain_graph_converges(spark):
    # A long path: label propagation would need one round per hop.
    n = 200
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(500, 501)], "u long, v long")
    nodes = nodes.unionByName(spark.createDataFrame([(500,), (501,), (777,)], "node long"))
    from deckscope.operators.graph import connected_components

    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == (0, n) for i in range(n))
    assert got[501] == (500, 2) and got[777] == (777, 1)


def test_daily_players_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    _, rows = duck(d, STREAM_DAILY_ACTIVE_PLAYERS_SQL)
    exact = {r[0]: r[1] for r in rows}
    got = {r["day"]: r["players_estimate"] for r in S.approx_daily_active_players_job(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_trophy_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    wh = warehouse_for(spark, d)
    values = {}
    for r in wh.participations.where(F.col("arena").isNotNull() & F.col("trophies_before").isNotNull()).select(
            "arena", "trophies_before").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in S.approx_trophy_quantiles_by_arena_job(spark, d).collect():
        v = sorted(values[r["arena"]])
        n = len(v)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_top_pairs_are_the_heaviest(spark):
    d = data_dir("sf0.01")
    sql = WAREHOUSE_CTES + """
    , f AS (SELECT * FROM w_participations WHERE battle_time BETWEEN TIMESTAMP '2026-04-01' AND TIMESTAMP '2026-04-30')
    SELECT a.card_id, b.card_id, count(*) FROM f JOIN w_deck_cards a USING (deck_id)
    JOIN w_deck_cards b ON b.deck_id = f.deck_id AND a.card_id < b.card_id GROUP BY 1, 2"""
    _, rows = duck(d, sql)
    exact = {(r[0], r[1]): r[2] for r in rows}
    top = S.approx_top_card_pairs_job(spark, d).collect()
    assert len(top) == 50
    fiftieth = sorted(exact.values(), reverse=True)[49]
    for r in top:
        assert r["count_estimate"] == exact[(r["card1_id"], r["card2_id"])]
        assert exact[(r["card1_id"], r["card2_id"])] >= fiftieth


def test_large_decks_are_linked_exactly(spark):
    # Made-up decks: two with more cards than the subset listing allows.
    decks = {
        1: list(range(1, 9)),
        2: list(range(3, 11)),
        3: list(range(100, 115)),
        4: [100, 101, 102, 103, 104, 105, 200, 201],
        5: list(range(300, 316)),
        6: [300, 301, 302, 303, 304, 400, 401, 402],
        7: [1, 2, 3, 4, 5, 500, 501, 502],
    }
    rows = [(d, c) for d, cs in decks.items() for c in cs]
    dc = spark.createDataFrame(rows, "deck_id long, card_id int")
    got = {(r["u"], r["v"]) for r in G.deck_similarity_edges(dc).collect()}
    ids = sorted(decks)
    want = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if len(set(decks[a]) & set(decks[b])) >= 6]
    assert _components(ids, want) == _components(ids, list(got))
    assert (3, 4) in got or (4, 3) in got


def test_archetype_share_adds_up(spark):
    import datetime as dt
    from collections import Counter

    d = data_dir("odd")
    got = G.deck_archetype_share_job(spark, d).collect()
    arche = {r["deck_id"]: r["archetype_id"] for r in G.deck_archetypes_job(spark, d).collect()}
    _, rows = duck(d, WAREHOUSE_CTES + "SELECT deck_id, CAST(battle_time AS DATE) FROM w_participations")

    def week(day):
        return day - dt.timedelta(days=day.weekday())

    totals = Counter(week(day) for _, day in rows)
    games = Counter((week(day), arche[deck]) for deck, day in rows if deck in arche)
    assert {(r["week_start"], r["archetype_id"]): r["games"] for r in got} == dict(games)
    from decimal import ROUND_HALF_UP, Decimal

    for r in got:
        exact = Decimal(100 * r["games"]) / Decimal(totals[r["week_start"]])
        assert r["share_pct"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_archetype_winrate_by_hand(spark):
    import datetime as dt
    from collections import Counter

    d = data_dir("odd")
    arche = {r["deck_id"]: r["archetype_id"] for r in G.deck_archetypes_job(spark, d).collect()}
    _, rows = duck(d, WAREHOUSE_CTES + "SELECT deck_id, CAST(battle_time AS DATE), is_winner FROM w_participations")

    def week(day):
        return day - dt.timedelta(days=day.weekday())

    games = Counter((week(day), arche[deck]) for deck, day, _ in rows if deck in arche)
    wins = Counter((week(day), arche[deck]) for deck, day, won in rows if deck in arche and won)
    got = G.deck_archetype_winrate_job(spark, d).collect()
    assert {(r["week_start"], r["archetype_id"]): (r["games"], r["wins"]) for r in got} == {
        k: (n, wins[k]) for k, n in games.items()}


def test_subsets_of_small_and_large_decks(spark):
    from itertools import combinations

    from deckscope.plans.graphs import card_subsets

    decks = {1: list(range(1, 15)), 2: [3, 5, 7], 3: [4, 9, 10, 20]}
    arrays = spark.createDataFrame(list(decks.items()), "deck_id long, ids array<int>")
    got = sorted((r.deck_id, r.subset) for r in card_subsets(arrays, 4).collect())
    assert got == sorted((k, "".join(f",{c}" for c in x)) for k, ids in decks.items() for x in combinations(ids, 4))
