"""Golden figures on eight hand-built raw battles: a draw, a mirrored copy, a
renamed repeat, a row with no opponent, both period bounds and card ids of
mixed widths (so a numeric sort would give the wrong deck hash).  Tags, names
and cards are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deckscope.config import Period
from deckscope.plans import reports as R
from deckscope.plans.warehouse import load_warehouse, scratch_folder
from deckscope.sources.raw_batches import RAW_BATTLE

DECKS = {"A": [1, 2, 3, 4, 5, 6, 7, 8], "B": [1, 10, 11, 12, 13, 14, 2, 9], "C": [10, 11, 12, 13, 14, 15, 16, 9]}
PERIOD = Period.of("2026-01-01 00:00:00", "2026-01-31 00:00:00")


def side(tag, deck, crowns, nick=None):
    cards = [(f"card {c}", c, 11, 14, "common", 3, None, None) for c in DECKS[deck]] if deck else []
    return (tag, nick or f"player {tag}", 4000, 30, crowns, None, None, None, cards, [], [])


def battle(seq, time, arena, team, opponent, batch="battles_raw_part1.parquet"):
    return (seq, batch, "ladder", time, False, None, arena, None, "Ladder", "collection", None,
            [team], opponent, None, None)


ROWS = [
    battle(1, "20260101T000000.000Z", "x", side("#P1", "A", 3), [side("#P2", "B", 0)]),
    battle(2, "20260110T120000.000Z", "x", side("#P1", "A", 1), [side("#P3", "C", 0)]),
    battle(3, "20260115T120000.000Z", "y", side("#P2", "B", 1), [side("#P3", "C", 1)]),
    battle(4, "20260131T000000.000Z", None, side("#P3", "C", 2), [side("#P1", "A", 1)]),
    battle(5, "20260131T000001.000Z", "x", side("#P1", "A", 3), [side("#P2", "B", 0)]),
    battle(6, "20260101T000000.000Z", "x", side("#P2", "B", 0), [side("#P1", "A", 3)]),
    battle(7, "20260110T120000.000Z", "x", side("#P1", "A", 1, nick="renamed"), [side("#P3", "C", 0)],
           batch="battles_raw_part10.parquet"),
    battle(8, "20260120T120000.000Z", "x", side("#P1", "A", 1), [], batch="battles_raw_part2.parquet"),
]


@pytest.fixture(scope="module")
def wh(spark):
    raw = spark.createDataFrame(ROWS, RAW_BATTLE)
    return load_warehouse(spark, raw, scratch_folder(spark, "golden"))


def test_load_counts(wh):
    counts = {n: wh.table(n).count() for n in ("players", "battles", "decks", "cards", "deck_cards",
                                               "participations", "rejects")}
    assert counts == {"players": 3, "battles": 6, "decks": 3, "cards": 16, "deck_cards": 24,
                      "participations": 12, "rejects": 1}
    assert wh.participations.where(PERIOD.contains(F.col("battle_time"))).count() == 10
    assert wh.rejects.first()["reason"] == "missing_side"
    # The repeat arrived later with a new nickname: the first name stays.
    assert wh.players.where("player_id = '#P1'").first()["nick"] == "player #P1"


def test_deck_hash_sorts_ids_as_text(wh):
    hashes = {r["deck_hash"][:16] for r in wh.decks.collect()}
    assert hashes == {"7fb9e1d1172d3b25", "7b709a318e02aa50", "18f926d24b6d849e"}


def test_card_winrate(wh):
    r = R.card_winrate(wh, 1, PERIOD).first()
    assert (r["wins"], r["losses"], r["total"], r["win_pct"], r["loss_pct"]) == (3, 4, 7, 42.86, 57.14)
    r = R.card_winrate(wh, 99, PERIOD).first()
    assert (r["wins"], r["losses"], r["total"], r["win_pct"], r["loss_pct"]) == (None, None, 0, None, None)
    assert R.named_card_winrate(wh, 99, PERIOD).count() == 0


def test_top_decks(wh):
    rows = R.top_decks(wh, 55, PERIOD).collect()
    assert [(r["games"], r["wins"], r["win_pct"]) for r in rows] == [(4, 3, 75.0)]
    assert R.top_decks(wh, 75, PERIOD).count() == 0


def test_combo_losses(wh):
    assert R.combo_losses(wh, [1, 2], PERIOD).first()["losses"] == 4
    assert R.combo_losses(wh, [1, 2], PERIOD, n=1).first()["losses"] == 0


def test_usage_labels(wh):
    labels = [r["balance_status"] for r in R.card_usage_vs_winrate(wh, PERIOD, min_uses=1).collect()]
    assert labels.count("OVERUSED_STRONG") == 6 and labels.count("OVERUSED_WEAK") == 10


def test_card_by_arena(wh):
    assert R.card_winrate_by_arena(wh, 1, PERIOD).count() == 0
    rows = {r["arena"]: (r["games"], r["win_pct"]) for r in R.card_winrate_by_arena(wh, 1, PERIOD, min_games=1).collect()}
    assert rows == {"x": (5, 60.0), "y": (1, 0.0)}


def test_pairs_and_synergy(wh):
    rel = {(r["card1_id"], r["card2_id"]): r for r in R.card_pair_relations(wh, PERIOD, min_games=1).collect()}
    assert len(rel) == 68
    labels = [r["relation"] for r in rel.values()]
    assert labels.count("SINERGIA_FORTE") == 13 and labels.count("SINERGIA_MODERADA") == 12
    p = rel[(1, 2)]
    assert (p["wins"], p["games"], p["combo_pct"], p["synergy_bonus"]) == (3, 5, 60.0, 17.14)
    q = rel[(1, 9)]
    assert (q["synergy_bonus"], q["relation"]) == (-29.77, "ANTI_SINERGIA")
    assert R.card_synergy(wh, PERIOD, min_games=1).count() == 20


def test_window_is_closed_on_both_ends(wh):
    at_bounds = wh.battles.where(PERIOD.contains(F.col("battle_time"))).select("battle_time").collect()
    times = {r[0] for r in at_bounds}
    assert dt.datetime(2026, 1, 1) in times and dt.datetime(2026, 1, 31) in times
    assert dt.datetime(2026, 1, 31, 0, 0, 1) not in times
