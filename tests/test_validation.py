"""Validation of raw battles: each check, its order, and the accepted time forms.
All tags, names and cards are made up for the test."""

from pyspark.sql import functions as F

from deckscope.functions.times import parse_battle_time
from deckscope.operators.validate import battle_rejects, checked_battles
from deckscope.sources.raw_batches import RAW_BATTLE


def side(tag="#AAAAAAAAA", name="nick", crowns=1, cards=((1, "card", "common"),)):
    return (tag, name, 4000, 10, crowns, None, None, None,
            None if cards is None else [(n, i, 11, 14, r, 3, None, None) for i, n, r in cards], [], [])


def row(seq, time="20260405T101010.000Z", team=None, opponent=None, arena="x"):
    team = [side()] if team is None else team
    opponent = [side(tag="#BBBBBBBBB", crowns=0)] if opponent is None else opponent
    return (seq, "battles_raw_part1.parquet", "ladder", time, False, None, arena, None, "Ladder", "collection",
            None, team, opponent, None, None)


def test_time_forms(spark):
    texts = ["20260405T101010.000Z", "2026-04-05T10:10:10Z", "20260230T101010.000Z", "20260405T241010.000Z",
             "20260405T101060.000Z", "20260405t101010.000z", "2026-04-05T10:10:10.000Z", "junk", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_battle_time("t").alias("p"))
    got = {r["t"]: r["p"] for r in df.collect()}
    assert str(got["20260405T101010.000Z"]) == "2026-04-05 10:10:10"
    assert str(got["2026-04-05T10:10:10Z"]) == "2026-04-05 10:10:10"
    assert all(got[t] is None for t in texts[2:])


def test_reasons_in_order(spark):
    long_name = "é" * 50 + "😀"          # 51 characters
    fifty = "😀" * 50                     # exactly 50 characters: allowed
    rows = [
        row(1),
        row(2, opponent=[]),                                                   # missing side
        row(3, time="20260230T101010.000Z", opponent=[]),                      # missing side wins over time
        row(4, time="2026-04-05 10:10:10"),                                    # bad time
        row(5, team=[side(crowns=None)], time="bad"),                          # bad time before crowns
        row(6, team=[side(crowns=None)]),                                      # null crowns
        row(7, team=[side(cards=((None, "c", "r"),))]),                        # null card id
        row(8, team=[side(cards=None)]),                                       # null card list
        row(9, team=[side(name=long_name)]),                                   # too long nickname
        row(10, team=[side(name=fifty)]),                                      # fine
        row(11, team=[side(cards=((5, "n" * 51, "common"),))]),                # too long card name
        row(12, team=[side(cards=())]),                                        # empty deck: fine
        row(13, arena="a" * 51),                                               # too long arena
        row(13, arena="a" * 51),                                               # replayed copy
    ]
    raw = spark.createDataFrame(rows, RAW_BATTLE)
    got = {r["ingest_seq"]: r["reason"] for r in battle_rejects(checked_battles(raw)).collect()}
    assert got == {2: "missing_side", 3: "missing_side", 4: "bad_time", 5: "bad_time", 6: "null_crowns",
                   7: "null_card", 8: "null_card", 9: "too_long", 11: "too_long", 13: "too_long"}
    ids = {r["ingest_seq"]: r["battle_id"] for r in battle_rejects(checked_battles(raw)).collect()}
    assert ids[2] is None and ids[4] == "2026-04-05 10:10:10_#AAAAAAAAA_#BBBBBBBBB"


def test_two_versus_two_partners_are_ignored(spark):
    partner_bad = side(tag="#CCCCCCCCC", crowns=None, cards=None)
    raw = spark.createDataFrame([row(1, team=[side(), partner_bad])], RAW_BATTLE)
    checked = checked_battles(raw)
    assert checked.where(F.col("reason").isNull()).count() == 1
