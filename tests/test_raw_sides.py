"""Clan activity and card-level advantage against SQL and figures worked out by hand."""

import datetime

import pytest

from deckscope.plans import raw_sides as R
from deckscope.plans import raw_sides_sql as Q
from deckscope.sources.raw_batches import RAW_BATTLE
from tests.compare import duck, same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(R.clan_activity_job, Q.CLAN_ACTIVITY_SQL),
                                     (R.card_level_advantage_job, Q.CARD_LEVEL_ADVANTAGE_SQL)])
def test_matches_sql(spark, folder, job, sql):
    cols, rows = duck(data_dir(folder), sql)
    same_rows(job(spark, data_dir(folder)), cols, rows)


def _side(tag, clan, crowns, levels):
    cards = [(f"card {i}", i, level, 14, "common", 3, None, None) for i, level in enumerate(levels)]
    return (tag, tag, 4000, 30, crowns, None, None, clan and (clan, "name"), cards, [], [])


def test_figures_of_made_up_battles(spark):
    def battle(seq, time, team, opponent):
        return (seq, "f", "ladder", time, False, None, "x", None, "Ladder", "collection", None, [team], [opponent], None, None)

    raw = spark.createDataFrame([
        # Mean levels 13 and 12.5 of 14; a level that isn't known doesn't count.
        battle(1, "20260302T100000.000Z", _side("#A", "#K", 3, [14, 12]), _side("#B", "#K", 1, [12, 13, None])),
        # A later copy of the same battle changes nothing.
        battle(2, "20260302T100000.000Z", _side("#A", "#L", 0, [1]), _side("#B", "#L", 1, [14])),
        battle(3, "20260308T235959.000Z", _side("#A", "#K", 1, [10]), _side("#C", None, 1, [10])),
        battle(4, "20260309T000000.000Z", _side("#A", "#K", 0, [None]), _side("#C", None, 1, [10])),
    ], RAW_BATTLE)
    assert sorted(map(tuple, R.card_level_advantage(raw).collect())) == [(-0.5, 1, 0, 0.0), (0.0, 2, 0, 0.0), (0.5, 1, 1, 100.0)]
    day = datetime.date
    assert sorted(map(tuple, R.clan_activity(raw).collect())) == [
        (day(2026, 3, 2), "#K", 3, 1, 33.33, 2), (day(2026, 3, 9), "#K", 1, 0, 0.0, 1)]
