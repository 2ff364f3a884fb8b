"""The balance review against plain SQL, and the numbering of landed battles."""

import datetime
import json

import pytest

from deckscope.plans.balance import balance_review_job, landed_battles
from deckscope.plans.balance_sql import BALANCE_REVIEW_SQL
from tests.compare import duck, same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, folder):
    d = data_dir(folder)
    cols, rows = duck(d, BALANCE_REVIEW_SQL, ("battle_batches", "api_pages"))
    same_rows(balance_review_job(spark, d), cols, rows)


def test_landed_battles_are_numbered_by_arrival(spark):
    at = datetime.datetime(2026, 4, 1, 12)

    def log(*times):
        return json.dumps([{"battleTime": t} for t in times])

    # Made-up responses: two at the same moment, a repeated one, a later hour, a failure and a broken body.
    pages = spark.createDataFrame(
        [("battlelog", "#B", 0, 200, at, log("c", "d")), ("battlelog", "#A", 0, 200, at, log("a", "b")),
         ("battlelog", "#A", 0, 200, at, log("a", "b")), ("battlelog", "#A", 0, 200, at + datetime.timedelta(hours=5), log("f")),
         ("battlelog", None, 0, 200, at + datetime.timedelta(hours=1), log("e")),
         ("battlelog", "#C", 0, 500, at, log("x")), ("battlelog", "#D", 0, 200, at, "[{"), ("battlelog", "#E", 0, 200, None, None)],
        "kind string, key string, page long, status int, fetched_at timestamp, body string")
    found = landed_battles(pages, after=100).where("battle_time is not null").select("ingest_seq", "battle_time").collect()
    assert len(found) == 8 and len(set(found)) == 6
    assert "".join(t for _, t in sorted(set(map(tuple, found)))) == "abcdef"
    assert min(n for n, _ in found) > 100
