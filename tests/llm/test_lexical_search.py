"""Ranked search against plain SQL and its shared sums against plain ones."""

import os
import random

import duckdb
import numpy as np

from deckscope.llm import lexical_search
from deckscope.llm.lexical_search import RANKED_SEARCH_SQL, ranked_search_job, search_documents, shared_sums
from tests.conftest import data_dir


def _plain(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return sorted(con.execute(RANKED_SEARCH_SQL).fetchall(), key=str)


def test_search_matches_sql(spark):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as from '{os.path.join(data_dir('sf0.001'), name)}.parquet'")
    want = sorted(con.execute(RANKED_SEARCH_SQL).fetchall())
    assert sorted(map(tuple, ranked_search_job(spark, data_dir("sf0.001")).collect())) == want
    assert len(want) > 100


def test_odd_rows_match_sql(spark, monkeypatch):
    """Made-up texts: ties, repeats, null and long texts, items in several passes."""
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(lexical_search, "CELLS", 500)
    pick = random.Random(3)
    words = ["A", "b1", "été", "x-y", "Nul", "z", "rare", "ß", "no_w"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(12))) for _ in range(150)] + [None, "", "--", "a " * 40_000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    items = [(i, " ".join(pick.choices(words, k=4)), 1) for i in range(30)] + [(3, "rare", 1), (40, None, 1), (41, "absent", 1)]
    items = spark.createDataFrame(items, "item_id long, text string, rank int")
    got = sorted(map(tuple, search_documents(items, docs).collect()), key=str)
    assert got == _plain(docs.toArrow(), items.toArrow())
    assert search_documents(items, docs.limit(0)).count() == 0
    assert search_documents(items.limit(0), docs).count() == 0


def test_shared_sums_add_up_to_each_item():
    pick = random.Random(4)
    items = [np.array(sorted(pick.sample(range(40), pick.randrange(0, 25))), np.int64) for _ in range(30)]
    pairs, parts = shared_sums(items, 40)
    value = [{k} for k in range(40)]
    for a, b in pairs:
        assert value[a].isdisjoint(value[b])
        value.append(value[a] | value[b])
    for item, own in zip(items, parts):
        assert sorted(k for part in own for k in value[part]) == item.tolist()
    assert len(pairs) + sum(len(own) for own in parts) < sum(len(item) for item in items)
