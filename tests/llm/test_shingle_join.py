"""Groups of similar documents against a comparison of all pairs."""

import itertools
import random

import pytest

from deckscope.llm import shingle_join
from deckscope.llm.shingle_join import join_similar


def _expected(rows):
    sets = {}
    for i, text, *_ in rows:
        own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def _texts():
    """Made-up texts: chains of edits, a passage that unrelated texts share, families of copies."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(4000)]
    passage = pick.choices(words, k=60)
    for size in (6, 24, 90, 300):
        for _ in range(4):
            text = passage + pick.choices(words, k=size)
            for _ in range(12):
                yield " ".join(text)
                for _ in range(max(1, len(text) // 70)):
                    text[pick.randrange(len(text))] = pick.choice(words)
    for _ in range(60):
        yield " ".join(pick.choices(words, k=pick.randrange(1, 40)) + passage)
    yield from ("one two", "ONE two", "one", "a b c d e", "a b c d e f", "same " * 300, "Same " * 20)


@pytest.mark.parametrize("tile", [1 << 19, 400])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    texts = list(_texts())
    random.Random(2).shuffle(texts)
    rows = [(3 * i, text, "x") for i, text in enumerate([*texts, None, "", " \n", "x" * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in join_similar(docs).collect()}
    assert got == _expected(rows)
    assert len({label for _, label in got.values()}) < len(got) - 100


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", 1), (5, "a b c d e f", 1), (7, "A b c d e f", 2)], "doc_id long, text string, group int")
    assert sorted(map(tuple, join_similar(docs).collect())) == [(5, 2, 5), (5, 2, 5), (7, 2, 5)]
    assert join_similar(docs.limit(0)).count() == 0
