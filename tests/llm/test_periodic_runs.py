"""Periodic runs against a search of every period."""

import random

from deckscope.llm.periodic_runs import find_periodic_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts():
    """Made-up texts of periodic and free stretches."""
    pick = random.Random(7)
    for _ in range(120):
        words = []
        for _ in range(pick.randrange(1, 8)):
            letters = [f"é{i}" for i in range(pick.choice([1, 2, 3, 50]))]
            part = pick.choices(letters, k=pick.randrange(1, 30))
            words += (part * 40)[: pick.randrange(1, 160)] if pick.random() < 0.6 else part
        yield " ".join(words)


def test_runs_match_a_search_of_every_period(spark):
    texts = [*_texts(), " ".join(["aa", "b", "c"] * 20_000), "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row for row in find_periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-2]):
        words = text.split()
        runs = _runs(words)
        assert [tuple(run) for run in got[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(run) for run in got[len(texts) - 2].runs] == [(0, 60_000, 3)]
    assert got[len(texts) - 2].text == "aa b c"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, " \t\n", None), (3, "a\u00a0b " * 30, "y"), (3, "a\u00a0b " * 30, "y"), (None, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.text) for r in find_periodic_runs(docs).collect())
    run = [(0, 30, 1)]  # a no-break space is part of a word
    assert got == [("1", [], ""), ("1", [], ""), ("2", [], ""), ("3", run, "a\u00a0b"), ("3", run, "a\u00a0b"), ("None", [], "a")]
    assert find_periodic_runs(docs.limit(0)).count() == 0
