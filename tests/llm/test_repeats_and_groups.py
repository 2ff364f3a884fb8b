"""Near-duplicates, repeated passages, components and benchmark items against brute force."""

import itertools
import random

from deckscope.llm.components import components
from deckscope.llm.decontamination import drop_contaminated, find_contaminated
from deckscope.llm.mixing import training_order
from deckscope.llm.near_duplicates import group_near_duplicates, keep_one_per_group
from deckscope.llm.personal_data import mask_personal_data
from deckscope.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, component_id string"  # an extra column with a clashing name


def _texts():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base = [pick.choices(words, k=n) for n in (30, 120, 400, 90)]
    rows = [" ".join(x) for x in base]
    for x in base:
        for edits in (0, 1, 3, 8):
            near = list(x)
            for _ in range(edits):
                near[pick.randrange(len(near))] = pick.choice(words)
            rows.append("\t".join(near))
    passage = " ".join(pick.choices(words, k=60))
    rows += [" ".join(pick.choices(words, k=40)) + " " + passage + "\n" + " ".join(pick.choices(words, k=n)) for n in (1, 70, 9)]
    rows += [None, "", "  \n", "one two", "ONE two", "a", " ".join(["same"] * 120), " ".join(["same"] * 55), "x" * 50_000]
    return [(3 * i + 1, text, "x") for i, text in enumerate(rows)]


def test_near_duplicates_match_brute_force(spark):
    rows = _texts()
    sets = {}
    for i, text, _ in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert len(set(label.values())) < len(label) - 8
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label.values())


def test_repeated_rows_stay_as_many_as_they_are_until_one_is_kept(spark):
    # The address is made up for the test.
    rows = [(1, "write to some.one@example.com today", "a")] * 3 + [(1, "another text of id one", "a"), (2, "plain words only here", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = sorted(r.text for r in mask_personal_data(docs).collect())
    assert masked == ["another text of id one", "plain words only here"] + ["write to <email> today"] * 3
    uses = training_order(docs).collect()
    assert sum(r.taken for r in uses) == int(1.5 * sum(len(text.split()) for _, text, _ in rows))
    assert len(uses) <= 2 * len(rows)
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == [1, 2]


def test_repeated_passages_match_brute_force(spark):
    rows = _texts()
    starts = {}
    for i, text, _ in rows:
        own = (text or "").split()
        for k in range(len(own) - 49):
            starts.setdefault(tuple(own[k : k + 50]), set()).add(i)
    want = {}
    for i, text, _ in rows:
        own = (text or "").split()
        gone = {k + j for k in range(len(own) - 49) if min(starts[tuple(own[k : k + 50])]) < i for j in range(50)}
        want[i] = (len(own), len(gone), " ".join(x for k, x in enumerate(own) if k not in gone))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert sum(x[1] for x in want.values()) > 500


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_benchmark_items_are_found_in_other_case_and_with_an_edit(spark):
    pick = random.Random(9)
    words = [f"term{i}" for i in range(2000)]
    question, answer = pick.choices(words, k=30), pick.choices(words, k=5)
    item = " ".join(question) + ". " + " ".join(answer) + "."
    filler = lambda n: " ".join(pick.choices(words, k=n))
    edited = list(question)
    edited[3] = "changed"
    docs = spark.createDataFrame([
        (1, filler(300) + " " + item.upper() + filler(200)), (2, filler(50) + " " + " ".join(edited + answer)),
        (3, filler(500)), (4, " ".join(question[:12])), (5, None), (6, ""), (7, " ".join(sorted(question + answer))),
    ], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, items).collect()}
    assert found == {(1, 10), (2, 10)}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 6, 7}
    assert find_contaminated(docs, items.limit(0)).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert group_near_duplicates(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
