"""Groups by spot signatures against a comparison of all pairs."""

import random

import pyarrow as pa

from deckscope.llm.spot_signatures import group_by_signatures, likeness, signature_sets


def _texts():
    """Made-up texts: near copies in chains and large groups, repeats, odd ones."""
    rng = random.Random(5)
    words = ["the", "of", "is", "and"] * 8 + [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", "a", "the the the", "x y", "x y", "é ü 漢字 漢字"]
    for size, copies in ((40, 6), (120, 30), (700, 8), (15, 5)):
        text = rng.choices(words, k=size)
        for k in range(copies):
            texts.append(" ".join(text))
            if k % 3:
                for _ in range(max(1, size // 100)):
                    text[rng.randrange(size)] = rng.choice(words)
    texts += [" ".join(rng.choices(words, k=rng.randrange(3, 90))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    sets = signature_sets(pa.array([x or "" for x in texts]))
    root = list(range(len(texts)))
    linked = 0
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i]) and len(sets[j]) and likeness(sets[i], sets[j]) >= 0.8:
                linked += 1
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "doc_id long, text string, first string")
    found = {row.doc_id: (row.n_signatures, row.class_id) for row in group_by_signatures(docs).collect()}
    assert linked > 100
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_by_signatures(docs).collect() == []
