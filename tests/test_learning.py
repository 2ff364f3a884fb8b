"""Learned jobs: held-out quality, clustering coverage, embedding sanity."""

from pyspark.sql import functions as F

from deckscope.plans import learning as L
from deckscope.plans.warehouse import warehouse_for
from tests.conftest import data_dir


def test_outcome_model_beats_the_majority_guess(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    scored = L.battle_outcome_model(wh)
    q = L.held_out_quality(scored).first()
    majority = scored.agg(F.avg("label")).first()[0]
    baseline = max(majority, 1 - majority)
    assert q["auc"] > 0.52
    assert q["accuracy"] >= baseline - 0.02
    # Every decided battle is scored once, by a model trained without it.
    assert scored.count() == L.outcome_examples(wh).count() == scored.select("battle_id").distinct().count()


def test_every_played_deck_gets_one_cluster(spark):
    wh = warehouse_for(spark, data_dir("odd"))
    out = L.deck_archetype_clusters(wh, k=5).collect()
    played = wh.participations.join(wh.deck_cards.select("deck_id").distinct(), "deck_id", "left_semi").select(
        "deck_id").distinct().count()
    assert len(out) == played == len({r["deck_id"] for r in out})
    assert {r["cluster"] for r in out} <= set(range(5))


def test_embeddings_cover_played_cards(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    emb = L.card_embeddings(wh)
    rows = emb.collect()
    assert {r["card_id"] for r in rows} == {r[0] for r in wh.deck_cards.select("card_id").distinct().collect()}
    assert all(len(r["embedding"]) == 16 for r in rows)
    near = L.similar_cards(emb, rows[0]["card_id"], k=3).collect()
    assert len(near) == 3 and near[0]["similarity"] >= near[-1]["similarity"]


def test_similar_cards_match_cosine_by_hand(spark):
    import numpy as np

    wh = warehouse_for(spark, data_dir("sf0.01"))
    emb = L.card_embeddings(wh)
    vecs = {r["card_id"]: np.array(r["embedding"]) for r in emb.collect()}
    target = sorted(vecs)[0]
    cos = {c: float(v @ vecs[target] / (np.linalg.norm(v) * np.linalg.norm(vecs[target])))
           for c, v in vecs.items() if c != target}
    want = sorted(cos, key=lambda c: (-cos[c], c))[:5]
    got = L.similar_cards(emb, target, k=5).collect()
    assert [r["card_id"] for r in got] == want
