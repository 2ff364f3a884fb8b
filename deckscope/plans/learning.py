"""Learned models of play data with Spark ML: battle outcome prediction, deck
archetype clusters and card embeddings.

Features are built with DataFrame expressions and Spark ML transformers, and
models train on the executors.  Outcome predictions are cross-fitted: battles
are assigned to folds by a seeded hash of the match (reproducible, no shuffle,
and the same for both players' logs of it), and each fold is scored by a model trained on the others, so every
battle gets a held-out score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.operators.pairs import deck_card_arrays
from deckscope.plans.maintenance import match_id
from deckscope.plans.warehouse import warehouse_for
from deckscope.sources.warehouse_store import Warehouse

# Cross-fitting folds of the outcome model.
FOLDS = 3
SEED = 7


def outcome_examples(wh: Warehouse, folds: int = FOLDS) -> DataFrame:
    """One example per decided battle from the team's point of view: both decks'
    cards, starting trophies, whether the team won, and a fold number from a
    seeded hash of the match.  Without both sides' trophies their difference is 0."""
    arrays = deck_card_arrays(wh.deck_cards)
    own = arrays.select("deck_id", F.col("ids").cast("array<string>").alias("own_cards"))
    rival = arrays.select(F.col("deck_id").alias("rival_deck_id"), F.col("ids").cast("array<string>").alias("rival_cards"))
    team = wh.participations.where((F.col("side") == 0) & (F.col("crowns") != F.col("rival_crowns")))
    rival_trophies = wh.participations.where(F.col("side") == 1).select(
        "battle_id", F.col("trophies_before").alias("rival_trophies"))
    ex = team.join(own, "deck_id", "left").join(rival, "rival_deck_id", "left").join(rival_trophies, "battle_id", "left")
    empty = F.array().cast("array<string>")
    return ex.select(
        "battle_id",
        F.coalesce("own_cards", empty).alias("own_cards"),
        F.coalesce("rival_cards", empty).alias("rival_cards"),
        F.coalesce((F.col("trophies_before") - F.col("rival_trophies")).cast("double") / 1000.0, F.lit(0.0))
        .alias("trophy_diff"),
        (F.col("trophies_before").isNull() | F.col("rival_trophies").isNull()).cast("double").alias("no_trophies"),
        F.col("is_winner").cast("double").alias("label"),
        F.pmod(F.xxhash64(F.lit(SEED), match_id()), F.lit(int(folds))).cast("int").alias("fold"),
    )


def _card_vectors(wh: Warehouse, *columns: tuple[str, str]) -> list[CountVectorizerModel]:
    """Card lists as 0/1 vectors with one place for each card of the ``cards`` table."""
    cards = [str(r["card_id"]) for r in wh.cards.select("card_id").orderBy("card_id").collect()]
    return [CountVectorizerModel.from_vocabulary(cards, inputCol=c, outputCol=out, binary=True) for c, out in columns]


def _outcome_pipeline(wh: Warehouse, max_iter: int) -> Pipeline:
    return Pipeline(stages=[
        *_card_vectors(wh, ("own_cards", "own"), ("rival_cards", "rival")),
        VectorAssembler(inputCols=["own", "rival", "trophy_diff", "no_trophies"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])


def battle_outcome_model(wh: Warehouse, folds: int = FOLDS, max_iter: int = 50) -> DataFrame:
    """Score every decided battle with a model that never saw it (cross-fitting:
    each fold is scored by a model trained on the other folds).  Columns:
    battle_id, label (team won), win_probability, prediction, fold."""
    # Every fold and every step of the fit reads the examples again.
    ex = outcome_examples(wh, folds).checkpoint()
    pipeline = _outcome_pipeline(wh, max_iter)
    scored = []
    for k in range(int(folds)):
        model = pipeline.fit(ex.where(F.col("fold") != k))
        scored.append(model.transform(ex.where(F.col("fold") == k)))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out.select(
        "battle_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("win_probability"),
        F.col("prediction").cast("int").alias("prediction"), "fold",
    )


def held_out_quality(scored: DataFrame) -> DataFrame:
    """accuracy and area under the ROC curve of scored held-out battles."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")).withColumn(
        "auc", F.lit(auc))


def deck_archetype_clusters(wh: Warehouse, k: int = 8, seed: int = SEED) -> DataFrame:
    """deck_id, cluster, games: k-means over decks' card sets, each deck weighted
    by how often it was played."""
    arrays = deck_card_arrays(wh.deck_cards).select("deck_id", F.transform("ids", lambda c: c.cast("string")).alias("tokens"))
    games = wh.participations.groupBy("deck_id").agg(F.count(F.lit(1)).alias("games"))
    decks = arrays.join(games, "deck_id").withColumn("weight", F.col("games").cast("double"))
    features = _card_vectors(wh, ("tokens", "features"))[0].transform(decks)
    model = KMeans(k=k, seed=seed, weightCol="weight", featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("deck_id", F.col("cluster").cast("int").alias("cluster"), "games")


def card_embeddings(wh: Warehouse, size: int = 16, seed: int = SEED, partitions: int = 8) -> DataFrame:
    """card_id, name, embedding: Word2Vec vectors learned from decks as sentences
    of cards, so cards that share decks get similar vectors.  Each distinct deck
    is one sentence; training runs on ``partitions`` tasks (Word2Vec's default
    is one)."""
    sentences = deck_card_arrays(wh.deck_cards).select(F.transform("ids", lambda c: c.cast("string")).alias("deck"))
    w2v = Word2Vec(vectorSize=size, windowSize=8, minCount=1, seed=seed, inputCol="deck", outputCol="v",
                   maxIter=5, numPartitions=int(partitions))
    vectors = w2v.fit(sentences).getVectors()
    return vectors.select(F.col("word").cast("int").alias("card_id"), vector_to_array("vector").alias("embedding")).join(
        wh.cards.select("card_id", "name"), "card_id", "left").select("card_id", "name", "embedding")


def similar_cards(embeddings: DataFrame, card_id: int, k: int = 5) -> DataFrame:
    """The ``k`` cards with the highest cosine similarity to one card.

    Vectors are exploded into (card, component) rows and joined to the target's
    components on the component index, so the dot products are a grouped sum."""
    parts = embeddings.select("card_id", "name", F.posexplode("embedding").alias("i", "v"))
    target = parts.where(F.col("card_id") == int(card_id)).select("i", F.col("v").alias("t"))
    sums = (
        parts.where(F.col("card_id") != int(card_id))
        .join(target, "i")
        .groupBy("card_id", "name")
        .agg(F.sum(F.col("v") * F.col("t")).alias("dot"), F.sum(F.col("v") * F.col("v")).alias("vv"),
             F.sum(F.col("t") * F.col("t")).alias("tt"))
    )
    return (
        sums.select("card_id", "name", (F.col("dot") / F.sqrt(F.col("vv") * F.col("tt"))).alias("similarity"))
        .orderBy(F.col("similarity").desc(), "card_id")
        .limit(int(k))
    )


def battle_outcome_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return battle_outcome_model(warehouse_for(spark, data_dir))


def battle_outcome_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_quality(battle_outcome_model(warehouse_for(spark, data_dir)))


def deck_archetype_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deck_archetype_clusters(warehouse_for(spark, data_dir))


def card_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_embeddings(warehouse_for(spark, data_dir))
