"""Scores text quality with a linear model on naive Bayes features.

A text is the set of its n-grams: three bytes in a row, and one or two word shapes in a
row (letter case, closing mark, repeat of the word before).  Each n-gram is scaled by
the log ratio of its frequency in good and in bad texts; on these features a
hinge-loss model is fitted by dual coordinate descent, and its margin is turned into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.words import mix, slices, split_words

FEATURE_BITS = 18
# Labelled documents that the model is fitted on at most, taken by a hash of doc_id.
SAMPLE_ROWS = 8_000
PASSES = 8
COST = 0.1
LEAST_SCORE = 0.3


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of every text, and the bounds of each text's own."""
    words = split_words(texts, lower=False)
    data, n = words.data, len(texts)
    owner = words.owner()
    byte = data.astype(np.uint32)
    triples = byte[:-2] << 16 | byte[1:-1] << 8 | byte[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    text = np.repeat(np.arange(n), np.diff(words.text))
    whole = text[: len(triples)] == text[2:] if len(triples) else np.zeros(0, bool)
    first, last = data[words.start], data[words.end - 1]
    second = data[np.minimum(words.start + 1, words.end - 1)]
    upper = lambda x: (x >= 65) & (x <= 90)
    mark = np.where((last < 128) & ~((last | 32) >= 97) & ~((last >= 48) & (last <= 57)), last, 0).astype(np.uint32)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    shape = (1 << 24) + (mark << 3 | upper(first) << 2 | upper(second) << 1 | again)
    pairs = (2 << 24) + ((shape[:-1] & 2047) << 11 | (shape[1:] & 2047))
    joined = owner[:-1] == owner[1:]
    grams = np.concatenate([triples[whole], shape, pairs[joined]]).astype(np.uint64)
    holder = np.concatenate([text[: len(triples)][whole], owner, owner[:-1][joined]])
    number = mix(grams) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique(holder.astype(np.uint64) << np.uint64(FEATURE_BITS) | number)
    bounds = np.searchsorted(keys >> np.uint64(FEATURE_BITS), np.arange(n + 1).astype(np.uint64))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), bounds


@dataclass
class Model:
    """Weight of each n-gram, and the line from margin to log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; texts without n-grams get the base rate's."""
        grams, bounds = ngram_sets(texts)
        total = np.concatenate([[0.0], np.cumsum(self.weights[grams])])
        margin = (total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _descend(rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent, one document at a time.  Rows have
    unit-free length: each is divided by the root of its number of n-grams."""
    weights = np.zeros(len(ratio))
    values = [ratio[row] / np.sqrt(max(len(row), 1)) for row in rows]
    squares = np.array([max(x @ x, 1e-12) for x in values])
    # Both classes weigh the same, however rare one is.
    cost = COST * len(rows) / (2 * np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum()))
    dual = np.zeros(len(rows))
    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            step = np.clip(dual[i] - (sign[i] * (weights[rows[i]] @ values[i]) - 1) / squares[i], 0, cost[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * values[i]
    return weights * ratio


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    x = np.stack([margin, np.ones_like(margin)], 1)
    line = np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line += np.linalg.solve(curve, x.T @ (target - p))
    return float(line[0]), float(line[1])


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``SAMPLE_ROWS`` documents among labels (doc_id, quality 0 or 1).
    With labels of one kind only, every score is that kind's smoothed share."""
    sample = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    ids = sample.select("doc_id", "quality").toPandas()
    chosen = docs.sparkSession.createDataFrame(ids, "doc_id long, quality int")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = ngram_sets(part.column("text"))
                rows = [grams[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "grams"])

    # The sample is bounded, so it goes to the documents.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(sets, "doc_id long, quality int, grams binary").toPandas().sort_values("doc_id"))
    grams = [np.frombuffer(x, np.int32) for x in rows["grams"]]
    good = rows["quality"].to_numpy() == 1
    size = 1 << FEATURE_BITS
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(size), 0.0, float(np.log(share / (1 - share))))

    def share_of(kind: bool) -> np.ndarray:
        count = 1 + np.bincount(np.concatenate([x for x, own in zip(grams, good) if own == kind]), minlength=size)
        return count / count.sum()

    ratio = np.log(share_of(True) / share_of(False))
    # The curve is drawn through documents that the weights were not fitted on.
    fitted = np.arange(len(grams)) % 4 > 0
    if len(set(good[fitted])) < 2 or len(set(good[~fitted])) < 2:
        fitted = np.ones(len(grams), bool)
    weights = _descend([x for x, own in zip(grams, fitted) if own], np.where(good[fitted], 1.0, -1.0), ratio)
    asked = ~fitted if not fitted.all() else fitted
    margin = np.array([weights[x].sum() / np.sqrt(max(len(x), 1)) for x, own in zip(grams, asked) if own])
    return Model(weights, *_calibrate(margin, good[asked]))


def quality_of(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of every text; null counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        found = [model.scores(part.column("text")) for part in slices(batch, "text")]
        return pd.Series(np.concatenate([np.zeros(0), *found]))

    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model sees: a fixed fifth by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_of(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
