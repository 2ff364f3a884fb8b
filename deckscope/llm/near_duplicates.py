"""Groups near-duplicate documents by MinHash.

1. Each text becomes a set of word shingles and a sketch: the minima of many universal
   hash functions over the set, folded into bands.  Texts with equal sets form one
   class from here on.
2. Classes that share a band are candidates.  Candidates are gathered by connected
   components, cut into blocks of bounded size.
3. Within and between the blocks of a component the full sets are compared exactly.
   Links that hold are joined to components again, which are the groups.

A link of just the least similarity is missed with a chance of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.components import components
from deckscope.llm.staging import staged
from deckscope.llm.words import Words, mix, slices, split_words, window_hashes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 75  # per cent
BANDS, BAND_MINIMA = 50, 5
BLOCK_SHINGLES = 1 << 18

_random = np.random.default_rng(20260301)
_FACTORS = _random.integers(0, 1 << 63, BANDS * BAND_MINIMA).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, BANDS * BAND_MINIMA).astype(np.uint64)


def shingle_sets(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and the bounds of each
    text's own.  A text with fewer words than ``width`` has one shingle of them all."""
    owner = words.owner()
    hashes = window_hashes(words.hashes, width)
    whole = owner[: len(hashes)] == owner[width - 1 :] if len(hashes) else np.zeros(0, bool)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    single = [mix(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))
              for a, b in zip(words.first[short], words.first[short + 1])]
    hashes = np.concatenate([hashes[whole], *single])
    owner = np.concatenate([owner[: len(whole)][whole], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 19):
            hashes, bounds = shingle_sets(split_words(part.column("text")))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            bands = np.zeros((BANDS, len(sizes)), np.uint64)
            identity = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                at = bounds[full]
                for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
                    least = np.minimum.reduceat(hashes * factor + offset, at)
                    bands[k // BAND_MINIMA, full] = mix(bands[k // BAND_MINIMA, full] + np.uint64(k + 1)) ^ least
                bands = mix(bands)
                identity[0, full] = np.add.reduceat(mix(hashes), at)
                identity[1, full] = np.add.reduceat(mix(hashes ^ _OFFSETS[0]), at)
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, bands.T.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(identity[0].view(np.int64)),
                 pa.array(identity[1].view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(split_words(part.column("text")))
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("component"), part.column("blocks"), sets],
                ["doc_id", "component", "blocks", "shingles"])


def _links_of_pair(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of two blocks (or within one) that join what is not yet
    joined; the rest would change no component.  All pairs that share a shingle are
    counted exactly, through the sets that hold each shingle."""
    group = group.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    own = (group["block"] == group["low"]).to_numpy()
    one_block = bool((group["low"] == group["high"]).iloc[0])
    indexed = np.flatnonzero(own)
    asked = indexed if one_block else np.flatnonzero(~own)
    if not len(indexed) or not len(asked):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    values = np.concatenate([sets[i] for i in indexed])
    holders = np.repeat(indexed, sizes[indexed])
    order = np.argsort(values, kind="stable")
    values, holders = values[order], holders[order]
    root = np.arange(len(sets))
    links = []
    for i in asked:
        low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
        runs = high - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        alike = 100 * common >= LEAST_SIMILARITY * (sizes + sizes[i] - common)
        alike &= (common > 0) & (root != root[i])
        for r in np.unique(root[alike]):
            links.append((i, np.flatnonzero(alike & (root == r))[0]))
            root[root == r] = root[i]
    ids = group["doc_id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Words are folded to lower case (A-Z).  Documents are linked if their sets share at
    least ``LEAST_SIMILARITY`` per cent of their union; component_id is the smallest
    doc_id reachable over links, and the document that has it is kept.  Null texts and
    texts without words have an empty set and stay alone.  Needs a unique doc_id and
    text; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = staged(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    members = sketches.select("doc_id", "n_shingles", "set_a", "set_b").where("n_shingles > 0")
    classes = members.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")
    in_band = staged(firsts.select("doc_id", F.explode("bands").alias("band")))
    leaders = in_band.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = staged(components(
        in_band.join(leaders, "band").where("doc_id > leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))))
    sizes = (
        candidates.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        .groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    asked = candidates.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks")
    sets = docs.join(asked, "doc_id").mapInArrow(
        _full_sets, "doc_id long, component long, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (
        sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .select("*", other)
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    links = pairs.groupBy("component", "low", "high").applyInPandas(_links_of_pair, "a long, b long")
    groups = components(links).select(F.col("node").alias("first_id"), "component")
    labels = classes.join(groups, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    found = members.join(labels, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    empty = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat, nearly or exactly, one with a smaller id.
    A doc_id stands for one document: of rows that share it one remains at most."""
    repeats = group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").dropDuplicates(["doc_id"])
