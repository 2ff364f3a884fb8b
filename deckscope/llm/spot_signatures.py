"""Fingerprints of documents by spot signatures.

A signature is a common word with the next content words after it.  Running text is
full of common words while menus and other boilerplate have few, so the set of
signatures stands for the text proper.  Some content words, picked by their hashes,
start signatures too, so tables and texts in other languages have several as well.
Sets of very different length can't be alike, which settles most comparisons before any
signature is looked at.  ``group_by_signatures`` joins all documents that way: sets meet
where they share a rare signature, and only those of the same or the next length band
are compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckscope.llm.components import components
from deckscope.llm.shingle_join import LEAST_SIMILARITY, bitmaps, links_in_groups
from deckscope.llm.staging import staged
from deckscope.llm.words import mix, slices, split_words, window_hashes

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans du est et il la le les ne par pas pour que qui sur un une "
    "como con de del el en es las los no para por se su y"
).split()
CHAIN_WORDS = 2

_ANCHOR_HASHES = np.unique(split_words(pa.array([" ".join(ANCHORS)])).hashes)


def _picked(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Content words that start a chain: those whose hash is above neither neighbour's.
    Only words with a whole chain after them count, so every text with such a word has
    a pick, and an edit changes no picks but those beside it."""
    able = np.zeros(len(hashes), bool)
    able[:-CHAIN_WORDS] = owner[CHAIN_WORDS:] == owner[:-CHAIN_WORDS]
    rank = np.where(able, hashes, np.iinfo(np.uint64).max)
    able[1:] &= rank[1:] <= rank[:-1]
    able[:-1] &= rank[:-1] <= rank[1:]
    return able


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Ascending signature hashes of every text.  Case (A-Z) and punctuation don't count.
    In a text without any chain every run of as many words is a signature, common or
    not; a shorter text has one of all its words, or none if it has no words."""
    words = split_words(texts, punctuation=False)
    owner = words.owner()
    common = np.isin(words.hashes, _ANCHOR_HASHES)
    content = np.flatnonzero(~common)
    anchors = np.sort(np.concatenate(
        [np.flatnonzero(common), content[_picked(words.hashes[content], owner[content])]]))
    at = np.searchsorted(content, anchors, side="right")
    whole = at + CHAIN_WORDS <= len(content)
    anchors, at = anchors[whole], at[whole]
    within = owner[content[at + CHAIN_WORDS - 1]] == owner[anchors] if len(at) else np.zeros(0, bool)
    anchors, at = anchors[within], at[within]
    value = words.hashes[anchors]
    for k in range(CHAIN_WORDS):
        value = mix(value + np.uint64(k + 1)) ^ words.hashes[content[at + k]]
    value = (mix(value) >> np.uint64(32)).astype(np.uint32)
    bounds = np.searchsorted(owner[anchors], np.arange(len(texts) + 1))
    sets = []
    for k in range(len(texts)):
        own = np.unique(value[bounds[k] : bounds[k + 1]])
        a, b = words.first[k], words.first[k + 1]
        if not len(own) and b > a:
            runs = window_hashes(words.hashes[a:b], min(CHAIN_WORDS + 1, b - a))
            own = np.unique((runs >> np.uint64(32)).astype(np.uint32))
        sets.append(own)
    return sets


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 below ``least``, which the lengths
    alone often settle.  Two empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(a) + len(b) - common)
    return found if found >= least else 0.0


def fingerprint(signatures: np.ndarray) -> str:
    """The set itself as text, four bytes a signature in ascending order."""
    return base64.b64encode(signatures.astype(">u4").tobytes()).decode()


def with_follower(docs: DataFrame, apply: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to ranges of doc_id in which every document is followed by the
    next one of the whole table, the last by the first.

    The function gets doc_id, text and own, in order; the final row of a range is not
    its own but the first of the next.  Range bounds are existing ids, as many as
    ``spark.sql.shuffle.partitions``, so each range knows where the next begins.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(parts)]
    row = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 100 * parts).alias("at"),
                   F.min("doc_id").alias("first")).first()
    starts = np.unique([row["first"], *row["at"]]) if row["first"] is not None else np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            part = np.searchsorted(starts, ids, side="right") - 1
            border = np.flatnonzero(starts[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), border])
            part = np.concatenate([part, (part[border] - 1) % len(starts)])
            own = np.arange(len(rows)) < len(ids)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *taken.columns, pa.array(own)],
                                             ["part", "doc_id", "text", "own"])

    ranges = docs.select("doc_id", "text").mapInArrow(deal, "part int, doc_id long, text string, own boolean")
    return ranges.groupBy("part").applyInArrow(
        lambda table: apply(table.sort_by([("own", "descending"), ("doc_id", "ascending")])), schema)


_EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare(table: pa.Table) -> pa.Table:
    rows = []
    ids = table.column("doc_id").to_pylist()
    texts = [x or "" for x in table.column("text").to_pylist()]
    edited = [x[: len(x) - len(x) // 4] + y[: len(x) // 4] for x, y in zip(texts, texts[1:])]

    def sets(values: list[str]) -> Iterator[np.ndarray]:
        batch = pa.RecordBatch.from_arrays([pa.array(values, pa.string())], ["text"])
        for part in slices(batch, "text"):
            yield from signature_sets(part.column("text"))

    own = list(sets(texts))
    for k, other in enumerate(sets(edited)):
        rows.append((ids[k], len(texts[k]), hashlib.sha256(edited[k].encode()).hexdigest(), fingerprint(own[k]),
                     fingerprint(other), likeness(own[k], other), likeness(own[k], own[k + 1])))
    kinds = (pa.int64(), pa.int64(), *(pa.string(),) * 3, *(pa.float64(),) * 2)
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                    [x.split()[0] for x in _EDITED.split(", ")])


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints hold: each document's fingerprint against that of its text
    with the last quarter replaced by the start of the next document, and against the
    next document's.  Null texts are empty.  A single document is followed by itself."""
    return with_follower(docs, _compare, _EDITED)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [own.astype(np.uint64) for own in signature_sets(part.column("text"))]
            hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
            bounds = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), bitmaps(mix(hashes), bounds),
                 pa.array([own.tobytes() for own in sets], pa.binary()),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.view(np.int64)))],
                ["doc_id", "n", "bits", "shingles", "signatures"])


def group_by_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_signatures`` and ``class_id`` for every document.

    Documents are linked if their signature sets share at least ``LEAST_SIMILARITY`` per
    cent of their union, without exception; class_id is the smallest doc_id reachable over
    links.  Null texts and texts without words have no signatures and stay alone.  Needs a
    unique doc_id; columns other than doc_id and text are ignored.
    """
    sets = staged(docs.select("doc_id", "text").mapInArrow(
        _full_sets, "doc_id long, n long, bits binary, shingles binary, signatures array<long>"))
    members = sets.where("n > 0").select("doc_id", "n", F.sha2("shingles", 256).alias("content"))
    classes = members.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    firsts = staged(sets.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"))
    # Alike sets have one of their rarest signatures in common: the others are too few to make them alike.
    held = firsts.select("doc_id", "n", F.explode("signatures").alias("group"))
    uses = held.groupBy("group").agg(F.count("*").alias("uses")).where("uses > 1")
    rarest = F.col("n") - F.ceil(F.col("n") * LEAST_SIMILARITY / 100) + 1
    # Signatures of one document only lead to no other, but they count among its rarest.
    alone = F.col("n") - F.count("*").over(Window.partitionBy("doc_id"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("uses", "group"))
    keyed = held.join(uses, "group").withColumn("place", place + alone).where(F.col("place") <= rarest)
    met = keyed.groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    groups = staged(keyed.select("group", "doc_id").join(met.select("group", "first"), "group"))
    links = links_in_groups(groups, firsts.select("doc_id", "n", "bits", "shingles"))
    joined = components(links).select(F.col("node").alias("first_id"), "component")
    labels = classes.join(joined, "first_id", "left").select("content", F.coalesce("component", "first_id").alias("class_id"))
    found = members.join(labels, "content").select("doc_id", F.col("n").alias("n_signatures"), "class_id")
    return found.union(sets.where("n = 0").select("doc_id", "n", "doc_id"))


def fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_resistance(spark.read.parquet(f"{sf_dir}/documents.parquet"))
