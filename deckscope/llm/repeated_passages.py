"""Removes passages that repeat, word for word, from a document with a smaller id.

1. Every document is cut into fixed blocks of 25 words, which are indexed, and every
   rolling window of 25 words probes the index.  A passage of 50 words always covers a
   whole block, so each repeat has a hit.
2. Hits are extended: the 50-word windows around them are compared, and those that also
   start in a smaller document are removed.  Overlapping windows join to the maximal
   exact repeat.

Windows travel as packed arrays, dealt by hash, so a passage that thousands of
documents share is a few bytes a copy and never a pair per two copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.words import Words, mix, numbers, planes, slices, split_words, window_hashes

PASSAGE_WORDS = 50
BLOCK_WORDS = PASSAGE_WORDS // 2

_PACKED = "part int, ids binary, spans binary, places binary, hashes binary"
_NAMES = [x.split()[0] for x in _PACKED.split(", ")]


def _pack(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None) -> tuple[bytes, bytes, bytes, bytes]:
    """Word positions within documents, the positions of each document together and
    in order, with or without a hash each."""
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    last = np.concatenate([first[1:], [len(ids)]]) - 1
    spans = places[last] + 1
    along = places + np.repeat(np.cumsum(spans) - spans, last - first + 1)
    return ids[first].tobytes(), planes(spans), planes(np.diff(along, prepend=0)), b"" if hashes is None else hashes.tobytes()


def _unpack(table: pa.Table, kind: str = "uint64") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, positions and hashes, if any, of packed rows, one after the other."""
    ids, places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, kind)]
    for row in table.select(_NAMES[1:]).to_pylist():
        own, ends = np.frombuffer(row["ids"], np.int64), np.cumsum(numbers(row["spans"]))
        along = np.cumsum(numbers(row["places"]))
        which = np.searchsorted(ends, along, side="right")
        ids.append(own[which])
        places.append(along - np.concatenate([[0], ends])[which])
        hashes.append(np.frombuffer(row["hashes"], kind))
    return np.concatenate(ids), np.concatenate(places), np.concatenate(hashes)


def _deal(part: np.ndarray, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One packed row for each part."""
    order = np.argsort(part, kind="stable")
    part, ids, places = part[order], ids[order], places[order]
    hashes = None if hashes is None else hashes[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [_pack(ids[a:b], places[a:b], None if hashes is None else hashes[a:b]) for a, b in zip(first, [*first[1:], len(part)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[first], pa.int32()), *(pa.array([row[k] for row in rows], pa.binary()) for k in range(4))], _NAMES)


def _home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part that a document's text is dealt to."""
    return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _windows(words: Words, ids: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Document, position in it, hash and position in all texts of every window that
    lies within one document."""
    hashes = window_hashes(words.hashes, width)
    owner = words.owner()
    whole = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    owner = owner[whole]
    return ids[owner], whole - words.first[owner], hashes[whole], whole


def _probes(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 21):
                ids, places, hashes, _ = _windows(
                    split_words(rows.column("text"), lower=False), np.asarray(rows.column("doc_id")), BLOCK_WORDS)
                yield _deal(((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), ids, places,
                            hashes.astype(np.uint32))

    return probe


def _hits(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Where a block of one document is met by a window of a later one, on both sides.
    Chance hits of the short hashes do no harm, as every hit is compared in full."""

    def match(table: pa.Table) -> pa.Table:
        ids, places, keys = _unpack(table, "uint32")
        block = places % BLOCK_WORDS == 0
        index = np.unique(keys[block])
        at = np.searchsorted(index, keys)
        at[at == len(index)] = 0
        met = np.flatnonzero(index[at] == keys) if len(index) else np.zeros(0, np.int64)
        ids, places, block, at = ids[met], places[met], block[met], at[met]
        earliest = np.full(len(index), np.iinfo(np.int64).max)
        np.minimum.at(earliest, at[block], ids[block])
        latest = np.full(len(index), np.iinfo(np.int64).min)
        np.maximum.at(latest, at, ids)
        hit = (ids > earliest[at]) | (block & (ids < latest[at]))
        ids, places = ids[hit], places[hit]
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        return pa.Table.from_batches([_deal(_home(ids, parts), ids, places)])

    return match


def _marks(words: Words, ids: np.ndarray, found: tuple, before: int, after: int) -> np.ndarray:
    """Words that lie from ``before`` words before to ``after`` words after a found place."""
    docs, places, _ = found
    order = np.argsort(ids)
    at = np.searchsorted(ids[order], docs)
    at[at == len(ids)] = 0
    own = ids[order][at] == docs
    text, places = order[at[own]], places[own]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(words.first[text] + places - before, words.first[text]), 1)
    np.add.at(change, np.minimum(words.first[text] + places + after + 1, words.first[text + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def _texts(table: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
    table = table.combine_chunks()
    for batch in table.to_batches():
        for rows in slices(batch, "text", 1 << 21):
            yield rows.column("text"), np.asarray(rows.column("doc_id"))


def _extensions(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        out = [_deal(*(np.zeros(0, np.int64),) * 3)]
        found = _unpack(hits)
        for text, ids in _texts(texts):
            words = split_words(text, lower=False)
            near = _marks(words, ids, found, PASSAGE_WORDS - BLOCK_WORDS, 0)
            docs, places, hashes, start = _windows(words, ids, PASSAGE_WORDS)
            own = near[start]
            docs, places, hashes = docs[own], places[own], hashes[own]
            out.append(_deal((hashes % np.uint64(parts)).astype(np.int64), docs, places, hashes))
        return pa.Table.from_batches(out)

    return extend


def _repeats(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Windows that also start in a document with a smaller id."""

    def repeat(table: pa.Table) -> pa.Table:
        ids, places, hashes = _unpack(table)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
        least = np.minimum.reduceat(ids[order], first) if len(order) else ids
        later = order[ids[order] > np.repeat(least, np.diff([*first, len(order)]))]
        later = later[np.lexsort((places[later], ids[later]))]
        return pa.Table.from_batches(
            [_deal(_home(ids[later], parts), ids[later], places[later])])

    return repeat


def _without(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    out = [pa.RecordBatch.from_pydict({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                                       "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})]
    found = _unpack(repeats)
    for text, ids in _texts(texts):
        words = split_words(text, lower=False)
        kept = ~_marks(words, ids, found, 0, PASSAGE_WORDS - 1)
        total = np.concatenate([[0], np.cumsum(~kept)])
        removed = total[words.first[1:]] - total[words.first[:-1]]
        data = words.data.tobytes()
        left = []
        for k, n in enumerate(removed):
            own = data[words.text[k] : words.text[k + 1]].split()
            left.append(b" ".join(compress(own, kept[words.first[k] : words.first[k + 1]]) if n else own).decode())
        out.append(pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()),
             pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", "text"]))
    return pa.Table.from_batches(out)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every document.

    A word is removed if it lies in ``PASSAGE_WORDS`` consecutive words that also start in
    a document with a smaller doc_id; case and marks count.  The remaining words are
    joined by one blank.  Repeats are judged on the texts as given.  Null and blank
    texts have no words and an empty text.  Needs a unique doc_id; columns other than
    doc_id and text are ignored.

    Work is dealt into ``spark.sql.shuffle.partitions`` parts, each held in memory by one
    task: set it so that a part of the texts is some tens of megabytes.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    probes = docs.mapInArrow(_probes(parts), _PACKED)
    hits = probes.groupBy("part").applyInArrow(_hits(parts), _PACKED)

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = pa.array(_home(np.asarray(batch.column("doc_id")), parts), pa.int32())
            yield pa.RecordBatch.from_arrays([part, *batch.columns], ["part", "doc_id", "text"])

    texts = docs.mapInArrow(home, "part int, doc_id long, text string").groupBy("part")
    windows = texts.cogroup(hits.groupBy("part")).applyInArrow(_extensions(parts), _PACKED)
    repeats = windows.groupBy("part").applyInArrow(_repeats(parts), _PACKED)
    return texts.cogroup(repeats.groupBy("part")).applyInArrow(
        _without, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document, as word counts and a checksum."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
