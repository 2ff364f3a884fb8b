"""Groups documents whose shingle sets are alike, by an exact join in tiles.

1. Each set gets a bitmap of its hashed shingles.  Bits that only one of two sets has
   bound their overlap from above, which rules out most pairs without the sets.
2. Alike sets share one of their rarest shingles, so sets meet only where they do.  The
   others there are first compared with the smallest doc_id.  What differs from it is compared
   with the rest in tiles: sets of similar size, in parts of bounded weight.
3. Sets that the bitmaps can't tell apart form candidate groups.  Within those the same
   two steps run on the full sets, by exact intersection of sorted arrays.

Links that join nothing new are left out, so large groups of copies give few of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.components import components
from deckscope.llm.near_duplicates import SHINGLE_WORDS, shingle_sets
from deckscope.llm.staging import staged
from deckscope.llm.words import mix, slices, split_words, window_hashes

LEAST_SIMILARITY = 80  # per cent
# Common shingles, which count as the least rare, occur more than once in this many
# characters: a list of them never has more entries than this, however long the texts.
COMMON_SHARE = 1 << 21
# Shingles on each side of a tile.
TILE_SHINGLES = 1 << 19


def _alike(common: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes and this overlap are similar enough."""
    return (100 + LEAST_SIMILARITY) * common >= LEAST_SIMILARITY * (size + other)


def _common_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that repeat within some megabytes of text, with their counts."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        own = n > 2
        return pa.RecordBatch.from_arrays([pa.array(shingle[own].view(np.int64)), pa.array(n[own])], ["shingle", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            held.append(window_hashes(split_words(part.column("text")).hashes, SHINGLE_WORDS))
            size += len(held[-1])
            if size > 1 << 21:
                yield counted()
                held, size = [], 0
    yield counted()


def bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bitmap for each set, of a power of two of bits that is no less than its size."""
    sizes = np.diff(bounds)
    width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    start = np.cumsum(width) - width
    bits = np.zeros(int(width.sum()), bool)
    bits[np.repeat(start, sizes) + (hashes & np.repeat(width - 1, sizes).astype(np.uint64)).astype(np.int64)] = True
    data = np.packbits(bits, bitorder="little")
    return pa.array([data[a : a + n].tobytes() for a, n in zip(start // 8, width // 8)], pa.binary())


def _folded(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of ``width`` 64-bit words; wider ones are folded onto themselves."""
    out = np.empty((len(bitmaps), width), np.uint64)
    sizes = np.array([len(x) // 8 for x in bitmaps])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        rows = np.frombuffer(b"".join([bitmaps[i] for i in own]), np.uint64).reshape(len(own), -1, width)
        out[own] = np.bitwise_or.reduce(rows, axis=1)
    return out


def _may_be_alike(size: np.ndarray, bits: np.ndarray, other: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Whether the bitmaps leave room for enough overlap: every bit that only one set has
    stands for a shingle that the other lacks."""
    shared = np.bitwise_count(bits & other_bits).sum(axis=-1, dtype=np.int64)
    left = size - np.bitwise_count(bits).sum(axis=-1, dtype=np.int64) + shared
    right = other - np.bitwise_count(other_bits).sum(axis=-1, dtype=np.int64) + shared
    return _alike(np.minimum(left, right), size, other)


def _overlap(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    return int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x))


def _sketches(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, identity, bitmap and rarest shingles of every set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingle_sets(split_words(part.column("text")))
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                count = np.where(common[at] == hashes, counts[at], 0) if len(common) else np.zeros(len(hashes), np.int64)
                order = np.lexsort((count, owner))
                # Alike sets have one of these in common: the others are too few to make them alike.
                rarest = sizes - (LEAST_SIMILARITY * sizes + 99) // 100 + 1
                rarest[sizes == 0] = 0
                own = np.arange(len(hashes)) - bounds[owner] < rarest[owner]
                keys = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(rarest)]).astype(np.int32), pa.array(hashes[order][own].view(np.int64)))
                totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
                identity = [pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)) for total in totals]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *identity, bitmaps(hashes, bounds), keys],
                    ["doc_id", "n", "set_a", "set_b", "bits", "keys"])

    return sketch


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(split_words(part.column("text")))
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), bitmaps(hashes, bounds), sets], ["doc_id", "n", "bits", "shingles"])


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each set with the first of its group."""
    for batch in batches:
        size, other = batch.column("n").to_numpy(), batch.column("first_n").to_numpy()
        bits, other_bits = batch.column("bits").to_pylist(), batch.column("first_bits").to_pylist()
        linked = np.zeros(batch.num_rows, bool)
        width = np.array([min(len(a), len(b)) // 8 for a, b in zip(bits, other_bits)])
        for w in np.unique(width):
            own = np.flatnonzero(width == w)
            linked[own] = _may_be_alike(size[own], _folded([bits[i] for i in own], w),
                                        other[own], _folded([other_bits[i] for i in own], w))
        if "shingles" in batch.schema.names:
            for i in np.flatnonzero(linked):
                overlap = _overlap(batch.column("shingles")[i].as_py(), batch.column("first_shingles")[i].as_py())
                linked[i] = _alike(overlap, size[i], other[i])
        yield pa.RecordBatch.from_arrays(
            [batch.column("first"), batch.column("doc_id"), pa.array(linked)], ["first", "doc_id", "linked"])


def _links_in_tile(tile: pa.Table) -> list[tuple[int, int]]:
    """Links of the sets asked for that join what is not joined yet."""
    ids, size = tile.column("doc_id").to_numpy(), tile.column("n").to_numpy()
    asked = tile.column("asked").to_numpy()
    bitmaps = tile.column("bits").to_pylist()
    bits = _folded(bitmaps, min(len(x) for x in bitmaps) // 8)
    sets = tile.column("shingles").to_pylist() if "shingles" in tile.schema.names else None
    # What is linked with the group's first document is joined from the start.
    root = np.where(tile.column("linked").to_numpy(), -1, np.unique(ids, return_inverse=True)[1])
    links = []
    for i in np.flatnonzero(asked):
        near = np.flatnonzero(~asked & (root != root[i]))
        near = near[_may_be_alike(size[i], bits[i], size[near], bits[near])]
        for j in near:
            if root[j] != root[i] and (sets is None or _alike(_overlap(sets[i], sets[j]), size[i], size[j])):
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of tile after tile; the rows of a tile follow each other."""
    held: list[pa.RecordBatch] = []

    def linked(tiles: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = _links_in_tile(pa.Table.from_batches(tiles)) if tiles else []
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    last = None
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in _TILE])
        first = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])) if batch.num_rows else []
        for at, to in zip(first, [*first[1:], batch.num_rows]):
            if last != (last := tuple(key[:, at])):
                yield linked(held)
                held = []
            held.append(batch.slice(at, to - at))
    yield linked(held)


_TILE = ("group", "band", "part", "other")


def links_in_groups(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Links (a, b) that join all alike sets of each group.

    ``members`` has group, first (the smallest doc_id of the group) and doc_id; ``facts`` has n and
    bits, and shingles where sets are to be compared in full."""
    kind = ", shingles binary" if "shingles" in facts.columns else ""
    pairs = members.where("doc_id > first").select("first", "doc_id").distinct()
    firsts = facts.select([F.col(c).alias("first" if c == "doc_id" else f"first_{c}") for c in facts.columns])
    tested = staged(pairs.join(facts, "doc_id").join(firsts, "first").mapInArrow(
        _with_first, "first long, doc_id long, linked boolean"))
    # Groups of two are done; in larger ones, what differs from the first may be like another.
    several = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 2").select("group")
    band = F.floor(F.log("n") / math.log(100 / LEAST_SIMILARITY)).cast("int")
    rows = members.where("doc_id > first").join(tested, ["first", "doc_id"]).join(several, "group").join(
        facts.select("doc_id", "n"), "doc_id").select("group", "doc_id", "n", "linked", band.alias("band"))
    rows = staged(rows)
    asked = rows.where("not linked")
    met = rows.select("group", "doc_id", "n", "linked", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    parts = F.ceil(F.sum("n") / TILE_SHINGLES).cast("int")
    tiles = asked.groupBy("group", "band").agg(parts.alias("parts")).join(
        met.groupBy("group", "band").agg(parts.alias("others"), F.count("*").alias("size")).where("size > 1").drop("size"),
        ["group", "band"])
    deal = F.xxhash64("doc_id")
    left = asked.join(tiles, ["group", "band"]).select(
        "group", "band", F.pmod(deal, "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"), "doc_id", "linked", F.lit(True).alias("asked"))
    right = met.join(tiles, ["group", "band"]).select(
        "group", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(deal, "others").cast("int").alias("other"), "doc_id", "linked", F.lit(False).alias("asked"))
    within = (left.union(right).join(facts, "doc_id").repartition(*_TILE).sortWithinPartitions(*_TILE)
              .mapInArrow(_tiles, "a long, b long"))
    return tested.where("linked").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(within)


def _common(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The common shingles in ascending order, and how often they occur."""
    least = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) / COMMON_SHARE
    counts = docs.mapInArrow(_common_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > max(least, 16)).toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Words are folded to lower case (A-Z).  Two documents are linked if their sets share at
    least ``LEAST_SIMILARITY`` per cent of their union, without exception; component_id is
    the smallest doc_id reachable over links.  Null texts and texts without words have an
    empty set and stay alone.  Needs a unique doc_id (links of rows that share one may
    count for each of them); columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = staged(docs.mapInArrow(
        _sketches(*_common(docs)), "doc_id long, n long, set_a long, set_b long, bits binary, keys array<long>"))
    members = sketches.select("doc_id", "n", "set_a", "set_b").where("n > 0")
    classes = members.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.where("n > 0").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = firsts.select("doc_id", F.explode("keys").alias("group"))
    met = keyed.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("size > 1")
    # Shingles with the same holders lead to the same pairs: one of them is enough.
    met = met.groupBy("first", "size", "who").agg(F.min("group").alias("group")).select("group", "first")
    groups = staged(keyed.join(met, "group").select("group", "first", "doc_id"))
    facts = sketches.select("doc_id", "n", "bits").where("n > 0")
    candidates = staged(components(links_in_groups(groups, facts)))
    sets = staged(docs.join(candidates.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id long, n long, bits binary, shingles binary"))
    links = links_in_groups(candidates.select(F.col("component").alias("group"), F.col("component").alias("first"),
                                     F.col("node").alias("doc_id")), sets)
    joined = components(links).select(F.col("node").alias("first_id"), "component")
    labels = classes.join(joined, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    found = members.join(labels, ["set_a", "set_b"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.union(sketches.where("n = 0").select("doc_id", "n", "doc_id"))


def similar_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
