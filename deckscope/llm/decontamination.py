"""Finds training documents that contain benchmark items.

The items are indexed once, as BM25 postings whose impacts are divided by the item's
score for its own text, so an item found whole scores 1.  Every document is cut into
overlapping passages long enough to hold the longest item, and each passage is a query
over its distinct words.  Items are kept in blocks with the largest impact of each
word; only blocks whose bound reaches the threshold are scored item by item.  What
reaches the threshold is confirmed by the overlap of its question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.words import Words, slices, split_words, window_hashes

K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.75
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
# Items indexed at once: an index of so many is some tens of MB and goes to every
# executor.  A larger benchmark is searched part by part.
INDEX_ITEMS = 20_000
RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]*\s*\Z)")


def _words(texts: pa.Array) -> Words:
    return split_words(texts, punctuation=False)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer, the rest its question; one sentence alone
    is a question without answer."""
    parts = _LAST_SENTENCE.split(text.strip(), maxsplit=1)
    return (parts[0], parts[1]) if len(parts) == 2 else (text, "")


def _expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in the ranges begin:end, with the range it belongs to."""
    runs = end - begin
    which = np.repeat(np.arange(len(runs)), runs)
    return np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + begin[which], which


class ItemIndex:
    """Inverted BM25 index of benchmark items given as (item_id, question, answer)."""

    def __init__(self, items: list[tuple[int, str, str]]):
        words = _words(pa.array([f"{q} {a}" for _, q, a in items], pa.string()))
        lengths = np.diff(words.first)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] >= SHINGLE_WORDS]
        self.ids = np.array([items[i][0] for i in order], np.int64)
        self.parts = [(self._shingles(items[i][1]), _words(pa.array([items[i][2]])).hashes) for i in order]
        self.reach = max(int(lengths.max(initial=0)), 32)
        rank = np.full(len(items), -1)
        rank[order] = np.arange(len(order))
        owner = rank[words.owner()]
        self.words, term = np.unique(words.hashes[owner >= 0], return_inverse=True)
        pair, count = np.unique(term * max(len(order), 1) + owner[owner >= 0], return_counts=True)
        term, item = pair // max(len(order), 1), pair % max(len(order), 1)
        holders = np.bincount(term, minlength=len(self.words))
        rarity = np.log(1 + (len(order) - holders + 0.5) / (holders + 0.5))
        size = lengths[order][item] / max(lengths[order].mean(), 1) if len(order) else item
        impact = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size))
        self.item, self.impact = item, impact / np.bincount(item, impact)[item]
        self.item_bounds = np.searchsorted(term, np.arange(len(self.words) + 1))
        block = item // BLOCK_ITEMS
        first = np.flatnonzero(np.diff(term * (len(order) + 1) + block, prepend=-1))
        self.block, self.n_blocks = block[first], len(order) // BLOCK_ITEMS + 1
        self.most = np.maximum.reduceat(self.impact, first) if len(first) else self.impact
        self.block_bounds = np.searchsorted(term[first], np.arange(len(self.words) + 1))

    @staticmethod
    def _shingles(text: str) -> tuple[int, np.ndarray]:
        hashes = _words(pa.array([text])).hashes
        width = min(SHINGLE_WORDS, max(len(hashes), 1))
        return width, np.unique(window_hashes(hashes, width))

    def search(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word of the passage, item, score) of every passage and item that
        reach ``LEAST_SCORE``.  A passage is two neighbouring stretches of a text, each
        as long as the longest item, so any item lies whole in one of them."""
        if not len(self.words) or not len(words.hashes):
            return
        stretches = np.diff(words.first) // self.reach + 2
        base = np.cumsum(stretches) - stretches
        owner = words.owner()
        stretch = base[owner] + (np.arange(len(owner)) - words.first[owner]) // self.reach
        term = np.searchsorted(self.words, words.hashes)
        term[term == len(self.words)] = 0
        known = self.words[term] == words.hashes
        pair = np.unique(stretch[known] * len(self.words) + term[known])
        stretch, term = pair // len(self.words), pair % len(self.words)

        n = int(stretches.sum())
        place, which = _expand(self.block_bounds[term], self.block_bounds[term + 1])
        bound = np.bincount(stretch[which] * self.n_blocks + self.block[place], self.most[place],
                            n * self.n_blocks).reshape(n, self.n_blocks)
        bound = bound[:-1] + bound[1:] >= LEAST_SCORE
        begin = np.searchsorted(stretch, np.arange(n + 1))
        for passage in np.flatnonzero(bound.any(1)):
            own = np.unique(term[begin[passage] : begin[passage + 2]])
            place, _ = _expand(self.item_bounds[own], self.item_bounds[own + 1])
            place = place[bound[passage, self.item[place] // BLOCK_ITEMS]]
            scores = np.bincount(self.item[place], self.impact[place], len(self.ids))
            text = int(np.searchsorted(base, passage, side="right")) - 1
            for item in np.flatnonzero(scores >= LEAST_SCORE):
                yield text, int(words.first[text] + (passage - base[text]) * self.reach), int(item), float(scores[item])

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the question's shingles and of the answer's words in the passage."""
        (width, question), answer = self.parts[item]
        asked = np.isin(question, window_hashes(passage, width)).mean() if len(question) else 1.0
        return float(asked), float(np.isin(answer, passage).mean()) if len(answer) else 1.0


def _finder(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _words(part.column("text"))
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for text, at, item, score in index.search(words):
                    passage = words.hashes[at : min(at + 2 * index.reach, words.first[text + 1])]
                    asked, answered = index.overlap(item, passage)
                    if asked >= LEAST_OVERLAP and answered >= LEAST_OVERLAP:
                        best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, asked, answered))
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([text for text, _ in best], pa.int64())),
                     pa.array([int(index.ids[item]) for _, item in best], pa.int64()),
                     *(pa.array([x[k] for x in best.values()], pa.float64()) for k in range(3))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return find


def find_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the score of the best
    passage (1: every word of the item) and the overlaps.

    ``items`` has item_id and text; items under ``SHINGLE_WORDS`` words or without text
    are not searched for, as they can't be told from ordinary language.  Case (A-Z)
    and punctuation don't matter.  Null texts hold no item; without items nothing is found.
    """
    items = items.where(F.col("text").isNotNull()).select("item_id", "text")
    parts = items.count() // INDEX_ITEMS + 1
    docs = docs.select("doc_id", "text")
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        rows = own.orderBy("item_id", "text").collect()
        index = ItemIndex([(r["item_id"], *question_and_answer(r["text"])) for r in rows])
        hits = docs.mapInArrow(_finder(index), RESULT)
        found = hits if found is None else found.union(hits)
    return found


def contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
