"""Ranks all documents for each item of a query set, sharing the work among the items.

1. One pass over the documents counts them, their terms and the holders of each item term.
2. Terms that several items have in common are joined, pair by pair, into shared sums: a
   graph in which each sum adds two earlier ones and each item adds up what is left.
3. A second pass weighs each document's terms once, forms every shared sum once and
   combines them to the scores of all items.  Tasks keep the best documents of each
   item, so only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckscope.llm.words import Words, slices, split_words

BEST = 10
# Items that share one graph, which the driver builds and every task holds.
BLOCK_ITEMS = 2000
# Partial sums that a task holds at once, 8 bytes each.
CELLS = 1 << 22

_FOUND = "item_id long, doc_id long, score long"

RANKED_SEARCH_SQL = r"""
with words as (
    select row_number() over () as document, doc_id,
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), sizes as (
    select document, doc_id, len(terms) as n from words where len(terms) > 0
), totals as (
    select count(*) as documents, sum(n)::bigint as terms from sizes
), counts as (
    select document, term, count(*) as tf from (select document, unnest(terms) as term from words) group by all
), wanted as (
    select distinct item_id, unnest(
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), weights as (
    select term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, totals group by term
), scores as (
    select item_id, document, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // totals.terms))))::bigint as score
    from wanted join weights using (term) join counts using (term) join sizes using (document), totals
    group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 10
"""


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch.column("text"), punctuation=False)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(words.owner())), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])


def _counts(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, for the given terms that each text holds."""
    at = np.searchsorted(terms, words.hashes)
    at[at == len(terms)] = 0
    own = np.flatnonzero(terms[at] == words.hashes)
    found, times = np.unique(words.owner()[own] * len(terms) + at[own], return_counts=True)
    return found // len(terms), found % len(terms), times


def _holders(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many texts hold each term, then the texts with terms and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), punctuation=False)
                total[:-2] += np.bincount(_counts(words, terms)[1], minlength=len(terms))
                total[-2:] += np.count_nonzero(np.diff(words.first)), len(words.hashes)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    return count


def shared_sums(items: list[np.ndarray], terms: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The graph of partial sums: pairs of sums that make up sums ``terms``, ``terms`` + 1
    and so on (sums below are single terms), and the sums that each item adds up.

    In each round, pairs that most items share are joined first; an item gives each of
    its sums to one pair.  It ends when no two items share a pair."""
    items = [np.sort(item) for item in items]
    pairs: list[np.ndarray] = []
    made = 0
    while True:
        within = [np.triu_indices(len(item), 1) for item in items]
        keys = [(item[a] << 32) | item[b] for item, (a, b) in zip(items, within)]
        shared, count = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
        shared, count = shared[count > 1], count[count > 1]
        chosen = []
        for own in keys:
            own = np.intersect1d(own, shared, assume_unique=True)
            used, taken = set(), []
            for pair in own[np.argsort(-count[np.searchsorted(shared, own)], kind="stable")].tolist():
                if used.isdisjoint(both := (pair >> 32, pair & 0xFFFFFFFF)):
                    used.update(both)
                    taken.append(pair)
            chosen.append(np.array(taken, np.int64))
        joined, times = np.unique(np.concatenate([*chosen, np.zeros(0, np.int64)]), return_counts=True)
        joined = joined[times > 1]
        if not len(joined):
            return np.concatenate([*pairs, np.zeros((0, 2), np.int64)]), items
        for k, taken in enumerate(chosen):
            taken = np.intersect1d(taken, joined)
            gone = np.concatenate([taken >> 32, taken & 0xFFFFFFFF])
            items[k] = np.concatenate([np.setdiff1d(items[k], gone), terms + made + np.searchsorted(joined, taken)])
        pairs.append(np.stack([joined >> 32, joined & 0xFFFFFFFF], axis=1))
        made += len(joined)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    own = np.arange(len(item)) - np.searchsorted(item, item) < BEST
    return item[own], score[own], doc[own]


def _search(ids: pa.Array, items: list[np.ndarray], pairs: np.ndarray, terms: np.ndarray, weights: np.ndarray,
            documents: int, all_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = score = doc = np.zeros(0, np.int64)
        least = np.ones(len(items), np.int64)
        width = max(1, CELLS // (len(terms) + len(pairs) + len(items)))
        for batch in batches:
            for part in slices(batch.filter(pc.is_valid(batch.column("doc_id"))), "text"):
                words = split_words(part.column("text"), punctuation=False)
                own = np.asarray(part.column("doc_id"))
                text, term, times = _counts(words, terms)
                length = 10 + 90 * np.diff(words.first) * documents // max(all_terms, 1)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
                for at in range(0, part.num_rows, width):
                    docs = own[at : at + width]
                    low, high = np.searchsorted(text, [at, at + width])
                    sums = np.zeros((len(terms) + len(pairs), len(docs)), np.int64)
                    sums[term[low:high], text[low:high] - at] = value[low:high]
                    for k, (a, b) in enumerate(pairs, len(terms)):
                        np.add(sums[a], sums[b], out=sums[k])
                    scores = np.stack([sums[parts].sum(axis=0) for parts in items])
                    hit, which = np.nonzero(scores >= least[:, None])
                    if len(hit):
                        item, score, doc = _best(np.concatenate([item, hit]), np.concatenate([score, scores[hit, which]]),
                                                 np.concatenate([doc, docs[which]]))
                        full = np.flatnonzero(np.bincount(item, minlength=len(items)) == BEST)
                        least[full] = score[np.searchsorted(item, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return search


def _search_block(items: DataFrame, docs: DataFrame) -> DataFrame:
    wanted = items.mapInArrow(_item_terms, "item_id long, term long").distinct().toArrow()
    if not wanted.num_rows:
        return docs.sparkSession.createDataFrame([], _FOUND)
    ids = wanted.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    hashes, term = np.unique(wanted.column("term").to_numpy().view(np.uint64), return_inverse=True)
    counts = docs.mapInArrow(_holders(hashes), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(hashes) + 2, np.int64)
    total[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    *holders, documents, all_terms = total.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64)
    item = np.asarray(ids.indices)
    held = total[:-2][term] > 0
    own = [term[held & (item == k)] for k in range(len(ids.dictionary))]
    pairs, parts = shared_sums(own, len(hashes))
    return docs.mapInArrow(_search(ids.dictionary, parts, pairs, hashes, weights, documents, all_terms), _FOUND)


def search_documents(items: DataFrame, docs: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    Terms are runs of letters and digits (every character beyond ASCII counts as a
    letter), A-Z in lower case.  A document's score sums, over the distinct terms of an item, the
    rarity of the term times its saturated frequency, which long documents reach later.
    Each item gets the ``BEST`` highest scores above 0, equal ones by ascending doc_id.

    Items without terms have no rows; rows that share an item_id make one item.  Null and
    empty texts hold no terms.  Rows that share a doc_id are ranked each on its own; rows
    without a doc_id count towards the rarity of terms but are not ranked.  Other columns
    are ignored.  More than ``BLOCK_ITEMS`` items are searched in several passes.
    """
    items, docs = items.select("item_id", "text"), docs.select("doc_id", "text")
    blocks = max(1, math.ceil(items.select("item_id").distinct().count() / BLOCK_ITEMS))
    found = None
    for k in range(blocks):
        block = _search_block(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), docs)
        found = block if found is None else found.union(block)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), spark.read.parquet(f"{sf_dir}/documents.parquet"))
