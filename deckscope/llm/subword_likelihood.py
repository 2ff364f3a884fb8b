"""Probability of texts under a subword language model, over all segmentations.

The pieces come from an existing vocabulary and are scored by how often its tokenizer
uses them in the training documents.  A word can be cut into pieces in many ways; the
forward recursion adds the probabilities of all of them in log space.  A text is its
words and an end.

Beside it stands a plain word model with add-one counts, for comparison.  Its counts
are made where the hashes of the same word meet, and only sums per document return.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.staging import staged
from deckscope.llm.words import byte_window_hashes, mix, numbers, planes, slices, split_words

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Texts whose different words are scored together, and the letters scored at once.
SLICE_BYTES = 1 << 23
_CELLS = 1 << 18
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: a fixed seventh by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def _trains(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % 7 != 2 for i in ids.tolist()], bool)


def _different_words(texts: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, the number of each word of every text among
    them, and the bounds of the texts' words."""
    spelled, hashes, places, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part in slices(texts, "text"):
        words = split_words(part.column("text"))
        own, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes().translate(_LOWER)
        places.append(number + len(spelled))
        spelled += [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        hashes.append(own)
        counts.append(np.diff(words.first))
    _, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return [spelled[i] for i in first.tolist()], number[np.concatenate(places)], np.cumsum(np.concatenate(counts))


def learn_piece_scores(docs: DataFrame, vocabulary: bytes) -> dict[str, float]:
    """Log probability of every piece of a sentencepiece vocabulary, and of the end of a
    text (""), from add-one counts over all training documents.  The result is as large
    as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        total = np.zeros(tokenizer.get_piece_size() + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, number, _ = _different_words(part)
                times = np.bincount(number, minlength=len(words))
                pieces = tokenizer.encode([x.decode("utf-8", "replace") for x in words], num_threads=1)
                lengths = np.array([len(x) for x in pieces], np.int64)
                if lengths.sum():
                    total[:-1] += np.bincount(np.concatenate(pieces).astype(np.int64), np.repeat(times, lengths),
                                              len(total) - 1).astype(np.int64)
                total[-1] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["piece", "n"])

    training = docs.where(~held_out(F.col("doc_id"))).select("text")
    rows = training.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.ones(tokenizer.get_piece_size() + 1)
    for row in rows:
        counts[row["piece"]] += row["n"]
    names = [tokenizer.id_to_piece(i) for i in range(len(counts) - 1)] + [""]
    return dict(zip(names, np.log(counts / counts.sum()).tolist()))


class Pieces:
    """Scored pieces, found in many words at once by the hashes of their bytes."""

    def __init__(self, scores: dict[str, float]):
        self.end = scores[""]
        spelled = {bytes([x]): scores[f"<0x{x:02X}>"] for x in range(256) if f"<0x{x:02X}>" in scores}
        whole = {x.encode(): score for x, score in scores.items() if x and WORD_START not in x[1:]}
        pieces = spelled | whole
        self.longest = max(map(len, pieces))
        names = sorted(pieces, key=len)
        bounds = np.cumsum([0, *map(len, names)])
        sizes = np.diff(bounds)
        data = np.frombuffer(b"".join(names), np.uint8)
        hashes = np.concatenate([own[bounds[:-1][sizes == n]] for n, own in
                                 enumerate(byte_window_hashes(data, self.longest), 1)])
        values = np.array([pieces[x] for x in names])
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def _scores(self, hashes: np.ndarray) -> np.ndarray:
        """Score of the piece that has each hash; minus infinity if none."""
        out = np.full(len(hashes), -np.inf)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes[likely]
        out[likely[found]] = self.values[at[found]]
        return out

    def likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Natural log of the summed probability of all ways to cut each word into
        pieces.  Any byte can be spelled by its own piece, so no word is impossible."""
        marked = [WORD_START.encode() + word for word in words]
        sizes = np.array([len(x) for x in marked], np.int64)
        order = np.argsort(-sizes, kind="stable")
        result = np.zeros(len(words))
        at = 0
        while at < len(order):
            own = order[at : at + max(1, _CELLS // int(sizes[order[at]]))]
            at += len(own)
            data = np.frombuffer(b"".join([marked[i] for i in own]), np.uint8)
            length, start = sizes[own], np.cumsum(sizes[own]) - sizes[own]
            score = [self._scores(x) for x in byte_window_hashes(data, min(self.longest, int(length[0])))]
            forward = np.full((int(length[0]) + 1, len(own)), -np.inf)
            forward[0] = 0
            for end in range(1, int(length[0]) + 1):
                n = int(np.searchsorted(-length, -end, side="right"))  # words are in falling length
                ways = np.stack([forward[end - k, :n] + score[k - 1][start[:n] + end - k]
                                 for k in range(1, min(end, len(score)) + 1)])
                most = ways.max(0)
                forward[end, :n] = most + np.log(np.exp(ways - most).sum(0))
            result[own] = forward[length, np.arange(len(own))]
        return result


def text_likelihood(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words and the end) and ``score``, the log10 probability
    of the text, for every document.  A null text is an end alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(scores)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, number, first = _different_words(part)
                total = np.concatenate([[0.0], np.cumsum(pieces.likelihoods(words)[number])])
                found = (total[first[1:]] - total[first[:-1]] + pieces.end) / math.log(10)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first) + 1, pa.int64()), pa.array(found)],
                    ["doc_id", "n_tokens", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, score double")


_USES = "part int, ids binary, words binary, holders binary, docs binary, times binary"
_SUMS = "home int, ids binary, sums binary, known binary, tokens long, distinct long"


def _uses(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each document uses each word, word by word, dealt by word."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 21):
                words = split_words(rows.column("text"))
                ids = np.asarray(rows.column("doc_id"))
                hashes, number = np.unique(words.hashes, return_inverse=True)
                use, times = np.unique(number * len(ids) + words.owner(), return_counts=True)
                word, doc = use // len(ids), use % len(ids)
                part = (hashes >> np.uint64(32)) % np.uint64(parts)
                order = np.argsort(part[word], kind="stable")
                word, doc, times = word[order], doc[order], times[order]
                first = np.flatnonzero(np.diff(part[word].astype(np.int64), prepend=-1))
                out = []
                for a, b in zip(first, [*first[1:], len(word)]):
                    own, holders = np.unique(word[a:b], return_counts=True)
                    using, at = np.unique(doc[a:b], return_inverse=True)
                    out.append((int(part[word[a]]), ids[using].tobytes(), hashes[own].tobytes(), planes(holders),
                                planes(at), planes(times[a:b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], pa.binary() if k else pa.int32()) for k in range(6)],
                    [x.split()[0] for x in _USES.split(", ")])

    return pack


def _word_counts(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the training uses of each word and adds up, per document, the logs of the
    counts of its words and how many of them are known."""

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        index = np.unique(np.concatenate([np.frombuffer(row["words"], np.uint64) for row in rows]))
        total = np.zeros(len(index), np.int64)

        def uses() -> Iterator[tuple[np.ndarray, ...]]:
            for row in rows:
                word = np.searchsorted(index, np.frombuffer(row["words"], np.uint64))
                yield (np.frombuffer(row["ids"], np.int64), np.repeat(word, numbers(row["holders"])),
                       numbers(row["docs"]), numbers(row["times"]))

        for ids, word, doc, times in uses():
            total += np.bincount(word, times * _trains(ids)[doc], len(index)).astype(np.int64)
        log = np.log10(total + 1.0)
        found = []
        for ids, word, doc, times in uses():
            held = np.unique(doc)
            found.append((ids[held], np.bincount(doc, times * log[word], len(ids))[held],
                          np.bincount(doc, times * (total[word] > 0), len(ids))[held].astype(np.int64)))
        ids, sums, known = (np.concatenate(x) for x in zip(*found))
        home = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        first = np.flatnonzero(np.diff(home[order], prepend=-1))
        cuts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
        once = np.arange(len(cuts)) == 0  # the totals of this part stand in its first row
        return pa.table({
            "home": pa.array(home[order][first], pa.int32()), "ids": pa.array([ids[x].tobytes() for x in cuts], pa.binary()),
            "sums": pa.array([sums[x].tobytes() for x in cuts], pa.binary()),
            "known": pa.array([planes(known[x]) for x in cuts], pa.binary()),
            "tokens": pa.array(once * int(total.sum()), pa.int64()),
            "distinct": pa.array(once * int((total > 0).sum()), pa.int64())})

    return count


def _by_document(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    ids, at = np.unique(np.concatenate([np.frombuffer(row["ids"], np.int64) for row in rows]), return_inverse=True)
    sums = np.bincount(at, np.concatenate([np.frombuffer(row["sums"], np.float64) for row in rows]), len(ids))
    known = np.bincount(at, np.concatenate([numbers(row["known"]) for row in rows]), len(ids))
    return pa.table({"doc_id": pa.array(ids), "log_counts": pa.array(sums), "n_known": pa.array(known.astype(np.int64))})


def word_model(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Per document with words, the sum of log10(count + 1) over its words and the number
    of words seen in training; the training words and the different ones among them."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = staged(docs.select("doc_id", "text").mapInArrow(_uses(parts), _USES)
                  .groupBy("part").applyInArrow(_word_counts(parts), _SUMS))
    total = sums.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    rows = sums.groupBy("home").applyInArrow(_by_document, "doc_id long, log_counts double, n_known long")
    return rows, total["tokens"] or 0, total["distinct"] or 0


def score_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Log10 probability of every text under the subword model (``score``) and the word
    model (``base_score``), both learned outside the held-out seventh.

    Words are folded to lower case (A-Z).  ``n_tokens`` counts the words and the end,
    ``n_known`` those seen in training, ``train_tokens`` all training tokens.  Null texts
    are empty.  Needs a unique doc_id and text (rows that share one count as one text of
    the word model); other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    scored = text_likelihood(docs, learn_piece_scores(docs, vocabulary))
    words, tokens, distinct = word_model(docs)
    ends = docs.select("doc_id").where(~held_out(F.col("doc_id"))).count()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    base = (F.coalesce("log_counts", F.lit(0.0)) + math.log10(ends + 1)
            - F.col("n_tokens") * math.log10(tokens + distinct + 1))
    return scored.join(words, "doc_id", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.coalesce("n_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def text_scores_job(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents; the vocabulary file defaults to the one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), file.read())
