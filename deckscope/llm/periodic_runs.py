"""Finds periodic runs of words (the same few words over and over) in a grammar of the texts.

1. Re-Pair: in each round, word pairs that repeat become one symbol, the more frequent
   pair where two overlap.  What then no longer repeats is paired up to one symbol a text.
2. A run lies across the boundary of the smallest symbol that covers it.  So each symbol
   is searched once, in the round that makes it, for runs across its boundary only.
3. What is found goes to every place that the symbol stands for.  A symbol can cut a run
   short; such pieces fall within the whole run and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckscope.llm.words import Words, mix, slices, split_words, window_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A run repeats at least 16 words one period on, so 8 of them lie on one side of any
# place within it.
ANCHOR_WORDS = 8

_FACTOR = np.uint64(0xD6E8FEB86659FD93)  # odd: powers never vanish modulo 2**64


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and which range each belongs to."""
    sizes = end - start
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[which], which


class _Text:
    """Words whose stretches can be compared at any two places."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.powers = np.ones(n + 1, np.uint64)
        self.powers[1:] = np.multiply.accumulate(np.full(n, _FACTOR))
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self.powers[:n], out=self.total[1:])
        # Of the last words no anchor starts: a value of their own keeps them apart.
        self.anchors = mix(np.arange(n + ANCHOR_WORDS, dtype=np.uint64))
        starts = window_hashes(hashes, ANCHOR_WORDS)
        self.anchors[ANCHOR_WORDS : ANCHOR_WORDS + len(starts)] = starts

    def repeats(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from each place on equal those ``shift`` words later."""
        here = self.total[at + length] - self.total[at]
        return here * self.powers[shift] == self.total[at + shift + length] - self.total[at + shift]

    def stretch(self, at: np.ndarray, shift: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch with the period ``shift`` around each place, from low to high at most."""
        start, end = at.copy(), at.copy()
        step = 1 << int(np.max(high - low, initial=1)).bit_length()
        while step:
            more = np.flatnonzero(end + shift + step <= high)
            more = more[self.repeats(end[more], shift[more], np.int64(step))]
            end[more] += step
            more = np.flatnonzero(start - step >= low)
            more = more[self.repeats(start[more] - step, shift[more], np.int64(step))]
            start[more] -= step
            step >>= 1
        return start, end + shift

    def runs_across(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which symbol, start, end and period of the runs across each symbol's boundary."""
        reach = (high - low) // LEAST_PERIODS
        place, which = _ranges(np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1))
        # Anchors are kept ANCHOR_WORDS further on: this compares the words from here on
        # and those up to here with their like at the boundary.
        meet = self.anchors[place + ANCHOR_WORDS] == self.anchors[middle + ANCHOR_WORDS][which]
        meet |= self.anchors[place] == self.anchors[middle][which]
        meet &= place != middle[which]
        place, which = place[meet], which[meet]
        at, period = np.minimum(place, middle[which]), np.abs(place - middle[which])
        # Two whole periods follow or precede the place within the symbol.
        twice = np.zeros(len(at), bool)
        fits = np.flatnonzero(at + 2 * period <= high[which])
        twice[fits] = self.repeats(at[fits], period[fits], period[fits])
        fits = np.flatnonzero(~twice & (at - period >= low[which]))
        twice[fits] = self.repeats(at[fits] - period[fits], period[fits], period[fits])
        at, which, period = at[twice], which[twice], period[twice]
        start, end = self.stretch(at, period, low[which], high[which])
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        return which[long], start[long], end[long], period[long]


def _repeated(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs that repeat begin, none overlapping another, and the pair's number."""
    at = np.flatnonzero(joined)
    _, pair, count = np.unique((symbols[at] << 32) | symbols[at + 1], return_inverse=True, return_counts=True)
    # Equally frequent pairs rank in a mixed order of their own, so that few rounds do.
    bits = len(count).bit_length()
    rank = (count << bits) | ((np.arange(len(count)) * 0x9E3779B1) & ((1 << bits) - 1))
    strength = np.zeros(len(symbols) + 1, np.int64)
    strength[at + 1] = np.where(count > 1, rank, 0)[pair]
    best = np.flatnonzero((strength[1:] > 0) & (strength[1:] >= strength[:-1]) & (strength[1:] >= np.append(strength[2:], 0)))
    # Equal neighbours are one word over and over: every other pair is taken.
    first = np.flatnonzero(np.diff(best, prepend=-2) != 1)
    best = best[(np.arange(len(best)) - np.repeat(first, np.diff(np.append(first, len(best))))) % 2 == 0]
    return best, strength[best + 1]


def _halves(owner: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every other place of each text, and a number of its own for each."""
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    at = np.flatnonzero(joined & (place[:-1] % 2 == 0))
    return at, np.arange(len(at))


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, in the order of start and period."""
    text = _Text(words.hashes)
    _, symbols = np.unique(words.hashes, return_inverse=True)
    low, high, owner = np.arange(len(symbols)), np.arange(1, len(symbols) + 1), words.owner()
    found = [np.zeros((3, 0), np.int64)]
    repeating = True
    while len(symbols) and (joined := owner[1:] == owner[:-1]).any():
        if repeating:
            at, rule = _repeated(symbols, joined)
            repeating = len(at) > 0
        if not repeating:
            at, rule = _halves(owner, joined)
        _, once, rule = np.unique(rule, return_index=True, return_inverse=True)
        own = once[high[at + 1][once] - low[at][once] >= LEAST_WORDS]
        which, start, end, period = text.runs_across(low[at[own]], low[at[own] + 1], high[at[own] + 1])
        if len(which):
            # Every place of the symbol has the runs of its first one.
            order = np.argsort(rule, kind="stable")
            first = np.searchsorted(rule[order], [rule[own[which]], rule[own[which]] + 1])
            place, run = _ranges(*first)
            moved = low[at[order[place]]] - low[at[own[which]]][run]
            found.append(np.stack([start[run] + moved, end[run] + moved, period[run]]))
        symbols[at] = symbols.max() + 1 + rule
        high[at] = high[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, low, high, owner = symbols[left], low[left], high[left], owner[left]
    return _whole(*np.concatenate(found, axis=1))


def _whole(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs without pieces of longer ones and without multiples of their period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + np.cumsum(np.diff(period, prepend=0) > 0) * (end.max(initial=0) + 1)
    own = reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]]) if len(reach) else np.zeros(0, bool)
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), lower=False)
            start, end, period = runs_of(words)
            text = np.searchsorted(words.first, start, side="right") - 1
            rows = pa.StructArray.from_arrays(
                [pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)], fields=list(_RUN))
            bounds = np.searchsorted(text, np.arange(len(words.first)))
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change[:-1]) == 0
            data, left = words.data.tobytes(), []
            for k, n in enumerate(np.diff(bounds)):
                own = data[words.text[k] : words.text[k + 1]].split()
                left.append(b" ".join(compress(own, kept[words.first[k] : words.first[k + 1]]) if n else own).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), rows), pa.array(left, pa.string())],
                ["doc_id", "runs", "text"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and the collapsed ``text`` of every document.

    A run is a stretch of consecutive words in which words one period apart are equal,
    which no neighbouring word extends, and which has at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods.  Its period is the smallest; ``runs`` gives start (from 0),
    length and period in words, in the order of start and period.  The collapsed text keeps the
    first period of each run, its words joined by one blank.  Case and marks count.

    Null and blank texts have no runs and an empty text.  Rows that share a doc_id are
    searched each on its own; columns other than doc_id and text are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
