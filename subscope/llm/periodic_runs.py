"""Stretches of a text that repeat the same words over and over.

Recompression turns the words into a run-length grammar: by turns, each block
of one repeated symbol and then each pair of a left and a right symbol becomes
a new symbol, until one is left. Where a block or pair begins depends on its
own symbols only, so equal stretches are cut alike. How far the texts after (or
before) two places agree is therefore found by going up the grammar while they
do and down again to the first difference.

A run of period p that spans three periods has two neighbouring points of the
grid 0, p, 2p, ... of which the first begins a stretch of eight words that the
second repeats. Such points of all grids are the candidates; the grammar gives
their exact extensions to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subscope.llm.texts import CODES, SPACED, Words, cut, mixed, spans, texts_of

SHORTEST = 24
PERIODS = 3
#: A run of 24 words and three periods repeats at least so many words from any grid point in its first period.
SEED = 8
#: Grid points looked at together.
GRID = 1 << 20
RUN = "struct<start:long,length:long,period:long>"


class Level(NamedTuple):
    """One string of symbols of the grammar, and how the next one is cut from it."""

    symbols: np.ndarray
    #: Where each symbol's words begin, with the end of the last.
    starts: np.ndarray
    #: The symbol of the next level that holds each symbol, and the first symbol in each of those, with the end.
    above: np.ndarray
    heads: np.ndarray
    in_blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], self.starts[-1] - self.starts[::-1], len(self.heads) - 2 - self.above[::-1],
                     len(self.symbols) - self.heads[::-1], self.in_blocks)


class Grammar:
    """The grammar of a sequence of numbers whose first and last occur only once."""

    def __init__(self, sequence: np.ndarray):
        symbols, starts = np.unique(sequence, return_inverse=True)[1].astype(np.int64), np.arange(len(sequence) + 1)
        self.levels: list[Level] = []
        while len(symbols) > 1:
            in_blocks = len(self.levels) % 2 == 0
            if in_blocks:
                inner = symbols[1:] == symbols[:-1]
            else:
                right = mixed(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1) == 1
                inner = right[1:] & ~right[:-1]
            head = np.concatenate([[True], ~inner])
            heads = np.append(np.flatnonzero(head), len(symbols))
            self.levels.append(Level(symbols, starts, np.cumsum(head) - 1, heads, in_blocks))
            sizes, first = np.diff(heads), symbols[heads[:-1]]
            many = sizes > 1
            second = sizes[many] if in_blocks else symbols[heads[:-1][many] + 1]
            names = np.unique(first[many] << 31 | second, return_inverse=True)[1]
            starts = starts[heads]
            symbols = first.copy()
            symbols[many] = names + (first.max() + 1)
            if many.any():
                symbols = np.unique(symbols, return_inverse=True)[1]
        self.backwards = [x.mirrored() for x in self.levels]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from places ``a`` on equal those from ``b`` on; no a is its b."""
        return _agreeing(self.levels, a, b)

    def extension_back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers just before ``a`` equal those just before ``b``."""
        size = len(self.levels[0].symbols)
        return _agreeing(self.backwards, size - a, size - b)


def _passed(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The equal symbols to pass at once: one, or what both blocks still hold."""
    if not level.in_blocks:
        return np.ones(len(a), np.int64)
    return np.minimum(level.heads[level.above[a] + 1] - a, level.heads[level.above[b] + 1] - b)


def _agreeing(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    begin, a, b = a, a.copy(), b.copy()
    top = np.zeros(len(a), np.int64)
    rising = np.arange(len(a))
    for height, level in enumerate(levels):
        x, y = a[rising], b[rising]
        inside = (level.heads[level.above[x]] != x) | (level.heads[level.above[y]] != y)
        equal = inside & (level.symbols[x] == level.symbols[y])
        steps = np.where(equal, _passed(level, x, y), 0)
        x, y = x + steps, y + steps
        # Both must now begin a symbol of the next level; else they differ from here on.
        up = (level.heads[level.above[x]] == x) & (level.heads[level.above[y]] == y) & (equal | ~inside)
        a[rising], b[rising] = np.where(up, level.above[x], x), np.where(up, level.above[y], y)
        top[rising] = height + up
        rising = rising[up]
        if not len(rising):
            break
    for height in range(int(top.max(initial=0)) - 1, -1, -1):
        level, falling = levels[height], np.flatnonzero(top > height)
        x, y = level.heads[a[falling]], level.heads[b[falling]]
        steps = np.where(level.symbols[x] == level.symbols[y], _passed(level, x, y), 0)
        a[falling], b[falling] = x + steps, y + steps
    return a - begin


def _grids(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All grid points of texts of these sizes, in parts: text, place in it, period."""
    periods = sizes // PERIODS
    texts = np.repeat(np.arange(len(sizes)), periods)
    period = spans(np.ones(len(sizes), np.int64), periods)
    points = np.maximum(0, (sizes[texts] - SEED) // period)
    ends, at = np.cumsum(points), 0
    while at < len(points):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID, "right")))
        some, own = points[at:stop], slice(at, stop)
        yield np.repeat(texts[own], some), spans(np.zeros(len(some), np.int64), some) * np.repeat(period[own], some), np.repeat(period[own], some)
        at = stop


def runs_of(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs in texts given as word hashes, text i from ``rows[i]`` to ``rows[i + 1]``.

    Returns the text of each, and its start there, length and smallest period.
    They are in the order of text, start and period.
    """
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    sizes = np.diff(rows)
    if len(words) < SHORTEST:
        return none
    seeds = np.zeros(len(words), np.uint64)
    for k in range(SEED):
        seeds[: len(words) - SEED + 1] = mixed(seeds[: len(words) - SEED + 1] + words[k : len(words) - SEED + 1 + k])
    # Only texts in which some seed comes twice can have a run.
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(np.arange(len(words)) + SEED <= rows[1:][owner])
    order = inside[np.lexsort((seeds[inside], owner[inside]))]
    again = (seeds[order[1:]] == seeds[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    likely = np.unique(owner[order[1:][again]])
    if not len(likely):
        return none
    own, sizes = spans(rows[likely], sizes[likely]), sizes[likely]
    # A border before, between and after the texts; no two are alike.
    first = np.cumsum(sizes + 1) - sizes
    sequence = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    sequence[spans(first, sizes)] = np.unique(words[own], return_inverse=True)[1] + len(sizes) + 1
    sequence[np.append(first - 1, len(sequence) - 1)] = np.arange(len(sizes) + 1)
    grammar, found = Grammar(sequence), []
    for text, place, period in _grids(sizes):
        at = rows[likely][text] + place
        seeded = np.flatnonzero(seeds[at] == seeds[at + period])
        text, period, at = text[seeded], period[seeded], (first[text] + place)[seeded]
        before = grammar.extension_back(at, at + period)
        length = before + period + grammar.extension(at, at + period)
        long = length >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([likely[text], at - before - first[text], length, period], 1)[long])
    # A run is found at several points, and with multiples of its period.
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[new]
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    return found[:, 0], found[:, 1:]


def find(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Words are separated by ASCII white space and compared as they are. A run is
    a stretch of at least 24 words and three periods whose words equal those a
    period before, and which no neighbouring word continues; its period is the
    smallest. Returns ``doc_id``; ``n_words``; ``runs``, by start and period,
    which may overlap; and ``collapsed``, the words in no run or in the first
    period of every run that holds them, joined by one space. A null, empty or
    blank text has no words and no runs. Rows that repeat are each answered.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            words = Words(batch["text"], SPACED, CODES)
            text, runs = runs_of(words.hashes, words.rows)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            at = words.rows[text] + runs[:, 0]
            np.add.at(change, at + runs[:, 2], 1)
            np.add.at(change, at + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            rows = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": np.diff(words.rows),
                "runs": pa.ListArray.from_arrays(rows, pa.StructArray.from_arrays(list(map(pa.array, runs.T)), ["start", "length", "period"])),
                "collapsed": words.joined(kept)})

    return texts_of(docs).mapInArrow(found, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")
