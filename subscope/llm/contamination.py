"""Removal of benchmark passages from training documents.

The words of all test items form one generalised suffix automaton: each state
stands for word sequences that occur at the same places of the items. A
document's words are streamed through it, and the length of the longest item
passage that ends at each word is known at any time. Where it reaches a
window's length, those words are hit.

A large benchmark has several automata, each with some of the items. Tasks build
them and leave them in the shared folder, where those that read documents load
one after the other for a few megabytes of text at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import rows_of, stored
from subscope.llm.texts import ALPHANUMERIC, Words, cut, texts_of

SPAN = "struct<start:int,stop:int,first_byte:int,last_byte:int>"
#: Batches of text that are run through one automaton after the other.
TOGETHER = 2
FOUND = f"doc_id long, text_hash long, n_words long, spans array<{SPAN}>, items array<string>"


class SuffixAutomaton:
    """All passages of a set of items given as sequences of word hashes."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *[x for _, x in items]]))
        sequences = [(name, np.searchsorted(self.words, x).tolist()) for name, x in items if len(x)]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extended(last, word)
        #: By state: the items in which its passages occur, and short items that are one of its passages, with their lengths.
        self.items: list[list[str]] = [[] for _ in self.link]
        self.short: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for name, sequence in sequences:
            state = 0
            for word in sequence:
                state = above = self.next[state][word]
                while above > 0 and self.items[above][-1:] != [name]:
                    self.items[above].append(name)
                    above = self.link[above]
            if len(sequence) < window:
                while self.length[self.link[state]] >= len(sequence):
                    state = self.link[state]
                self.short[state].append((len(sequence), name))
        self.shortest = min([window, *[len(x) for _, x in sequences]]) if sequences else 0

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the passages of ``before`` with ``word`` after them."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[before] + 1)
        self.link[target] = copy
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """For each place where a window ends: its end, its length and the items that have it."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            above = state
            if length >= self.window:
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                yield end, self.window, self.items[above]
            above = state
            while above > 0:
                own = [x for x in self.short[above] if x[0] <= length]
                if own:
                    yield end, max(own)[0], [name for _, name in own]
                above = self.link[above]


def _compiled(items: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Build the automata of the items in tasks; returns their files."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)

    def build(table: pa.Table) -> pa.Table:
        words = Words(table["text"].combine_chunks(), ALPHANUMERIC)
        named = [(name, words.hashes[a:b]) for name, a, b in zip(table["item"].to_pylist(), words.rows, words.rows[1:])]
        return pa.table({"automaton": pa.array([pickle.dumps(SuffixAutomaton(sorted(named, key=lambda x: x[0]), window))], pa.binary())})

    if not blocks:
        return []
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    return sorted(stored(dealt.groupBy("block").applyInArrow(build, "automaton binary"), "automata", maxRecordsPerFile="1").inputFiles())


@lru_cache(maxsize=1)
def _loaded(path: str) -> list[SuffixAutomaton]:
    return [pickle.loads(x) for batch in rows_of(path, ["automaton"]) for x in batch["automaton"].to_pylist()]


def find(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 3 << 20) -> DataFrame:
    """Where each whole document repeats ``window`` consecutive words of an item.

    An item of fewer words, but not none, is one window. Words are runs of
    ASCII letters, digits and characters beyond ASCII, A-Z lower-cased. Returns
    a row for each document, hit or not: ``doc_id``; ``text_hash``; ``n_words``; ``spans`` of
    hit words, apart and in order, with their places in the text's UTF-8 bytes;
    ``items``, the ids with a window in the document, in no order. A null or
    empty text has no words; a null item_id counts as the text 'null'. Items that
    share an id count as one, with the windows of all. Rows that repeat are each
    answered. An automaton holds about ``block_bytes`` bytes of the benchmark,
    which changes no result.
    """
    docs = texts_of(docs).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.col("text")).where("text is not null")
    paths = _compiled(items, window, block_bytes)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _together(cut(batches)):
            words = [Words(batch["text"], ALPHANUMERIC) for batch in some]
            hits: list[list[list[tuple[int, int]]]] = [[[] for _ in range(len(batch))] for batch in some]
            items: list[list[set[str]]] = [[set() for _ in range(len(batch))] for batch in some]
            for path in paths:
                for automaton in _loaded(path):
                    for own in zip(words, hits, items):
                        _match(automaton, *own)
            for batch, own, spans, names in zip(some, words, hits, items):
                yield _answer(batch, own, spans, names)

    return docs.mapInArrow(matched, FOUND)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    some = []
    for batch in batches:
        some.append(batch)
        if len(some) == TOGETHER:
            yield some
            some = []
    if some:
        yield some


def _match(automaton: SuffixAutomaton, words: Words, hits: list[list[tuple[int, int]]], items: list[set[str]]) -> None:
    """Add the windows and items of one automaton to those of each row."""
    if not len(words.hashes) or not len(automaton.words):
        return
    known = np.searchsorted(automaton.words, words.hashes).clip(max=len(automaton.words) - 1)
    known = np.where(automaton.words[known] == words.hashes, known, -1)
    # A window lies within a run of words that the items have.
    edge = np.diff(known >= 0, prepend=False, append=False)
    edge[words.rows[:-1]] |= (known >= 0)[np.minimum(words.rows[:-1], len(known) - 1)]
    places = np.flatnonzero(edge)
    if not len(places):
        return
    inside = np.append(known[places[:-1]] >= 0, False)
    long = inside & (np.append(places[1:], 0) - places >= automaton.shortest)
    stops = np.append(places[1:], 0)
    for a, b in zip(places[long].tolist(), stops[long].tolist()):
        row = int(np.searchsorted(words.rows, a, "right")) - 1
        for end, size, names in automaton.hits(known[a:b].tolist()):
            start, stop = a + end - size, a + end
            while hits[row] and hits[row][-1][0] <= stop and hits[row][-1][1] >= start:
                before = hits[row].pop()
                start, stop = min(start, before[0]), max(stop, before[1])
            hits[row].append((start, stop))
            items[row].update(names)


def _answer(batch: pa.RecordBatch, words: Words, hits: list[list[tuple[int, int]]], items: list[set[str]]) -> pa.RecordBatch:
    spans = []
    for own in hits:
        apart: list[tuple[int, int]] = []
        for start, stop in sorted(own):
            if apart and apart[-1][1] >= start:
                apart[-1] = apart[-1][0], max(stop, apart[-1][1])
            else:
                apart.append((start, stop))
        spans.append(apart)
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_words": np.diff(words.rows),
        "spans": pa.array([[{"start": a - first, "stop": b - first, "first_byte": int(words.starts[a]) - at, "last_byte": int(words.ends[b - 1]) - at}
                            for a, b in own] for own, first, at in zip(spans, words.rows.tolist(), words.offsets.tolist())],
                          pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "stop", "first_byte", "last_byte")]))),
        "items": pa.array([list(x) for x in items], pa.list_(pa.string()))})


def n_hit() -> F.Column:
    """The number of hit words of a row of ``find``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])


def cleaned(docs: DataFrame, found: DataFrame, longest: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents without the hit spans of at least ``longest`` words.

    Spans of fewer than a window's words are whole short items; very short ones
    stay, as they may be common phrases. A document of which more than
    ``coverage`` of the words are hit goes as a whole. All others keep their
    columns, and untouched ones their exact text; a column ``n_chars`` follows
    the text. Rows that share a doc_id, or have none, are each cleaned by their
    own text.
    """
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    hit_id, text_hash, covered, cuts = (f"{own}{x}" for x in ("id", "hash", "covered", "cuts"))
    hit = stored(found.where(F.size("spans") > 0), "hit-spans").select(  # written first, so that Spark knows its size
        F.col("doc_id").alias(hit_id), F.col("text_hash").alias(text_hash), (n_hit() > F.col("n_words") * coverage).alias(covered),
        F.filter("spans", lambda x: x["stop"] - x["start"] >= longest).alias(cuts)).dropDuplicates([hit_id, text_hash])
    data = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda x: x["last_byte"]))
    stops = F.concat(F.transform(cuts, lambda x: x["first_byte"]), F.array(F.octet_length("text")))
    kept = F.array_join(F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda x: F.decode(
        F.substring(data, x["a"] + 1, x["b"] - x["a"]), "UTF-8")), "")
    joined = docs.join(hit, docs["doc_id"].eqNullSafe(hit[hit_id]) & (F.xxhash64("text") == hit[text_hash]), "left").where(~F.coalesce(covered, F.lit(False)))
    touched = F.size(cuts) > 0
    out = joined.withColumn("text", F.when(touched, kept).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(touched, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
