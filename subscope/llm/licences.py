"""Search of documents for licence statements and texts.

Lines, paragraphs, whole documents and windows of a template's own length are
compared with licence templates by the Dice coefficient of their sets of word
bigrams: twice the common bigrams over the sum of both sets. A window begins at
a bigram that it shares with the template. Most are ruled out by the mere
number of such bigrams in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subscope.llm.licence_templates import TEMPLATES
from subscope.llm.texts import ALPHANUMERIC, Words, cut, mixed, spans, texts_of

FOUND = "doc_id long, licences array<string>, matches array<struct<licence:string,dice:double,first_byte:int,last_byte:int>>"
#: Words that tell a licence from its variants; a match needs each of the template's with the word before it.
TELLING = re.compile("v?[1-9]|licen[cs]e|general|lesser|library|affero|sa|nc|nd|share|sharealike|noncommercial|noderivatives|noderivs|commercial|universal|later|only")
#: What follows a version if later ones are allowed too, as in GPL-2.0+.
LATER = re.compile(rb"\+|\W+or\W+(at\W+your\W+option\W+)?(any\W+)?later\b", re.IGNORECASE)
#: What comes before a statement that denies it, within one sentence.
DENIED = re.compile(rb"(\bnot|n't|n\xe2\x80\x99t|\bnever|\bno longer)([^\w.:;!?]+\w+){0,3}[^\w.:;!?]+\Z", re.IGNORECASE)
#: How a template begins that stands for a field and its value, as in "license": "MIT".
FIELD = "License: "
#: Templates of fewer words must be found whole.
WHOLE = 5
#: Bigrams of windows that are compared at a time.
COMPARED = 1 << 21


def _bigrams(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


_terms = Words(pa.array(["under the terms of"], pa.string()), ALPHANUMERIC).hashes


def _plain(words: Words) -> Words:
    """The words without "the terms of" where that follows "under"."""
    at = np.flatnonzero(words.hashes == _terms[0])
    at = at[np.searchsorted(words.rows, at, "right") == np.searchsorted(words.rows, at + 3, "right")]
    for k in 1, 2, 3:
        at = at[words.hashes[at + k] == _terms[k]]
    keep = np.ones(len(words.hashes), bool)
    keep[spans(at + 1, np.full(len(at), 3))] = False
    plain = copy(words)
    plain.hashes, plain.starts, plain.ends = words.hashes[keep], words.starts[keep], words.ends[keep]
    plain.rows = np.append(0, np.cumsum(keep))[words.rows]
    return plain


def _alternatives(named: dict[str, str]) -> re.Pattern[bytes]:
    """One of these names after "or" or "and"."""
    names = "|".join(r"\W+".join(re.findall(r"\w+", x)) for x in sorted(named, key=len, reverse=True))
    return re.compile(rf"(?:\W+licen[cs]e)?\W+(?:or|and)\W+(?:the\W+)?({names or r'(?!)'})\b".encode(), re.IGNORECASE)


class Matcher:
    """The bigrams of all templates, and the search for them."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.names, self.least = [name for name, _ in templates], least
        self.fields = [text.startswith(FIELD) for _, text in templates]
        named = {text.removeprefix(FIELD): name for name, text in templates if text.startswith(FIELD)}
        self.named, self.alternatives = {tuple(re.findall(r"\w+", x.lower())): name for x, name in named.items()}, _alternatives(named)
        templates = [(name, re.sub("(?i)under the terms of", "under", text)) for name, text in templates]
        words = [Words(pa.array([text], pa.string()), ALPHANUMERIC).hashes for _, text in templates]
        sets = [np.unique(_bigrams(x)) for x in words]
        self.sizes, self.lengths = np.array([len(x) for x in sets], int), np.array([len(x) for x in words], int)
        grams, owner = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), self.sizes)
        said = [re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda x: x[0].lower(), text)) for _, text in templates]
        # Text that names a licence without being under it doesn't state it.
        self.needed = [_bigrams(x)[np.array([a == "under" or TELLING.fullmatch(b) is not None or (field and k == 0) or len(t) < WHOLE for k, (a, b) in enumerate(zip(t, t[1:]))], bool)]
                       for x, t, field in zip(words, said, self.fields)]
        order = np.lexsort((owner, grams))
        self.grams, self.owner = grams[order], owner[order]

    def matches(self, words: Words) -> Iterator[tuple[int, dict]]:
        """The row and the place of each match; of those that overlap, the one with most common bigrams."""
        words = _plain(words)
        own = _bigrams(words.hashes)
        if not len(own) or not len(self.grams):
            return
        low = np.searchsorted(self.grams, own)
        hit = np.flatnonzero(self.grams[low.clip(max=len(self.grams) - 1)] == own)
        if not len(hit):
            return
        low = low[hit]
        counts = np.searchsorted(self.grams, own[hit], "right") - low
        at, template = np.repeat(hit, counts), self.owner[spans(low, counts)]
        # Where each bigram was last before: it is new to a stretch that begins after that place.
        order = np.argsort(own, kind="stable")
        before = np.full(len(own), -1)
        again = own[order[1:]] == own[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        found = [self._stretches(breaks, before, at, template, len(own) + 1) for breaks in _levels(words)]
        found += self._windows(words.rows, before, at, template)
        template, first, last, common, dice = (np.concatenate(x) for x in zip(*found))
        taken = np.zeros(len(own) + 1, bool)
        for k in np.lexsort((first, template, -dice, -common)).tolist():
            a, b = int(first[k]), int(last[k])
            if not taken[a:b].any() and np.isin(self.needed[template[k]], own[a : b - 1]).all():
                if self.fields[template[k]] and not {0x3A, 0x3D} & set(words.data[words.ends[a] : words.starts[a + 1]].tolist()):
                    continue
                taken[a:b] = True
                row = int(np.searchsorted(words.rows, a, "right")) - 1
                start, stop = words.offsets[row : row + 2]
                if DENIED.search(words.data[max(start, words.starts[a] - 80) : words.starts[a]].tobytes()):
                    continue
                name, first_byte, end = self.names[template[k]], words.starts[a], words.ends[b - 1]
                while name:
                    if later := LATER.match(words.data[end:stop]):
                        name = re.sub("-only$", "-or-later", name)
                    yield row, {"licence": name, "dice": float(dice[k]), "first_byte": int(first_byte - start), "last_byte": int(end - start)}
                    end += later.end() if later else 0
                    other, name = self.alternatives.match(words.data[end:stop]), None
                    if other:
                        name = self.named[tuple(re.findall(r"\w+", other[1].decode().lower()))]
                        first_byte, end = end + other.start(1), end + other.end(1)

    def _good(self, template: np.ndarray, first: np.ndarray, last: np.ndarray, common: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        dice = 2 * common / (size + self.sizes[template])
        good = dice >= self.least
        return template[good], first[good], last[good], common[good], dice[good]

    def _stretches(self, breaks: np.ndarray, before: np.ndarray, at: np.ndarray, template: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Matches among the stretches that begin at the words ``breaks``, of ``n`` words in all."""
        ends = np.append(breaks[1:], n)
        stretch = np.repeat(np.arange(len(breaks)), ends - breaks)[:-1]
        new = (before < breaks[stretch]) & (np.arange(1, n) < ends[stretch])
        size = np.bincount(stretch[new], minlength=len(breaks))
        at, template = at[new[at]], template[new[at]]
        pairs, common = np.unique(stretch[at] * len(self.sizes) + template, return_counts=True)
        stretch, template = np.divmod(pairs, len(self.sizes))
        return self._good(template, breaks[stretch], ends[stretch], common, size[stretch])

    def _windows(self, rows: np.ndarray, before: np.ndarray, at: np.ndarray, template: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Matches among the windows of each template's length, or up to the text's end."""
        n = len(before) + 1
        end = rows[np.searchsorted(rows, at, "right")] - 1
        inner = at < end
        at, template, end = at[inner], template[inner], end[inner]
        order = np.argsort(template * n + at)
        at, template, end = at[order], template[order], end[order]
        stop = np.minimum(at + self.lengths[template] - 1, end)
        counts = np.searchsorted(template * n + at, template * n + stop) - np.arange(len(at))
        # A window has at least the common bigrams, which gives their least number.
        near = np.flatnonzero(counts * (2 - self.least) >= self.least * self.sizes[template] - 1e-9)
        parts = np.cumsum(stop[near] - at[near]) // COMPARED
        for own in np.split(near, np.flatnonzero(np.diff(parts)) + 1):
            common = _new(before, at[spans(own, counts[own])], at[own], counts[own])
            size = _new(before, spans(at[own], stop[own] - at[own]), at[own], stop[own] - at[own])
            yield self._good(template[own], at[own], stop[own] + 1, common, size)


def _new(before: np.ndarray, places: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number of distinct bigrams at each window's ``counts`` places."""
    window = np.repeat(np.arange(len(starts)), counts)
    return np.bincount(window[before[places] < starts[window]], minlength=len(starts))


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences stated in each whole document.

    A match is a line, a paragraph (lines up to one without a word), a whole
    text or a window of as many words as a template, whose Dice coefficient with
    the template is ``least`` or more and which has the template's version and
    other words that tell variants apart; of a template of fewer than five words, all bigrams. Of matches that overlap, the one with most
    common bigrams counts, then the best, then that of the first template. Words
    are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    lower-cased, so comment signs and line ends within a notice don't matter; nor
    does "the terms of" after "under". Short names that follow a match after "or" or
    "and" are matches with its coefficient. A statement that its own sentence denies
    ("not released under ...") is none. Rows that repeat a doc_id are judged each by itself.
    Returns a row for each document: ``doc_id``, ``licences`` (each once,
    sorted) and ``matches`` with their places in the text's UTF-8 bytes. Null,
    empty and one-word texts match nothing.
    """
    matcher = Matcher(TEMPLATES if templates is None else templates, least)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            matches = [[] for _ in range(len(batch))]
            for row, match in matcher.matches(Words(batch["text"], ALPHANUMERIC)):
                matches[row].append(match)
            matches = [sorted(x, key=lambda m: m["first_byte"]) for x in matches]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "licences": [sorted({m["licence"] for m in x}) for x in matches], "matches": matches},
                                             pa.schema([("doc_id", pa.int64()), ("licences", pa.list_(pa.string())), ("matches", pa.list_(pa.struct([
                                                 ("licence", pa.string()), ("dice", pa.float64()), ("first_byte", pa.int32()), ("last_byte", pa.int32())])))]))

    return texts_of(docs).mapInArrow(scanned, FOUND)


def _levels(words: Words) -> Iterator[np.ndarray]:
    """The first words of all lines, of all paragraphs and of all texts."""
    rows, data = words.rows[:-1], words.data
    ends = np.flatnonzero((data == 0x0A) | ((data == 0x0D) & (np.append(data[1:], 0) != 0x0A)))
    lines = np.searchsorted(words.starts, ends)
    paragraphs = lines[1:][np.diff(lines) == 0]
    for following in (lines, paragraphs, lines[:0]):
        starts = np.union1d(rows, following)
        yield starts[starts < len(words.hashes)]
