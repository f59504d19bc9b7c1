"""Encoding of whole texts by a tokenizer file, each distinct piece once.

The tokenizers served here split a text into words before they merge: a word
never reaches over the start of a run of white space, nor from a letter or
digit into a following full stop or comma. Cut at those places, a text's ids
are those of its pieces one after the other. Texts repeat most of their
pieces, so each worker keeps the ids of those it has met, by their 64-bit
hash, and gives only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from subscope.llm.texts import CODES, hashed, raw, spans

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core

_bytes = np.arange(256)
_space = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
#: White space to some of the tokenizers' patterns only; no piece begins after it.
_white = _space | ((_bytes >= 0x1C) & (_bytes <= 0x1F))
_plain = np.isin(_bytes, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
_stop = np.isin(_bytes, list(b".,"))
#: First bytes of the characters among which Unicode has more white space, with their lengths.
_WIDE = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts begin; they leave out no byte."""
    start = np.zeros(len(data), bool)
    start[1:] = (_space[data[1:]] & ~_white[data[:-1]]) | (_stop[data[1:]] & _plain[data[:-1]])
    for first, length in _WIDE.items():
        after = np.flatnonzero(data == first) + length
        start[after[after < len(data)]] = False
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Token ids of texts, equal to ``encode(text, add_special_tokens=False)``.

    ``known`` has the hashes of all pieces met, ascending, and ``places`` their
    places in ``starts`` and ``lengths``, which point into ``ids``. Beyond
    ``kept`` pieces all are forgotten, which bounds memory and changes no result.
    """

    def __init__(self, path: str, kept: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.kept = Tokenizer.from_file(path), kept
        vocabulary = self.tokenizer.get_vocab()
        #: By token id: whether a sentence may end after it.
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for x, i in vocabulary.items() if x.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        own = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))
        if own.max(initial=0) < 1 << 16:
            own = own.astype(np.uint16)
        at = np.searchsorted(self.known, hashes)
        self.places = np.insert(self.places, at, np.arange(len(self.known), len(self.known) + len(hashes)))
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, own])

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and the number of ids of each text."""
        if len(self.known) > self.kept:
            self.forget()
        data, offsets = raw(column)
        starts = piece_starts(data, offsets)
        hashes, sample, of = np.unique(hashed(CODES[data], starts), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            stops, text = np.append(starts, len(data)), data.tobytes()
            self.learn(hashes[new], [text[stops[i] : stops[i + 1]].decode() for i in sample[new].tolist()])
        pieces = self.places[np.searchsorted(self.known, hashes)][of]
        lengths = self.lengths[pieces].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        sizes = np.diff(before[np.searchsorted(starts, offsets)]) + 1
        out = np.full(int(sizes.sum()), end, np.uint32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(sizes) - 1] = False
        out[inner] = self.ids[spans(self.starts[pieces], lengths)]
        return out, sizes


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    return PieceEncoder(path)
