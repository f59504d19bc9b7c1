"""Bytes, words and word hashes of Arrow text columns, a whole batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C17)

_bytes = np.arange(256)
_upper = (_bytes >= 0x41) & (_bytes <= 0x5A)
#: Words are separated by ASCII white space only.
SPACED = (_bytes != 0x20) & ((_bytes < 0x09) | (_bytes > 0x0D))
#: Words are runs of ASCII letters, digits and all bytes beyond ASCII.
ALPHANUMERIC = (_bytes >= 0x80) | _upper | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | ((_bytes >= 0x30) & (_bytes <= 0x39))
#: A random 64-bit code for each byte.
CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
#: The same, with those of a-z for A-Z.
LOWER_CODES = CODES[np.where(_upper, _bytes + 32, _bytes)]


#: Stands for a null id among numbers; it sorts first, as null does.
NO_ID = np.iinfo(np.int64).min


def ids_of(column: pa.Array) -> np.ndarray:
    """A column of ids as numbers."""
    return pc.fill_null(column.cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)


def id_column(ids: np.ndarray) -> pa.Array:
    """The column of such numbers."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def fold(modulus: int, key: str = "doc_id") -> Column:
    """The row's fold: crc32 of the key as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string")) % modulus


def sampled(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` of the rows, by a hash of their key; all if there are no more."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def texts_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and text alone, under the names doc_id and text; a null text is empty."""
    return docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def cut(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function of batches, which gives unused memory back at its end: an idle worker would keep it."""
    def done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return done


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row's begin, with the end of the last."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with their bits well mixed."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def hashed(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of byte codes that begins at one of ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(codes)))
    powers = np.full(int(sizes.max()), _MULTIPLIER)
    powers[0] = 1
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(codes * np.cumprod(powers)[place], starts))


class Words:
    """The words of a text column: 64-bit hashes and places.

    A-Z count as a-z unless ``codes`` are those of all bytes as they are.

    ``hashes``: one for each word, of all rows in order. ``rows``: the number
    of words before each row, with the total at the end. ``starts``, ``ends``:
    the words' places in ``data``, all bytes of the column.
    """

    def __init__(self, column: pa.Array, inside: np.ndarray, codes: np.ndarray = LOWER_CODES):
        self.data, self.offsets = data, offsets = raw(column)
        keep = inside[data]
        first = keep.copy()
        first[1:] &= ~keep[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        first[heads] = keep[heads]
        self.starts = np.flatnonzero(first)
        self.rows = np.searchsorted(self.starts, offsets)
        own, at = data[keep], np.flatnonzero(first[keep])
        self.ends = self.starts + np.diff(np.append(at, len(own)))
        self.hashes = hashed(codes[own], at)

    def row_of(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each row's words for which ``kept`` holds, joined by one space."""
        starts, sizes = self.starts[kept], (self.ends - self.starts)[kept] + 1
        ends = np.append(0, np.cumsum(sizes))
        data = np.full(int(ends[-1]) + 1, 0x20, np.uint8)
        places = np.ones(len(data), bool)
        places[ends[1:] - 1] = places[-1] = False
        data[places] = self.data[spans(starts, sizes - 1)]
        bounds = ends[np.append(0, np.cumsum(kept))[self.rows]]
        # The space after a row's last word isn't part of it.
        texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        return pc.binary_slice(texts, 0, -1).cast(pa.large_string()).cast(pa.string())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start+1, ... of each span of the given length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)
