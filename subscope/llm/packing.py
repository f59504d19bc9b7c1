"""Packing of documents into training sequences, in order, with little padding.

Windows are cut at the end of a document or sentence where that costs least:
the cost of a set of cuts is the padding of each window plus a penalty for
each cut inside a document. The cheapest last cut before a boundary is the
least of (cost so far + position) among boundaries at most a window away, which a
monotone queue keeps at its head while both ends only move forward.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.texts import cut, id_column, ids_of, spans, texts_of
from subscope.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Tokens packed in one go; it bounds a task's memory, not a document's length.
STRETCH = 1 << 20


def best_cuts(ends: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cheapest ends of windows of at most ``window`` tokens.

    ``ends``: ascending boundaries, at most ``window`` apart, the last being
    the end of all. ``penalties``: the cost of a cut at each, in tokens.
    """
    place, cost = [0, *ends.tolist()], [0]
    back = [0]
    queue = deque([(0, 0)])  # (cost + position, boundary), ascending in both
    for k, penalty in enumerate(penalties.tolist(), 1):
        here = place[k]
        while place[queue[0][1]] < here - window:
            queue.popleft()
        least, last = queue[0]
        spent = least + window - here + penalty
        cost.append(spent)
        back.append(last)
        reach = spent + here
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, k))
    cuts, k = [], len(ends)
    while k:
        cuts.append(place[k])
        k = back[k]
    return cuts[::-1]


def _closing(size: int) -> list[int]:
    """A last window's tokens in powers of two, largest first."""
    return [1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end: int = 1, window: int = 2048, penalty: int = 8) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    Texts are encoded whole and closed by ``end``. A sentence may end after a
    token that ends in a full stop, exclamation or question mark; a cut there
    costs as much as ``penalty`` tokens of padding. In a sentence of more than 32 tokens, cuts may also fall
    at every 32nd, at twice the cost. Sequences follow the order of
    the rows in each partition; no row moves between partitions. A partition's
    last sequence is dealt out in powers of two, which need no padding.

    Returns a row for each piece of a document: where it starts in the
    document and in its sequence. A null or empty text is one piece of one
    token; a null doc_id stays null. Ties go to the earlier cut. No documents, no rows. ``window`` is a
    power of two.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sequence, part = [], 0, None
        for batch in cut(batches):
            part = batch["part"][0].as_py() if part is None else part
            tokens, sizes = encoder(tokenizer).encode(batch["text"], end)
            held.append((ids_of(batch["doc_id"]), sizes, np.zeros(len(sizes), np.int64), sizes, tokens))
            if sum(len(x[4]) for x in held) >= STRETCH:
                out, rest, sequence = stretch([np.concatenate(x) for x in zip(*held)], sequence, part, False)
                held = [rest]
                yield out
        if held:
            yield stretch([np.concatenate(x) for x in zip(*held)], sequence, part, True)[0]

    def stretch(held: list[np.ndarray], sequence: int, part: int, last: bool) -> tuple:
        """Pack what is held; unless it is the last, its closing window stays for the next."""
        ids, sizes, befores, totals, tokens = held
        doc_ends = np.cumsum(sizes)
        sentences = np.flatnonzero(encoder(tokenizer).closing[tokens]) + 1
        ends = np.union1d(doc_ends, sentences)
        gaps = np.diff(ends, prepend=0)
        more = (gaps - 1) // 32
        inner = np.repeat(ends - gaps, more) + 32 * (1 + spans(np.zeros_like(more), more))
        ends = np.union1d(ends, inner)
        costs = np.where(np.isin(ends, doc_ends), 0, np.where(np.isin(ends, inner), 2 * penalty, penalty))
        cuts = best_cuts(ends, costs, window)
        if last:
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts = [*cuts[:-1], *(before + np.cumsum(_closing(cuts[-1] - before))).tolist()]
        elif len(cuts) > 1:
            cuts.pop()
        stop = cuts[-1]
        cuts = np.array(cuts)
        stops = np.union1d(cuts, doc_ends[doc_ends <= stop])
        starts = np.concatenate([[0], stops[:-1]])
        doc, seq = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
        flat = tokens.astype("<u4").tobytes()
        out = pa.RecordBatch.from_pydict({
            "doc_id": id_column(ids[doc]), "start": befores[doc] + starts - (doc_ends - sizes)[doc], "length": stops - starts,
            "ids_crc32": pa.array([zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64()),
            "doc_tokens": totals[doc], "sequence_id": (part << 33) + sequence + seq,
            "offset": starts - np.concatenate([[0], cuts])[seq]})
        left = int(np.searchsorted(doc_ends, stop, "right"))
        rest = [x[left:].copy() for x in (ids, sizes, befores, totals)]
        if len(rest[0]):
            done = stop - (doc_ends - sizes)[left]
            rest[1][0] -= done
            rest[2][0] += done
        return out, (*rest, tokens[stop:]), sequence + len(cuts)

    return texts_of(docs).select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(packed, PIECES)
