"""Removal of passages that an earlier document has already.

A passage is a window of so many consecutive words. It counts as repeated if a
document with a smaller id has the same words in a row.

Each window is known by the least hash among the shorter phrases in it, which
many neighbouring windows have in common. The first document with a phrase that
recurs is its owner. The owners' passages are dealt into shards, and each shard
compiles an Aho-Corasick automaton of phrases cut from them so that no window is
without one. What other documents have around a recurring phrase is streamed
through its owner's shard: where the automaton stops, the words on both sides are
compared, which tells the windows that the owner has as well.

A window that its owner lacks may still be in some other earlier document. Such
windows, a small rest around changed words, go through the same steps once more,
this time known by all their words, so that the owner is the first document with
the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import rows_of, stored
from subscope.llm.texts import CODES, SPACED, Words, cut, id_column, ids_of, mixed, spans, texts_of

WINDOW = 50
#: Words in the phrases by which windows are first known, and in those of an automaton.
SHARED, COMPILED = 25, 12
#: Bytes of text dealt to a shard, on average and at most from one owner.
SHARD = 6 << 20
#: The upper bits of a row's number tell its file.
FILE_BITS = 33
PIECES = "owner long, own boolean, row long, doc_id long, start int, text string"


def phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    size, part, done, out = 1, words, 0, np.zeros(max(0, len(words) - length + 1), np.uint64)
    while length >= size:
        if length & size:
            out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + part[done : done + len(out)])
            done += size
        part = mixed(part[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + part[size:])
        size *= 2
    return out


def least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of the ``length`` values from each place on."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - length + size], values[length - size :])


class Windows:
    """The windows of a column of texts: ``rows``, ``starts`` (in ``words``) and ``keys``."""

    def __init__(self, column: pa.Array, window: int, shared: int):
        self.words = words = Words(column, SPACED, CODES)
        sizes = np.maximum(0, np.diff(words.rows) - window + 1)
        self.rows, self.starts = np.repeat(np.arange(len(sizes)), sizes), spans(words.rows[:-1], sizes)
        if len(self.starts):
            self.keys = (least(phrases(words.hashes, shared), window - shared + 1)[self.starts] >> np.uint64(1)).astype(np.int64)
        else:
            self.keys = np.zeros(0, np.int64)

    def stretches(self, *labels: np.ndarray) -> np.ndarray:
        """Where a stretch of consecutive windows of one row and with the same labels begins."""
        new = np.ones(len(self.starts), bool)
        new[1:] = (np.diff(self.starts) != 1) | (np.diff(self.rows) != 0)
        for x in labels:
            new[1:] |= x[1:] != x[:-1]
        return np.flatnonzero(new)


def _numbered(pieces: DataFrame, name: str) -> DataFrame:
    """The pieces, stored in files whose numbers are the upper bits of ``piece``."""
    return stored(pieces.withColumn("piece", F.monotonically_increasing_id()), name, compression="zstd")


def _files(numbered: DataFrame) -> DataFrame:
    """The number and the path of each file."""
    return numbered.select(F.shiftright("piece", FILE_BITS).alias("file"), F.col("_metadata.file_path").alias("path")).distinct()


def _owned(pieces: DataFrame, window: int, shared: int) -> DataFrame:
    """The stretches of windows whose phrase recurs in another document, with its first document as ``owner``."""
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            windows = Windows(batch["text"], window, shared)
            first = windows.stretches(windows.keys)
            rows = windows.rows[first]
            keys, docs, files = windows.keys[first], ids_of(batch["doc_id"])[rows], batch["piece"].to_numpy()[rows] >> FILE_BITS
            order = np.lexsort((docs, keys, files))
            keys, docs, files = keys[order], docs[order], files[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (files[1:] != files[:-1])
            low = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({"file": files[low], "key": keys[low], "low": docs[low], "high": docs[np.append(low[1:], len(keys)) - 1] if len(low) else docs})

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = pa.Table.from_batches(batches)
        paths = sorted(told["path"].drop_null().to_pylist())
        told = told.filter(told["path"].is_null())
        if not len(told):
            return
        order = np.argsort(told["key"].to_numpy())
        keys, owners = told["key"].to_numpy()[order], told["owner"].to_numpy()[order]
        for batch in cut(x for path in paths for x in rows_of(path, ["row", "doc_id", "start", "text"])):
            windows = Windows(batch["text"], window, shared)
            place = np.searchsorted(keys, windows.keys).clip(max=len(keys) - 1)
            recurs = keys[place] == windows.keys
            windows.rows, windows.starts, owner = windows.rows[recurs], windows.starts[recurs], owners[place[recurs]]
            first = windows.stretches(owner)
            last = np.append(first[1:], len(owner))[: len(first)] - 1
            yield _texts(windows, batch, first, last, owner[first])

    known_keys = stored(pieces.select("piece", "doc_id", "text").mapInArrow(known, "file long, key long, low long, high long"), "phrases")
    owners = known_keys.groupBy("key").agg(F.min("low").alias("owner"), F.max("high").alias("high")).where("owner < high").select(F.col("key").alias("_key"), "owner")
    told = known_keys.join(owners, F.col("key") == F.col("_key")).select("file", "key", "owner", F.lit(None).cast("string").alias("path"))
    files = _files(pieces).selectExpr("file", "cast(null as long) as key", "cast(null as long) as owner", "path")
    return stored(told.unionByName(files).groupBy("file").applyInArrow(gathered, PIECES), "stretches", compression="zstd")


def _texts(windows: Windows, batch: pa.RecordBatch, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """The words from the window ``first`` to the end of the window ``last``, as pieces."""
    words, rows = windows.words, windows.rows[first]
    a, b = windows.starts[first], windows.starts[last] + WINDOW
    data, docs = words.data.tobytes(), ids_of(batch["doc_id"])[rows]
    return pa.RecordBatch.from_pydict({
        "owner": owner, "own": pa.array(docs == owner), "row": batch["row"].to_numpy()[rows], "doc_id": docs,
        "start": pa.array(batch["start"].to_numpy()[rows] + a - words.rows[rows], pa.int32()),
        "text": pa.array([data[x:y] for x, y in zip(words.starts[a].tolist(), words.ends[b - 1].tolist())], pa.binary()).cast(pa.string())})


class Passages:
    """Owners' passages, compiled to find the windows that other texts share with them."""

    def __init__(self, owners: np.ndarray, texts: pa.Array):
        words = Words(texts, SPACED, CODES)
        sizes = np.diff(words.rows)
        # Between two texts there is room for all the words that are compared around a phrase.
        room = WINDOW
        self.words = np.zeros(int((sizes + room).sum()) + room, np.uint64)
        first = np.cumsum(sizes + room) - sizes
        self.words[spans(first, sizes)] = words.hashes
        step = WINDOW - COMPILED + 1
        each = (sizes - COMPILED) // step + 1
        text = np.repeat(np.arange(len(sizes)), each)
        place = spans(np.zeros(len(each), np.int64), each) * step
        at = words.rows[text] + place
        # Of phrases of one owner with the same words around, one is enough.
        around = phrases(self.words, 2 * WINDOW - COMPILED)[first[text] + place - (WINDOW - COMPILED)]
        _, one = np.unique(np.stack([around, owners[text].astype(np.uint64)]), axis=1, return_index=True)
        text, at, place = text[one], at[one], first[text[one]] + place[one]
        spaced, begins, ends = joined(words)
        names: dict[str, int] = {}
        name = np.array([names.setdefault(spaced[x - 1 : y + 1], len(names)) for x, y in zip(begins[at].tolist(), ends[at + COMPILED - 1].tolist())], np.int64)
        self.owners, owner = np.unique(owners[text], return_inverse=True)
        order = np.lexsort((owner, name))
        self.places, self.keys = place[order], (name * len(self.owners) + owner)[order]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase, number in names.items():
            self.automaton.add_word(phrase, number)
        self.automaton.make_automaton()

    def found(self, owners: np.ndarray, words: Words) -> np.ndarray:
        """For each word, whether a window begins there that the text's owner has as well."""
        spaced, _, ends = joined(words)
        hits = np.array(list(self.automaton.iter(spaced)), np.int64).reshape(-1, 2)
        at = np.searchsorted(ends, hits[:, 0]) - COMPILED + 1
        owner = np.searchsorted(self.owners, owners[np.searchsorted(words.rows, at, "right") - 1])
        key = hits[:, 1] * len(self.owners) + owner
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
        here, there = np.repeat(at, high - low), self.places[spans(low, high - low)]
        row = np.searchsorted(words.rows, here, "right") - 1
        change = np.zeros(len(words.hashes) + 1, np.int64)
        reach = []
        for step, edge in (-1, words.rows[row]), (1, words.rows[row + 1] - 1):
            a, b = (here, there) if step < 0 else (here + COMPILED - 1, there + COMPILED - 1)
            left, out = np.arange(len(a)), np.zeros(len(a), np.int64)
            for k in range(1, WINDOW - COMPILED + 1):
                left = left[(a[left] != edge[left]) if k == 1 else (a[left] + step * (k - 1) != edge[left])]
                left = left[words.hashes[a[left] + step * k] == self.words[b[left] + step * k]]
                out[left] = k
            reach.append(out)
        enough = reach[0] + reach[1] + COMPILED >= WINDOW
        np.add.at(change, (here - reach[0])[enough], 1)
        np.add.at(change, (here + COMPILED + reach[1] - WINDOW + 1)[enough], -1)
        return np.cumsum(change)[:-1] > 0


def joined(words: Words) -> tuple[str, np.ndarray, np.ndarray]:
    """All words with one space around each, two between texts, as one character a byte; where each begins and ends."""
    sizes = words.ends - words.starts
    gap = np.ones(len(sizes), np.int64)
    heads = words.rows[:-1][np.diff(words.rows) > 0]
    gap[heads] = 2
    begins = np.cumsum(sizes + gap) - sizes
    data = np.full(int(begins[-1] + sizes[-1]) + 1 if len(sizes) else 0, 0x20, np.uint8)
    data[spans(begins, sizes)] = words.data[spans(words.starts, sizes)]
    return data.tobytes().decode("latin-1"), begins, begins + sizes


def _located(pieces: DataFrame) -> DataFrame:
    """What each document shares with the owners of its pieces.

    A row without text tells words to remove, from ``start`` on up to
    ``stop``; one with text has windows that the owner lacks.
    """
    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        own = table.filter(table["own"]).combine_chunks()
        others = table.filter(pa.compute.invert(table["own"]))
        if not len(own) or not len(others):
            return
        passages = Passages(own["owner"].to_numpy(), own["text"].combine_chunks())
        for batch in cut(others.to_batches()):
            windows = Windows(batch["text"], WINDOW, WINDOW)
            owner = batch["owner"].to_numpy()
            found = passages.found(owner, windows.words)[windows.starts]
            first = windows.stretches(found)
            last = np.append(first[1:], len(found)) - 1
            out = _texts(windows, batch, first, last, owner[windows.rows[first]])
            same = pa.array(found[first])
            start = out["start"].to_numpy()
            yield pa.RecordBatch.from_pydict({"row": out["row"], "doc_id": out["doc_id"], "start": start,
                                              "stop": pa.array(start + windows.starts[last] - windows.starts[first] + WINDOW, pa.int32()),
                                              "text": pa.compute.if_else(same, None, out["text"])})

    size = F.octet_length("text")
    shards = max(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(pieces.agg(F.sum(size)).first()[0] or 0) // SHARD))
    # Texts that share the passages of one owner may be many: they are dealt to several shards, each with those passages.
    large = pieces.where("not own").groupBy("owner").agg(F.ceil(F.sum(size) / SHARD).cast("int").alias("parts")).where("parts > 1").withColumnRenamed("owner", "_owner")
    dealt = pieces.join(large, F.col("owner") == F.col("_owner"), "left").drop("_owner").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.when(F.col("own"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("row", "start"), "parts").cast("int")))
    shard = dealt.withColumn("part", F.explode(part)).withColumn("shard", F.pmod(F.xxhash64("owner", "part"), F.lit(shards)))
    return stored(shard.drop("part", "parts").repartition(shards, "shard").groupBy("shard").applyInArrow(located, "row long, doc_id long, start int, stop int, text string"),
                  "located", compression="zstd")


def find(docs: DataFrame) -> DataFrame:
    """Every whole document without the passages of 50 words that an earlier one has.

    Words are separated by ASCII white space and compared as they are. A word
    goes if a window of 50 consecutive words covers it whose words also occur in
    a row in a document with a smaller doc_id. What is repeated is judged on the
    given texts, not on what is left of them. Returns ``doc_id``; ``n_words``;
    ``n_removed``; and ``text``, the kept words joined by one space. A null,
    empty or short text has nothing to remove. Rows that share a doc_id count as
    one document, so none of them is earlier; a null doc_id comes before all.
    """
    whole = _numbered(texts_of(docs).withColumn("start", F.lit(0)).withColumn("row", F.monotonically_increasing_id()), "passage-texts")
    first = _located(_owned(whole, WINDOW, SHARED))
    rest = _numbered(first.where("text is not null").drop("stop"), "passage-rests")
    second = _located(_owned(rest, WINDOW, WINDOW))
    removed = first.unionByName(second).where("text is null").selectExpr(f"shiftright(row, {FILE_BITS}) as file", "row", "start", "stop", "cast(null as string) as path")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = pa.Table.from_batches(batches)
        paths = sorted(told["path"].drop_null().to_pylist())
        told = told.filter(told["path"].is_null()).sort_by("row")
        rows, starts, stops = (told[x].to_numpy() for x in ("row", "start", "stop"))
        for batch in cut(x for path in paths for x in rows_of(path, ["row", "doc_id", "text"])):
            words = Words(batch["text"], SPACED, CODES)
            numbers = batch["row"].to_numpy()
            a, b = np.searchsorted(rows, [numbers[0], numbers[-1] + 1])
            at = words.rows[np.searchsorted(numbers, rows[a:b])]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, at + starts[a:b], 1)
            np.add.at(change, at + stops[a:b], -1)
            stays = np.cumsum(change)[:-1] == 0
            n = np.diff(words.rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": id_column(ids_of(batch["doc_id"])), "n_words": n,
                "n_removed": n - np.diff(np.append(0, np.cumsum(stays))[words.rows]), "text": words.joined(stays)})

    files = _files(whole).selectExpr("file", "cast(null as long) as row", "cast(null as int) as start", "cast(null as int) as stop", "path")
    return removed.unionByName(files).groupBy("file").applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")
