"""Log-probabilities of documents under a backoff model of their own corpus.

The model is a weighted automaton. Its states are the contexts, of up to two
words by default, that training texts have often enough. A word that is known
after a context is an arc with the smoothed probability of the two together; it
leads to the longest context that ends with the word. For any other word a state
has a failure arc, which costs the state's backoff weight and leads to the
context without its first word. At the empty context every word has an arc.

The counts cover all training documents and grow with them, so no task holds
them all. The texts lie in blocks of a few megabytes. For one length of word
sequence after the other, each block sends the sequences that its texts can need,
as sorted, Golomb-coded hashes with their counts, to owners of ranges of hashes,
and gets back the totals. A longer sequence is only sent if its context is a
state. With the totals a block builds its part of the automaton and runs its texts
through it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.exact_copies import golomb, ungolomb
from subscope.llm.files import opened, stored
from subscope.llm.texts import SPACED, Words, cut, mixed, spans

BITS = 56
BLOCK_BYTES = 6 << 20
#: Bytes of text for each owner of hashes.
OWNED = 12 << 20
#: Words that one lane of a traversal reads.
LANE = 256
END, START, EMPTY = np.uint64(0x51ED270B7A4F1C35), np.uint64(0xB5297A4D3C2E9F17), np.uint64(0)
ASKED = "block long, owner int, count int, low int, code binary, counts binary"
TOLD = "block long, words int, owner int, count int, totals binary, tokens long, distinct long"


def followed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a context with one more word."""
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + word) >> np.uint64(64 - BITS)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of which most are small: a byte each, then the large ones in full."""
    return np.minimum(numbers, 255).astype(np.uint8).tobytes() + numbers[numbers >= 255].astype("<i8").tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    numbers = np.frombuffer(data, np.uint8, count).astype(np.int64)
    numbers[numbers == 255] = np.frombuffer(data, "<i8", offset=count)
    return numbers


class Tokens:
    """The words of a block's texts, each text with an end, which counts as a word."""

    def __init__(self, path: str, part: int, columns: list[str]):
        files, at = opened(path)
        with files.open_input_file(at) as file:
            self.rows = pq.ParquetFile(file).read_row_group(part, columns)
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in cut(self.rows.to_batches(1024), limit=1 << 20):
            found = Words(batch["text"], SPACED)
            size = np.diff(found.rows) + 1
            own = np.full(int(size.sum()), END)
            own[spans(np.cumsum(size) - size, size - 1)] = found.hashes
            words.append(own)
            sizes.append(size)
        self.words, self.sizes = np.concatenate(words), np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.ends - self.sizes, self.sizes)

    def sequences(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words that end at each place; a text's first word follows a start."""
        out, start = self.words, np.array([START])
        for n in range(length):
            before = np.full(len(self.words), EMPTY)
            if n:
                before[1:] = out[:-1]
                before[self.place == 0] = start
                start = followed(start, np.array([START]))
            else:
                start = followed(np.array([EMPTY]), start)
            out = followed(before, self.words)
        return out


class Totals:
    """What the owners told a block: the corpus's counts of its sequences of up to ``longest`` words.

    ``numbers`` has, for each length, the number of the sequence that ends at
    each place, or -1 where it isn't needed.
    """

    def __init__(self, told: list[dict], tokens: Tokens, documents: int, least: int, longest: int):
        self.tokens, self.documents, self.least = tokens, documents, least
        self.numbers: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        for length in range(1, longest + 1):
            own = sorted((x for x in told if x["words"] == length), key=lambda x: x["owner"])
            self.numbers.append(self.needed(length)[1])
            self.counts.append(np.concatenate([np.zeros(0, np.int64), *[unpacked(x["totals"], x["count"]) for x in own]]))

    def at_places(self, length: int) -> np.ndarray:
        """The count of the sequence that ends at each place, 0 where it isn't needed."""
        return np.append(self.counts[length - 1], 0)[self.numbers[length - 1]]

    def contexts(self, length: int) -> np.ndarray:
        """The count of the context of ``length`` words before each place; the first word follows the start."""
        before = np.zeros(len(self.tokens.words), np.int64)
        before[1:] = self.at_places(length)[:-1]
        before[self.tokens.place == 0] = self.documents if length == 1 else 0
        return before

    def needed(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of this length whose context is a state, ascending, and their number at each place."""
        numbers = np.full(len(self.tokens.words), -1)
        here = np.flatnonzero(self.contexts(length - 1) >= self.least) if length > 1 else np.arange(len(numbers))
        values, numbers[here] = np.unique(self.tokens.sequences(length)[here], return_inverse=True)
        return values, numbers


class Automaton:
    """States and arcs for the sequences of one block.

    State 0 is the empty context and state 1 the start of a text, if that is a
    state. ``arcs`` has, for contexts of each length, the arc that the word at
    each place takes after the context before it, or -1 if there is none.
    """

    def __init__(self, totals: Totals, tokens: int, distinct: int, strength: float):
        spread = tokens + 0.5 * (distinct + 1)
        words = totals.tokens.words
        begins = totals.documents >= totals.least and len(totals.counts) > 1
        failures, lengths = [np.zeros(1 + begins, np.int64)], [np.arange(1 + begins)]
        backoffs = [np.array([1.0] + [strength / (totals.documents + strength)] * begins)]
        weights, targets, self.arcs, states, arcs = [], [], [], 1 + begins, 0
        for length, (numbers, counts) in enumerate(zip(totals.numbers, totals.counts), 1):
            ends = np.zeros(len(counts), np.int64)
            needed = np.flatnonzero(numbers >= 0)
            ends[numbers[needed]] = needed  # any place will do
            if length == 1:
                chance, shorter, known = (counts + 0.5) / spread, np.zeros(len(counts), np.int64), np.ones(len(counts), bool)
            else:
                # The same words without the first are known as well.
                lower = totals.numbers[length - 2][ends]
                context = totals.contexts(length - 1)[ends]
                chance, shorter, known = (counts + strength * chance[lower]) / (context + strength), target[lower], counts > 0
            # Frequent sequences are contexts themselves; others lead to the longest that they end with.
            state = (counts >= totals.least) & (words[ends] != END) & (length < len(totals.counts))
            target = np.where(state, states + np.cumsum(state) - 1, shorter)
            states += int(state.sum())
            failures.append(shorter[state])
            lengths.append(np.full(int(state.sum()), length))
            backoffs.append(strength / (counts[state] + strength))
            self.arcs.append(np.append(np.where(known, arcs + np.arange(len(counts)), -1), -1)[numbers])
            arcs += len(counts)
            weights.append(np.log10(chance))
            targets.append(target)
        self.arcs = np.stack(self.arcs)
        self.weights, self.targets = np.concatenate(weights), np.concatenate(targets)
        self.failures, self.lengths, self.backoffs = np.concatenate(failures), np.concatenate(lengths), np.log10(np.concatenate(backoffs))
        self.memory, self.start = len(totals.counts) - 1, int(begins)

    def read(self, tokens: Tokens) -> np.ndarray:
        """The weight that each word adds as the texts are read from left to right.

        A state knows no more than its few words. Long texts are therefore read in
        lanes side by side, each beginning with the words before it.
        """
        lanes = -(-tokens.sizes // LANE)
        first = np.repeat(tokens.ends - tokens.sizes, lanes) + spans(np.zeros(len(lanes), np.int64), lanes) * LANE
        stop = np.minimum(first + LANE, np.repeat(tokens.ends, lanes))
        at = first - np.minimum(self.memory, tokens.place[first])
        state = np.where(tokens.place[at] == 0, self.start, 0)
        out = np.zeros(len(tokens.words))
        while len(at):
            weight, left = np.zeros(len(at)), np.arange(len(at))
            while len(left):
                arc = self.arcs[self.lengths[state[left]], at[left]]
                known = arc >= 0
                taken, failed = left[known], left[~known]
                weight[taken] += self.weights[arc[known]]
                state[taken] = self.targets[arc[known]]
                weight[failed] += self.backoffs[state[failed]]
                state[failed] = self.failures[state[failed]]
                left = failed
            counted = at >= first
            out[at[counted]] = weight[counted]
            at = at + 1
            more = at < stop
            if not more.all():
                at, first, stop, state = at[more], first[more], stop[more], state[more]
        return out


def _blocks(files: DataFrame) -> DataFrame:
    """The row groups of stored files, numbered."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch["path"].to_pylist()):
            source, at = opened(path)
            with source.open_input_file(at) as file:
                count = pq.ParquetFile(file).num_row_groups
            yield pa.RecordBatch.from_pydict({"path": [path] * count, "part": pa.array(range(count), pa.int32())})

    paths = files.select(F.col("_metadata.file_path").alias("path")).distinct()
    return stored(paths.mapInArrow(parts, "path string, part int").withColumn("block", F.monotonically_increasing_id()), "model-parts")


def score(docs: DataFrame, training: Column, order: int = 3, strength: float = 50.0, least: int = 8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text by a model of those for which ``training`` holds.

    Words are separated by ASCII white space, A-Z lower-cased. A word's
    probability alone is (c + 0.5) / (N + 0.5 (V + 1)), with c its count, N all
    words and V the distinct ones in training. After a context that training has
    at least ``least`` times it is (n + s p) / (m + s): n counts the context
    with the word, m the context, p is the probability after the context without
    its first word, and s is the ``strength``. Contexts have up to ``order`` - 1
    words, of which the first may be the start of the text.

    Returns ``doc_id``; ``n_tokens``, with one end; ``n_known`` of them in
    training; ``train_tokens`` (N); ``base_score``, the sum of log10
    probabilities alone; and ``score``, the text's log10 probability. A null or
    empty text is an end alone. Without training documents nothing is known.
    Rows that repeat, or share an id, are counted and scored each.
    """
    spark = docs.sparkSession
    texts = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training")),
                   "model-texts", **{"parquet.block.size": str(block_bytes), "compression": "zstd"})
    size, documents = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("training")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = max(parts, math.ceil(size / OWNED))
    width = -(-(1 << BITS) // owners)
    blocks = _blocks(texts)
    tasks = max(parts, math.ceil(size / block_bytes))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (x.split() for x in TOLD.split(", ")[1:])]
    whole = blocks.select("block", *empty, "path", "part")

    def asked(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Each block's sequences of this length, with their counts in its training texts."""
        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, told, tokens in _gathered(batches, ["text", "training"]):
                values, numbers = Totals(told, tokens, documents, least, length - 1).needed(length)
                used = np.repeat(tokens.rows["training"].to_numpy(), tokens.sizes) & (numbers >= 0)
                counts = np.bincount(numbers[used], minlength=len(values))
                cuts = np.searchsorted(values, (np.arange(owners + 1) * width).astype(np.uint64)).tolist()
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        low = max(0, int(math.log2(width / (b - a))))
                        code = golomb(values[a:b].astype(np.int64) - k * width, low)
                        yield pa.RecordBatch.from_pydict({
                            "block": pa.array([block], pa.int64()), "owner": pa.array([k], pa.int32()), "count": pa.array([b - a], pa.int32()),
                            "low": pa.array([low], pa.int32()), "code": [code], "counts": [packed(counts[a:b])]})
        return sent

    def summed(length: int) -> Callable[[pa.Table], pa.Table]:
        def told(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            held = [ungolomb(x["code"], x["count"], x["low"]) for x in rows]
            values, inverse = np.unique(np.concatenate(held), return_inverse=True)
            totals = np.bincount(inverse, np.concatenate([unpacked(x["counts"], x["count"]) for x in rows]), len(values)).astype(np.int64)
            answers = np.split(totals[inverse], np.cumsum([len(x) for x in held])[:-1])
            rest = [0] * (len(rows) - 1)
            return pa.table({"block": table["block"], "words": pa.array([length] * len(rows), pa.int32()), "owner": table["owner"], "count": table["count"],
                             "totals": [packed(x) for x in answers], "tokens": [int(totals.sum()), *rest], "distinct": [int((totals > 0).sum()), *rest]})
        return told

    known = whole
    for length in range(1, order + 1):
        messages = known.repartition(tasks, "block").groupBy("block").applyInArrow(asked(length), ASKED)
        answers = stored(messages.repartition(owners, "owner").groupBy("owner").applyInArrow(summed(length), TOLD), "model-totals", compression="zstd")
        known = known.unionByName(answers.select("*", F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("part")))
        if length == 1:
            n, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, told, tokens in _gathered(batches, ["doc_id", "text"]):
            totals = Totals(told, tokens, documents, least, order)
            counts = totals.at_places(1)
            first = tokens.ends - tokens.sizes
            weights = Automaton(totals, n, distinct, strength).read(tokens)
            yield pa.RecordBatch.from_pydict({
                "doc_id": tokens.rows["doc_id"].combine_chunks(), "n_tokens": tokens.sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), n), "base_score": np.add.reduceat(np.log10((counts + 0.5) / (n + 0.5 * (distinct + 1))), first),
                "score": np.add.reduceat(weights, first)})

    return known.repartition(tasks, "block").groupBy("block").applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _gathered(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int, list[dict], Tokens]]:
    """A block's number, what it was told so far, and its texts."""
    rows = [x for batch in batches for x in batch.to_pylist()]
    (own,) = (x for x in rows if x["path"] is not None)
    yield own["block"], [x for x in rows if x["path"] is None], Tokens(own["path"], own["part"], columns)
