"""Groups of near copies: MinHash candidates, Bayesian pruning, exact links.

Documents are compared by their sets of word shingles. Those with equal sets
form a class and go on as one. MinHash signatures are cut into bands; classes
that agree on a whole band meet in a bucket. Two candidates' signatures are
compared batch by batch, and the pair is dropped as soon as the posterior
chance that its similarity reaches the threshold falls below the chosen miss
probability. The sets of the pairs that are left are compared exactly.

A bucket is never turned into all its pairs. Its classes are first compared
with its least one. What that leaves in different components is compared in
tiles of bounded size, to which the sets come and from which only links that
connect components return.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.components import components
from subscope.llm.files import rows_of, stored
from subscope.llm.texts import SPACED, Words, cut, lean, mixed, spans, texts_of

BANDS, ROWS = 25, 5
HASHES = 128
BATCH = 32
TILE = 512
BLOCK_ROWS = 8192
_draw = np.random.default_rng(11)
_factors = _draw.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
_shifts = _draw.integers(0, 2**64, HASHES, dtype=np.uint64)


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes; a shorter text is one shingle."""
    words = Words(column, SPACED)
    rolled = np.zeros(max(0, len(words.hashes) - length + 1), np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + len(rolled)]
    rolled, out = mixed(rolled), []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(rolled[a : b - length + 1]))
        else:  # the words' hashes, their number and order count
            own = words.hashes[a:b]
            out.append(mixed(np.array([int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest())], np.uint64)) if b > a else own)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each set; none may be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(((flat * _factors[k] + _shifts[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch: the fewest equal hashes with which a pair is still worth a look.

    With no prior knowledge of the similarity s, the chance of s >= t after m
    matches among n hashes is that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, total, m = (1 - threshold) ** (n + 1), 0.0, 0
        while total + chance < miss:
            total += chance
            chance *= (n + 1 - m) / (m + 1) * threshold / (1 - threshold)
            m += 1
        out.append(m)
    return out


def promising(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two arrays of signatures pass all batches."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, need in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(1)
        alive, matches = alive[matches >= need], matches[matches >= need]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def find(docs: DataFrame, length: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """The group of near copies of each whole document.

    Two documents are linked if 100 * common shingles >= ``percent`` * all of
    both; groups are what links connect. Shingles are ``length`` successive
    words, separated by ASCII white space, A-Z lower-cased; a text of fewer words is one
    shingle. Null, empty and blank texts are linked with nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id of
    the group) and ``kept`` (whether it is that one). Rows that repeat a doc_id
    are in one group if their texts are; a null doc_id stands for itself. Each
    batch of hashes loses a pair at the threshold with chance ``miss`` at most,
    and banding one in 20,000; a group usually has more links that connect it.
    """
    least = least_matches(percent / 100, miss)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, limit=2 << 20):
            sets = shingle_sets(batch["text"], length)
            some = [k for k, x in enumerate(sets) if len(x)]
            own: list = [None] * len(sets)
            if some:
                for k, x in zip(some, signatures([sets[k] for k in some])):
                    own[k] = x.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text": batch["text"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "signature": pa.array(own, pa.binary()),
                "digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary())})

    blocks = stored(texts_of(docs).mapInArrow(lean(signed), "doc_id long, text string, n_shingles long, signature binary, digest binary"), "near-blocks", maxRecordsPerFile=str(BLOCK_ROWS))
    groups = (blocks.where("digest is not null and doc_id is not null").groupBy(F.col("digest").alias("_digest"))
              .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = blocks.join(stored(groups, "near-classes"), F.col("digest") == F.col("_digest"), "left").withColumn("first", F.coalesce("first", "doc_id"))
    classes = stored(members.where("signature is not null and doc_id = first").select(F.col("doc_id").alias("node"), "signature").dropDuplicates(["node"]), "near-signatures")

    shared = _buckets(classes)
    stars = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = _exact(blocks, _compared(classes, stars, least), length, percent)
    groups = components(links)
    links = links.unionByName(_across(blocks, shared, classes, groups, least, length, percent))
    groups = components(links).select(F.col("node").alias("first"), "component")
    return members.select("doc_id", "n_shingles", "first").join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"),
        F.coalesce("component", "first").eqNullSafe(F.col("doc_id")).alias("kept"))


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and the bucket's least node (``hub``) and ``size``, for buckets of more than one."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                rows = _matrix(part["signature"])[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for k in range(ROWS):
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                yield pa.RecordBatch.from_pydict({"bucket": keys.ravel().view(np.int64), "node": np.repeat(part["node"].to_numpy(), BANDS)})

    banded_rows = classes.mapInArrow(lean(banded), "bucket long, node long")
    full = banded_rows.groupBy(F.col("bucket").alias("_bucket")).agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    return stored(banded_rows.join(full, F.col("bucket") == F.col("_bucket")).drop("_bucket"), "near-buckets")


def _compared(classes: DataFrame, pairs: DataFrame, least: list[int]) -> DataFrame:
    """The pairs whose signatures pass."""
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.select(["a", "b"]).take(pa.array(promising(_matrix(batch["sa"]), _matrix(batch["sb"]), least)))

    left, right = (classes.select(F.col("node").alias(x), F.col("signature").alias(f"s{x}")) for x in "ab")
    return stored(pairs.join(right, "b").join(left, "a").select("a", "b", "sa", "sb").mapInArrow(lean(passed), "a long, b long"), "near-pairs")


def _linked(common: np.ndarray, left: int, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes with so many common members are similar enough."""
    return 100 * common >= percent * (left + right - common)


def _sets(blocks: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """``node`` and its ``shingles``, computed from the text where it lies."""
    places = blocks.select("doc_id", F.col("_metadata.file_path").alias("path")).join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: dict[str, set] = {}
        for batch in batches:
            for doc, path in zip(batch["doc_id"].to_pylist(), batch["path"].to_pylist()):
                wanted.setdefault(path, set()).add(doc)
        for path, ids in wanted.items():
            for batch in rows_of(path, ["doc_id", "text"]):
                batch = batch.filter(pa.array([x in ids for x in batch["doc_id"].to_pylist()]))
                if len(batch):
                    yield pa.RecordBatch.from_pydict({"node": batch["doc_id"], "shingles": pa.array([x.tobytes() for x in shingle_sets(batch["text"], length)], pa.binary())})

    return stored(places.repartition(max(1, len(blocks.inputFiles())), "path").mapInArrow(lean(fetched), "node long, shingles binary").dropDuplicates(["node"]), "near-sets")


def _exact(blocks: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs that are links by their full sets."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["xa"], batch["xb"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = int((y[np.searchsorted(y, x).clip(max=len(y) - 1)] == x).sum())
                keep.append(bool(_linked(common, len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _sets(blocks, pairs.select(F.explode(F.array("a", "b")).alias("node")), length)
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"x{x}")) for x in "ab")
    return stored(pairs.join(right, "b").join(left, "a").select("a", "b", "xa", "xb").mapInArrow(lean(linked), "a long, b long"), "near-links")


def _across(blocks: DataFrame, shared: DataFrame, classes: DataFrame, groups: DataFrame, least: list[int], length: int, percent: int) -> DataFrame:
    """Links between nodes in one bucket but different components, enough to connect all that belong together.

    A bucket's nodes are dealt into tiles; each pair of tiles is one piece of
    work, and each node goes to all pieces of its tile.
    """
    known = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    divided = known.groupBy(F.col("bucket").alias("_bucket")).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("_bucket")
    tiles = F.ceil(F.col("size") / TILE)
    # In a bucket of two, both have been compared.
    rest = stored(known.join(divided, F.col("bucket") == F.col("_bucket"), "left_semi").where("size > 2").select(
        "bucket", "node", "component", tiles.alias("tiles"), F.pmod(F.xxhash64("node"), tiles).alias("tile")), "near-rest")
    rows = (rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select("bucket", "node", "component", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
            .join(classes.join(_sets(blocks, rest, length), "node"), "node"))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("bucket", "i", "j", "tile", "node", "component", "signature", "shingles")
        stream = (row for batch in batches for row in zip(*[batch[x].to_pylist() for x in columns]))
        for (_, i, j), piece in groupby(stream, key=lambda x: x[:3]):
            _, _, _, tile, nodes, parts, hashes, sets = zip(*piece)
            tile, nodes, parts = np.array(tile), np.array(nodes), np.array(parts)
            hashes = np.frombuffer(b"".join(hashes), np.uint32).reshape(-1, HASHES)
            sizes = np.array([len(x) // 8 for x in sets])
            starts = np.cumsum(sizes) - sizes
            values, members = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
            inside, found = np.zeros(len(values), bool), []
            for k in range(len(nodes)):
                others = np.flatnonzero((parts != parts[k]) & (nodes > nodes[k]) & ((tile != tile[k]) | (i == j)))
                others = others[promising(np.broadcast_to(hashes[k], (len(others), HASHES)), hashes[others], least)]
                if not len(others):
                    continue
                own = members[starts[k] : starts[k] + sizes[k]]
                inside[own] = True
                common = np.add.reduceat(inside[members[spans(starts[others], sizes[others])]].astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                inside[own] = False
                for x in others[_linked(common, sizes[k], sizes[others], percent)]:
                    if parts[x] != parts[k]:  # else connected meanwhile
                        found.append((nodes[k], nodes[x]))
                        parts[parts == parts[x]] = parts[k]
            if found:
                yield pa.RecordBatch.from_pydict({"a": [x for x, _ in found], "b": [x for _, x in found]})

    return stored(rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(lean(tiled), "a long, b long").distinct(), "near-links")
