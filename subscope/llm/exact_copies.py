"""Exact deduplication that moves the texts of likely copies only.

Each block of documents sends its fingerprints, sorted and Golomb-coded, to
their owners: each owner has one range of fingerprints. An owner answers with
a bitmap of those that other blocks have as well. Only documents with such a
fingerprint, or one that repeats within their block, are then compared byte by
byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import numbers_of, paths_of, rows_of, stored
from subscope.llm.texts import cut, texts_of

BITS = 48
BLOCK_ROWS = 16_384
#: Fingerprints that an owner holds at a time, on average.
OWNED = 1 << 21


def golomb(values: np.ndarray, low: int) -> bytes:
    """Ascending integers as their differences: the quotients by 2**low in unary, then the rests."""
    steps = np.diff(values, prepend=0)
    unary = np.zeros(int(((steps >> low) + 1).sum()), np.uint8)
    unary[np.cumsum((steps >> low) + 1) - 1] = 1
    rests = (steps[:, None] >> np.arange(low) & 1).astype(np.uint8)
    return np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def ungolomb(code: bytes, count: int, low: int) -> np.ndarray:
    """The ``count`` integers that ``golomb`` coded."""
    bits = np.frombuffer(code, np.uint8)
    rests = np.unpackbits(bits[len(bits) - -(-count * low // 8) :])[: count * low].reshape(count, low)
    unary = np.flatnonzero(np.unpackbits(bits[: len(bits) - -(-count * low // 8)]))
    return np.cumsum((np.diff(unary, prepend=-1) - 1 << low) + rests @ (1 << np.arange(low, dtype=np.int64)))


def find(docs: DataFrame) -> DataFrame:
    """For each document, which one stays of those with an equal text.

    Texts are equal if the same after lower-casing A-Z; null counts as empty.
    Returns ``doc_id``; ``keep_id``, the largest doc_id of its group;
    ``group_size``; ``kept``, whether it is the one that stays; and
    ``text_sha256``. Rows that repeat a doc_id stay or go together. A null
    doc_id stays only if its whole group has none. No documents, no rows.
    """
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            texts = [x.lower() for x in batch["text"].cast(pa.binary()).to_pylist()]
            digests = [hashlib.sha256(x).digest() for x in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "digest": digests, "text": pa.array(texts, pa.binary()),
                "print": pa.array([int.from_bytes(x[: BITS // 8]) for x in digests], pa.int64())})

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(texts_of(docs).mapInArrow(printed, "doc_id long, digest binary, text binary, print long"),
                    "exact-blocks", maxRecordsPerFile=str(BLOCK_ROWS))
    owners = max(parts, math.ceil(prints.count() / OWNED))
    width = -(-(1 << BITS) // owners)
    paths = paths_of(prints)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch["path"].to_pylist()):
            own = np.unique(numbers_of(path, "print"))
            cuts = np.searchsorted(own, np.arange(owners + 1) * width)
            rows = [(k, path, int(b - a), max(0, int(math.log2(width / (b - a)))), own[a:b] - k * width)
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pylist([{"owner": k, "path": p, "count": n, "low": low, "code": golomb(x, low)} for k, p, n, low, x in rows],
                                             pa.schema([("owner", pa.int32()), ("path", pa.string()), ("count", pa.int32()), ("low", pa.int32()), ("code", pa.binary())]))

    def answered(table: pa.Table) -> pa.Table:
        held = [ungolomb(x["code"], x["count"], x["low"]) for x in table.to_pylist()]
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        shared = values[counts > 1]
        return pa.table({"path": table["path"], "owner": table["owner"], "count": table["count"],
                         "bits": pa.array([np.packbits(np.isin(x, shared)).tobytes() for x in held], pa.binary())})

    def suspected(table: pa.Table) -> pa.Table:
        answers = sorted(table.to_pylist(), key=lambda x: x["owner"])
        shared = np.concatenate([np.unpackbits(np.frombuffer(x["bits"], np.uint8))[: x["count"]] for x in answers]).astype(bool)
        _, inverse, counts = np.unique(numbers_of(answers[0]["path"], "print"), return_inverse=True, return_counts=True)
        suspect, rows = (shared | (counts > 1))[inverse], []
        for batch in rows_of(answers[0]["path"], ["doc_id", "digest", "text"]):
            rows.append(batch.filter(pa.array(suspect[: len(batch)])))
            suspect = suspect[len(batch) :]
        return pa.Table.from_batches(rows)

    codes = paths.mapInArrow(sent, "owner int, path string, count int, low int, code binary")
    bitmaps = codes.repartition(owners, "owner").groupBy("owner").applyInArrow(answered, "path string, owner int, count int, bits binary")
    suspects = (bitmaps.repartition(paths.rdd.getNumPartitions(), "path").groupBy("path")
                .applyInArrow(suspected, "doc_id long, digest binary, text binary"))
    # Grouping by the text itself compares all bytes; each task sends a text once, however many copies it has.
    groups = (suspects.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.col("digest").alias("_digest"), "keep_id", "group_size"))
    alone = F.col("_digest").isNull()
    return (prints.select("doc_id", "digest").join(stored(groups, "exact-groups"), F.col("digest") == F.col("_digest"), "left")
            .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))
