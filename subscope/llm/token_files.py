"""Token ids of a corpus as flat binary files that training code memory-maps.

``write`` makes, for each range of document ids, one file of unsigned
little-endian ids and one of unsigned 64-bit numbers: each document's id and
the position of its first token in the whole corpus. The positions start from
the prefix sum of the token counts of all files before.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.files import new_folder, opened, stored
from subscope.llm.texts import cut, id_column, ids_of, texts_of
from subscope.llm.tokens import encoder

MANIFEST = "part int, path string, width int, documents long, tokens long, base long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write(docs: DataFrame, tokenizer: str, end: int = 2, width: int = 2) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``doc_id``.

    ``tokenizer`` is a tokenizers file at a path that all executors have;
    ``end`` follows each document. ``width`` is the bytes of an id, 2 or 4; an
    id that doesn't fit fails the job. A null or empty text has the end id
    alone. A doc_id may repeat; null ones come first and are 2**63 in the files.
    No documents: no files. Returns the manifest: one row for each pair of files (``path`` with
    ``.bin`` or ``.idx``) with its counts and the position of its first token.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "tokens")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    opened(folder)[0].create_dir(opened(folder)[1], recursive=True)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids, sizes, part = f"{folder}/{uuid.uuid4().hex}", [], [], None
        files, at = opened(path)
        kind, out = np.dtype(f"<u{width}"), None
        for batch in cut(batches):
            if out is None:
                out, part = files.open_output_stream(f"{at}.bin"), batch["part"][0].as_py()
            tokens, n = encoder(tokenizer).encode(batch["text"], end)
            if tokens.max() > np.iinfo(kind).max:
                raise ValueError(f"id {tokens.max()} doesn't fit {width} bytes")
            out.write(tokens.astype(kind).tobytes())
            ids.append(ids_of(batch["doc_id"]).astype(np.uint64))
            sizes.append(n)
        if out is None:
            return
        out.close()
        n = np.concatenate(sizes)
        with files.open_output_stream(f"{at}.len") as lengths:
            lengths.write(np.concatenate([np.concatenate(ids), n.astype(np.uint64)]).astype("<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [len(n)], "tokens": [int(n.sum())]})

    ordered = (texts_of(docs).repartitionByRange(int(parts), "doc_id").sortWithinPartitions("doc_id")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    made = stored(ordered.mapInArrow(encoded, "part int, path string, documents long, tokens long"), "token-parts")
    # One row a file: few enough for the single task of this window.
    based = made.withColumn("base", F.coalesce(F.sum("tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, at = opened(row["path"])
                with files.open_input_file(f"{at}.len") as lengths:
                    ids, n = np.frombuffer(lengths.read(), "<u8").reshape(2, -1)
                with files.open_output_stream(f"{at}.idx") as out:
                    out.write(np.concatenate([ids, np.uint64(row["base"]) + np.cumsum(n) - n]).astype("<u8").tobytes())
            yield batch

    files = based.select("part", "path", F.lit(width).alias("width"), "documents", "tokens", F.col("base").cast("long").alias("base"))
    return stored(files.repartition(int(parts), "part").mapInArrow(indexed, MANIFEST), "token-manifest")


def read(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: id, first position, count and crc32 of its ids as 32-bit integers."""
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, starts, tokens = mapped(row)
                stops = np.append(starts[1:], row["base"] + row["tokens"]) - row["base"]
                begins = starts - row["base"]
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(begins.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_pydict({"doc_id": id_column(ids), "start": starts, "n_tokens": stops - begins, "ids_crc32": pa.array(sums, pa.int64())})

    return manifest.repartition(parts, "part").mapInArrow(documents, READ)


def mapped(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, first positions and tokens of one manifest row; local files are memory-mapped."""
    files, at = opened(row["path"])
    with files.open_input_file(f"{at}.idx") as index:
        ids, starts = np.frombuffer(index.read(), "<u8").astype(np.int64).reshape(2, -1)
    kind = f"<u{row['width']}"
    if files.type_name == "local":
        return ids, starts, np.memmap(f"{at}.bin", kind, "r")
    with files.open_input_file(f"{at}.bin") as tokens:
        return ids, starts, np.frombuffer(tokens.read(), kind)
