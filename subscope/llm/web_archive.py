"""WARC archives of web pages, and a two-level index to find captures by URL.

The index holds a line for each record, sorted by a key in which the host's
names are reversed, so that a domain's pages lie together. Lines are kept in
compressed blocks. Each index file has a sparse directory with the first key
of each block: a lookup searches the directory, unpacks the blocks that can
hold the key, and reads the records' byte ranges from the archives.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import new_folder, opened, stored
from subscope.llm.texts import cut

LINES = 1000
LEAST_SHARED = 100
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_capture = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme: ``org,example,www)/path?query``."""
    url = url or ""
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host = (parts.hostname or "").removesuffix(".")
    except ValueError:  # not a URL: kept as it is
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One gzip member with the page's WARC record; a revisit has all headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parsed(data: bytes, url: str | None) -> dict:
    """What a record says of its page; the payload of a response is checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, original = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields.get("WARC-Refers-To")
    number = lambda x: int(x[10:-1]) if x != "<urn:page:>" else None
    if original is None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": url, "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": original and number(original), "payload": None if original else payload}


def write(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page and index all of them.

    The payload is ``html`` in UTF-8; null counts as empty. Of equal payloads of at
    least 100 bytes the page with the smallest page_id is a response and the
    others revisit it. Rows that repeat its page_id are responses too, and so are
    pages without a page_id. A null url stays null. Returns the index: a row
    for each index file with its ``path``, first and last key.
    """
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "archive")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    opened(folder)[0].create_dir(opened(folder)[1], recursive=True)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    firsts = (rows.where(F.length("text") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("_digest"), "original"))
    dealt = rows.join(firsts, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "text", "digest", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in cut(batches):
            out = out or opened(path)[0].open_output_stream(opened(path)[1], compression=None)
            keys, lines = [], []
            for x in batch.to_pylist():
                data = record(x["page_id"], x["url"], x["text"], x["digest"], x["original"], date)
                out.write(data)
                keys.append(url_key(x["url"]))
                lines.append(json.dumps([x["url"], path, at, len(data)]))
                at += len(data)
            yield pa.RecordBatch.from_pydict({"key": keys, "page_id": batch["page_id"], "line": lines})
        if out:
            out.close()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, directory, held, at, last = f"{folder}/{uuid.uuid4().hex}.index", [], [], 0, None
        files, place = opened(path)
        out = None
        for batch in batches:
            out = out or files.open_output_stream(place, compression=None)
            held += zip(batch["key"].to_pylist(), batch["line"].to_pylist())
            last = held[-1][0]
            while len(held) >= LINES:
                at = block(out, held[:LINES], directory, at)
                held = held[LINES:]
        if out is None:
            return
        if held:
            block(out, held, directory, at)
        out.close()
        with files.open_output_stream(f"{place}.directory", compression=None) as beside:
            beside.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pydict({"path": [path], "first": [directory[0][0]], "last": [last]})

    def block(out: pa.NativeFile, lines: list, directory: list, at: int) -> int:
        data = zlib.compress(json.dumps(lines).encode())
        out.write(data)
        directory.append([lines[0][0], lines[-1][0], at, len(data)])
        return at + len(data)

    lines = stored(dealt.mapInArrow(archived, "key string, page_id long, line string"), "capture-lines")
    return stored(lines.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
                  .mapInArrow(indexed, "path string, first string, last string"), "capture-index")


def lookup(index: DataFrame, urls: DataFrame, payloads: bool = True) -> DataFrame:
    """All captures of the distinct values of ``url``, read from the archives.

    One row a record, with the ``payload`` of responses unless ``payloads`` is
    false. URLs that differ in scheme alone are told apart. A url without a
    capture has no row.
    """
    # One row for each index file: as many as the shuffle has partitions.
    files = sorted((x["first"], x["last"], x["path"]) for x in index.collect())
    firsts, lasts = [x[0] for x in files], [x[1] for x in files]

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The index files whose range of keys has each url."""
        for batch in batches:
            rows = [(files[k][2], key, url) for url in batch["url"].to_pylist() for key in [url_key(url)]
                    for k in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_pydict({"path": pa.array([x[0] for x in rows], pa.string()), "key": pa.array([x[1] for x in rows], pa.string()), "url": pa.array([x[2] for x in rows], pa.string())})

    def captured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: dict[str, dict[str, set]] = {}
        for batch in batches:
            for path, key, url in zip(*[x.to_pylist() for x in batch.columns]):
                wanted.setdefault(path, {}).setdefault(key, set()).add(url)
        for path, keys in wanted.items():
            source, place = opened(path)
            with source.open_input_file(f"{place}.directory") as beside:
                directory = json.loads(beside.read())
            heads, tails = [x[0] for x in directory], [x[1] for x in directory]
            blocks = sorted({k for key in keys for k in range(bisect_left(tails, key), bisect_right(heads, key))})
            with source.open_input_file(place) as lines:
                for k in blocks:
                    own = json.loads(zlib.decompress(lines.read_at(directory[k][3], directory[k][2])))
                    places = [json.loads(line) for key, line in own if key in keys]
                    yield from records(sorted((x for x in places if x[0] in keys[url_key(x[0])]), key=lambda x: x[1:]))

    def records(places: list) -> Iterator[pa.RecordBatch]:
        archive, name, found, size = None, None, [], 0
        for url, path, at, length in places:
            if path != name:
                if archive:
                    archive.close()
                archive, name = opened(path)[0].open_input_file(opened(path)[1]), path
            found.append(parsed(archive.read_at(length, at), url) | ({} if payloads else {"payload": None}))
            size += len(found[-1]["payload"] or b"")
            if size > 8 << 20:
                yield pa.RecordBatch.from_pylist(found, _capture)
                found, size = [], 0
        if archive:
            archive.close()
        yield pa.RecordBatch.from_pylist(found, _capture)

    parts = max(1, len(files))
    return (urls.select(F.col("url").cast("string").alias("url")).distinct().mapInArrow(located, "path string, key string, url string")
            .repartition(parts, "path").mapInArrow(captured, CAPTURE))
