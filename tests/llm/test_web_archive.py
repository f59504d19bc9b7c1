import hashlib

from subscope.llm import queries, web_archive
from subscope.llm.web_archive import url_key


def expected(rows):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in rows}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    out = {}
    for i, data in payloads.items():
        original = first[data] if len(data) >= 100 and first[data] != i else None
        out[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if original is not None else "response", original)
    return out


def digests(rows):
    assert len({r["page_id"] for r in rows}) == len(rows)
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows}


def test_whole_table(spark, sf001):
    assert digests(queries.archived_pages(spark, sf001).collect()) == expected(spark.read.parquet(f"{sf001}/pages.parquet").collect())


def test_odd_pages_round_trip(spark):
    #: Made-up pages: nulls, empty and repeated payloads, and one URL captured often.
    long = "é\r\n\r\n<p>text</p>" * 20
    pages = spark.createDataFrame([(1, None, None, "k"), (2, "", "", "k"), (3, "http://a.example/x?q=1", long, "k"), (4, "https://a.example/x?q=1", long, None),
                                   (5, "not a url\n: [", "x" * 99, "k"), (6, "http://[bad", "x" * 99, "k"), (7, "http://ü.example/ä b", "x" * 100, "k"), (8, None, "x" * 100, "k"),
                                   *[(i, "http://b.example/", long, "k") for i in range(9, 3000)]], "page_id long, url string, html string, key string").repartition(3)
    index = web_archive.write(pages)
    found = web_archive.lookup(index, pages).collect()
    assert digests(found) == expected(pages.collect())
    html = {r["page_id"]: r["html"] or "" for r in pages.collect()}
    assert all(r["payload"].decode() == html[r["page_id"]] for r in found if r["record_type"] == "response")
    only = web_archive.lookup(index, spark.createDataFrame([("http://a.example/x?q=1",), ("http://none.example/",)], "url string")).collect()
    assert [r["page_id"] for r in only] == [3]


def test_pages_without_ids(spark):
    pages = spark.createDataFrame([(None, "http://a.example/", "x" * 200), (4, None, "x" * 200), (7, "http://a.example/", "x" * 200)], "page_id long, url string, html string")
    found = web_archive.lookup(web_archive.write(pages), pages).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in found} == {(None, "response", None), (4, "response", None), (7, "revisit", 4)}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.lookup(web_archive.write(none), none).collect() == []


def test_keys_sort_by_domain():
    assert url_key("https://www.Example.org:80/a/b?c=d#e") == "org,example,www)/a/b?c=d"
    assert url_key(None) == url_key("") == ")/"
