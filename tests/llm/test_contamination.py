import re

import pytest
from pyspark.sql import functions as F

from subscope.llm import contamination, queries

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(bytes(x + 32 if 65 <= x <= 90 else x for x in (text or "").encode()))


def expected(docs, items, window=10):
    windows = {}
    for name, text in items:
        w = words(text)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add("null" if name is None else str(name))
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out[i] = (len(w), len(hit), found)
    return out


def as_sets(rows):
    return {r["doc_id"]: (r["n_words"], sum(x["stop"] - x["start"] for x in r["spans"]), set(r["items"])) for r in rows}


#: Made-up test items and documents.
ITEMS = [(1, "a b c d e f g h i j k l"), (2, "Short one"), (3, "c d e f g h i j k l m"), (4, None), (5, "..."), (6, "one"), (7, "one one two"), (8, "Short ONE"), (8, "x a b c d e f g h i"), (None, "one two"), (None, "k l m n")]
DOCS = [(1, "x a b c d e f g h i j y"), (2, "short, ONE one two"), (3, None), (4, "b c d e f g h i j k l m n"), (5, "one"), (6, "a b c d e f g h i z j k l"),
        (7, "é Short one " * 30), (8, "a b c d e f g h i j k l b c d e f g h i j k l m")]


@pytest.mark.parametrize("block", [3 << 20, 5])
def test_windows_by_brute_force(spark, block):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert as_sets(contamination.find(docs, items, block_bytes=block).collect()) == expected(DOCS, ITEMS)


def test_odd_documents_and_no_items(odd, none, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert as_sets(contamination.find(odd, items).collect()) == expected(rows, ITEMS)
    assert as_sets(contamination.find(odd, items.limit(0)).collect()) == expected(rows, [])
    assert contamination.find(none, items).collect() == []


def test_whole_table(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{x}.parquet").collect() for x in ("documents", "benchmark"))
    want = expected([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in queries.contaminated_documents(spark, sf001).collect()}
    assert got == {i: (n, hit, len(x), hit > 0) for i, (n, hit, x) in want.items()}
    assert any(x[3] for x in got.values())


def test_hit_spans_are_cut_out(spark):
    docs, items = spark.createDataFrame([*DOCS, (9, "É one. " + " ".join("z" * 30) + ", a b c d e f g h i j! Ü fin")], "doc_id long, text string"), spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    left = {r["doc_id"]: r["text"] for r in contamination.cleaned(docs, contamination.find(docs, items)).collect()}
    assert left[9] == "É one. " + " ".join("z" * 30) + ", ! Ü fin"
    assert 1 not in left and left[3] is None and left[2] == DOCS[1][1]


def test_rows_that_share_an_id_are_cleaned_apart(spark):
    passage, rest = ITEMS[0][1], " ".join("z" * 30)
    rows = [(1, f"{passage} {rest}"), (1, f"{passage} {rest}"), (1, f"{rest} {passage}"), (1, rest), (None, f"{rest} {passage} end")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    left = [(r["doc_id"], r["text"]) for r in contamination.cleaned(docs, contamination.find(docs, items)).collect()]
    assert sorted(left, key=str) == sorted([(1, f" {rest}"), (1, f" {rest}"), (1, f"{rest} "), (1, rest), (None, f"{rest}  end")], key=str)


def test_repeated_rows_are_each_answered(spark):
    """However many automata the items have."""
    docs, items = spark.createDataFrame(DOCS * 2, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in 3 << 20, 5:
        found = contamination.find(docs, items, block_bytes=block).collect()
        assert len(found) == 2 * len(DOCS) and as_sets(found) == expected(DOCS, ITEMS)


def test_short_items_are_cut_whatever_the_columns(spark):
    rest = " ".join("z" * 30)
    docs = spark.createDataFrame([(1, f"{rest} What is six by seven, then? {rest} six by", 5)], "doc_id long, text string, _hash int").withColumn("__id", F.lit(1))
    items = spark.createDataFrame([(1, "what is six by seven"), (2, "six by")], "item_id long, text string")
    (row,) = contamination.cleaned(docs, contamination.find(docs, items)).collect()
    assert tuple(row) == (1, f"{rest} , then? {rest} six by", 5, 1)
