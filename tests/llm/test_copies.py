import hashlib
from collections import defaultdict

import numpy as np

from subscope.llm import exact_copies, queries


def expected(rows):
    groups = defaultdict(list)
    lowered = {i: bytes(x + 32 if 65 <= x <= 90 else x for x in (t or "").encode()) for i, t in rows}
    for i, t in lowered.items():
        groups[t].append(i)
    return {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t).hexdigest()) for i, t in lowered.items()}


def test_equal_texts_by_brute_force(odd):
    rows = odd.select("doc_id", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in exact_copies.find(odd).collect()} == expected(rows)


def test_no_documents(none):
    assert exact_copies.find(none).collect() == []


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in queries.copies(spark, sf001).collect()} == expected(rows)


def test_copies_in_different_blocks(spark):
    docs = spark.createDataFrame([(i, f"text {i % 700}") for i in range(2000)], "doc_id long, text string").repartition(7)
    assert {r[0]: tuple(r[1:]) for r in exact_copies.find(docs).collect()} == expected([(i, f"text {i % 700}") for i in range(2000)])


def test_golomb_round_trip():
    for values, low in ([0], 0), ([0, 1, 5, 5000], 3), ([2**40, 2**40 + 9], 38), (sorted(set(np.random.default_rng(1).integers(0, 10**6, 500).tolist())), 10):
        assert exact_copies.ungolomb(exact_copies.golomb(np.array(values), low), len(values), low).tolist() == values
