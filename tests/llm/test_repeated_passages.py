import numpy as np

from subscope.llm import queries, repeated_passages


def expected(rows, window=50):
    """Words, removed words and kept text of each row, by a set of all windows of earlier documents."""
    order = lambda i: -1 if i is None else i
    split, first = [(t or "").encode().split() for _, t in rows], {}
    for (i, _), words in zip(rows, split):
        for k in range(len(words) - window + 1):
            own = tuple(words[k : k + window])
            first[own] = min(order(i), first.get(own, order(i)))
    out = []
    for (i, _), words in zip(rows, split):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < order(i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(x for k, x in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def check(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeated_passages.find(docs).collect()), key=str) == expected(rows)


def test_mixed_passages_by_brute_force(spark):
    """Texts put together from parts of the same sources, some with a word changed."""
    rng = np.random.default_rng(5)
    sources = [rng.integers(0, 1 + 30 * k, 400) for k in range(12)]
    texts = []
    for i in range(300):
        words = []
        for _ in range(rng.integers(0, 5)):
            source, start = sources[rng.integers(0, 12)], rng.integers(0, 350)
            words += source[start : start + rng.integers(5, 130)].tolist()
        if words and i % 2:
            words[rng.integers(0, len(words))] = -i
        texts.append((int(rng.integers(0, 280)), " ".join(f"w{x}" for x in words)))
    check(spark.createDataFrame(texts, "doc_id long, text string").repartition(5))


def test_one_passage_in_most_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", 10_000)
    passage = " ".join(f"p{i}" for i in range(60))
    check(spark.range(2000).selectExpr("id as doc_id", f"concat('a', id, ' b', id % 7, ' {passage} c', id % 5, ' d', id) as text"))


def test_odd_texts(odd, keyless, none):
    check(odd.repartition(3))
    check(odd.unionAll(keyless))
    check(odd.unionAll(odd))
    assert repeated_passages.find(none).collect() == []


def test_very_long_and_monotonous_texts(spark):
    check(spark.createDataFrame([(1, "la " * 60_000), (2, "la " * 50_000 + "li"), (3, "x" * 500_000), (4, "so la ti " * 20_000)], "doc_id long, text string"))


def test_whole_table(spark, sf001):
    got = queries.unrepeated_documents(spark, sf001).select("doc_id", "n_words", "n_removed").collect()
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, got), key=str) == [x[:3] for x in expected(rows)]
