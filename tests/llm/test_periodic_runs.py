import numpy as np
from pyspark.sql import functions as F

from subscope.llm import periodic_runs, queries


def expected(words):
    """All runs, as start, length and period, by comparing every word with the one a period on."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted([(*place, period) for place, period in found.items()], key=lambda x: (x[0], x[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_random_texts_of_few_words_by_brute_force(spark):
    rng, texts = np.random.default_rng(3), []
    for i in range(400):
        words = [f"W{x}" for x in rng.integers(0, 1 + i % 4, rng.integers(0, 130))]
        if words and i % 3:
            period, start = int(rng.integers(1, 30)), int(rng.integers(0, len(words)))
            words = (words[:start] + words[start : start + period] * 40)[: len(words)]
        if words and i % 5 == 0:
            words[int(rng.integers(0, len(words)))] = "w0"
        texts.append((i, words))
    docs = spark.createDataFrame([(i, "\t".join(x)) for i, x in texts], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.find(docs).collect()}
    for i, words in texts:
        runs = expected(words)
        assert [tuple(x) for x in got[i]["runs"]] == runs, i
        assert (got[i]["n_words"], got[i]["collapsed"]) == (len(words), collapsed(words, runs))


def test_odd_texts(odd, keyless, none):
    got = {r["doc_id"]: r for r in periodic_runs.find(odd).collect()}
    for r in odd.collect():
        words = [x.decode() for x in (r["text"] or "").encode().split()]  # at ASCII white space only
        assert got[r["doc_id"]]["collapsed"] == collapsed(words, expected(words))
    assert periodic_runs.find(keyless.unionAll(keyless)).count() == 2 * len(got)
    assert periodic_runs.find(none).collect() == []


def test_a_very_long_text(spark):
    text = "start " + "one two three " * 200_000
    r = periodic_runs.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(x) for x in r["runs"]] == [(1, 600_000, 3)] and r["collapsed"] == "start one two three"


def test_report_names_the_run_of_most_periods(spark):
    texts = ["a " * 30 + "b c " * 15, "a b " * 12 + "x " + "c d " * 12, "a b c d " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = queries.repetitions(docs).orderBy("doc_id").select("n_runs", "start", "length", "period", "exponent_milli").collect()
    assert [tuple(r) for r in got] == [(2, 0, 30, 1, 30000), (2, 0, 24, 2, 12000), (0, None, None, None, None)]


def test_runs_of_repeated_lines(spark, sf001):
    """Whole documents given twice over, and once more: a run unless short."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 600").select("doc_id", F.concat_ws(" ", "text", "text", "text").alias("text"))
    got = {r["doc_id"]: r for r in periodic_runs.find(docs).collect()}
    for r in docs.collect():
        assert [tuple(x) for x in got[r["doc_id"]]["runs"]] == expected(r["text"].encode().split())
