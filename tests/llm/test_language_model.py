import math
from collections import Counter

from pyspark.sql import functions as F

from subscope.llm import language_model, queries
from subscope.llm.texts import fold


def tokens(text):
    """The words of a text, A-Z lower-cased, and one end."""
    return [*(text or "").encode().lower().split(), None]


def expected(rows, training, order=3, strength=50.0, least=8):
    """Scores by the formula, with counts of all word sequences in dictionaries."""
    counts, contexts = Counter(), Counter()
    for i, text in rows:
        if training(i):
            own = ["start", *tokens(text)]
            for k in range(1, len(own)):
                for n in range(min(order, k + 1)):
                    counts[tuple(own[k - n : k + 1])] += 1
                    contexts[tuple(own[k - n : k])] += 1
    words = {x[0]: c for x, c in counts.items() if len(x) == 1}
    total, out = sum(words.values()), {}

    def chance(context, word):
        if not context:
            return (words.get(word, 0) + 0.5) / (total + 0.5 * (len(words) + 1))
        shorter = chance(context[1:], word)
        if contexts[context] < least:
            return shorter
        return (counts[(*context, word)] + strength * shorter) / (contexts[context] + strength)

    for i, text in rows:
        own = ["start", *tokens(text)]
        base = sum(math.log10(chance((), w)) for w in own[1:])
        score = sum(math.log10(chance(tuple(own[max(0, k - order + 1) : k]), own[k])) for k in range(1, len(own)))
        out[i] = (len(own) - 1, sum(w in words for w in own[1:]), total, base, score)
    return out


def check(found, want):
    found = {r["doc_id"]: r for r in found}
    assert found.keys() == want.keys()
    for i, (n, known, total, base, score) in want.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isclose(r["score"], score, rel_tol=1e-9)


def test_odd_texts_by_brute_force(odd, none):
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    for order, least in (1, 1), (2, 1), (2, 3), (3, 1), (3, 2), (4, 2):
        found = language_model.score(odd.repartition(3), F.col("doc_id") % 3 != 0, order=order, least=least, block_bytes=1000)
        check(found.collect(), expected(rows, lambda i: i % 3 != 0, order, least=least))
    check(language_model.score(odd, F.lit(None).cast("boolean")).collect(), expected(rows, lambda i: False))
    assert language_model.score(none, F.lit(True)).collect() == []


def test_long_monotonous_text_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "la " * 3000 + "li"), (2, "la li " * 700), (3, "li")], "doc_id long, text string")
    rows = [tuple(r) for r in docs.collect()]
    check(language_model.score(docs, F.lit(True)).collect(), expected(rows, lambda i: True))
    twice = language_model.score(docs.unionAll(docs), F.lit(True)).collect()
    assert len(twice) == 6 and len({r["score"] for r in twice}) == 3


def test_words_after_a_known_beginning(spark):
    beginning = "a b"
    training = [(i, f"{beginning} {w}") for i, w in enumerate(["c", "c", "d", "a", "b", "b b", "c a"] * 5)]
    asked = [(100 + i, f"{beginning} {w}".strip()) for i, w in enumerate(["", "a", "b", "c", "d", "unknown"])]
    docs = spark.createDataFrame(training + asked, "doc_id long, text string")
    want = expected(training + asked, lambda i: i < 100, least=2)
    check(language_model.score(docs, F.col("doc_id") < 100, least=2).collect(), want)


def test_held_out_documents_of_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (fold(5) != 1).alias("t")).collect()
    training = {r["doc_id"]: r["t"] for r in docs}
    found = queries.text_probabilities(spark, sf001).collect()
    check(found, expected([(r["doc_id"], r["text"]) for r in docs], training.get))
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
