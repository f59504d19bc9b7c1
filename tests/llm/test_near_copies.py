import random

from subscope.llm import near_copies, queries
from subscope.llm.components import components


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def expected(rows, length=4):
    """Sizes and least members by comparing all documents that share a shingle."""
    sets = {i: shingles(t, length) for i, t in rows}
    having, above = {}, {i: i for i in sets}
    for i, own in sets.items():
        for x in own:
            having.setdefault(x, []).append(i)

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, own in sets.items():
        for j in {j for x in own for j in having[x] if j > i}:
            common = len(own & sets[j])
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common) and top(i) != top(j):
                a, b = sorted((top(i), top(j)))
                above[b] = a
    return {i: (len(own), top(i), top(i) == i) for i, own in sets.items()}


def test_odd_texts(odd, none):
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert {r[0]: tuple(r[1:]) for r in near_copies.find(odd, length=4).collect()} == expected(rows)
    assert near_copies.find(none).collect() == []


def test_chains_and_large_groups_by_brute_force(spark):
    """Made-up texts: each copy changes a few words of an earlier one, so that groups hold together by chains."""
    draw, texts = random.Random(5), []
    for group in range(12):
        own = [[f"g{group}w{draw.randrange(400)}" for _ in range(120)]]
        for _ in range((5, 60)[group % 2]):
            copy = list(draw.choice(own))
            for _ in range(draw.randrange(1, 6)):
                copy[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
            own.append(copy)
        texts += [" ".join(x) for x in own]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r[0]: tuple(r[1:]) for r in near_copies.find(docs, length=4).collect()} == expected(rows)


def test_whole_table(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {r[0]: tuple(r[1:]) for r in queries.near_duplicates(spark, sf001).collect()} == expected(rows)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
