"""Operators checked against brute-force versions on small, awkward inputs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from subscope.operators.graph import resolve_roots
from subscope.operators.ordering import asc, desc, keep_first_per_key
from subscope.operators.ranking import global_position, ntile_of_position, rank_within
from subscope.operators.stats import distribution


def brute_roots(links: dict[str, str | None]):
    out = {}
    for start in links:
        seen, node, depth = [start], start, 0
        while True:
            nxt = links.get(node)
            if not nxt:
                out[start] = (node, depth, False, False)
                break
            if nxt not in links:
                out[start] = (node, depth, True, False)
                break
            if nxt in seen:
                cycle = seen[seen.index(nxt):]
                out[start] = (min(cycle), None, False, True)
                break
            seen.append(nxt)
            node, depth = nxt, depth + 1
    return out


def test_resolve_roots_matches_brute_force(spark):
    rnd = random.Random(3)
    keys = [f"C{i:03d}" for i in range(120)]
    links = {}
    for i, k in enumerate(keys):
        r = rnd.random()
        if r < 0.3:
            links[k] = None
        elif r < 0.35:
            links[k] = ""
        elif r < 0.4:
            links[k] = "MISSING"
        elif r < 0.43:
            links[k] = k  # self reference
        else:
            links[k] = rnd.choice(keys[: max(1, i)]) if rnd.random() < 0.8 else rnd.choice(keys)
    # a long chain and a cycle with a tail
    chain = [f"L{i:02d}" for i in range(40)]
    for a, b in zip(chain, chain[1:]):
        links[a] = b
    links[chain[-1]] = None
    links.update({"Y1": "Y2", "Y2": "Y3", "Y3": "Y1", "T1": "T2", "T2": "T3", "T3": "T4", "T4": "Y2"})
    df = spark.createDataFrame(list(links.items()), "coref string, holdingcoref string")
    got = {r.coref: (r.root_coref, r.depth, r.broken_link, r.in_cycle)
           for r in resolve_roots(df).collect()}
    assert got == brute_roots(links)


def test_keep_first_matches_sorted_pick(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc") if rnd.random() < 0.9 else None, rnd.choice([None, 1, 2, 3]),
             rnd.choice([None, "x", "y"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    got = sorted((tuple(r) for r in keep_first_per_key(
        df, ["k"], [desc("v", nulls_first=True), asc("s")]).collect()), key=repr)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_first(), F.col("s").asc_nulls_last())
    want = sorted((tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1")
                   .drop("rn").collect()), key=repr)
    assert got == want


def test_global_position_and_ntile(spark):
    rnd = random.Random(7)
    rows = [(f"C{i:03d}", rnd.choice([None, 1, 2, 3, 4])) for i in range(97)]
    df = spark.createDataFrame(rows, "coref string, tenure int")
    order = [desc("tenure", nulls_first=True), asc("coref")]
    placed = global_position(df, order, num_partitions=5)
    total = df.agg(F.count(F.lit(1))).scalar()
    ours = placed.withColumn("g", ntile_of_position("position", total, 10)).select("coref", "position", "g")
    w = Window.orderBy(F.col("tenure").desc_nulls_first(), "coref")
    ref = df.select("coref", (F.row_number().over(w) - 1).alias("pos"), F.ntile(10).over(w).alias("ng"))
    joined = ours.join(ref, "coref").collect()
    assert len(joined) == 97
    assert all(r.position == r.pos and r.g == r.ng for r in joined)


def test_rank_within_matches_row_number(spark):
    rows = [("a", 3), ("a", 1), ("a", 2), ("b", 5), (None, 1), (None, 2)] + [("hot", i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {(r.k, r.v): r.row_num for r in rank_within(df, ["k"], [desc("v")], num_partitions=4).collect()}
    w = Window.partitionBy("k").orderBy(F.col("v").desc())
    want = {(r.k, r.v): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_exact_percentiles_match_builtin(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([None, 0, 1, 1, 2, 5, 8])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    ours = {r.k: (r.p50, r.p75, r.n) for r in distribution(
        df, ["k"], "v", rows="n", percentiles={"p50": 0.5, "p75": 0.75}).collect()}
    ref = {r.k: (r.p50, r.p75, r.n) for r in df.groupBy("k").agg(
        F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.75).alias("p75"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert ours.keys() == ref.keys()
    for k in ref:
        if ref[k][0] is None:
            assert ours[k][0] is None and ours[k][1] is None
        else:
            assert abs(ours[k][0] - ref[k][0]) < 1e-9 and abs(ours[k][1] - ref[k][1]) < 1e-9
        assert ours[k][2] == ref[k][2]
