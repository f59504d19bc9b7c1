"""Following parent links to the top of a hierarchy, at any depth.

Pointer jumping: every node keeps a pointer and the number of links it
stands for; each round replaces a pointer by its target's pointer, so the
distance covered doubles and a chain of length L is resolved in about
log2(L) rounds, each one distributed join. Rounds stop as soon as a round
resolves no node: by then every node left open leads into a cycle (a
shorter chain would have closed, and a longer one always closes nodes on
its way). Cycle minima are found the same way. Each round checkpoints only
the nodes still open to the cluster's checkpoint folder, which cuts the
lineage and lets a lost executor's work be recomputed from the last round;
resolved nodes are written once and then only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.sources.tables import checkpointed

OPEN, ROOT, BROKEN = "open", "root", "broken"


def resolve_roots(nodes: DataFrame, key: str = "coref", link: str = "holdingcoref") -> DataFrame:
    """Root, depth, broken-link and cycle flags for every node.

    ``nodes`` holds one row per ``key`` (NULL keys are ignored). A ``link``
    that is NULL or empty means no parent. The output has ``key``,
    ``root_coref``, ``depth`` (links followed; NULL in a cycle),
    ``broken_link`` (the chain ends at a link naming no node) and
    ``in_cycle`` (the chain revisits a node; the root is then the smallest
    key on the cycle).
    """
    base = nodes.where(F.col(key).isNotNull()).select(
        F.col(key).alias("x"),
        F.when(F.coalesce(F.col(link), F.lit("")) != F.lit(""), F.col(link)).alias("nxt"))
    targets = base.select(F.col("x").alias("_t"))
    # Nodes without a link stay out of the join, which would bring them all to one task.
    first = base.where(F.col("nxt").isNotNull()).join(targets, F.col("nxt") == F.col("_t"), "left").unionByName(
        base.where(F.col("nxt").isNull()), allowMissingColumns=True)
    state = checkpointed(first.select(
        "x",
        F.when(F.col("_t").isNotNull(), F.col("_t")).otherwise(F.col("x")).alias("p"),
        F.when(F.col("_t").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("d"),
        F.when(F.col("_t").isNotNull(), F.lit(OPEN))
        .when(F.col("nxt").isNotNull(), F.lit(BROKEN)).otherwise(F.lit(ROOT)).alias("st")))

    # Resolved nodes never change again: they are written once (as part of
    # the round that resolved them) and only read afterwards. Each round
    # writes just the nodes that were still open.
    done_parts = [state.where(F.col("st") != OPEN)]
    opened = state.where(F.col("st") == OPEN)
    open_rows = opened.count()
    while open_rows > 0:
        look = opened
        for part in done_parts:
            look = look.unionByName(part)
        look = look.select(F.col("x").alias("_x"), F.col("p").alias("_p"),
                           F.col("d").alias("_d"), F.col("st").alias("_st"))
        stepped = checkpointed(opened.join(look, opened["p"] == look["_x"], "inner").select(
            "x", F.col("_p").alias("p"), (F.col("d") + F.col("_d")).alias("d"),
            F.col("_st").alias("st")))
        done_parts.append(stepped.where(F.col("st") != OPEN))
        opened = stepped.where(F.col("st") == OPEN)
        still_open = opened.count()
        if still_open == open_rows:
            break  # nothing resolved this round: the rest lead into cycles
        open_rows = still_open

    finished = done_parts[0]
    for part in done_parts[1:]:
        finished = finished.unionByName(part)
    resolved = finished.select(
        F.col("x").alias(key), F.col("p").alias("root_coref"), F.col("d").cast("int").alias("depth"),
        (F.col("st") == BROKEN).alias("broken_link"), F.lit(False).alias("in_cycle"))
    if open_rows == 0:
        return resolved
    cyclic = _onto_cycles(opened.select("x", "p", "d"), open_rows)
    minima = _cycle_minima(base, cyclic.select(F.col("p").alias("x")).distinct())
    tagged = cyclic.join(minima, cyclic["p"] == minima["_c"], "inner").select(
        F.col("x").alias(key), F.col("_m").alias("root_coref"), F.lit(None).cast("int").alias("depth"),
        F.lit(False).alias("broken_link"), F.lit(True).alias("in_cycle"))
    return resolved.unionByName(tagged)


def _onto_cycles(cyclic: DataFrame, size: int) -> DataFrame:
    """Jump cycle-bound pointers until each one stands on its cycle.

    Every node on the way into a cycle is itself cycle-bound, so a jump
    longer than the number of such nodes cannot end on the tail. Only the
    cycle-bound rows take part, which are few.
    """
    jump = cyclic.agg(F.max("d")).first()[0]
    while jump < size:
        look = cyclic.select(F.col("x").alias("_x"), F.col("p").alias("_p"), F.col("d").alias("_d"))
        cyclic = checkpointed(cyclic.join(look, cyclic["p"] == look["_x"], "inner").select(
            "x", F.col("_p").alias("p"), (F.col("d") + F.col("_d")).alias("d")))
        jump *= 2
    return cyclic


def _cycle_minima(base: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """Smallest key on the cycle of each cycle node, by doubling min-propagation."""
    members = on_cycle.join(base, "x", "inner").select("x", "nxt")
    state = checkpointed(members.select(F.col("x").alias("_c"), F.col("nxt").alias("_j"),
                                       F.least(F.col("x"), F.col("nxt")).alias("_m")))
    while True:
        look = state.select(F.col("_c").alias("_k"), F.col("_j").alias("_jj"), F.col("_m").alias("_mm"))
        nxt = state.join(look, state["_j"] == look["_k"], "inner").select(
            "_c", F.col("_jj").alias("_j"), F.least("_m", "_mm").alias("_m"), F.col("_m").alias("_old"))
        nxt = checkpointed(nxt)
        changed = nxt.where(F.col("_m") != F.col("_old")).count()
        state = nxt.drop("_old")
        if changed == 0:
            return state.select("_c", "_m")
