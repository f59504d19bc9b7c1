"""Distributed ranking: row positions in a total order without one big task.

``F.row_number().over(Window.orderBy(...))`` and ``F.ntile`` move every row
into a single partition. Here the rows are range-partitioned on the order
(so equal prefixes, even a hot key, are spread over many partitions), sorted
within each partition, and numbered locally; a per-partition row count (one
row per partition, a proven small size) turns local numbers into global
positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.operators.ordering import SortKey, encode
from subscope.sources.tables import scratch_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_position(df: DataFrame, order: list[SortKey], num_partitions: int | None = None,
                    name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Ties left by ``order`` are broken by the whole row, so positions are
    deterministic up to identical rows.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    enc = encode(df, order)
    tagged = df.select("*", *[e.alias(f"_o{i}") for i, e in enumerate(enc)])
    sort_cols = [F.col(f"_o{i}").asc() for i in range(len(enc))] + [
        F.col(c).asc_nulls_last() for c in df.columns]
    ranged = (tagged.repartitionByRange(parts, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)))
    # Numbers come from row ids, so the numbered rows are written once to the
    # checkpoint folder: every later use, and any recomputation after a lost
    # executor, reads the same numbering, and the input is not rebuilt.
    scratch_root(spark)  # the checkpoint folder named by the session
    ranked = ranged.checkpoint(eager=True)
    # One row per partition: the number of rows before it.
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    out = ranked.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
    return out.drop("_mid", "_pid", "_local", "_before", *[f"_o{i}" for i in range(len(enc))])


def rank_within(df: DataFrame, keys: list[str], order: list[SortKey], name: str = "row_num",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``keys`` under ``order``.

    Rows get a global position in (keys, order); a key's first position is
    an aggregate with partial aggregation, joined back on the key (adaptive
    execution splits a hot key on the large side of that join).
    """
    full = [SortKey(F.col(k), False, False) for k in keys] + list(order)
    positioned = global_position(df, full, num_partitions, name="_gpos")
    first = positioned.groupBy(*keys).agg(F.min("_gpos").alias("_first")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = positioned.join(first, cond).drop(*[f"_key{i}" for i in range(len(keys))])
    return joined.withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("int")).drop(
        "_gpos", "_first")


def ntile_of_position(position: str, total: F.Column, n: int) -> F.Column:
    """Group 1..n of a 0-based position, as ``ntile`` assigns it.

    With N rows, q = N div n and r = N mod n, the first r groups hold q + 1
    rows and the rest q.
    """
    i = F.col(position).cast("long")
    q = (total / F.lit(n)).cast("long")
    r = total - q * F.lit(n)
    big = r * (q + 1)
    in_big = F.floor(i / (q + 1)) + 1
    in_small = r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(i < big, in_big).otherwise(in_small).cast("int")
