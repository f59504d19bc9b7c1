"""Join building blocks: size-checked broadcast, keyed updates, roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions.columns import fail

# Largest dimension (rows) that is ever broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count is within ``max_rows``.

    Above the bound the frame is returned as it is and Spark plans a shuffle
    join (adaptive execution may still switch to a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_on(df: DataFrame, key: str, value: str, what: str) -> DataFrame:
    """One row per ``key``; equal repeats collapse, conflicting values abort."""
    g = df.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                            F.count(value).alias("_n"), F.count(F.lit(1)).alias("_rows"))
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_n") > 0) & (F.col("_n") < F.col("_rows")))
    return g.select(key, F.when(conflict, fail(f"conflicting {what} for", key))
                    .otherwise(F.col("_lo")).alias(value))


def update_from(df: DataFrame, source: DataFrame, key: str, target: str, value: str,
                broadcast: bool = False) -> DataFrame:
    """Matched rows take ``source.value`` (even NULL); unmatched keep ``target``.

    ``source`` must hold one row per key (see ``unique_on``); a NULL key never
    matches.
    """
    src = source.select(F.col(key).alias("_k"), F.col(value).alias("_new"), F.lit(True).alias("_hit"))
    if broadcast:
        src = broadcast_if_small(src)
    joined = df.join(src, df[key] == src["_k"], "left")
    cols = [F.when(F.col("_hit"), F.col("_new")).otherwise(df[target]).alias(target)
            if c == target else df[c] for c in df.columns]
    return joined.select(*cols)


def count_per_key(child: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key of ``child`` (repeats counted), partially aggregated."""
    return child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
