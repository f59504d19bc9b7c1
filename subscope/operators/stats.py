"""Group statistics that stay bounded however large a group grows.

Exact percentiles are usually computed by gathering every value of a group
into one buffer. Here each group is first reduced to (value, frequency)
pairs with an ordinary partially-aggregated ``groupBy``; cumulative
frequencies then locate the order statistics. Memory follows the number of
distinct values per group (years, head counts, client counts), not the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.columns import ColumnOrName, col, rounded_ratio


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (group results share NULL groups)."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    rest = [right[c] for c in right.columns if c not in keys]
    keep = [F.coalesce(left[k], right[k]).alias(k) if how == "full" else left[k] for k in keys]
    return joined.select(*keep, *[left[c] for c in left.columns if c not in keys], *rest)


def share_over(count: ColumnOrName, partition: list[str] | None = None) -> Column:
    """Window total of an aggregated column, over all groups or within ``partition``.

    Meant for already-aggregated results, whose size is the number of groups.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.sum(col(count)).over(w)


def distribution(df: DataFrame, keys: list[str], value: ColumnOrName, *, rows: str | None = None,
                 mean: str | None = None, mean_places: int = 2,
                 percentiles: dict[str, float] | None = None) -> DataFrame:
    """Row count, rounded mean and exact percentiles per group, in one aggregation.

    Everything is derived from one (value, frequency) table per group, so the
    input is shuffled once. ``rows`` names the row count (NULL values
    included), ``mean`` the mean of non-NULL values rounded half away from
    zero to ``mean_places``, and each percentile is interpolated at position
    p * (n - 1) of the sorted non-NULL values. Every group of the input is
    present; a group without non-NULL values gets NULL statistics.
    """
    percentiles = percentiles or {}
    v = col(value).alias("_v")
    freq = df.select(*keys, v).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_f"))
    known = F.col("_v").isNotNull()
    counted = F.when(known, F.col("_f"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = by_key.orderBy(F.col("_v").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    freq = (freq.withColumn("_cum", F.sum(counted).over(running))
            .withColumn("_n", F.sum(counted).over(by_key)))
    first, last = F.col("_cum") - F.col("_f"), F.col("_cum") - 1
    aggs: list[Column] = []
    if rows:
        aggs.append(F.sum("_f").alias(rows))
    if mean:
        aggs.append(rounded_ratio(F.sum(F.when(known, F.col("_v") * F.col("_f"))), F.sum(counted),
                                  places=mean_places).alias(mean))
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [
            F.min(F.when(known & (first <= lo) & (lo <= last), F.col("_v"))).alias(f"_{name}_lo"),
            F.min(F.when(known & (first <= hi) & (hi <= last), F.col("_v"))).alias(f"_{name}_hi"),
            F.max(F.when(known, pos - lo)).alias(f"_{name}_frac"),
        ]
    stats = freq.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + ([F.col(rows)] if rows else []) + ([F.col(mean)] if mean else [])
    for name in percentiles:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    return stats.select(*out)
