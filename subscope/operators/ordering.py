"""Sort keys with explicit direction and NULL placement.

Several jobs need "the first row per key under a multi-level ordering".
NULL placement is always spelled out, because the default differs between
engines. The first row per key is taken in a form that Spark reduces on
the map side before the shuffle, so even a key holding a third of all rows
is cut down in parallel rather than gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.functions.columns import ColumnOrName, col


@dataclass(frozen=True)
class SortKey:
    expr: Column
    descending: bool = False
    nulls_first: bool = False


def asc(c: ColumnOrName, nulls_first: bool = False) -> SortKey:
    return SortKey(col(c), False, nulls_first)


def desc(c: ColumnOrName, nulls_first: bool = False) -> SortKey:
    return SortKey(col(c), True, nulls_first)


def _negated(df: DataFrame, expr: Column) -> Column:
    dtype = df.select(expr.alias("_probe")).schema["_probe"].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(expr)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(expr.cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return ~expr
    if isinstance(dtype, T.NumericType):
        return -expr
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def encode(df: DataFrame, keys: list[SortKey]) -> list[Column]:
    """Columns whose ascending lexicographic order equals the key order.

    Each key becomes (null flag, value): the flag puts NULLs first or last,
    and a descending value is negated. Within equal flags NULL values never
    meet non-NULL ones, so Spark's own NULL ordering inside a struct does not
    matter.
    """
    out: list[Column] = []
    for k in keys:
        flag = k.expr.isNotNull() if k.nulls_first else k.expr.isNull()
        value = _negated(df, k.expr) if k.descending else k.expr
        out.extend([flag, value])
    return out


def sort_columns(keys: list[SortKey]) -> list[Column]:
    """The same ordering as plain ``orderBy`` arguments."""
    out = []
    for k in keys:
        if k.descending:
            out.append(k.expr.desc_nulls_first() if k.nulls_first else k.expr.desc_nulls_last())
        else:
            out.append(k.expr.asc_nulls_first() if k.nulls_first else k.expr.asc_nulls_last())
    return out


def keep_first_per_key(df: DataFrame, keys: list[str], order: list[SortKey]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    Ties that ``order`` leaves open are broken by the remaining columns, so
    the result is deterministic. Written as ``row_number() = 1`` straight
    after the window, which Spark plans with a partial ``WindowGroupLimit``
    before the shuffle: each map task keeps only its best row per key, so
    a key holding a large share of the rows is reduced in parallel and
    never gathered into one task.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order), *rest)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")

