"""A copy of the renewal results from which no customer can be told."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import bucket
from subscope.plans.model import dealt_evenly
from subscope.sources.tables import stored

#: Traits in the order in which they are hidden where too few rows share them all.
HIDDEN_IN_ORDER = ["renewal_month", "industrysector", "companytype", "client_tier", "band"]
#: A task that sorts counted traits takes some 350 bytes for each.
ROWS_PER_TASK = 250_000
_BLOCK = 64


def keyed_code(value: Column, secret: str) -> Column:
    """The HMAC-SHA-256 of a text under ``secret``, in hexadecimal."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _commonest(supplemental: DataFrame, traits: list[str]) -> DataFrame:
    """Each customer's most frequent value of each trait, the smallest of equally frequent ones.

    Like records are counted before a customer's are brought together, so that
    many client records of one customer are no burden. The counts are then dealt
    by customer in parts of limited size, as each task sorts its part.
    """
    alike = stored(supplemental.groupBy("coref", *traits).agg(F.count("*").alias("_rows")))
    each = dealt_evenly(alike, ROWS_PER_TASK).select("coref", "_rows", F.stack(F.lit(len(traits)), *[x for t in traits for x in (F.lit(t), F.col(t))]).alias("trait", "value"))
    counts = each.where("value is not null").groupBy("coref", "trait", "value").agg(F.sum("_rows").alias("_rows"))
    first = [F.min(F.when(F.col("trait") == t, F.struct(-F.col("_rows"), F.col("value"))))["value"].alias(t) for t in traits]
    return counts.groupBy("coref").agg(*first)


def anonymised_renewals(renewals: DataFrame, supplemental: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """Clean renewals under a code instead of the coref, each sharing its traits with ``k`` rows or more.

    Where fewer rows share a combination of the five traits, one trait after
    the other becomes NULL in them, counted anew each time. Rows that are still
    too few then are left out. The steps work on the combinations and their
    counts, not on rows.
    """
    common = _commonest(supplemental, ["companytype", "industrysector"]).withColumnRenamed("coref", "_coref")
    rows = renewals.join(common, F.col("coref") == F.col("_coref"), "left").select(
        keyed_code(F.col("coref"), secret).alias("customer_code"), "band", bucket("clients", rules.CLIENT_TIERS, rules.DEFAULT_CLIENT_TIER).alias("client_tier"),
        "companytype", "industrysector", F.trunc("renewaldate", "month").alias("renewal_month"), "prospectoutcome", "prospectstatus_category")
    seen = rows.groupBy(*[F.col(t).alias(f"_{t}") for t in HIDDEN_IN_ORDER]).agg(F.count("*").alias("_rows")).select("*", *[F.col(f"_{t}").alias(t) for t in HIDDEN_IN_ORDER])
    alike = F.sum("_rows").over(Window.partitionBy(*HIDDEN_IN_ORDER))
    for trait in HIDDEN_IN_ORDER:
        seen = seen.withColumn("_alike", alike).withColumn(trait, F.when(F.col("_alike") >= k, F.col(trait)))
    shared = seen.withColumn("_alike", alike).where(F.col("_alike") >= k).drop("_alike", "_rows")
    same = [rows[t].eqNullSafe(shared[f"_{t}"]) for t in HIDDEN_IN_ORDER]
    return rows.join(shared, same).select("customer_code", *[shared[t] for t in ["band", "client_tier", "companytype", "industrysector", "renewal_month"]],
                                          "prospectoutcome", "prospectstatus_category")
