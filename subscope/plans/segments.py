"""Combinations of customer traits whose renewals are lost unusually often.

A combination can't have more customers than any part of it. Values that too few
customers have are therefore dropped before any are combined. What is left
describes many customers alike: they are counted once for each description, and
only the descriptions are expanded into combinations. No customer is counted
twice, and no list of customers is ever gathered.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import bucket, pct
from subscope.plans.retention import price_change, with_previous_fee
from subscope.sources.tables import checkpointed

#: Traits of the customer, and those that one of its client records must have together.
OWN_TRAITS = ["band", "client_tier", "price_change"]
RECORD_TRAITS = ["ssipmember", "companytype", "industrysector"]
TRAITS = OWN_TRAITS + RECORD_TRAITS
COUNTS = ["customers", "lost_clients", "lost_revenue"]


def _described(renewals: DataFrame, supplemental: DataFrame, past_fees: DataFrame) -> DataFrame:
    """One row per customer: its traits, its different client records, and whether and at what price it was lost."""
    lost = F.coalesce(F.col("prospectoutcome") == F.lit(rules.LOST), F.lit(False))
    own = with_previous_fee(renewals, past_fees).select(
        "coref", "band", bucket("clients", rules.CLIENT_TIERS, rules.DEFAULT_CLIENT_TIER).alias("client_tier"), price_change().alias("price_change"),
        lost.cast("long").alias("lost_clients"), F.when(lost, F.coalesce("price", F.lit(0))).otherwise(F.lit(0)).cast("decimal(20,2)").alias("lost_revenue"))
    records = supplemental.groupBy(F.col("coref").alias("_coref")).agg(F.collect_set(F.struct(*RECORD_TRAITS)).alias("records"))
    return own.join(records, F.col("coref") == F.col("_coref"), "left").drop("_coref").withColumn("records", F.coalesce("records", F.array()))


def _frequent(described: DataFrame, trait: str, least: Column) -> Column:
    """The values of a trait that enough customers have: at most a few hundred."""
    value = F.explode(F.array_distinct(F.col(f"records.{trait}"))) if trait in RECORD_TRAITS else F.col(trait)
    counts = described.select(value.alias("value")).where("value is not null").groupBy("value").count().where(F.col("count") >= least)
    return F.array(*[F.lit(r["value"]) for r in counts.collect()]).cast("array<string>")


def _combinations() -> Column:
    """Every set of one or more traits that the customer, or the customer and one record, has; each once."""
    def chosen(record: Column, bits: Column) -> Column:
        fields = [F.col(t) for t in OWN_TRAITS] + [record[t] for t in RECORD_TRAITS]
        on = [bits.bitwiseAND(1 << k) > 0 for k in range(len(TRAITS))]
        complete = reduce(lambda a, b: a & b, [~o | f.isNotNull() for o, f in zip(on, fields)])
        return F.when(complete, F.struct(*[F.when(o, f).alias(t) for o, f, t in zip(on, fields, TRAITS)]))

    nothing = F.struct(*[F.lit(None).cast("string").alias(t) for t in RECORD_TRAITS])
    each = F.transform(F.concat("records", F.array(nothing)), lambda r: F.transform(
        F.sequence(F.lit(1), F.lit((1 << len(TRAITS)) - 1)), lambda bits: chosen(r, bits)))
    return F.array_distinct(F.filter(F.flatten(each), lambda s: s.isNotNull()))


def high_loss_segments(renewals: DataFrame, supplemental: DataFrame, past_fees: DataFrame,
                       min_share: float = 0.01, min_lift: float = 1.1) -> DataFrame:
    """Segments with at least ``min_share`` of all customers and ``min_lift`` times their loss rate.

    A segment sets some traits to a value; the others are NULL. It is only
    listed if its rate is higher than with any one of its traits left out. The
    record traits must come together in a single client record.
    """
    described = checkpointed(_described(renewals, supplemental, past_fees))
    total, lost = described.agg(F.count("*"), F.coalesce(F.sum("lost_clients"), F.lit(0))).first()
    least = F.lit(Decimal(str(min_share)) * total)
    frequent = {t: _frequent(described, t, least) for t in TRAITS}

    def known(value: Column, trait: str) -> Column:
        return F.when(F.array_contains(frequent[trait], value), value)

    records = F.array_sort(F.array_distinct(F.transform("records", lambda r: F.struct(*[known(r[t], t).alias(t) for t in RECORD_TRAITS]))))
    alike = described.select(*[known(F.col(t), t).alias(t) for t in OWN_TRAITS], records.alias("records"), "lost_clients", "lost_revenue").groupBy(
        *OWN_TRAITS, "records").agg(F.count("*").alias("customers"), F.sum("lost_clients").alias("lost_clients"), F.sum("lost_revenue").alias("lost_revenue"))
    counted = alike.select(F.explode(_combinations()).alias("segment"), *COUNTS).groupBy("segment").agg(
        *[F.sum(c).alias(c) for c in COUNTS]).where(F.col("customers") >= least)
    segments = checkpointed(counted.select("segment.*", *COUNTS))

    # Each segment beside those with one trait fewer; the last trait gone, all customers are left.
    fewer = F.filter(F.array(*[F.when(F.col(t).isNotNull(), F.struct(*[(F.lit(None).cast("string") if u == t else F.col(u)).alias(f"_{u}") for u in TRAITS]))
                               for t in TRAITS]), lambda s: s.isNotNull())
    wider = segments.select(*[F.col(t).alias(f"_{t}") for t in TRAITS], F.col("customers").alias("_customers"), F.col("lost_clients").alias("_lost")).unionByName(
        segments.sparkSession.createDataFrame([(None,) * len(TRAITS) + (total, lost)], ", ".join(f"_{t} string" for t in TRAITS) + ", _customers long, _lost long"))
    compared = segments.withColumn("wider", F.explode(fewer)).join(
        wider, reduce(lambda a, b: a & b, [F.col(f"wider._{t}").eqNullSafe(wider[f"_{t}"]) for t in TRAITS]))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    higher = compared.groupBy(*TRAITS, *COUNTS).agg(F.every(exact("lost_clients") * exact("_customers") > exact("_lost") * exact("customers")).alias("higher"))
    often = exact("lost_clients") * F.lit(total) >= F.lit(Decimal(str(min_lift)) * lost) * exact("customers")
    return higher.where(F.col("higher") & often).select(
        *TRAITS, "customers", "lost_clients", F.col("lost_revenue").cast("decimal(20,2)").alias("lost_revenue"), pct("lost_clients", "customers").alias("pct_lost"))
