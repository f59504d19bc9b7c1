"""Points on which the exports contradict each other about a customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import trim_spaces
from subscope.plans.live import customer_lifetime_value


def contradictions(live: DataFrame, renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """One row per customer and contradiction, with what the live accounts say and what the other side says.

    lost_but_live and won_not_live: the renewal's outcome doesn't fit the
    live accounts. band: sold and live band differ beyond outer spaces.
    registration: another date than the earliest client record's.
    subsidiaries: a parent's recorded number isn't that of its live subsidiaries.
    """
    counted = customer_lifetime_value(live).select(F.col("coref").alias("_c"), "number_of_subsidiaries")
    accounts = live.join(counted, F.col("coref") == F.col("_c")).select(
        "coref", F.lit(True).alias("is_live"), "accountstage", F.col("band").alias("live_band"), "registrationdate",
        F.when(F.col("subsidiarytype") == rules.PARENT, F.col("noofsubsidiaries")).alias("recorded"), "number_of_subsidiaries")
    sold = renewals.select("coref", F.col("prospectoutcome").alias("outcome"), F.col("band").alias("sold_band"))
    first = supplemental.groupBy("coref").agg(F.min("registrationdate").alias("first_registration"))
    both = accounts.join(sold, "coref", "full").join(first, "coref", "left")

    def point(name: str, when: Column, live_value: Column, other_value: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("contradiction"), live_value.cast("string").alias("live_value"), other_value.cast("string").alias("other_value")))

    outcome, c = F.col("outcome"), F.col
    points = F.array(
        point("lost_but_live", (outcome == rules.LOST) & c("is_live"), c("accountstage"), outcome),
        point("won_not_live", (outcome == rules.WON) & c("is_live").isNull(), F.lit(None), outcome),
        point("band", trim_spaces("live_band") != trim_spaces("sold_band"), c("live_band"), c("sold_band")),
        point("registration", c("registrationdate") != c("first_registration"), c("registrationdate"), c("first_registration")),
        point("subsidiaries", c("recorded") != c("number_of_subsidiaries"), c("recorded"), c("number_of_subsidiaries")))
    return both.select("coref", F.explode(F.filter(points, lambda p: p.isNotNull())).alias("p")).select("coref", "p.*")
