"""Reports over the clean live-customer table: revenue, tenure, lifetime value.

Subsidiary roll-ups aggregate children per parent key first (partial
aggregation absorbs a parent with very many subsidiaries) and join the
one-row-per-parent result back. Tenure groups use the distributed ranking
operator instead of a single-partition ``ntile`` window, and their medians
come from value frequencies, so no group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import pct, scalar
from subscope.operators.graph import resolve_roots
from subscope.operators.ordering import asc, desc
from subscope.operators.ranking import global_position, ntile_of_position
from subscope.operators.stats import distribution, join_on_keys


def parent_group_revenue(live: DataFrame, fee: int = 100) -> DataFrame:
    """Revenue of parent accounts: price plus ``fee`` per recorded subsidiary."""
    parents = live.where(F.col("subsidiarytype") == F.lit(rules.PARENT))
    value = F.col("price") + F.lit(fee) * F.col("noofsubsidiaries")
    return parents.agg(F.sum(value).cast("decimal(20,2)").alias("revenue"))


def tenure_deciles(live: DataFrame, n: int = 10) -> DataFrame:
    """Customers cut into ``n`` ordered tenure groups, each profiled.

    Rows are ordered by tenure descending (NULL first), then coref; the
    first N mod n groups hold one row more than the rest.
    """
    rows = live.select("coref", "tenure", "noofanchorings")
    placed = global_position(rows, [desc("tenure", nulls_first=True), asc("coref")])
    total = scalar(placed.agg(F.count(F.lit(1))))
    grouped = placed.withColumn("tenure_pctile_group", ntile_of_position("position", total, n))
    key = ["tenure_pctile_group"]
    tenure = distribution(grouped, key, "tenure", mean="avg_tenure", mean_places=3,
                          percentiles={"median_tenure": 0.5})
    anchorings = distribution(grouped, key, "noofanchorings", mean="avg_anchorings", mean_places=3,
                              percentiles={"median_no_anchorings": 0.5})
    out = join_on_keys(tenure, anchorings, key, "inner")
    return out.select("tenure_pctile_group", "avg_tenure", "avg_anchorings", "median_tenure",
                      "median_no_anchorings").orderBy("tenure_pctile_group")


def customer_lifetime_value(live: DataFrame) -> DataFrame:
    """Lifetime value per customer with direct subsidiaries rolled up to parents."""
    own = live.select(
        "coref", "subsidiarytype", "holdingcoref",
        F.col("price").alias("annual_price"), F.col("tenure").alias("tenure_years"),
        (F.col("price") * F.col("tenure")).cast("decimal(20,2)").alias("individual_lifetime_value"))
    is_child = (F.col("subsidiarytype") == F.lit(rules.SUBSIDIARY)) & \
        (F.coalesce(F.col("holdingcoref"), F.lit("")) != F.lit(""))
    children = own.where(is_child).groupBy(F.col("holdingcoref").alias("_parent")).agg(
        F.count(F.lit(1)).alias("_kids"), F.sum("individual_lifetime_value").alias("_kid_value"))
    j = own.join(children, own["coref"] == children["_parent"], "left")
    is_parent = F.coalesce(F.col("subsidiarytype") == F.lit(rules.PARENT), F.lit(False))
    kids = F.when(is_parent, F.coalesce(F.col("_kids"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    contrib = F.when(is_parent, F.coalesce(F.col("_kid_value"), F.lit(0))).otherwise(F.lit(0)) \
        .cast("decimal(20,2)")
    out = j.select("coref", "subsidiarytype", "holdingcoref", "annual_price", "tenure_years",
                   "individual_lifetime_value", kids.alias("number_of_subsidiaries"),
                   contrib.alias("subsidiary_contribution_to_clv"))
    total = (F.col("individual_lifetime_value") + F.col("subsidiary_contribution_to_clv")) \
        .cast("decimal(20,2)")
    out = out.withColumn("total_customer_lifetime_value", total)
    share = F.when(F.col("total_customer_lifetime_value") > 0,
                   pct("subsidiary_contribution_to_clv", "total_customer_lifetime_value")) \
        .otherwise(F.lit(0.0))
    return out.withColumn("pct_clv_from_subsidiaries", share) \
        .orderBy(F.col("total_customer_lifetime_value").desc_nulls_first(), "coref")


def ultimate_parent_groups(live: DataFrame) -> DataFrame:
    """Each customer's ultimate holding company, following links however deep."""
    return resolve_roots(live.select("coref", "holdingcoref"), "coref", "holdingcoref")


def holding_group_value(live: DataFrame, groups: DataFrame) -> DataFrame:
    """Lifetime value of whole holding groups, rolled up to the ultimate parent."""
    j = groups.join(live.select("coref", "price", "tenure"), "coref", "inner")
    valued = F.col("price").isNotNull() & F.col("tenure").isNotNull()
    return j.groupBy("root_coref").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.sum(F.when(valued, F.col("price") * F.col("tenure"))).cast("decimal(20,2)")
        .alias("group_lifetime_value"),
        F.count_if(~valued).alias("members_without_value"),
        F.when(F.max(F.col("in_cycle").cast("int")) == 1, F.lit(None))
        .otherwise(F.max("depth")).cast("int").alias("max_depth"),
    )


def customer_profile(live: DataFrame, renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """One row per customer known to any clean table, combining all three.

    The three tables are unioned into one narrow stream and grouped once by
    coref (one shuffle), instead of two full outer joins.
    """
    def part(df: DataFrame, src: str, **cols) -> DataFrame:
        names = ["live_band", "package", "renewal_outcome", "renewal_band", "sector", "ssip"]
        return df.select("coref", F.lit(src).alias("_src"),
                         *[(cols[n] if n in cols else F.lit(None).cast("string")).alias(n) for n in names])
    u = part(live, "live", live_band=F.col("band"), package=F.col("package")).unionByName(
        part(renewals, "renewal", renewal_outcome=F.col("prospectoutcome"), renewal_band=F.col("band"))
    ).unionByName(part(supplemental, "supp", sector=F.col("industrysector"), ssip=F.col("ssipmember")))
    is_live = F.col("_src") == F.lit("live")
    is_ren = F.col("_src") == F.lit("renewal")
    is_supp = F.col("_src") == F.lit("supp")
    g = u.groupBy("coref").agg(
        F.max(is_live).alias("is_live"),
        F.max(F.when(is_ren, F.col("renewal_outcome"))).alias("renewal_outcome"),
        F.max(F.when(is_ren, F.col("renewal_band"))).alias("renewal_band"),
        F.max(F.when(is_live, F.col("live_band"))).alias("live_band"),
        F.max(F.when(is_live, F.col("package"))).alias("package"),
        F.count_if(is_supp).alias("supplemental_rows"),
        F.count_distinct(F.when(is_supp, F.col("sector"))).alias("sectors"),
        F.max(F.when(is_supp, F.coalesce(F.col("ssip") == F.lit("Y"), F.lit(False)))).alias("any_ssip"),
    )
    return g


SUBSIDIARY_LINK_RULES = ["missing_link", "empty_link", "dangling_link", "circular_link", "indirect_link"]


def subsidiary_link_audit(live: DataFrame, groups: DataFrame) -> DataFrame:
    """Count live accounts whose holding link needs attention, one row per kind.

    missing_link and empty_link: subsidiaries with a NULL or empty holding
    coref; dangling_link: accounts whose own link names a coref that exists
    nowhere (those below them aren't counted); circular_link: accounts
    without an ultimate parent, as their chain loops; indirect_link: accounts
    more than one link below their ultimate parent.
    """
    sub = F.col("subsidiarytype") == F.lit(rules.SUBSIDIARY)
    j = live.select("coref", "subsidiarytype", "holdingcoref").join(groups, "coref", "inner")
    counts = j.agg(
        F.count_if(sub & F.col("holdingcoref").isNull()).alias("missing_link"),
        F.count_if(sub & (F.col("holdingcoref") == F.lit(""))).alias("empty_link"),
        F.count_if(F.col("broken_link") & (F.col("depth") == 0)).alias("dangling_link"),
        F.count_if(F.col("in_cycle")).alias("circular_link"),
        F.count_if(F.col("depth") > 1).alias("indirect_link"),
    )
    stacked = F.stack(F.lit(len(SUBSIDIARY_LINK_RULES)), *[
        x for r in SUBSIDIARY_LINK_RULES for x in (F.lit(r), F.col(r))])
    return counts.select(stacked.alias("rule", "violations")).select(
        "rule", F.col("violations").cast("long").alias("violations"))
