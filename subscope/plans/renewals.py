"""Renewal and churn reports over the clean renewals table.

Every report is one scan of the clean table and one partially-aggregated
``groupBy``; shares are taken with a window over the already-aggregated
groups (a few rows per band, status or category), so the number of rows
that a total ever touches is the number of groups, not the data size.
Reports whose denominator covers a different population than their own
filter aggregate that population in the same pass with conditional
aggregates instead of scanning the table twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import bucket, completed_years, exact_percentage, money, pct, scalar
from subscope.operators.stats import distribution, join_on_keys, share_over


def _is(c: str, value: str) -> Column:
    """``c = value`` with NULL read as false."""
    return F.coalesce(F.col(c) == F.lit(value), F.lit(False))


def _n() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _sum_if(value: str, cond: Column) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def _won() -> Column:
    return _is("prospectoutcome", rules.WON)


def _lost() -> Column:
    return _is("prospectoutcome", rules.LOST)


def _pending() -> Column:
    return _is("prospectoutcome", rules.PENDING_OUTCOME)


def _outcome_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(
        _count_if(_won()).alias("renewed_clients"),
        _count_if(_lost()).alias("lost_clients"),
        _count_if(_pending()).alias("pending_clients"),
        _n().alias("_n"),
    )
    return g.select(*keys, "renewed_clients", "lost_clients", "pending_clients",
                    pct("renewed_clients", "_n").alias("pct_won"),
                    pct("lost_clients", "_n").alias("pct_lost"),
                    pct("pending_clients", "_n").alias("pct_pending"))


def _count_share(df: DataFrame, key: str, total: str = "total", share: str = "pct_total") -> DataFrame:
    g = df.groupBy(key).agg(_n().alias(total))
    return g.select(key, total, pct(total, share_over(total)).alias(share))


# ----------------------------------------------------------------- summaries

def outcome_summary(renewals: DataFrame) -> DataFrame:
    """Won, lost and pending counts, each as a share of all renewals."""
    return _outcome_measures(renewals, [])


def arr_by_outcome(renewals: DataFrame) -> DataFrame:
    """Annual recurring revenue (sum of price) per outcome, as whole currency."""
    return renewals.groupBy("prospectoutcome").agg(money(F.sum("price")).alias("arr"))


def _period_ranges() -> list[tuple[str, object, object]]:
    def d(x):
        return None if x is None else _dt.date.fromisoformat(x)
    return [(label, d(lo), d(hi)) for label, lo, hi in rules.RENEWAL_PERIODS]


def outcomes_by_period(renewals: DataFrame) -> DataFrame:
    """Outcomes per 2020 pandemic period of the renewal date."""
    period = bucket("renewaldate", _period_ranges(), rules.LAST_RENEWAL_PERIOD)
    g = renewals.groupBy(period.alias("period")).agg(
        _n().alias("total"), _count_if(_won()).alias("won"), _count_if(_pending()).alias("pending"),
        _count_if(_lost()).alias("lost"), F.min("renewaldate").alias("_first"))
    return g.orderBy(F.col("_first").asc_nulls_last(), "period").select(
        "period", "total", "won", "pending", "lost",
        pct("won", "total").alias("win_rate"), pct("pending", "total").alias("pending_rate"),
        pct("lost", "total").alias("loss_rate"))


def outcomes_by_month(renewals: DataFrame) -> DataFrame:
    """Outcomes per calendar month of the renewal date, years pooled."""
    g = renewals.groupBy(F.month("renewaldate").alias("month")).agg(
        _n().alias("total"), _count_if(_won()).alias("won"), _count_if(_pending()).alias("pending"))
    return g.select("month", "total", "won", "pending", pct("won", "total").alias("win_rate")) \
        .orderBy(F.col("month").asc_nulls_last())


def outcomes_by_band(renewals: DataFrame) -> DataFrame:
    """Renewal, loss and pending counts and rates per band."""
    g = renewals.groupBy("band").agg(
        _n().alias("clients_in_band"), _count_if(_won()).alias("renewed_clients"),
        _count_if(_lost()).alias("lost_clients"), _count_if(_pending()).alias("pending_clients"))
    return g.select(
        "band", "clients_in_band", "renewed_clients", "lost_clients", "pending_clients",
        pct("renewed_clients", "clients_in_band").alias("band_renewal_rate_pct"),
        pct("lost_clients", "clients_in_band").alias("band_loss_rate_pct"),
        pct("pending_clients", "clients_in_band").alias("band_pending_rate_pct"),
    ).orderBy(F.col("band").asc_nulls_last())


def outcomes_by_client_tier(renewals: DataFrame) -> DataFrame:
    """Outcome counts and shares per client tier (1, 2-4, everything else)."""
    tier = bucket("clients", rules.CLIENT_TIERS, rules.DEFAULT_CLIENT_TIER)
    return _outcome_measures(renewals.withColumn("client_tier", tier), ["client_tier"])


def clients_by_band(renewals: DataFrame) -> DataFrame:
    """Mean, median and 75th percentile of client counts per band."""
    return distribution(renewals, ["band"], "clients", mean="avg_clients", mean_places=2,
                        percentiles={"median_clients": 0.5, "p75_clients": 0.75}) \
        .orderBy(F.col("band").asc_nulls_last())


def renewal_band_mix(renewals: DataFrame) -> DataFrame:
    """Band mix of the customers up for renewal."""
    return _count_share(renewals, "band", "total", "pct_of_total").orderBy(F.desc("total"))


def live_band_mix(live: DataFrame) -> DataFrame:
    """Band mix of the live customers."""
    return _count_share(live, "band", "clc_total", "pct_of_total").orderBy(F.desc("clc_total"))


# ------------------------------------------------------------------- pending

def pending_status_share(renewals: DataFrame) -> DataFrame:
    """Statuses of pending renewals with their share of all pending ones."""
    return _count_share(renewals.where(_pending()), "prospectstatus", "total", "pct") \
        .orderBy(F.desc("total"))


def pending_by_category(renewals: DataFrame) -> DataFrame:
    return renewals.where(_pending()).groupBy("prospectstatus_category") \
        .agg(_n().alias("total")).orderBy(F.desc("total"))


def pending_by_status(renewals: DataFrame) -> DataFrame:
    return renewals.where(_pending()).groupBy("prospectstatus") \
        .agg(_n().alias("total")).orderBy(F.desc("total"))


# ---------------------------------------------------------------------- loss

def lost_by_category(renewals: DataFrame) -> DataFrame:
    return renewals.where(_lost()).groupBy("prospectstatus_category").agg(_n().alias("total"))


def lost_status_values(renewals: DataFrame) -> DataFrame:
    """Distinct statuses of lost renewals, in a column named ``total``."""
    return renewals.where(_lost()).select(F.col("prospectstatus").alias("total")).distinct()


def lost_by_status(renewals: DataFrame) -> DataFrame:
    return renewals.where(_lost()).groupBy("prospectstatus").agg(_n().alias("total")) \
        .orderBy(F.desc("total"))


def loss_reasons_in_band(renewals: DataFrame, band: str = "Band E") -> DataFrame:
    """Reasons for lost renewals within one band, with shares."""
    rows = renewals.where(_is("band", band) & _lost())
    return _count_share(rows, "prospectstatus").orderBy(F.desc("total"))


def revenue_lost_by_band(renewals: DataFrame) -> DataFrame:
    """Lost customers and revenue per band, as shares of all renewals and all losses."""
    g = renewals.groupBy("band").agg(
        _count_if(_lost()).alias("contractors_in_band"), _n().alias("_all"),
        _sum_if("price", _lost()).alias("_rev"))
    out = g.select(
        "band", "contractors_in_band",
        pct("contractors_in_band", share_over("_all")).alias("pct_of_total_contractors_up_for_renewal"),
        pct("contractors_in_band", share_over("contractors_in_band")).alias("pct_of_total_contractors_lost"),
        money("_rev").alias("revenue_lost"),
        pct("_rev", share_over("_rev")).alias("pct_of_total_lost_revenue"),
    ).where(F.col("contractors_in_band") > 0)
    return out.orderBy(F.col("pct_of_total_lost_revenue").desc_nulls_last())


def reason_category_share(renewals: DataFrame) -> DataFrame:
    """Non-renewal categories, sized against the number of lost renewals."""
    g = renewals.groupBy("prospectstatus_category").agg(
        _n().alias("total"), _count_if(_lost()).alias("_lost"))
    out = g.select("prospectstatus_category", "total",
                   pct("total", share_over("_lost")).alias("pct_of_total"))
    return out.where(~_is("prospectstatus_category", rules.DEFAULT_CATEGORY)).orderBy(F.desc("total"))


def price_objections_by_band(renewals: DataFrame) -> DataFrame:
    """Price objections per band with their revenue."""
    rows = renewals.where(_is("prospectstatus_category", rules.PRICE_CATEGORY))
    g = rows.groupBy("band").agg(_n().alias("total"), F.sum("price").alias("_rev"))
    return g.select("band", "total", pct("total", share_over("total")).alias("pct_of_total"),
                    money("_rev").alias("revenue_lost")).orderBy(F.desc("total"))


def price_objections_detail(renewals: DataFrame) -> DataFrame:
    """Price objections by status and band: revenue, share and head count."""
    rows = renewals.where(_is("prospectstatus_category", rules.PRICE_CATEGORY))
    keys = ["prospectstatus", "band"]
    g = rows.groupBy(*keys).agg(_n().alias("total"), F.sum("price").alias("_rev"))
    g = g.select(*keys, "total", money("_rev").alias("lost_revenue"),
                 pct("total", share_over("total")).alias("pct_total"))
    emp = distribution(rows, keys, "employees", mean="avg_employees", mean_places=2,
                       percentiles={"median_employees": 0.5})
    return join_on_keys(g, emp, keys, "left").orderBy(F.desc("total"))


def _band_loss_split(renewals: DataFrame, part: Column, names: dict[str, str]) -> DataFrame:
    lost = renewals.where(_lost())
    return lost.groupBy("band").agg(
        _count_if(part).alias(names["n_part"]), _n().alias(names["n_all"]),
        _sum_if("price", part).alias(names["rev_part"]), F.sum("price").alias(names["rev_all"]))


def value_loss_by_band(renewals: DataFrame) -> DataFrame:
    """How much of each band's lost revenue is due to 'Not Value for Money'."""
    g = _band_loss_split(renewals, _is("prospectstatus", rules.NOT_VALUE_FOR_MONEY),
                         {"n_part": "total_not_value_for_money", "n_all": "band_total",
                          "rev_part": "_rev_part", "rev_all": "_rev_all"})
    return g.select(
        "band", "band_total", "total_not_value_for_money",
        pct("total_not_value_for_money", "band_total").alias("pct_total_in_band"),
        money("_rev_part").alias("rev_lost"),
        pct("_rev_part", "_rev_all").alias("pct_total_band_rev_lost"),
    ).orderBy(F.desc("total_not_value_for_money"))


def value_loss_share_by_band(renewals: DataFrame) -> DataFrame:
    """Per band, lost revenue and the part due to 'Not Value for Money'."""
    g = _band_loss_split(renewals, _is("prospectstatus", rules.NOT_VALUE_FOR_MONEY),
                         {"n_part": "total_nvfm", "n_all": "total_band_lost",
                          "rev_part": "rev_lost_nvfm", "rev_all": "total_rev_lost_band"})
    return g.select(
        "band", "total_nvfm", "total_band_lost", "rev_lost_nvfm", "total_rev_lost_band",
        pct("rev_lost_nvfm", "total_rev_lost_band").alias("pct_rev_lost_band_nvfm"),
        pct("total_nvfm", "total_band_lost").alias("pct_total_lost_from_band"),
    ).orderBy(F.col("total_rev_lost_band").desc_nulls_last())


def circumstantial_by_band(renewals: DataFrame) -> DataFrame:
    """Per band, lost revenue and the part due to circumstantial reasons."""
    g = _band_loss_split(renewals, _is("prospectstatus_category", rules.CIRCUMSTANTIAL),
                         {"n_part": "total_circumstantial", "n_all": "total_band_lost",
                          "rev_part": "rev_lost_circumstantial", "rev_all": "total_rev_lost_band"})
    return g.select(
        "band", "total_circumstantial", "total_band_lost", "rev_lost_circumstantial",
        "total_rev_lost_band",
        pct("rev_lost_circumstantial", "total_rev_lost_band").alias("pct_rev_lost_band_circumstantial"),
        pct("total_circumstantial", "total_band_lost").alias("pct_total_lost_from_circumstantial"),
    ).orderBy(F.col("total_rev_lost_band").desc_nulls_last())


def value_loss_total(renewals: DataFrame) -> DataFrame:
    """Share of lost customers and lost revenue due to 'Not Value for Money'."""
    nvfm = _is("prospectstatus", rules.NOT_VALUE_FOR_MONEY)
    g = renewals.where(_lost()).agg(
        _count_if(nvfm).alias("total_nvfm"), _sum_if("price", nvfm).alias("rev_lost"),
        F.sum("price").alias("total_rev_lost"), _n().alias("total_lost"))
    return g.select("total_nvfm", "rev_lost", "total_rev_lost",
                    pct("rev_lost", "total_rev_lost").alias("pct_rev_lost"), "total_lost",
                    pct("total_nvfm", "total_lost").alias("pct_total_lost"))


def _other_loss_rows(renewals: DataFrame, excluded_statuses: list[str]) -> DataFrame:
    status_ok = ~F.col("prospectstatus").isin(excluded_statuses)  # NULL status drops out
    return renewals.where(_lost() & ~_is("prospectstatus_category", rules.CIRCUMSTANTIAL) & status_ok)


def other_loss_revenue(renewals: DataFrame) -> DataFrame:
    """Revenue lost to reasons other than circumstance and value for money."""
    rows = _other_loss_rows(renewals, [rules.NOT_VALUE_FOR_MONEY])
    return rows.groupBy("prospectstatus").agg(F.sum("price").alias("total")) \
        .orderBy(F.col("total").desc_nulls_last())


def residual_loss_by_status(renewals: DataFrame) -> DataFrame:
    """Losses not explained by circumstance, value for money or silence."""
    rows = _other_loss_rows(renewals, [rules.NOT_VALUE_FOR_MONEY, rules.NON_RESPONSIVE])
    return rows.groupBy("prospectstatus").agg(F.sum("price").alias("rev_lost"), _n().alias("total")) \
        .orderBy(F.col("rev_lost").desc_nulls_last())


def unresponsive_by_band(renewals: DataFrame) -> DataFrame:
    """Unresponsive customers and revenue at risk per band."""
    unresp = _is("prospectstatus_category", rules.UNRESPONSIVE)
    g = renewals.groupBy("band").agg(
        _n().alias("total_in_band"), _count_if(unresp).alias("total_band_unresponsive"),
        _sum_if("price", unresp).alias("rev_at_risk_unresponsive"))
    return g.select("band", "total_in_band", "total_band_unresponsive",
                    pct("total_band_unresponsive", "total_in_band").alias("band_unresponsive_rate"),
                    "rev_at_risk_unresponsive").orderBy(F.col("band_unresponsive_rate").desc_nulls_last())


def revenue_at_risk(renewals: DataFrame) -> DataFrame:
    """Annual revenue of unresponsive renewals, any outcome."""
    return renewals.agg(
        _sum_if("price", _is("prospectstatus_category", rules.UNRESPONSIVE)).alias("rev_at_risk"))


def circumstantial_revenue(renewals: DataFrame) -> DataFrame:
    """Revenue lost to circumstantial reasons."""
    return renewals.agg(
        _sum_if("price", _lost() & _is("prospectstatus_category", rules.CIRCUMSTANTIAL)).alias("revenue"))


def circumstantial_by_status(renewals: DataFrame) -> DataFrame:
    """Circumstantial losses by status, against all circumstantial customers and revenue."""
    circ = renewals.where(_is("prospectstatus_category", rules.CIRCUMSTANTIAL))
    g = circ.groupBy("prospectstatus").agg(
        _count_if(_lost()).alias("total"), _sum_if("price", _lost()).alias("rev_lost"),
        _n().alias("_all"), F.sum("price").alias("_rev_all"))
    out = g.select("prospectstatus", "total", pct("total", share_over("_all")).alias("pct_total"),
                   "rev_lost",
                   exact_percentage("rev_lost", share_over("_rev_all")).alias("pct_circ_rev_loss"))
    return out.where(F.col("total") > 0).orderBy(F.desc("total"))


# ---------------------------------------------- joined to supplemental data

ENRICHED_COLUMNS = ["coref", "prospectoutcome", "prospectstatus", "prospectstatus_category",
                    "clients", "band", "price", "ssipmember", "companytype", "industrysector",
                    "registrationdate"]


def _with_supplemental(renewals: DataFrame, supplemental: DataFrame, renewal_cols: list[str],
                       supp_cols: list[str]) -> DataFrame:
    """Distinct combinations of renewal and supplemental attributes per coref.

    The supplemental side is made distinct on its own columns first: a
    customer's repeated client rows (one customer may own a large share of
    them) collapse in a partial aggregate before the join, and since the
    clean renewals hold one row per coref the joined rows are then already
    distinct.
    """
    supp = supplemental.select("coref", *supp_cols).distinct()
    r = renewals.select("coref", *renewal_cols)
    return r.join(supp, "coref", "inner")


def enriched_renewals(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Clean renewals joined to their supplemental attributes, distinct over the columns."""
    j = _with_supplemental(
        renewals, supplemental,
        ["prospectoutcome", "prospectstatus", "prospectstatus_category", "clients", "band", "price"],
        ["ssipmember", "companytype", "industrysector", "registrationdate"])
    return j.select(*ENRICHED_COLUMNS)


SSIP_COLUMNS = ["coref", "prospectoutcome", "prospectstatus_category", "clients", "ssipmember",
                "companytype", "industrysector"]


def ssip_rows(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Distinct (coref, outcome, category, clients, ssipmember, companytype, sector)."""
    j = _with_supplemental(renewals, supplemental,
                           ["prospectoutcome", "prospectstatus_category", "clients"],
                           ["ssipmember", "companytype", "industrysector"])
    return j.select(*SSIP_COLUMNS)


def ssip_outcome_share(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Outcomes of scheme members versus non-members, as shares within membership."""
    g = ssip_rows(renewals, supplemental).groupBy("ssipmember", "prospectoutcome").agg(_n().alias("total"))
    return g.select("ssipmember", "prospectoutcome", "total",
                    pct("total", share_over("total", ["ssipmember"])).alias("pct_total")) \
        .orderBy(F.col("ssipmember").asc_nulls_last(), F.col("prospectoutcome").asc_nulls_last())


def ssip_renewal_rate(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Renewal rate of scheme members versus non-members."""
    g = ssip_rows(renewals, supplemental).groupBy("ssipmember").agg(
        _n().alias("total_y_or_n"), _count_if(_won()).alias("_won"))
    return g.select("ssipmember", "total_y_or_n", pct("_won", "total_y_or_n").alias("renewal_rate"))


def company_band_outcomes(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Outcome mix by company type and band, as shares within company type."""
    j = _with_supplemental(renewals, supplemental,
                           ["prospectoutcome", "prospectstatus_category", "clients", "band"],
                           ["ssipmember", "companytype", "industrysector"])
    keys = ["companytype", "band", "prospectoutcome"]
    g = j.groupBy(*keys).agg(_n().alias("total"))
    g = g.withColumn("total_company_type", share_over("total", ["companytype"]))
    return g.select(*keys, "total", pct("total", "total_company_type").alias("pct_of_total"),
                    "total_company_type").orderBy(
        F.col("companytype").asc_nulls_last(), F.col("band").asc_nulls_last(),
        F.col("pct_of_total").desc_nulls_last())


def tenure_by_outcome(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Completed years from registration to renewal, by outcome and company type."""
    j = _with_supplemental(renewals, supplemental,
                           ["renewaldate", "prospectoutcome", "prospectstatus_category"],
                           ["registrationdate", "companytype", "industrysector"])
    tenure = completed_years("registrationdate", "renewaldate")
    keys = ["prospectoutcome", "companytype"]
    return distribution(j, keys, tenure, rows="total", mean="avg_tenure", mean_places=2,
                        percentiles={"median_tenure": 0.5}) \
        .orderBy(F.col("avg_tenure").desc_nulls_last())


def retained_package_mix(renewals: DataFrame, live: DataFrame) -> DataFrame:
    """Packages of live customers that renewed, against all won renewals."""
    won = renewals.where(_won())
    won_total = scalar(won.agg(_n()))
    retained = live.select("coref", "package").join(won.select("coref"), "coref", "left_semi").distinct()
    g = retained.groupBy("package").agg(_n().alias("total"))
    return g.select("package", "total", pct("total", won_total).alias("pct_total"))


# --------------------------------------------------- over the enriched view

def _competitor() -> Column:
    return _is("prospectstatus", rules.COMPETITOR_STATUS)


def company_types_in_band(enriched: DataFrame, band: str = "Band A") -> DataFrame:
    return enriched.where(_is("band", band)).groupBy("companytype").agg(_n().alias("total"))


def competitor_by_band(enriched: DataFrame) -> DataFrame:
    return enriched.where(_competitor()).groupBy("band") \
        .agg(_n().alias("total_lost_to_competitors")).orderBy(F.desc("total_lost_to_competitors"))


def competitor_by_ssip(enriched: DataFrame) -> DataFrame:
    return _count_share(enriched.where(_competitor()), "ssipmember")


def competitor_by_company_type(enriched: DataFrame) -> DataFrame:
    return _count_share(enriched.where(_competitor()), "companytype")


def competitor_by_sector(enriched: DataFrame) -> DataFrame:
    return _count_share(enriched.where(_competitor()), "industrysector") \
        .orderBy(F.col("pct_total").desc_nulls_last())


def loss_by_company_type(enriched: DataFrame) -> DataFrame:
    """Loss rate per company type and each type's share of all losses in the view."""
    g = enriched.groupBy("companytype").agg(_n().alias("total_company_type"),
                                            _count_if(_lost()).alias("total_lost"))
    return g.select("companytype", "total_company_type", "total_lost",
                    pct("total_lost", "total_company_type").alias("pct_total"),
                    pct("total_lost", share_over("total_lost")).alias("pct_total_lost"))


def loss_by_sector_band(enriched: DataFrame) -> DataFrame:
    """Loss rate per industry sector and band."""
    g = enriched.groupBy("industrysector", "band").agg(_n().alias("total_company_type"),
                                                      _count_if(_lost()).alias("total_lost"))
    return g.select("industrysector", "band", "total_company_type", "total_lost",
                    pct("total_lost", "total_company_type").alias("pct_total")) \
        .orderBy(F.desc("total_lost"))


# ------------------------------------------------------- cohorts and sectors

def renewal_outcomes_by_cohort(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Outcome counts and shares by the customer's registration year.

    The cohort is the year of the earliest supplemental registration date of
    the customer (one partially aggregated row per coref before the join);
    customers without one form the NULL cohort.
    """
    first = supplemental.groupBy("coref").agg(F.min("registrationdate").alias("_first"))
    j = renewals.join(first, "coref", "left").withColumn("cohort_year", F.year("_first"))
    return _outcome_measures(j, ["cohort_year"]).orderBy(F.col("cohort_year").asc_nulls_last())


def lost_revenue_by_sector(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Lost customers and their revenue per industry sector.

    A customer recorded under several sectors counts in each, so the shares
    of all lost revenue can sum past 100. Customers without supplemental rows
    do not appear.
    """
    sectors = supplemental.select("coref", "industrysector").distinct()
    lost = renewals.where(_lost()).select("coref", "price")
    total_lost = scalar(lost.agg(F.sum("price")))
    g = lost.join(sectors, "coref", "inner").groupBy("industrysector").agg(
        _n().alias("lost_customers"), F.sum("price").alias("lost_revenue"))
    return g.select("industrysector", "lost_customers", "lost_revenue",
                    pct("lost_revenue", total_lost).alias("pct_of_lost_revenue")) \
        .orderBy(F.col("lost_revenue").desc_nulls_last())
