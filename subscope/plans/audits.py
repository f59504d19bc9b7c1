"""Data-quality audits over raw and partly cleaned exports.

Audits report problems instead of repairing them: they read dates
leniently (an unreadable value is reported, not fatal) and keep every raw
row. Duplicate-key checks and row numbers come from partially aggregated
``groupBy`` counts, so a customer key holding a large share of the rows never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions import columns as C
from subscope.operators.joins import broadcast_if_small
from subscope.plans import cleaning

LIVE, RENEWALS, SUPPLEMENTAL, PRICES = (
    "current_live_customers", "renewing_customers", "supplemental_data", "price_list")

LIVE_IDENTITY = ["coref", "subsidiarytype", "accountstage", "membershipstatus", "auditstatus"]
RENEWAL_IDENTITY = ["coref", "renewaldate", "employees", "product", "prospectstatus", "prospectoutcome"]

# Largest number of row numbers generated from one array in one row.
_ROW_NUMBER_CHUNK = 10_000


def _lit_source(name: str) -> Column:
    return F.lit(name).alias("source")


def audit_band_values(raw_prices: DataFrame, raw_renewals: DataFrame) -> DataFrame:
    """Band spellings in the price list (trimmed) and in renewal products (as sold)."""
    listed = raw_prices.select(_lit_source(PRICES), C.trim_spaces("band").alias("band"))
    sold = raw_renewals.select(_lit_source(RENEWALS),
                               cleaning.extracted_band(F.col("product")).alias("band"))
    return listed.unionByName(sold).distinct()


def audit_price_match(raw_live: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw live rows whose band exactly matches a list band, with both prices."""
    listed = broadcast_if_small(prices.select(F.col("band").alias("_band"),
                                              F.col("price").alias("list_price")))
    j = raw_live.join(listed, raw_live["band"] == listed["_band"], "inner")
    return j.select("coref", "band", F.col("price").alias("current_price"), "list_price")


def audit_tenure_estimate(raw_live: DataFrame) -> DataFrame:
    """Known tenures beside the estimate the imputation would give them."""
    live = raw_live.select("coref", "tenure", C.mdy_date("registrationdate").alias("reg"),
                           C.mdy_date("accountstagedate").alias("stage"))
    latest = C.scalar(live.agg(F.max("stage")))
    return live.where(F.col("tenure").isNotNull()).select(
        "coref", "tenure", cleaning.estimated_tenure(F.col("reg"), latest).alias("estimated_tenure"))


def _numbered(groups: DataFrame, keep: list[str], first: Column, last: Column) -> DataFrame:
    """A row for each number from ``first`` to ``last`` of every group, as ``row_num``.

    Large groups are first cut into chunks of row numbers that are spread
    over tasks, so one huge group never builds one huge array.
    """
    chunks = groups.select(*keep, first.alias("_first"), last.alias("_last")).where("_first <= _last").withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_last") - F.col("_first")) / _ROW_NUMBER_CHUNK).cast("long"))))
    chunks = chunks.repartition("_chunk", *keep)
    lo = F.col("_first") + F.col("_chunk") * _ROW_NUMBER_CHUNK
    hi = F.least(F.col("_last"), lo + _ROW_NUMBER_CHUNK - 1)
    numbered = chunks.select(*keep, F.explode(F.sequence(lo, hi)).alias("row_num"))
    return numbered.withColumn("row_num", F.col("row_num").cast("int"))


def audit_repeated_rows(raw_live: DataFrame, raw_renewals: DataFrame) -> DataFrame:
    """Second and later rows of groups equal on their identifying columns."""
    def repeats(df: DataFrame, identity: list[str], source: str) -> DataFrame:
        counts = df.groupBy(*identity).agg(F.count(F.lit(1)).alias("n"))
        return _numbered(counts, ["coref"], F.lit(2), F.col("n")).select(_lit_source(source), "coref", "row_num")
    return repeats(raw_live, LIVE_IDENTITY, LIVE).unionByName(
        repeats(raw_renewals, RENEWAL_IDENTITY, RENEWALS))


def _repeated_keys(df: DataFrame) -> DataFrame:
    return df.groupBy("coref").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def audit_duplicate_keys(raw_live: DataFrame, raw_renewals: DataFrame) -> DataFrame:
    """Customer keys occurring more than once in each raw export."""
    return _repeated_keys(raw_live).select(_lit_source(LIVE), "coref", "rows").unionByName(
        _repeated_keys(raw_renewals).select(_lit_source(RENEWALS), "coref", "rows"))


def audit_duplicate_key_rows(raw_live: DataFrame, raw_renewals: DataFrame) -> DataFrame:
    """Every raw row of a repeated key, newest first, to show how copies differ."""
    live = raw_live.join(_repeated_keys(raw_live).select("coref"), "coref", "left_semi").select(
        _lit_source(LIVE), "coref", C.mdy_date("auditstatusdate").alias("row_date"),
        F.col("accountstage").alias("status"))
    fixed = F.col("renewaldate")
    parsed = C.mdy_date(fixed)
    for bad, iso in rules.RENEWAL_DATE_FIXES.items():
        parsed = F.when(fixed == F.lit(bad), F.lit(iso).cast("date")).otherwise(parsed)
    ren = raw_renewals.join(_repeated_keys(raw_renewals).select("coref"), "coref", "left_semi").select(
        _lit_source(RENEWALS), "coref", parsed.alias("row_date"),
        F.col("prospectstatus").alias("status"))
    return live.unionByName(ren).orderBy("source", "coref", F.col("row_date").desc_nulls_first())


def audit_key_uniqueness(live: DataFrame) -> DataFrame:
    """Row count and distinct coref count of a clean table; they should be equal."""
    return live.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_distinct("coref").alias("unique_corefs"))


def audit_date_parse(raw_renewals: DataFrame, raw_supplemental: DataFrame,
                     raw_live: DataFrame) -> DataFrame:
    """Every distinct date text with its month/day/year reading and a failure flag."""
    audited = [(raw_renewals, RENEWALS, ["renewaldate"]),
               (raw_supplemental, SUPPLEMENTAL, ["registrationdate"]),
               (raw_live, LIVE, cleaning.LIVE_DATE_COLUMNS)]
    parts = []
    for df, source, cols in audited:
        for c in cols:
            parts.append(df.select(_lit_source(source), F.lit(c).alias("column_name"),
                                   F.col(c).alias("raw_value")).distinct())
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return values.select("source", "column_name", "raw_value",
                         C.mdy_date("raw_value").alias("parsed_value"),
                         C.mdy_date_failed("raw_value").alias("failed"))


def audit_band_extraction(raw_renewals: DataFrame) -> DataFrame:
    """Each raw renewal row with the band its product text yields (no repairs)."""
    return raw_renewals.select("coref", "product",
                               cleaning.extracted_band(F.col("product")).alias("extracted_band"))


def audit_orphans(raw_renewals: DataFrame, raw_supplemental: DataFrame) -> DataFrame:
    """Renewal corefs with no supplemental record."""
    keys = raw_supplemental.select("coref").distinct()
    return raw_renewals.select("coref").distinct().join(keys, "coref", "left_anti")


def audit_band_headcount(raw_renewals: DataFrame, band: str = rules.SPLIT_BAND) -> DataFrame:
    """Head-count range of renewals sold as one band (before Band C is split)."""
    rows = raw_renewals.where(cleaning.extracted_band(F.col("product")) == F.lit(band))
    g = rows.agg(F.min("employees").alias("min_employees"), F.max("employees").alias("max_employees"))
    return g.select("min_employees", "max_employees",
                    (F.col("max_employees") - F.col("min_employees")).alias("employee_range"))


def audit_customer_lookup(raw_supplemental: DataFrame, coref: str | None = None) -> DataFrame:
    """All supplemental rows of one customer (default: the one with most rows)."""
    if coref is None:
        top = (raw_supplemental.groupBy("coref").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("coref")).limit(1).select("coref"))
        key = C.scalar(top)
    else:
        key = F.lit(coref)
    return raw_supplemental.where(F.col("coref") == key).select(
        "coref", "registrationdate", "ssipmember", "companytype", "industrysector")


def audit_superseded_rows(raw_renewals: DataFrame, prices: DataFrame) -> DataFrame:
    """Renewal rows that deduplication discards, with their rank within the coref.

    Rows of one coref and date look alike here, so they are counted, ranked as
    a group and numbered afterwards.
    """
    prepared = cleaning.without_duplicate_entries(cleaning.renewals_prepared(raw_renewals, prices))
    days = prepared.groupBy(F.col("coref_raw").alias("coref"), "renewaldate").agg(F.count(F.lit(1)).alias("n"))
    newest_first = Window.partitionBy("coref").orderBy(F.col("renewaldate").desc_nulls_first())
    ranked = days.withColumn("last", F.sum("n").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.greatest(F.col("last") - F.col("n") + 1, F.lit(2))
    return _numbered(ranked, ["coref", "renewaldate"], first, F.col("last"))


def audit_postconditions(renewals: DataFrame, live: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Leftover duplicate keys and NULL company types in the clean tables."""
    def repeated(df: DataFrame, name: str) -> DataFrame:
        per_key = df.groupBy("coref").agg(F.count(F.lit(1)).alias("_rows"))
        return per_key.agg(F.count_if(F.col("_rows") > 1).alias(name))
    nulls = supplemental.agg(F.count_if(F.col("companytype").isNull()).alias("supplemental_null_companytype"))
    return (_rules(repeated(renewals, "renewal_repeated_corefs"), ["renewal_repeated_corefs"])
            .unionByName(_rules(repeated(live, "live_repeated_corefs"), ["live_repeated_corefs"]))
            .unionByName(_rules(nulls, ["supplemental_null_companytype"])))


def _rules(counts: DataFrame, names: list[str]) -> DataFrame:
    """One (rule, violations) row per named column of a one-row aggregate."""
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))])
    return counts.select(stacked.alias("rule", "violations")).select(
        "rule", F.coalesce(F.col("violations").cast("long"), F.lit(0)).alias("violations"))


def data_quality_report(raw_prices: DataFrame, raw_renewals: DataFrame,
                        raw_supplemental: DataFrame, raw_live: DataFrame) -> DataFrame:
    """One count per known defect of the raw exports, as a pre-cleaning checklist.

    Each export is read once. The live rows are grouped once by coref, renewal
    and supplemental rows together; every rule is a conditional count in the
    same aggregate (partial aggregation absorbs a customer with very many rows),
    and a second tiny aggregate sums the per-customer counts.
    """
    bands = broadcast_if_small(raw_prices.select(C.trim_spaces("band").alias("_band")).distinct())
    live = raw_live.join(bands, F.col("band") == F.col("_band"), "left").groupBy("coref").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("tenure").isNull()).alias("_tenure"),
        F.count_if(F.coalesce(F.col("renewaldate"), F.lit("")) == F.lit("")).alias("_renewal"),
        F.count_if(F.col("_band").isNull()).alias("_unlisted"))
    live_counts = live.agg(
        F.count_if(F.col("_rows") > 1).alias("live_repeated_corefs"),
        F.sum("_unlisted").alias("live_unlisted_band"),
        F.sum("_tenure").alias("live_missing_tenure"),
        F.sum("_renewal").alias("live_missing_renewaldate"))
    due = raw_renewals.select("coref", F.lit(True).alias("_due"), C.mdy_date_failed("renewaldate").alias("_bad_date"), F.lit(False).alias("_no_type"))
    clients = raw_supplemental.select("coref", F.lit(False).alias("_due"), F.lit(False).alias("_bad_date"), F.col("companytype").isNull().alias("_no_type"))
    both = due.unionByName(clients).groupBy("coref").agg(
        F.count_if("_due").alias("_rows"), F.count_if(~F.col("_due")).alias("_clients"), F.count_if("_bad_date").alias("_bad_date"), F.count_if("_no_type").alias("_no_type"))
    known = F.col("coref").isNotNull()
    counts = both.agg(
        F.count_if(F.col("_rows") > 1).alias("renewal_repeated_corefs"),
        F.count_if((F.col("_rows") > 0) & ~(known & (F.col("_clients") > 0))).alias("renewal_without_supplemental"),
        F.sum("_bad_date").alias("renewal_bad_date"),
        F.sum("_no_type").alias("supplemental_missing_companytype"))
    return _rules(live_counts, live_counts.columns).unionByName(_rules(counts, counts.columns))
