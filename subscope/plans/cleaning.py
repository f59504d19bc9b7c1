"""Cleaning jobs: raw exports to typed, repaired, deduplicated tables.

Each job is a pure ``DataFrame -> DataFrame`` plan. A value the rules
cannot read (an impossible date, an unreadable list price, an over-long
membership flag) aborts the job rather than being silently dropped. Only a
renewal's own price text may be no number: such a renewal has no price.

Plan shape at scale: the price list (a handful of rows, size-checked) is
broadcast; supplemental rows are counted per customer with a partial
aggregate before the join, so a customer owning a large share of the rows
costs no more than any other; deduplication keeps the first row per key
with a map-side group limit before the shuffle (``operators.ordering``), so
no customer's rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions import columns as C
from subscope.operators.joins import broadcast_if_small, count_per_key, unique_on, update_from
from subscope.operators.ordering import SortKey, asc, desc, keep_first_per_key

LIVE_DATE_COLUMNS = ["accountstagedate", "registrationdate", "renewaldate", "auditstatusdate"]


# ------------------------------------------------------------------ price list

def clean_price_list(raw: DataFrame) -> DataFrame:
    """One typed row per band.

    The band loses surrounding spaces; the price is the text after its first
    ``£`` without thousands commas, as decimal(10,2). Equal rows collapse;
    two prices for one band abort the job.
    """
    typed = raw.select(C.trim_spaces("band").alias("band"),
                       C.money_text_to_decimal("price", "list price").alias("price"))
    return unique_on(typed, "band", "price", "list price")


# -------------------------------------------------------------- supplemental

def clean_supplemental_data(raw: DataFrame) -> DataFrame:
    """Typed supplemental rows, one per client relationship (repeats kept).

    registrationdate becomes a date; ssipmember must be one character once
    trailing spaces are ignored; a NULL (not an empty) companytype becomes
    ``Other``.
    """
    ssip = F.col("ssipmember")
    too_long = F.length(F.rtrim(ssip)) > 1
    checked = (raw.where(C.unless(C.mdy_date_failed("registrationdate"), "unreadable supplemental registrationdate", "registrationdate"))
               .where(C.unless(too_long, "ssipmember longer than one character", ssip)))
    return checked.select(
        "coref",
        C.mdy_date("registrationdate").alias("registrationdate"),
        "ssipmember",
        F.coalesce(F.col("companytype"), F.lit("Other")).alias("companytype"),
        "industrysector",
    )


# ------------------------------------------------------------------------ live

def live_typed(raw: DataFrame) -> DataFrame:
    """Live rows with the four dates typed and the stage spelling repaired.

    Dates are parsed in one projection and checked in the next, so each
    text is parsed once.
    """
    parsed = raw.select("*", *[C.mdy_date(c).alias(f"_{c}") for c in LIVE_DATE_COLUMNS])
    cols: list[Column] = []
    for c in raw.columns:
        if c in LIVE_DATE_COLUMNS:
            cols.append(C.require_date(c, f"_{c}", f"live {c}").alias(c))
        elif c == "accountstage":
            stage = F.col(c)
            for bad, good in rules.ACCOUNT_STAGE_FIXES.items():
                stage = F.when(F.col(c) == F.lit(bad), F.lit(good)).otherwise(stage)
            cols.append(stage.alias(c))
        else:
            cols.append(F.col(c))
    return parsed.select(*cols)


def live_fill_price(live: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows whose band equals a list band exactly (untrimmed) take the list price."""
    return update_from(live, prices, "band", "price", "price", broadcast=True)


def estimated_tenure(registration: Column, as_of: Column) -> Column:
    """1 + completed years from registration to ``as_of``."""
    return C.completed_years(registration, as_of) + 1


def live_impute_tenure(live: DataFrame, latest: Column | None = None) -> DataFrame:
    """NULL tenure from registration to the table's latest stage date.

    Unless given, the latest date is one aggregate over the whole table, run
    once; its value is then used as a literal.
    """
    latest = C.scalar(live.agg(F.max("accountstagedate"))) if latest is None else latest
    return live.withColumn(
        "tenure", F.coalesce(F.col("tenure"), estimated_tenure(F.col("registrationdate"), latest)))


LIVE_USED_IN_ORDER = {"coref", "accountstage", "membershipstatus", "accountstagedate",
                      "auditstatusdate", "renewaldate", "price", "tenure"}


def live_survivor_order(columns: list[str]) -> list[SortKey]:
    """Best live row first: stage, membership, latest date, price, tenure, the columns not used so far, then each date and text."""
    order = [
        asc(C.rank_of("accountstage", rules.ACCOUNT_STAGE_ORDER)),
        asc(C.rank_of("membershipstatus", rules.MEMBERSHIP_ORDER)),
        desc(C.latest_date(["accountstagedate", "auditstatusdate", "renewaldate"])),
        desc("price"),
        desc("tenure"),
    ]
    order += [asc(c) for c in columns if c not in LIVE_USED_IN_ORDER]
    order += [desc(c) for c in ["accountstagedate", "auditstatusdate", "renewaldate"]]
    order += [asc(c) for c in ["accountstage", "membershipstatus"]]
    return order


def live_survivorship(live: DataFrame) -> DataFrame:
    """One row per coref, the best under ``live_survivor_order``."""
    return keep_first_per_key(live, ["coref"], live_survivor_order(live.columns))


def live_impute_renewal_date(live: DataFrame) -> DataFrame:
    """NULL renewal date becomes registration plus tenure years."""
    return live.withColumn("renewaldate", F.coalesce(
        F.col("renewaldate"), C.add_years("registrationdate", "tenure")))


def live_before_dedup(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Typed, repaired, priced and tenure-imputed live rows, repeats kept."""
    return live_impute_tenure(live_fill_price(live_typed(raw), prices))


def live_finish(priced: DataFrame, latest: Column) -> DataFrame:
    """The clean live table from typed and priced rows and the latest stage date."""
    return live_impute_renewal_date(live_survivorship(live_impute_tenure(priced, latest)))


def clean_live_customers(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Live accounts typed, repaired, priced, imputed and deduplicated by coref."""
    return live_impute_renewal_date(live_survivorship(live_before_dedup(raw, prices)))


# -------------------------------------------------------------------- renewals

def extracted_band(product: Column) -> Column:
    """Band named by the product: the text after its first space."""
    return C.text_after(product, " ")


def renewal_band(product: Column, employees: Column) -> Column:
    """Extracted band, spelling repaired and Band C split by head count."""
    band = extracted_band(product)
    for bad, good in rules.BAND_SPELLING_FIXES.items():
        band = F.when(band == F.lit(bad), F.lit(good)).otherwise(band)
    label, low, high = rules.SPLIT_BAND_UPPER
    split = F.when(employees.between(low, high), F.lit(label)).otherwise(F.lit(rules.SPLIT_BAND_LOWER))
    return F.when(band == F.lit(rules.SPLIT_BAND), split).otherwise(band)


def status_category(status: Column) -> Column:
    return C.map_values(status, rules.STATUS_CATEGORIES, rules.DEFAULT_CATEGORY)


def marks_pending(status: Column) -> Column:
    return F.coalesce(status.isin(rules.PENDING_STATUSES), F.lit(False))


def renewals_dated(raw: DataFrame) -> DataFrame:
    """All raw columns (suffixed ``_raw``) and the repaired renewal date."""
    r = raw.select(*[F.col(c).alias(f"{c}_raw") for c in raw.columns], C.repaired_mdy_date("renewaldate", rules.RENEWAL_DATE_FIXES).alias("_date"))
    unread = (F.col("renewaldate_raw") != F.lit("")) & F.col("_date").isNull()
    # Spark moves no later filter below one that isn't deterministic, so rows dropped later are checked too.
    return r.where(C.unless(unread & (F.monotonically_increasing_id() >= 0), "unreadable renewal date", "renewaldate_raw")).withColumnRenamed("_date", "renewaldate")


def renewals_prepared(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw renewal rows repaired, banded and priced; every raw column kept.

    The raw columns (suffixed ``_raw``) are kept for the deduplication
    tie-break. A band without a list price keeps the row's own price, NULL
    where its text (such as ``n/a`` or ``1e3``) isn't a plain number.
    """
    r = renewals_dated(raw).withColumn("band", renewal_band(F.col("product_raw"), F.col("employees_raw")))
    listed = broadcast_if_small(prices.select(F.col("band").alias("_band"),
                                              F.col("price").alias("_list_price")))
    r = r.join(listed, r["band"] == listed["_band"], "left")
    price = F.when(F.col("_band").isNotNull(), F.col("_list_price")).otherwise(C.plain_decimal("price_raw"))
    return r.select(*[c for c in r.columns if c.endswith("_raw")], "renewaldate", "band",
                    price.alias("price"))


RENEWAL_RAW_TIEBREAK = ["dummy_col", "employees", "product", "prospectstatus", "prospectoutcome",
                        "clients", "price", "renewaldate"]


def renewal_latest_order() -> list[SortKey]:
    """Latest renewal date first (NULL counts as latest), then raw columns ascending."""
    return [desc("renewaldate", nulls_first=True)] + [asc(f"{c}_raw") for c in RENEWAL_RAW_TIEBREAK]


def renewal_outcome(status: Column, outcome: Column) -> Column:
    """The recorded outcome, or Pending where the status says so."""
    return F.when(marks_pending(status), F.lit(rules.PENDING_OUTCOME)).otherwise(outcome)


def without_duplicate_entries(prepared: DataFrame) -> DataFrame:
    status = F.col("prospectstatus_raw")
    return prepared.where(~F.coalesce(status == F.lit(rules.DUPLICATE_STATUS), F.lit(False)))


def renewals_latest(prepared: DataFrame) -> DataFrame:
    """One prepared row per coref: the latest, after dropping 'Duplicate Entry' rows."""
    return keep_first_per_key(without_duplicate_entries(prepared), ["coref_raw"], renewal_latest_order())


def renewals_finish(latest: DataFrame, client_counts: DataFrame) -> DataFrame:
    """Count clients, categorise, mark Pending and project the clean columns."""
    counts = client_counts.select(F.col("coref").alias("_c"), F.col("clients").alias("_clients"))
    j = latest.join(counts, latest["coref_raw"] == counts["_c"], "left")
    status = F.col("prospectstatus_raw")
    outcome = renewal_outcome(status, F.col("prospectoutcome_raw"))
    return j.select(
        F.col("coref_raw").alias("coref"),
        "renewaldate",
        F.col("employees_raw").alias("employees"),
        F.col("product_raw").alias("product"),
        status.alias("prospectstatus"),
        outcome.alias("prospectoutcome"),
        F.when(F.col("_c").isNotNull(), F.col("_clients").cast("int"))
        .otherwise(F.col("clients_raw")).alias("clients"),
        "price",
        "band",
        status_category(status).alias("prospectstatus_category"),
    )


def client_counts(supplemental: DataFrame) -> DataFrame:
    """Supplemental rows per coref, repeats counted (each row is one client)."""
    return count_per_key(supplemental.select("coref"), "coref", "clients")


def clean_renewing_customers(raw: DataFrame, prices: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Renewals repaired, banded, priced, deduplicated, counted and categorised."""
    latest = renewals_latest(renewals_prepared(raw, prices))
    return renewals_finish(latest, client_counts(supplemental))


def renewal_categorize(raw: DataFrame) -> DataFrame:
    """Each distinct status with its reason category and whether it means Pending."""
    s = raw.select("prospectstatus").distinct()
    status = F.col("prospectstatus")
    return s.select(status, status_category(status).alias("prospectstatus_category"),
                    marks_pending(status).alias("marks_pending"))


def reband_by_employees(renewals: DataFrame) -> DataFrame:
    """The band a customer's head count implies, beside the band it bought."""
    return renewals.select("coref", "employees", "band",
                           C.bucket("employees", rules.EMPLOYEE_BANDS, None).alias("adjusted_band"))
