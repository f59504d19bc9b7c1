"""Hand-made rows for the cleaning rules and report arithmetic, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscope.functions import columns as C
from subscope.plans import cleaning, live, renewals
from subscope.schemas import RAW_SCHEMAS


def raw(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def prices(spark):
    rows = [{"band": b, "price": p} for b, p in [
        ("Band A", "A£150"), ("Band B ", "A£225"), ("Band C1", "A£300"), ("Band C2", "A£400"),
        ("Band E", "A£800"), ("Band F", "A£1,100.50")]]
    return cleaning.clean_price_list(raw(spark, "price_list", rows))


def one(df, col):
    return df.select(col).first()[0]


def test_price_list_parsing(spark):
    got = {r.band: r.price for r in prices(spark).collect()}
    assert got["Band B"] == Decimal("225.00")
    assert got["Band F"] == Decimal("1100.50")


def test_price_list_conflict_fails(spark):
    rows = [{"band": "Band A", "price": "£1"}, {"band": "Band A ", "price": "£2"}]
    with pytest.raises(Exception):
        cleaning.clean_price_list(raw(spark, "price_list", rows)).collect()


def test_dates_and_years(spark):
    df = spark.createDataFrame([("3/7/2019",), ("",), (None,), ("06/30/2020",)], "s string")
    got = [r[0] for r in df.select(C.mdy_date("s")).collect()]
    assert got == [dt.date(2019, 3, 7), None, None, dt.date(2020, 6, 30)]
    bad = spark.createDataFrame([("2/30/2020",)], "s string")
    with pytest.raises(Exception):
        bad.select(C.strict_mdy_date("s", "date")).collect()
    pairs = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
                                   (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
                                   (dt.date(2020, 5, 1), dt.date(2019, 6, 1))], "a date, b date")
    assert [r[0] for r in pairs.select(C.completed_years("a", "b")).collect()] == [0, 1, 0]
    leap = spark.createDataFrame([(dt.date(2016, 2, 29), 1)], "d date, n int")
    assert one(leap, C.add_years("d", "n")) == dt.date(2017, 2, 28)


def test_pct_and_money_rounding(spark):
    df = spark.createDataFrame([(201, 20000, Decimal("1234.50")), (1, 0, Decimal("0")), (1, 3, None)],
                               "a long, b long, m decimal(20,2)")
    rows = df.select(C.pct("a", "b"), C.money("m")).collect()
    assert rows[0][0] == 1.01 and rows[0][1] == "1,235"
    assert rows[1][0] is None and rows[1][1] == "0"
    assert rows[2][0] == 33.33 and rows[2][1] is None
    half = spark.createDataFrame([(1, 8)], "a long, b long")  # 12.5 exactly
    assert one(half, C.pct("a", "b")) == 12.5
    assert one(half, C.rounded_ratio("a", "b", places=0, factor=100)) == 13.0


def renewal_rows():
    # Made-up renewal export rows covering the repair and tie rules.
    return [
        {"coref": "CR1", "renewaldate": "5/1/2020", "employees": 12, "product": "Plan Band C",
         "prospectstatus": "Non Responsive", "prospectoutcome": "Lost", "price": "n/a"},
        {"coref": "CR1", "renewaldate": "9/1/2020", "employees": 12, "product": "Plan Band C",
         "prospectstatus": "Renewed", "prospectoutcome": "Won", "price": None},
        {"coref": "CR1", "renewaldate": "", "employees": 4, "product": "Plan Bond B",
         "prospectstatus": "Refused to Discuss", "prospectoutcome": "Lost", "price": "TBC"},
        {"coref": "CR2", "renewaldate": "29/10.2020", "employees": None, "product": "Plan Band C",
         "prospectstatus": None, "prospectoutcome": "Lost", "price": None},
        {"coref": "CR3", "renewaldate": "1/1/2020", "employees": 3, "product": "Bundle",
         "prospectstatus": "Duplicate Entry", "prospectoutcome": "Won", "price": "450.00"},
        {"coref": "CR4", "renewaldate": "2/2/2020", "employees": 300, "product": "Bundle",
         "prospectstatus": "Need time to consider", "prospectoutcome": "Lost", "price": "450.00"},
    ]


def supp_rows():
    # Made-up supplemental rows: three identical client rows for CR1.
    row = {"coref": "CR1", "registrationdate": "6/1/2015", "ssipmember": "Y",
           "companytype": None, "industrysector": "X"}
    return [row, dict(row), dict(row), {**row, "coref": "CR9", "companytype": ""}]


def test_clean_renewals_rules(spark):
    ren = raw(spark, "renewing_customers", renewal_rows())
    supp = raw(spark, "supplemental_data", supp_rows())
    out = {r.coref: r for r in cleaning.clean_renewing_customers(ren, prices(spark), supp).collect()}
    assert set(out) == {"CR1", "CR2", "CR4"}  # CR3 only had a Duplicate Entry row
    cr1 = out["CR1"]  # the NULL renewal date counts as latest
    assert cr1.renewaldate is None and cr1.band == "Band B" and cr1.price == Decimal("225.00")
    assert cr1.prospectstatus_category == "Unresponsive" and cr1.prospectoutcome == "Lost"
    assert cr1.clients == 3
    cr2 = out["CR2"]
    assert cr2.renewaldate == dt.date(2020, 10, 29) and cr2.band == "Band C1"
    assert cr2.prospectstatus_category == "Renewed" and cr2.clients is None
    cr4 = out["CR4"]
    assert cr4.band == "Bundle" and cr4.price == Decimal("450.00") and cr4.prospectoutcome == "Pending"


def test_band_c_split(spark):
    rows = [{"coref": f"CR{e}", "renewaldate": "1/1/2020", "employees": e, "product": "Plan Band C",
             "prospectstatus": "Renewed", "prospectoutcome": "Won"} for e in [4, 10, 11, 15, 24]]
    rows.append({"coref": "CRN", "renewaldate": "1/1/2020", "employees": None, "product": "Plan Band C"})
    ren = raw(spark, "renewing_customers", rows)
    supp = raw(spark, "supplemental_data", [])
    out = {r.coref: r.band for r in cleaning.clean_renewing_customers(ren, prices(spark), supp).collect()}
    assert [out[k] for k in ["CR4", "CR10", "CR11", "CR15", "CR24", "CRN"]] == \
        ["Band C1", "Band C1", "Band C2", "Band C2", "Band C1", "Band C1"]


def test_unlisted_band_keeps_its_own_price_if_a_number(spark):
    texts = {"CR1": "n/a", "CR2": "£240.00", "CR3": "240.5", "CR4": None, "CR5": ""}
    rows = [{"coref": c, "renewaldate": "1/1/2020", "product": None if c == "CR2" else "Solo", "price": p} for c, p in texts.items()]
    ren = raw(spark, "renewing_customers", rows)
    out = cleaning.clean_renewing_customers(ren, prices(spark), raw(spark, "supplemental_data", [])).collect()
    assert {r.coref: r.price for r in out} == {"CR1": None, "CR2": None, "CR3": Decimal("240.50"), "CR4": None, "CR5": None}


def test_supplemental_rules(spark):
    out = cleaning.clean_supplemental_data(raw(spark, "supplemental_data", supp_rows())).collect()
    assert len(out) == 4
    assert [r.companytype for r in out] == ["Other", "Other", "Other", ""]
    bad = raw(spark, "supplemental_data", [{"coref": "CR1", "ssipmember": "Yes"}])
    with pytest.raises(Exception):
        cleaning.clean_supplemental_data(bad).collect()
    padded = raw(spark, "supplemental_data", [{"coref": "CR1", "ssipmember": "Y  "}])
    assert cleaning.clean_supplemental_data(padded).first().ssipmember == "Y  "


def live_row(**kw):
    base = {"coref": "CR1", "subsidiarytype": "Independent", "noofsubsidiaries": 0, "holdingcoref": None,
            "noofanchorings": 1, "accountstage": "Published", "accountstagedate": "1/1/2020",
            "membershipstatus": "Accredited", "registrationdate": "1/1/2015", "renewaldate": "1/1/2021",
            "auditstatus": "ok", "auditstatusdate": "1/1/2020", "package": "Assisted", "band": "Band A",
            "tenure": 3, "price": None}
    base.update(kw)
    return base


def test_live_survivorship_and_imputation(spark):
    rows = [
        live_row(coref="CR1", accountstage="Published", accountstagedate="1/1/2019"),
        live_row(coref="CR1", accountstage="Suspended", accountstagedate="5/31/2020"),
        live_row(coref="CR2", band="Band X", price=Decimal("99")),
        live_row(coref="CR2", band="Band X", price=None),
        live_row(coref="CR3", tenure=None, registrationdate="6/1/2015", renewaldate=""),
        live_row(coref="CR4", tenure=1, registrationdate="2/29/2016", renewaldate="", accountstage="vetting"),
    ]
    out = {r.coref: r for r in cleaning.clean_live_customers(
        raw(spark, "current_live_customers", rows), prices(spark)).collect()}
    assert out["CR1"].accountstage == "Published"
    assert out["CR2"].price == Decimal("99.00")
    assert out["CR3"].tenure == 5  # 1 + whole years to 2020-05-31
    assert out["CR3"].renewaldate == dt.date(2020, 6, 1)
    assert out["CR4"].renewaldate == dt.date(2017, 2, 28) and out["CR4"].accountstage == "Vetting"
    assert out["CR1"].price == Decimal("150.00")


def clean_renewals_df(spark, rows):
    cols = ["coref", "renewaldate", "employees", "product", "prospectstatus", "prospectoutcome",
            "clients", "price", "band", "prospectstatus_category"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, "coref string, renewaldate date, employees int, product string, "
                                 "prospectstatus string, prospectoutcome string, clients int, "
                                 "price decimal(10,2), band string, prospectstatus_category string")


def test_reason_share_can_pass_100(spark):
    rows = [{"coref": f"C{i}", "prospectoutcome": o, "prospectstatus_category": "Unresponsive"}
            for i, o in enumerate(["Lost", "Pending", "Pending"])]
    out = renewals.reason_category_share(clean_renewals_df(spark, rows)).first()
    assert out.total == 3 and out.pct_of_total == 300.0


def test_value_loss_band_without_nvfm(spark):
    rows = [{"coref": "C1", "prospectoutcome": "Lost", "band": "Band A", "prospectstatus": "Outside UK",
             "price": Decimal("150")}]
    out = renewals.value_loss_by_band(clean_renewals_df(spark, rows)).first()
    assert out.total_not_value_for_money == 0 and out.pct_total_in_band == 0.0
    assert out.rev_lost is None and out.pct_total_band_rev_lost is None


def test_periods_and_tiers(spark):
    dates = [dt.date(2020, 3, 22), dt.date(2020, 3, 23), dt.date(2020, 6, 30), dt.date(2020, 7, 1),
             dt.date(2020, 10, 31), dt.date(2020, 11, 1), None]
    rows = [{"coref": f"C{i}", "renewaldate": d} for i, d in enumerate(dates)]
    got = {r.period: r.total for r in renewals.outcomes_by_period(clean_renewals_df(spark, rows)).collect()}
    assert got == {"Pre-COVID (Jan-Mar)": 1, "Lockdown 1 (Mar-Jun)": 2, "Summer/Autumn (Jul-Oct)": 2,
                   "Lockdown 2 (Nov-Dec)": 2}
    tiers = [{"coref": f"C{i}", "clients": c} for i, c in enumerate([1, 2, 4, 5, 0, None])]
    got = {r.client_tier: r for r in renewals.outcomes_by_client_tier(clean_renewals_df(spark, tiers)).collect()}
    assert set(got) == {"Single Client", "Few Clients", "Many Clients"}


def test_percentiles_interpolate(spark):
    rows = [{"coref": f"C{i}", "band": "Band A", "clients": c} for i, c in enumerate([0, 1, 2, 3, None])]
    out = renewals.clients_by_band(clean_renewals_df(spark, rows)).first()
    assert out.median_clients == 1.5 and out.p75_clients == 2.25 and out.avg_clients == 1.5
    empty = [{"coref": "C1", "band": "Band B", "clients": None}]
    out = renewals.clients_by_band(clean_renewals_df(spark, empty)).first()
    assert out.avg_clients is None and out.median_clients is None


def live_clean_df(spark, rows):
    cols = ["coref", "subsidiarytype", "holdingcoref", "noofsubsidiaries", "noofanchorings", "tenure", "price",
            "band", "package"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, "coref string, subsidiarytype string, holdingcoref string, "
                                 "noofsubsidiaries int, noofanchorings int, tenure int, price decimal(10,2), "
                                 "band string, package string")


def test_parent_group_revenue(spark):
    rows = [{"coref": "P1", "subsidiarytype": "Parent", "price": Decimal("300"), "noofsubsidiaries": 2},
            {"coref": "P2", "subsidiarytype": "Parent", "price": Decimal("400"), "noofsubsidiaries": None}]
    assert live.parent_group_revenue(live_clean_df(spark, rows)).first().revenue == Decimal("500.00")


def test_lifetime_value_rollup(spark):
    rows = [
        {"coref": "P", "subsidiarytype": "Parent", "price": Decimal("300"), "tenure": 4},
        {"coref": "S1", "subsidiarytype": "Subsidiary", "holdingcoref": "P", "price": Decimal("100"), "tenure": 2},
        {"coref": "S2", "subsidiarytype": "Subsidiary", "holdingcoref": "P", "price": Decimal("100"), "tenure": None},
        {"coref": "Q", "subsidiarytype": "Parent", "price": None, "tenure": 3},
        {"coref": "S3", "subsidiarytype": "Subsidiary", "holdingcoref": "Q", "price": Decimal("100"), "tenure": 2},
        {"coref": "S4", "subsidiarytype": "Subsidiary", "holdingcoref": "", "price": Decimal("100"), "tenure": 2},
    ]
    out = live.customer_lifetime_value(live_clean_df(spark, rows)).collect()
    by = {r.coref: r for r in out}
    assert by["P"].total_customer_lifetime_value == Decimal("1400.00")
    assert by["P"].number_of_subsidiaries == 2 and by["P"].subsidiary_contribution_to_clv == Decimal("200.00")
    assert by["P"].pct_clv_from_subsidiaries == 14.29
    assert by["Q"].total_customer_lifetime_value is None and by["Q"].pct_clv_from_subsidiaries == 0.0
    assert by["Q"].subsidiary_contribution_to_clv == Decimal("200.00")
    assert out[0].coref == "Q"  # NULL total sorts first
    assert by["S1"].number_of_subsidiaries == 0


def test_tenure_groups_sizes(spark):
    rows = [{"coref": f"C{i:02d}", "tenure": (None if i == 7 else i % 5), "noofanchorings": i}
            for i in range(23)]
    df = live_clean_df(spark, rows)
    out = live.tenure_deciles(df).collect()
    assert [r.tenure_pctile_group for r in out] == list(range(1, 11))
    from pyspark.sql import Window
    sizes = (df.withColumn("g", F.ntile(10).over(Window.orderBy(F.col("tenure").desc_nulls_first(), "coref")))
             .groupBy("g").count().orderBy("g").collect())
    assert [r["count"] for r in sizes] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert out[0].avg_tenure == 4.0  # the NULL tenure is in group 1 but not averaged


def test_subsidiary_link_audit(spark):
    rows = [
        {"coref": "P", "subsidiarytype": "Parent"},
        {"coref": "S1", "subsidiarytype": "Subsidiary", "holdingcoref": "P"},
        {"coref": "S2", "subsidiarytype": "Subsidiary", "holdingcoref": "S1"},   # two links deep
        {"coref": "S3", "subsidiarytype": "Subsidiary", "holdingcoref": None},
        {"coref": "S4", "subsidiarytype": "Subsidiary", "holdingcoref": ""},
        {"coref": "S5", "subsidiarytype": "Subsidiary", "holdingcoref": "GONE"},
        {"coref": "S6", "subsidiarytype": "Subsidiary", "holdingcoref": "S6"},   # points at itself
        {"coref": "S7", "subsidiarytype": "Subsidiary", "holdingcoref": "S5"},   # sound itself, broken above
    ]
    df = live_clean_df(spark, rows)
    got = {r.rule: r.violations for r in live.subsidiary_link_audit(df, live.ultimate_parent_groups(df)).collect()}
    assert got == {"missing_link": 1, "empty_link": 1, "dangling_link": 1, "circular_link": 1,
                   "indirect_link": 1}


def test_holding_group_value(spark):
    rows = [
        {"coref": "P", "price": Decimal("100"), "tenure": 3},
        {"coref": "A", "holdingcoref": "P", "price": Decimal("50"), "tenure": 2},
        {"coref": "B", "holdingcoref": "A", "price": None, "tenure": 4},             # no price
        {"coref": "C", "holdingcoref": "GONE", "price": Decimal("10"), "tenure": 1},  # broken link
        {"coref": "Y", "holdingcoref": "X", "price": Decimal("20"), "tenure": None},  # X and Y form a cycle
        {"coref": "X", "holdingcoref": "Y", "price": None, "tenure": 1},
        {"coref": "Z", "holdingcoref": "Y", "price": None, "tenure": None},
    ]
    df = live_clean_df(spark, rows)
    got = sorted(tuple(r) for r in live.holding_group_value(df, live.ultimate_parent_groups(df)).collect())
    assert got == [("C", 1, Decimal("10.00"), 0, 0), ("P", 3, Decimal("400.00"), 1, 2), ("X", 3, None, 3, None)]


def test_superseded_rows_are_numbered_over_all_dates(spark):
    from subscope.plans import audits
    from subscope.schemas import RAW_SCHEMAS
    prices = spark.createDataFrame([("Band A", Decimal("100.00"))], "band string, price decimal(10,2)")
    dates = [("C1", "1/15/2020"), ("C1", "1/15/2020"), ("C1", ""), ("C1", "1/15/2019"), ("C2", "1/15/2020")]
    raw = spark.createDataFrame([tuple({"coref": c, "renewaldate": d, "product": "Gold Band A"}.get(f.name) for f in
                                       RAW_SCHEMAS["renewing_customers"].fields) for c, d in dates], RAW_SCHEMAS["renewing_customers"])
    got = sorted((r.row_num, r.coref, str(r.renewaldate)) for r in audits.audit_superseded_rows(raw, prices).collect())
    assert got == [(2, "C1", "2020-01-15"), (3, "C1", "2020-01-15"), (4, "C1", "2019-01-15")]


def test_unreadable_text_fails_even_where_nothing_uses_it(spark):
    """Made-up rows whose bad text no later step needs: a dropped row, an unread column."""
    from subscope.plans import cleaning
    from subscope.schemas import RAW_SCHEMAS

    prices = spark.createDataFrame([("Band A", 100)], "band string, price int").selectExpr("band", "cast(price as decimal(10,2)) as price")

    def renewal(**values):
        row = {"coref": "CR1", "product": "Scheme Band A", "prospectstatus": "Duplicate Entry"} | values
        return spark.createDataFrame([tuple(row.get(c) for c in RAW_SCHEMAS["renewing_customers"].names)], RAW_SCHEMAS["renewing_customers"])

    supplemental = spark.createDataFrame([(None, "CR1", "30/30/2020", "Y", "Other", "x")], RAW_SCHEMAS["supplemental_data"])
    member = spark.createDataFrame([(None, "CR1", "", "Yes", "Other", "x")], RAW_SCHEMAS["supplemental_data"])
    for plan in (cleaning.clean_renewing_customers(renewal(renewaldate="30/30/2020"), prices, member),
                 cleaning.clean_supplemental_data(supplemental).select("coref"), cleaning.clean_supplemental_data(member).select("coref")):
        with pytest.raises(Exception, match="unreadable|longer"):
            plan.collect()
