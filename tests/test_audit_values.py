"""Audits over a few made-up export rows, with their results worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from subscope.plans import audits
from subscope.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS

PRICES = [{"band": " Band A ", "price": "100"}, {"band": "Band B", "price": "200"}]
RENEWALS = [
    {"coref": "R1", "renewaldate": "1/15/2020", "employees": 4, "product": "Gold Band A", "prospectstatus": "Renewed"},
    {"coref": "R1", "renewaldate": "1/15/2020", "employees": 4, "product": "Gold Band A", "prospectstatus": "Renewed"},
    {"coref": "R1", "renewaldate": "1/15/2020", "employees": 4, "product": "Gold Band A", "prospectstatus": "Renewed"},
    {"coref": "R2", "renewaldate": "29/10.2020", "employees": 6, "product": "Gold Band C", "prospectstatus": None},
    {"coref": "R3", "renewaldate": "", "employees": 15, "product": "Gold Band C"},
    {"coref": "R4", "renewaldate": None, "employees": None, "product": "Bundle"},
]
CLIENTS = [
    {"coref": "R1", "registrationdate": "2/30/2019", "ssipmember": "Y", "companytype": None, "industrysector": "Roofing"},
    {"coref": "R1", "registrationdate": "3/1/2019", "ssipmember": "Y", "companytype": "Limited", "industrysector": "Roofing"},
    {"coref": "R3", "registrationdate": "3/1/2019", "ssipmember": "N", "companytype": "Limited", "industrysector": "Painting"},
]
LIVE = [
    {"coref": "L1", "band": "Band B", "price": Decimal("150.00"), "tenure": 3, "registrationdate": "6/2/2018", "accountstage": "Active", "accountstagedate": "6/1/2020",
     "renewaldate": "1/1/2021", "auditstatusdate": "5/1/2020"},
    {"coref": "L1", "band": "Band Z", "price": None, "tenure": None, "registrationdate": "6/2/2018", "accountstage": "Suspended", "accountstagedate": "1/1/2020",
     "renewaldate": "", "auditstatusdate": None},
    {"coref": "L2", "band": "Band B", "price": None, "tenure": 9, "registrationdate": "6/1/2010", "accountstage": "Active", "accountstagedate": "", "renewaldate": None},
]


@pytest.fixture(scope="module")
def raw(spark):
    tables = {"price_list": PRICES, "renewing_customers": RENEWALS, "supplemental_data": CLIENTS, "current_live_customers": LIVE}
    return [spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS[t].names) for r in rows], RAW_SCHEMAS[t]) for t, rows in tables.items()]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bands_and_prices(spark, raw):
    prices, renewals, _, live = raw
    assert rows(audits.audit_band_values(prices, renewals)) == [
        ("price_list", "Band A"), ("price_list", "Band B"), ("renewing_customers", "Band A"), ("renewing_customers", "Band C"), ("renewing_customers", "Bundle")]
    listed = spark.createDataFrame([("Band A", Decimal("100.00")), ("Band B", Decimal("200.00"))], CLEAN_SCHEMAS["price_list"])
    assert rows(audits.audit_price_match(live, listed)) == [("L1", "Band B", Decimal("150.00"), Decimal("200.00")), ("L2", "Band B", None, Decimal("200.00"))]
    assert rows(audits.audit_band_headcount(renewals)) == [(6, 15, 9)]
    assert rows(audits.audit_band_extraction(renewals))[-2:] == [("R3", "Gold Band C", "Band C"), ("R4", "Bundle", "Bundle")]


def test_repeats(raw):
    _, renewals, _, live = raw
    assert rows(audits.audit_repeated_rows(live, renewals)) == [("renewing_customers", "R1", 2), ("renewing_customers", "R1", 3)]
    assert rows(audits.audit_duplicate_keys(live, renewals)) == [("current_live_customers", "L1", 2), ("renewing_customers", "R1", 3)]
    assert rows(audits.audit_duplicate_key_rows(live, renewals)) == [
        ("current_live_customers", "L1", None, "Suspended"), ("current_live_customers", "L1", date(2020, 5, 1), "Active"),
        *[("renewing_customers", "R1", date(2020, 1, 15), "Renewed")] * 3]
    assert rows(audits.audit_key_uniqueness(live)) == [(3, 2)]


def test_dates_and_tenures(raw):
    _, renewals, clients, live = raw
    found = {(r["column_name"], r["raw_value"]): (r["parsed_value"], r["failed"]) for r in audits.audit_date_parse(renewals, clients, live).collect() if r["source"] != "current_live_customers"}
    assert found == {
        ("renewaldate", "1/15/2020"): (date(2020, 1, 15), False), ("renewaldate", "29/10.2020"): (None, True), ("renewaldate", ""): (None, False), ("renewaldate", None): (None, False),
        ("registrationdate", "2/30/2019"): (None, True), ("registrationdate", "3/1/2019"): (date(2019, 3, 1), False)}
    # Against 1 June 2020, the latest stage date: one full year and nearly two, ten full years.
    assert rows(audits.audit_tenure_estimate(live)) == [("L1", 3, 2), ("L2", 9, 11)]


def test_customers(raw):
    _, renewals, clients, _ = raw
    assert rows(audits.audit_orphans(renewals, clients)) == [("R2",), ("R4",)]
    assert [r[1] for r in rows(audits.audit_customer_lookup(clients))] == ["2/30/2019", "3/1/2019"]
    assert rows(audits.audit_customer_lookup(clients, "R3")) == [("R3", "3/1/2019", "N", "Limited", "Painting")]


def test_defect_counts(raw):
    assert dict(rows(audits.data_quality_report(*raw))) == {
        "live_repeated_corefs": 1, "live_unlisted_band": 1, "live_missing_tenure": 1, "live_missing_renewaldate": 2,
        "renewal_repeated_corefs": 1, "renewal_without_supplemental": 2, "renewal_bad_date": 1, "supplemental_missing_companytype": 1}
    assert set(dict(rows(audits.data_quality_report(*[x.limit(0) for x in raw]))).values()) == {0}


def test_leftovers_in_clean_tables(raw):
    _, renewals, clients, live = raw
    assert dict(rows(audits.audit_postconditions(renewals, live, clients))) == {
        "renewal_repeated_corefs": 1, "live_repeated_corefs": 1, "supplemental_null_companytype": 1}
