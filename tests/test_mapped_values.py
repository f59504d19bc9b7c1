"""Mappings and small reports over made-up rows, with every expected value written out by hand."""

from decimal import Decimal

import pytest

from subscope.plans import cleaning
from subscope.plans import renewals as reports
from subscope.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS

PRICE = "Price Objections / Low Derived Value"
#: Every known status with its category and whether it leaves the renewal pending, then texts that only resemble one.
STATUSES = [
    ("Not Affordable", PRICE, False),
    ("Not Value for Money", PRICE, False),
    ("Price Increase", PRICE, False),
    ("Insufficient Contract Value", PRICE, False),
    ("Poor Customer Service", "Customer Service Issues", False),
    ("Can't Pass Audit", "Audit Not Passed", False),
    ("Competitor Accreditation", "Loss to Competitor", False),
    ("Do Not Work for Client", "Circumstantial", False),
    ("Outside UK", "Circumstantial", False),
    ("No Longer Trading", "Circumstantial", False),
    ("Supply Only", "Circumstantial", False),
    ("Lost Anchor Client", "Circumstantial", False),
    ("Anchor client close down", "Circumstantial", False),
    ("Need time to consider", "Still in Decision Process", True),
    ("Need time to consider - 30 days", "Still in Decision Process", True),
    ("Need time to consider - 60 days", "Still in Decision Process", True),
    ("Need time to consider - 90 days", "Still in Decision Process", True),
    ("Intention to Proceed", "Still in Decision Process", True),
    ("Contact Made Deciding", "Still in Decision Process", True),
    ("Attempted Contact", "Still in Decision Process", True),
    ("Non Responsive", "Unresponsive", True),
    ("Refused to Discuss", "Unresponsive", False),
    ("Promised to Pay - Fees not Received", "Payment Issues", True),
    ("Unable to Confirm Reason for Cancellation", "Unknown", False),
    ("Existing safecontractor member", "Unknown", True),
    ("outside uk", "Renewed", False),
    ("Non Responsive ", "Renewed", False),
    ("", "Renewed", False),
    (None, "Renewed", False),
]
#: Head counts at both ends of each band.
HEADS = [(None, None), (-1, None), (0, None), (1, "Band A"), (2, "Band B"), (4, "Band B"), (5, "Band C1"), (9, "Band C1"), (10, "Band C2"), (15, "Band C2"),
         (16, "Band D"), (30, "Band D"), (31, "Band E"), (50, "Band E"), (51, "Band F"), (250, "Band F"), (251, "Band G"), (90000, "Band G")]


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def values(report):
    return sorted((tuple(r) for r in report.collect()), key=str)


@pytest.fixture(scope="module")
def renewals(spark):
    names = ("coref", "band", "prospectoutcome", "prospectstatus", "prospectstatus_category", "employees", "price")
    rows = [
        ("C0", "Band E", "Lost", "Not Affordable", PRICE, 31, 1000), ("C1", "Band E", "Lost", "Not Affordable", PRICE, 40, Decimal("234.50")),
        ("C2", "Band E", "Lost", None, "Renewed", 50, 10), ("C3", "Band E", "Won", "Price Increase", PRICE, None, None),
        ("C4", "Band A", "Lost", "Not Affordable", PRICE, 1, 99), ("C5", "Band A", "Won", "Renewed", "Renewed", 1, 99), ("C6", None, "Won", "Renewed", "Renewed", 3, 99),
    ]
    return table(spark, CLEAN_SCHEMAS["renewing_customers"], [dict(zip(names, r)) | {"price": None if r[-1] is None else Decimal(r[-1])} for r in rows])


@pytest.fixture(scope="module")
def live(spark):
    rows = [("C3", "Gold", "Band E"), ("C5", None, "Band A"), ("C6", "Gold", "Band A "), ("C0", "Gold", "Band A"), ("C9", "Silver", None)]
    return table(spark, CLEAN_SCHEMAS["current_live_customers"], [dict(zip(("coref", "package", "band"), r)) for r in rows])


def test_category_of_every_status(spark):
    raw = table(spark, RAW_SCHEMAS["renewing_customers"], [{"prospectstatus": s} for s, _, _ in STATUSES * 2])
    assert values(cleaning.renewal_categorize(raw)) == sorted(STATUSES, key=str)


def test_band_of_every_head_count(spark):
    rows = table(spark, CLEAN_SCHEMAS["renewing_customers"], [{"coref": f"C{i}", "employees": n, "band": "Band Z"} for i, (n, _) in enumerate(HEADS)])
    assert values(cleaning.reband_by_employees(rows)) == sorted(((f"C{i}", n, "Band Z", band) for i, (n, band) in enumerate(HEADS)), key=str)


def test_loss_reasons_in_band(renewals):
    assert values(reports.loss_reasons_in_band(renewals)) == [("Not Affordable", 2, 66.67), (None, 1, 33.33)]
    assert values(reports.loss_reasons_in_band(renewals, "Band A")) == [("Not Affordable", 1, 100.0)]


def test_price_objections_detail(renewals):
    assert values(reports.price_objections_detail(renewals)) == [
        ("Not Affordable", "Band A", 1, "99", 25.0, 1.0, 1.0), ("Not Affordable", "Band E", 2, "1,235", 50.0, 35.5, 35.5), ("Price Increase", "Band E", 1, None, 25.0, None, None)]


def test_live_band_mix(live):
    assert values(reports.live_band_mix(live)) == [("Band A ", 1, 20.0), ("Band A", 2, 40.0), ("Band E", 1, 20.0), (None, 1, 20.0)]


def test_retained_package_mix(renewals, live):
    assert values(reports.retained_package_mix(renewals, live)) == [("Gold", 2, 66.67), (None, 1, 33.33)]
