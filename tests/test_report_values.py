"""Renewal reports over six made-up renewals, with their results worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from subscope.plans import renewals as reports
from subscope.schemas import CLEAN_SCHEMAS

PRICE, CIRCUMSTANTIAL, SILENT = "Price Objections / Low Derived Value", "Circumstantial", "Unresponsive"
ROWS = [
    # band, outcome, status, category, price
    ("Band A", "Won", "Renewed", "Other", 100),
    ("Band A", "Lost", "Not Value for Money", PRICE, 200),
    ("Band A", "Lost", "Ceased Trading", CIRCUMSTANTIAL, 300),
    ("Band B", "Lost", "Non Responsive", SILENT, 400),
    ("Band B", "Pending", "Call Back", SILENT, 500),
    ("Band B", "Lost", "Competitor Accreditation", "Competitor", None),
]
EXPECTED = {
    "outcome_summary": [(1, 4, 1, 16.67, 66.67, 16.67)],
    "pending_status_share": [("Call Back", 1, 100.0)],
    "pending_by_category": [(SILENT, 1)],
    "pending_by_status": [("Call Back", 1)],
    "lost_by_category": [(CIRCUMSTANTIAL, 1), ("Competitor", 1), (PRICE, 1), (SILENT, 1)],
    "lost_status_values": [("Ceased Trading",), ("Competitor Accreditation",), ("Non Responsive",), ("Not Value for Money",)],
    "lost_by_status": [("Ceased Trading", 1), ("Competitor Accreditation", 1), ("Non Responsive", 1), ("Not Value for Money", 1)],
    "renewal_band_mix": [("Band A", 3, 50.0), ("Band B", 3, 50.0)],
    "outcomes_by_band": [("Band A", 3, 1, 2, 0, 33.33, 66.67, 0.0), ("Band B", 3, 0, 2, 1, 0.0, 66.67, 33.33)],
    "value_loss_total": [(1, 200, 900, 22.22, 4, 25.0)],
    "value_loss_share_by_band": [("Band A", 1, 2, 200, 500, 40.0, 50.0), ("Band B", 0, 2, None, 400, None, 0.0)],
    "circumstantial_by_band": [("Band A", 1, 2, 300, 500, 60.0, 50.0), ("Band B", 0, 2, None, 400, None, 0.0)],
    "circumstantial_revenue": [(300,)],
    "circumstantial_by_status": [("Ceased Trading", 1, 100.0, 300, 100.0)],
    "other_loss_revenue": [("Competitor Accreditation", None), ("Non Responsive", 400)],
    "residual_loss_by_status": [("Competitor Accreditation", None, 1)],
    "unresponsive_by_band": [("Band A", 3, 0, 0.0, None), ("Band B", 3, 2, 66.67, 900)],
    "revenue_at_risk": [(900,)],
    "arr_by_outcome": [("Lost", "900"), ("Pending", "500"), ("Won", "100")],
    "outcomes_by_month": [(6, 6, 1, 1, 16.67)],
    "revenue_lost_by_band": [("Band A", 2, 33.33, 50.0, "500", 55.56), ("Band B", 2, 33.33, 50.0, "400", 44.44)],
    "reason_category_share": [(CIRCUMSTANTIAL, 1, 25.0), ("Competitor", 1, 25.0), ("Other", 1, 25.0), (PRICE, 1, 25.0), (SILENT, 2, 50.0)],
    "price_objections_by_band": [("Band A", 1, 100.0, "200")],
}

#: Made-up client records; the first is there twice, the last customer has two, and the fifth renewal none.
CLIENTS = [
    # coref, registered, scheme member, company type, sector
    ("C0", date(2018, 5, 1), "Y", "Limited", "Roofing"),
    ("C0", date(2018, 5, 1), "Y", "Limited", "Roofing"),
    ("C1", date(2018, 7, 1), "N", "Limited", "Roofing"),
    ("C2", date(2019, 6, 1), "N", "Sole Trader", "Painting"),
    ("C3", date(2019, 6, 2), "Y", "Sole Trader", "Painting"),
    ("C5", date(2020, 1, 1), "N", "Limited", "Roofing"),
    ("C5", date(2018, 1, 1), "N", "Limited", "Painting"),
]
WITH_CLIENTS = {
    "ssip_outcome_share": [("N", "Lost", 4, 100.0), ("Y", "Lost", 1, 50.0), ("Y", "Won", 1, 50.0)],
    "ssip_renewal_rate": [("N", 4, 0.0), ("Y", 2, 50.0)],
    "company_band_outcomes": [("Limited", "Band A", "Lost", 1, 25.0, 4), ("Limited", "Band A", "Won", 1, 25.0, 4), ("Limited", "Band B", "Lost", 2, 50.0, 4),
                              ("Sole Trader", "Band A", "Lost", 1, 50.0, 2), ("Sole Trader", "Band B", "Lost", 1, 50.0, 2)],
    "tenure_by_outcome": [("Lost", "Limited", 3, 1.0, 1.0), ("Lost", "Sole Trader", 2, 0.5, 0.5), ("Won", "Limited", 1, 2.0, 2.0)],
    "lost_revenue_by_sector": [("Painting", 3, 700, 77.78), ("Roofing", 2, 200, 22.22)],
    "renewal_outcomes_by_cohort": [(2018, 1, 2, 0, 33.33, 66.67, 0.0), (2019, 0, 2, 0, 0.0, 100.0, 0.0), (None, 0, 0, 1, 0.0, 0.0, 100.0)],
}
OVER_ENRICHED = {
    "company_types_in_band": [("Limited", 2), ("Sole Trader", 1)],
    "competitor_by_band": [("Band B", 2)],
    "competitor_by_ssip": [("N", 2, 100.0)],
    "competitor_by_company_type": [("Limited", 2, 100.0)],
    "competitor_by_sector": [("Painting", 1, 50.0), ("Roofing", 1, 50.0)],
    "loss_by_company_type": [("Limited", 4, 3, 75.0, 60.0), ("Sole Trader", 2, 2, 100.0, 40.0)],
    "loss_by_sector_band": [("Painting", "Band A", 1, 1, 100.0), ("Painting", "Band B", 2, 2, 100.0), ("Roofing", "Band A", 2, 1, 50.0), ("Roofing", "Band B", 1, 1, 100.0)],
}


@pytest.fixture(scope="module")
def renewals(spark):
    schema = CLEAN_SCHEMAS["renewing_customers"]
    rows = [dict(coref=f"C{i}", renewaldate=date(2020, 6, 1), band=band, prospectoutcome=outcome, prospectstatus=status, prospectstatus_category=category,
                 price=None if price is None else Decimal(price)) for i, (band, outcome, status, category, price) in enumerate(ROWS)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def clients(spark):
    return spark.createDataFrame(CLIENTS, CLEAN_SCHEMAS["supplemental_data"])


def check(report, expected):
    got = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in report.collect()]
    assert sorted(got, key=str) == expected


@pytest.mark.parametrize("name", EXPECTED)
def test_report(renewals, name):
    check(getattr(reports, name)(renewals), EXPECTED[name])


@pytest.mark.parametrize("name", WITH_CLIENTS)
def test_report_with_client_records(renewals, clients, name):
    check(getattr(reports, name)(renewals, clients), WITH_CLIENTS[name])


@pytest.mark.parametrize("name", OVER_ENRICHED)
def test_report_over_enriched_renewals(renewals, clients, name):
    check(getattr(reports, name)(reports.enriched_renewals(renewals, clients)), OVER_ENRICHED[name])
