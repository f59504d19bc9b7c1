"""Segments of unusually high loss among made-up customers."""

import datetime
from decimal import Decimal as D

from subscope.plans import segments

SCHEMA = "coref string, band string, clients int, renewaldate date, prospectoutcome string, price decimal(10,2)"


def found(spark, rows, records, **limits):
    renewals = spark.createDataFrame([(c, band, n, datetime.date(2020, 5, 1), outcome, D("10.00")) for c, band, n, outcome in rows], SCHEMA)
    supplemental = spark.createDataFrame(records, "coref string, ssipmember string, companytype string, industrysector string")
    fees = spark.createDataFrame([], "coref string, cyclestart date, fee decimal(10,2)")
    return {tuple(r)[:6]: tuple(r)[6:] for r in segments.high_loss_segments(renewals, supplemental, fees, **limits).collect()}


def test_traits_of_records_must_come_together(spark):
    rows = [(f"C{i}", "Band A" if i % 2 else "Band B", 1, "Lost" if i < 4 else "Won") for i in range(12)]
    # The first four are lost: they have a roofing record of a member. Others have both traits, but not in one record.
    records = [(f"C{i}", "Y", "Limited", "Roofing") for i in range(4)] * 3
    records += [(f"C{i}", m, "Limited", s) for i in range(4, 10) for m, s in (("Y", "Painting"), ("N", "Roofing"), ("N", None))]
    got = found(spark, rows, records, min_share=0.3)
    assert got == {
        (None, None, None, "Y", None, None): (10, 4, D("40.00"), 40.0), (None, None, None, None, "Limited", None): (10, 4, D("40.00"), 40.0),
        (None, None, None, None, None, "Roofing"): (10, 4, D("40.00"), 40.0), (None, None, None, "Y", None, "Roofing"): (4, 4, D("40.00"), 100.0)}


def test_a_trait_that_adds_nothing_is_left_out(spark):
    rows = [(f"C{i}", ["Band A", "Band B", None][i % 3], 1 + i % 2, "Lost" if i % 3 == 0 else None) for i in range(60)]
    assert found(spark, rows, []) == {("Band A", None, None, None, None, None): (20, 20, D("200.00"), 100.0)}
    assert found(spark, rows, [], min_share=0.5) == {} and found(spark, rows, [], min_lift=3.1) == {}
    assert found(spark, [], []) == {}
