"""Anonymised renewals and contradicting records, on made-up customers."""

import datetime
import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import functions as F

from subscope.jobs import tables
from subscope.plans import anonymising, reconciling

DAY = datetime.date


def test_codes_are_keyed_digests(spark):
    for secret in "short", "long" * 40:
        got = spark.createDataFrame([("CR1",), ("é",)], "c string").select("c", anonymising.keyed_code(F.col("c"), secret).alias("code")).collect()
        assert all(r["code"] == hmac.new(secret.encode(), r["c"].encode(), hashlib.sha256).hexdigest() for r in got)


def test_traits_are_hidden_until_enough_rows_share_them(spark):
    rows = [(f"A{i}", "Band A", 1, DAY(2020, 5, 1 + i)) for i in range(3)] + [(f"B{i}", "Band B", 1, DAY(2020, 1 + i, 9)) for i in range(3)]
    rows += [("C1", "Band C1", 1, DAY(2020, 5, 1)), ("D1", "Band D", 1, None)]
    renewals = spark.createDataFrame([(*r, "Won", "Renewed") for r in rows],
                                     "coref string, band string, clients int, renewaldate date, prospectoutcome string, prospectstatus_category string")
    records = spark.createDataFrame([("A0", "Y", "x"), ("A0", "X", "x"), ("A0", "X", None), ("A1", "Y", "x"), ("A1", "X", "x"), ("A2", "X", "x")],
                                    "coref string, companytype string, industrysector string")
    got = anonymising.anonymised_renewals(renewals, records, "s", 3).drop("customer_code").collect()
    rest = ("Won", "Renewed")
    # The last two share no band; with it hidden they are still only two, and go.
    assert sorted(map(tuple, got), key=str) == [("Band A", "Single Client", "X", "x", DAY(2020, 5, 1), *rest)] * 3 + [("Band B", "Single Client", None, None, None, *rest)] * 3


def test_published_copy_of_a_whole_table(spark, sf001):
    got, again = (tables.anonymised_renewals(spark, sf001) for _ in range(2))
    clean = tables.CustomerData(spark, sf001).renewals
    assert "coref" not in got.columns and got.select("customer_code").distinct().count() == got.count() > 0.9 * clean.count()
    traits = ["band", "client_tier", "companytype", "industrysector", "renewal_month"]
    assert got.groupBy(*traits).count().agg(F.min("count")).first()[0] >= 10
    assert got.exceptAll(again).count() == 0
    assert not set(r[0] for r in got.select("customer_code").collect()) & set(r[0] for r in tables.anonymised_renewals(spark, sf001, secret="other").select("customer_code").collect())


def test_contradictions(spark):
    live = spark.createDataFrame([
        ("P", "Parent", 3, None, "Published", DAY(2010, 1, 1), " Band A ", Decimal("1.00"), 2), ("S", "Subsidiary", 5, "P", None, None, "Band B", None, None),
        ("Q", "Parent", 0, None, "Vetting", DAY(2011, 1, 1), None, None, None), ("T", "Parent", None, None, "Vetting", None, None, None, None)],
        "coref string, subsidiarytype string, noofsubsidiaries int, holdingcoref string, accountstage string, registrationdate date, band string, price decimal(10,2), tenure int")
    renewals = spark.createDataFrame([("P", "Lost", "Band A"), ("S", "Lost", "Band C1 "), ("Q", "Won", "Band A"), ("X", "Won", None), ("Y", "Lost", None)],
                                     "coref string, prospectoutcome string, band string")
    records = spark.createDataFrame([("P", DAY(2012, 1, 1)), ("P", DAY(2009, 1, 1)), ("Q", DAY(2011, 1, 1)), ("Q", None), ("S", DAY(2011, 1, 1)), ("Z", DAY(2011, 1, 1))],
                                    "coref string, registrationdate date")
    assert sorted(map(tuple, reconciling.contradictions(live, renewals, records).collect()), key=str) == sorted([
        ("P", "lost_but_live", "Published", "Lost"), ("P", "registration", "2010-01-01", "2009-01-01"), ("P", "subsidiaries", "3", "1"),
        ("S", "lost_but_live", None, "Lost"), ("S", "band", "Band B", "Band C1 "), ("X", "won_not_live", None, "Won")], key=str)
