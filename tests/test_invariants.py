"""Invariants that hold whatever the data: unique keys, kept row counts, sums, partitioning."""

import pytest
from pyspark.sql import functions as F

from subscope.plans import cleaning, live, renewals
from subscope.plans.inputs import CustomerData

from .compare import normalised


@pytest.fixture(scope="module")
def data(spark, sf001):
    return CustomerData(spark, sf001)


def test_clean_tables_have_one_row_per_customer(data):
    for df, raw in ((data.live, data.raw_live), (data.renewals, None)):
        assert df.count() == df.select("coref").distinct().count()
        if raw is not None:
            assert df.count() == raw.select("coref").distinct().count()


def test_keyed_updates_keep_row_counts(data):
    typed = cleaning.live_typed(data.raw_live)
    assert cleaning.live_fill_price(typed, data.prices).count() == data.raw_live.count()
    prepared = cleaning.renewals_prepared(data.raw_renewals, data.prices)
    assert prepared.count() == data.raw_renewals.count()
    assert data.supplemental.count() == data.raw_supplemental.count()


def test_outcome_counts_add_up(data):
    for r in renewals.outcomes_by_band(data.renewals).collect():
        assert r.renewed_clients + r.lost_clients + r.pending_clients <= r.clients_in_band
    total = renewals.outcomes_by_band(data.renewals).agg(F.sum("clients_in_band")).first()[0]
    assert total == data.renewals.count()
    mix = renewals.renewal_band_mix(data.renewals).agg(F.sum("total")).first()[0]
    assert mix == data.renewals.count()


def test_tenure_groups_differ_by_at_most_one(spark, data):
    from pyspark.sql import Window
    sizes = [r["count"] for r in data.live.withColumn(
        "g", F.ntile(10).over(Window.orderBy(F.col("tenure").desc_nulls_first(), "coref")))
        .groupBy("g").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    assert live.tenure_deciles(data.live).count() == 10


def test_results_do_not_depend_on_partitioning(data):
    for parts in (1, 7):
        shuffled = data.renewals.repartition(parts)
        for report in (renewals.outcomes_by_band, renewals.clients_by_band, renewals.revenue_lost_by_band):
            assert normalised(report(shuffled).collect()) == normalised(report(data.renewals).collect())
    relive = data.live.repartition(5)
    assert normalised(live.tenure_deciles(relive).collect()) == normalised(live.tenure_deciles(data.live).collect())
