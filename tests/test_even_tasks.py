"""Rows that share a value, or have none, are dealt over many tasks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.operators.graph import resolve_roots
from subscope.plans import anonymising
from subscope.plans.model import dealt_evenly, with_loss_rates


@pytest.fixture()
def shuffled(spark):
    """Joins move the rows of both sides, as they do for large tables, and partitions stay as they are dealt."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_part(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_nodes_without_a_link_are_spread(shuffled):
    nodes = shuffled.range(4000).select(F.col("id").cast("string").alias("coref"), F.when(F.col("id") == 1, "0").alias("holdingcoref"))
    roots = resolve_roots(nodes)
    assert largest_part(roots) < 2000
    assert roots.where("depth = 0 and root_coref = coref").count() == 3999


def test_customers_of_one_band_are_spread(shuffled):
    customers = shuffled.range(4000).selectExpr("cast(id as string) as coref", "'Band A' as band", "'Other' as companytype",
                                                "cast(id % 4 = 0 as double) as label", "false as held_out")
    rated = with_loss_rates(customers)
    assert largest_part(rated) < 2000
    assert rated.where("abs(band_rate - 0.25) < 1e-9 and abs(companytype_rate - 0.25) < 1e-9").count() == 4000


def test_many_customers_are_dealt_in_more_parts(shuffled):
    customers = shuffled.range(4000).selectExpr("cast(id as string) as coref").coalesce(1)
    assert largest_part(dealt_evenly(customers, 500)) < 1000
    assert dealt_evenly(customers, 500).distinct().count() == 4000


def test_counted_traits_of_many_customers_are_dealt_in_more_parts(shuffled, monkeypatch):
    monkeypatch.setattr(anonymising, "ROWS_PER_TASK", 500)
    records = shuffled.range(16000).selectExpr("cast(id as string) as coref", "'Other' as companytype", "'Rail' as industrysector")
    common = anonymising._commonest(records, ["companytype", "industrysector"])
    assert largest_part(common) < 1000
    assert common.where("companytype = 'Other' and industrysector = 'Rail'").count() == 16000
