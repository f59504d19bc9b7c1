"""Exports that change between two runs: new files are added to what is kept, wrong ones are refused."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscope.functions.columns import plain_decimal
from subscope.jobs import tables
from subscope.jobs.progress import Progress
from subscope.schemas import RAW_SCHEMAS
from subscope.sources.tables import SchemaMismatch, as_declared, load_staging_csv, read_raw


def renewals(spark, *rows):
    """Made-up raw renewal rows: coref, date, status, outcome."""
    filled = [dict(zip(("coref", "renewaldate", "prospectstatus", "prospectoutcome"), r)) | {"product": "Scheme Band A"} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS["renewing_customers"].names) for r in filled], RAW_SCHEMAS["renewing_customers"]).coalesce(1)


@pytest.fixture()
def exports(spark, tmp_path):
    folder = str(tmp_path / "exports")
    for name, rows in ("price_list", [(None, "Band A", "£100.00")]), ("supplemental_data", []):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.conf.set("subscope.warehouse.dir", str(tmp_path / "warehouse"))
    yield folder
    spark.conf.unset("subscope.warehouse.dir")


def add(df, folder):
    df.write.mode("append").parquet(f"{folder}/renewing_customers.parquet")


def test_alerts_follow_the_stream(spark, exports):
    pending = "Need time to consider - 60 days"
    add(renewals(spark, ("A", "1/1/2020", pending, None), ("B", "1/1/2020", "Attempted Contact", "Lost"), ("C", "", "Attempted Contact", None), ("D", "3/2/2020", "Renewed", "Won")), exports)
    overdue = lambda: sorted((r["coref"], str(r["follow_up_date"]), r["days_overdue"]) for r in tables.stream_overdue_renewals(spark, exports).collect())
    assert overdue() == [("A", "2020-03-01", 1), ("B", "2020-01-31", 31)]
    # B is settled, and a later date makes A overdue for longer.
    add(renewals(spark, ("B", "1/2/2020", "Renewed", "Won"), ("E", "3/12/2020", "Duplicate Entry", None), ("F", "3/4/2020", "Non Responsive", None)), exports)
    assert overdue() == [("A", "2020-03-01", 3)] == overdue()


def test_merge_reads_new_files_only(spark, exports):
    add(renewals(spark, ("A", "1/1/2020", "Renewed", "Won")), exports)
    assert {r["coref"] for r in tables.merge_renewal_export(spark, exports).collect()} == {"A"}
    add(renewals(spark, ("A", "2/1/2020", "Price Increase", "Lost"), ("B", "1/1/2020", "Renewed", "Won")), exports)
    raw, prices = (read_raw(spark, exports, t) for t in ("renewing_customers", "price_list"))
    progress = Progress(spark, "merge", exports, raw, prices)
    assert progress.unread(raw).count() == 2
    first = progress.folder
    assert {(r["coref"], r["prospectoutcome"]) for r in tables.merge_renewal_export(spark, exports).collect()} == {("A", "Lost"), ("B", "Won")}
    assert Progress(spark, "merge", exports, raw, prices).folder == first
    # With other prices, the kept rows are worth nothing.
    spark.createDataFrame([(None, "Band B", "£5.00")], RAW_SCHEMAS["price_list"]).write.mode("append").parquet(f"{exports}/price_list.parquet")
    changed = Progress(spark, "merge", exports, raw, read_raw(spark, exports, "price_list"))
    assert changed.folder != first and changed.unread(raw).count() == 3


def test_names_must_match_exactly(spark, tmp_path):
    upper = spark.createDataFrame([(None, "Band A", "£1")], "dummy string, BAND string, price string")
    upper.write.parquet(str(tmp_path / "price_list.parquet"))
    upper.write.option("header", True).csv(str(tmp_path / "upper"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, str(tmp_path), "price_list")
    with pytest.raises(SchemaMismatch):
        load_staging_csv(spark, str(tmp_path / "upper"), "price_list")


def test_plain_numbers(spark):
    texts = ["240.00", "0", "-3", "+.5", "7.", "1e3", "n/a", "£240.00", "1,000", " 5", "5\n", "", ".", "123456789.00", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(plain_decimal("t")).collect()]
    assert got == [Decimal("240.00"), Decimal(0), Decimal(-3), Decimal("0.5"), Decimal(7)] + [None] * 10


def test_clean_tables_are_held_to_their_schema(spark):
    rows = spark.range(1).select(F.lit("Band A").alias("band"), F.lit(5).alias("price"))
    assert as_declared(rows, "price_list").schema["price"].dataType.simpleString() == "decimal(10,2)"
    with pytest.raises(SchemaMismatch):
        as_declared(rows.withColumn("extra", F.lit(1)), "price_list")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        as_declared(rows.withColumn("price", F.lit(10**10)), "price_list").collect()
