"""Jobs that write tables: staging copies of raw exports and the clean tables.

Writes go through ``sources.tables.publish``: every run writes a new
version and commits it only when complete, so a rerun after a stop simply
publishes again and readers never see a partial table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.plans import cleaning
from subscope.schemas import RAW_SCHEMAS, RAW_TABLES
from subscope.sources.tables import as_declared, checkpointed, load_staging_csv, new_run_id, publish, read_raw

SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                               T.StructField("rows_written", T.LongType(), False)])


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


def ingest_raw_exports(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Schema-check each raw export and write it unchanged as a staging table."""
    run_id = new_run_id()
    counts = []
    for name in RAW_TABLES:
        df = read_raw(spark, root, name)  # fails on any column or type mismatch
        path = publish(df, out_root, f"staging_{name}", run_id)
        counts.append((name, spark.read.parquet(path).count()))
    return _summary(spark, counts)


def load_csv_exports(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load the CSV exports ``<name>.csv`` (files or folders) into staging tables and profile their columns.

    Records that can't be read as declared are set aside, as they came, in
    ``unreadable_<name>``. Returns a row per table and column: the table's
    rows, and the column's NULLs, empty texts and distinct values.
    """
    run_id = new_run_id()
    profiles = []
    for name in RAW_TABLES:
        # Parsed once for both tables.
        records = checkpointed(load_staging_csv(spark, f"{folder}/{name}.csv", name, multi_line=True, unreadable="record"))
        publish(records.where(F.col("record").isNotNull()).select("record"), out_root, f"unreadable_{name}", run_id)
        path = publish(records.where(F.col("record").isNull()).drop("record"), out_root, f"staging_{name}", run_id)
        profiles.append(column_profile(spark.read.parquet(path), name))
    return reduce(DataFrame.union, profiles)


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs, empty texts and distinct values of each column.

    Values are counted per column and value first, so no task holds the
    distinct values of a whole column.
    """
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    cells = table.select([F.col(c).cast("string").alias(c) for c in table.columns]).unpivot(
        [], table.columns, "column_name", "value")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("rows_loaded"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_values"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_values"), F.count("value").alias("distinct_values"))
    return columns.join(counts, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_loaded", "null_values", "empty_values", "distinct_values")])


def build_clean_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Run every cleaning job in dependency order and publish the four clean tables.

    The price list and supplemental data are cleaned first; the live and
    renewal jobs then read the published price list, so each written table
    is computed exactly once.
    """
    run_id = new_run_id()
    raw = {name: read_raw(spark, root, name) for name in RAW_TABLES}
    written: dict[str, str] = {}

    def write(name: str, table: DataFrame) -> None:
        written[name] = publish(as_declared(table, name), out_root, name, run_id)

    write("price_list", cleaning.clean_price_list(raw["price_list"]))
    write("supplemental_data", cleaning.clean_supplemental_data(raw["supplemental_data"]))
    prices = spark.read.parquet(written["price_list"])
    write("current_live_customers", cleaning.clean_live_customers(raw["current_live_customers"], prices))
    write("renewing_customers", cleaning.clean_renewing_customers(raw["renewing_customers"], prices, raw["supplemental_data"]))
    counts = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return _summary(spark, counts)
