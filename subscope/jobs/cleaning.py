"""Cleaning jobs over a folder of raw exports.

Each of the four clean tables is published under its name in the warehouse
folder; a rerun replaces it, and the rows returned are those written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.plans import cleaning
from subscope.plans.inputs import CustomerData
from subscope.sources.tables import as_declared, publish, warehouse_root


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the clean table ``name``, held to its declared schema, and read it back."""
    return spark.read.parquet(publish(as_declared(df, name), f"{warehouse_root(spark)}/clean", name))


def clean_price_list(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, CustomerData(spark, root).prices, "price_list")


def clean_supplemental_data(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, CustomerData(spark, root).supplemental, "supplemental_data")


def clean_live_customers(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, CustomerData(spark, root).live, "current_live_customers")


def clean_renewing_customers(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, CustomerData(spark, root).renewals, "renewing_customers")


def renewal_categorize(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.renewal_categorize(CustomerData(spark, root).raw_renewals)


def reband_by_employees(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.reband_by_employees(CustomerData(spark, root).renewals)
