"""Lazily built raw and clean inputs for one data folder.

``CustomerData(spark, root)`` reads the four raw exports under ``root`` and
exposes the clean tables as DataFrame plans. Nothing is computed until an
action runs; each property is built once per instance, so a report that
needs several clean tables shares one plan for each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subscope.plans import cleaning, renewals
from subscope.sources.tables import read_raw, table_path


class CustomerData:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # raw exports
    @cached_property
    def raw_prices(self) -> DataFrame:
        return read_raw(self.spark, self.root, "price_list")

    @cached_property
    def raw_renewals(self) -> DataFrame:
        return read_raw(self.spark, self.root, "renewing_customers")

    @cached_property
    def raw_supplemental(self) -> DataFrame:
        return read_raw(self.spark, self.root, "supplemental_data")

    @cached_property
    def raw_live(self) -> DataFrame:
        return read_raw(self.spark, self.root, "current_live_customers")

    @cached_property
    def past_fees(self) -> DataFrame:
        """The billing ledger's fees of earlier cycles, typed already."""
        return self.spark.read.parquet(table_path(self.root, "past_fees"))

    # clean tables
    @cached_property
    def prices(self) -> DataFrame:
        return cleaning.clean_price_list(self.raw_prices)

    @cached_property
    def supplemental(self) -> DataFrame:
        return cleaning.clean_supplemental_data(self.raw_supplemental)

    @cached_property
    def live(self) -> DataFrame:
        return cleaning.clean_live_customers(self.raw_live, self.prices)

    @cached_property
    def renewals(self) -> DataFrame:
        return cleaning.clean_renewing_customers(self.raw_renewals, self.prices, self.raw_supplemental)

    @cached_property
    def enriched(self) -> DataFrame:
        return renewals.enriched_renewals(self.renewals, self.supplemental)
