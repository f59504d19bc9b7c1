"""Data-quality audits over a folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.plans import audits
from subscope.plans.inputs import CustomerData


def audit_band_values(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_band_values(d.raw_prices, d.raw_renewals)


def audit_price_match(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_price_match(d.raw_live, d.prices)


def audit_tenure_estimate(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_tenure_estimate(CustomerData(spark, root).raw_live)


def audit_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_repeated_rows(d.raw_live, d.raw_renewals)


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_duplicate_keys(d.raw_live, d.raw_renewals)


def audit_duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_duplicate_key_rows(d.raw_live, d.raw_renewals)


def audit_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_key_uniqueness(CustomerData(spark, root).live)


def audit_date_parse(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_date_parse(d.raw_renewals, d.raw_supplemental, d.raw_live)


def audit_band_extraction(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_band_extraction(CustomerData(spark, root).raw_renewals)


def audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_orphans(d.raw_renewals, d.raw_supplemental)


def audit_band_headcount(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_band_headcount(CustomerData(spark, root).raw_renewals)


def audit_customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_customer_lookup(CustomerData(spark, root).raw_supplemental)


def audit_superseded_rows(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_superseded_rows(d.raw_renewals, d.prices)


def audit_postconditions(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.audit_postconditions(d.renewals, d.live, d.supplemental)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return audits.data_quality_report(d.raw_prices, d.raw_renewals, d.raw_supplemental, d.raw_live)
