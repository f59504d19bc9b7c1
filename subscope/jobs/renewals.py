"""Renewal and churn reports as jobs over a folder of raw exports.

Each function takes a Spark session and the folder holding the raw
exports, builds the clean inputs it needs and returns the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.plans import renewals as reports
from subscope.plans.inputs import CustomerData


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_summary(CustomerData(spark, root).renewals)


def arr_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return reports.arr_by_outcome(CustomerData(spark, root).renewals)


def outcomes_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcomes_by_period(CustomerData(spark, root).renewals)


def pending_status_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_status_share(CustomerData(spark, root).renewals)


def outcomes_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcomes_by_month(CustomerData(spark, root).renewals)


def outcomes_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcomes_by_band(CustomerData(spark, root).renewals)


def clients_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.clients_by_band(CustomerData(spark, root).renewals)


def loss_reasons_in_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_reasons_in_band(CustomerData(spark, root).renewals)


def revenue_lost_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_lost_by_band(CustomerData(spark, root).renewals)


def reason_category_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.reason_category_share(CustomerData(spark, root).renewals)


def price_objections_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_objections_by_band(CustomerData(spark, root).renewals)


def price_objections_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_objections_detail(CustomerData(spark, root).renewals)


def value_loss_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_loss_by_band(CustomerData(spark, root).renewals)


def renewal_band_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.renewal_band_mix(CustomerData(spark, root).renewals)


def outcomes_by_client_tier(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcomes_by_client_tier(CustomerData(spark, root).renewals)


def value_loss_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_loss_total(CustomerData(spark, root).renewals)


def pending_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_by_category(CustomerData(spark, root).renewals)


def pending_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_by_status(CustomerData(spark, root).renewals)


def other_loss_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.other_loss_revenue(CustomerData(spark, root).renewals)


def unresponsive_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.unresponsive_by_band(CustomerData(spark, root).renewals)


def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_at_risk(CustomerData(spark, root).renewals)


def value_loss_share_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_loss_share_by_band(CustomerData(spark, root).renewals)


def circumstantial_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.circumstantial_by_band(CustomerData(spark, root).renewals)


def circumstantial_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.circumstantial_revenue(CustomerData(spark, root).renewals)


def circumstantial_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.circumstantial_by_status(CustomerData(spark, root).renewals)


def lost_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_by_category(CustomerData(spark, root).renewals)


def lost_status_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_status_values(CustomerData(spark, root).renewals)


def lost_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_by_status(CustomerData(spark, root).renewals)


def residual_loss_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.residual_loss_by_status(CustomerData(spark, root).renewals)


def tenure_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.tenure_by_outcome(data.renewals, data.supplemental)


def ssip_outcome_share(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.ssip_outcome_share(data.renewals, data.supplemental)


def ssip_renewal_rate(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.ssip_renewal_rate(data.renewals, data.supplemental)


def company_band_outcomes(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.company_band_outcomes(data.renewals, data.supplemental)


def company_types_in_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.company_types_in_band(CustomerData(spark, root).enriched)


def competitor_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.competitor_by_band(CustomerData(spark, root).enriched)


def competitor_by_ssip(spark: SparkSession, root: str) -> DataFrame:
    return reports.competitor_by_ssip(CustomerData(spark, root).enriched)


def competitor_by_company_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.competitor_by_company_type(CustomerData(spark, root).enriched)


def competitor_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return reports.competitor_by_sector(CustomerData(spark, root).enriched)


def loss_by_company_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_by_company_type(CustomerData(spark, root).enriched)


def loss_by_sector_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_by_sector_band(CustomerData(spark, root).enriched)


def live_band_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.live_band_mix(CustomerData(spark, root).live)


def renewal_outcomes_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.renewal_outcomes_by_cohort(data.renewals, data.supplemental)


def lost_revenue_by_sector(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.lost_revenue_by_sector(data.renewals, data.supplemental)


def retained_package_mix(spark: SparkSession, root: str) -> DataFrame:
    data = CustomerData(spark, root)
    return reports.retained_package_mix(data.renewals, data.live)
