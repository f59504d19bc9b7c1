"""The whole analysis of one state of the exports, published as one set of tables."""

from __future__ import annotations

from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from subscope.plans import live, renewals
from subscope.plans.inputs import CustomerData
from subscope.sources.tables import publish_set, stored

#: Each report takes the clean tables that its parameters name.
REPORTS = [
    renewals.enriched_renewals,
    live.parent_group_revenue,
    live.tenure_deciles,
    live.customer_lifetime_value,
    renewals.outcome_summary,
    renewals.arr_by_outcome,
    renewals.outcomes_by_period,
    renewals.pending_status_share,
    renewals.outcomes_by_month,
    renewals.outcomes_by_band,
    renewals.clients_by_band,
    renewals.company_types_in_band,
    renewals.loss_reasons_in_band,
    renewals.revenue_lost_by_band,
    renewals.reason_category_share,
    renewals.price_objections_by_band,
    renewals.price_objections_detail,
    renewals.value_loss_by_band,
    renewals.tenure_by_outcome,
    renewals.retained_package_mix,
    renewals.ssip_outcome_share,
    renewals.ssip_renewal_rate,
    renewals.company_band_outcomes,
    renewals.renewal_band_mix,
    renewals.live_band_mix,
    renewals.outcomes_by_client_tier,
    renewals.value_loss_total,
    renewals.pending_by_category,
    renewals.pending_by_status,
    renewals.other_loss_revenue,
    renewals.unresponsive_by_band,
    renewals.revenue_at_risk,
    renewals.value_loss_share_by_band,
    renewals.circumstantial_by_band,
    renewals.circumstantial_revenue,
    renewals.circumstantial_by_status,
    renewals.lost_by_category,
    renewals.lost_status_values,
    renewals.lost_by_status,
    renewals.competitor_by_band,
    renewals.competitor_by_ssip,
    renewals.residual_loss_by_status,
    renewals.competitor_by_company_type,
    renewals.competitor_by_sector,
    renewals.loss_by_company_type,
    renewals.loss_by_sector_band,
]


def publish_reports(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write every report as a table of the set ``analysis``; returns the rows written of each.

    The exports are cleaned once, so that all reports rest on the same rows.
    Readers see the reports of the previous run until the last one of this
    run is written, and if one fails they keep them.
    """
    data = CustomerData(spark, root)
    tables = {name: stored(getattr(data, name)) for name in ("renewals", "supplemental", "live")}
    tables["enriched"] = stored(renewals.enriched_renewals(tables["renewals"], tables["supplemental"]))
    reports = {report.__name__: report(**{p: tables[p] for p in signature(report).parameters if p in tables})
               for report in REPORTS}
    folder = publish_set(reports, out_root, "analysis")
    return spark.createDataFrame([(name, spark.read.parquet(f"{folder}/{name}").count()) for name in reports],
                                 "report_name string, rows_written long")
