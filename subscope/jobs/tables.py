"""Jobs that write tables, merge exports, follow streams or fit models.

Output goes under the warehouse folder (``subscope.warehouse.dir``, or a
folder inside the cluster's ``spark.checkpoint.dir``). Staging and clean
tables have fixed names there, which a rerun replaces. Merges and streams
save their progress there too: a second run goes on where the first one stopped
and reads only the export files that have come since.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from subscope.jobs.cleaning import _published
from subscope.jobs.progress import Progress
from subscope.plans import analysis, anonymising, merging, model, publishing
from subscope.plans.inputs import CustomerData
from subscope.sources.tables import checkpointed, latest_version, publish, read_published, warehouse_root
from subscope.streaming import renewals as streams


def enriched_renewals(spark: SparkSession, root: str) -> DataFrame:
    """The enriched renewals, published for reuse and registered as the temp view ``enriched_renewals``."""
    df = spark.read.parquet(publish(CustomerData(spark, root).enriched, f"{warehouse_root(spark)}/clean", "enriched_renewals"))
    df.createOrReplaceTempView("enriched_renewals")
    return df


def ingest_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    return publishing.ingest_raw_exports(spark, root, f"{warehouse_root(spark)}/staging")


def build_clean_tables(spark: SparkSession, root: str) -> DataFrame:
    return publishing.build_clean_tables(spark, root, f"{warehouse_root(spark)}/clean")


def publish_analysis_reports(spark: SparkSession, root: str) -> DataFrame:
    return analysis.publish_reports(spark, root, warehouse_root(spark))


def merge_renewal_export(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Merge the new files of the renewal export in hash-split batches and publish the clean renewals table."""
    d = CustomerData(spark, root)
    progress = Progress(spark, "merge", root, d.raw_renewals, d.raw_prices)
    parts = merging.split_batches(progress.unread(d.raw_renewals), batches)
    kept = merging.merge_exports(spark, parts, d.prices, progress.folder)
    progress.done()
    return _published(spark, merging.read_merged(kept, d.raw_supplemental), "renewing_customers")


def _renewals_kept(spark: SparkSession, root: str, job: str) -> str:
    """Bring the kept renewal rows of a job up to date and return their folder."""
    d = CustomerData(spark, root)
    progress = Progress(spark, job, root, d.raw_renewals, d.raw_prices)
    stream = streams.renewal_export_stream(spark, root, "renewing_customers.parquet")
    streams.keep_renewals_current(stream, d.prices, f"{progress.folder}/tables", f"{progress.folder}/checkpoint")
    progress.done()
    return f"{progress.folder}/tables"


def stream_renewal_latest(spark: SparkSession, root: str) -> DataFrame:
    kept = _renewals_kept(spark, root, "stream-renewals")
    return _published(spark, streams.current_renewals(spark, kept, CustomerData(spark, root).raw_supplemental), "renewing_customers")


def stream_outcomes_by_band(spark: SparkSession, root: str) -> DataFrame:
    return streams.current_band_outcomes(spark, _renewals_kept(spark, root, "stream-band-outcomes"))


def stream_overdue_renewals(spark: SparkSession, root: str, grace_days: int = 30) -> DataFrame:
    d = CustomerData(spark, root)
    progress = Progress(spark, "stream-overdue", root, d.raw_renewals)
    stream = streams.renewal_export_stream(spark, root, "renewing_customers.parquet")
    streams.keep_follow_ups_current(stream, f"{progress.folder}/tables", f"{progress.folder}/checkpoint")
    progress.done()
    return streams.overdue_renewals(spark, f"{progress.folder}/tables", grace_days)


def stream_live_survivorship(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    progress = Progress(spark, "stream-live", root, d.raw_live, d.raw_prices)
    stream = streams.live_export_stream(spark, root, "current_live_customers.parquet")
    streams.keep_live_current(stream, d.prices, f"{progress.folder}/tables", f"{progress.folder}/checkpoint")
    progress.done()
    return streams.current_live(spark, f"{progress.folder}/tables")


def _own_secret(spark: SparkSession) -> str:
    """The warehouse's own secret, drawn at random when it is first needed."""
    root = f"{warehouse_root(spark)}/private"
    if latest_version(spark, root, "code_secret") is None:
        publish(spark.createDataFrame([(secrets.token_hex(32),)], "secret string"), root, "code_secret", "first")
    return read_published(spark, root, "code_secret").first()[0]


def anonymised_renewals(spark: SparkSession, root: str, secret: str | None = None, k: int = 10) -> DataFrame:
    """Publish the renewal results for outside analysts; who may see them must not see the warehouse's ``private`` folder."""
    d = CustomerData(spark, root)
    shared = anonymising.anonymised_renewals(checkpointed(d.renewals), d.supplemental, secret or _own_secret(spark), k)
    return spark.read.parquet(publish(shared, f"{warehouse_root(spark)}/shared", "anonymised_renewals"))


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    d = CustomerData(spark, root)
    return model.churn_propensity(d.renewals, d.supplemental)
