"""Structured Streaming jobs that keep clean tables current as exports arrive.

Each stream reads raw export files as they land (``readStream`` with the
declared raw schema) and, with ``foreachBatch``, adds every micro-batch's own
best rows to the kept ones. They are stored under the batch id, and an id
that is already committed is not written again, so a batch replayed after a
restart is applied exactly once. The stream's own checkpoint records which
files were consumed, so a restart neither loses nor repeats input.

The row of each customer is chosen among the kept ones when the table is
read (see ``plans.merging``). Arrival order and micro-batch boundaries do not
change the result, and an earlier-cycle row arriving late never displaces a
later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions import columns as C
from subscope.plans import cleaning, merging, renewals
from subscope.schemas import RAW_SCHEMAS

KEPT_RENEWALS = "renewals_kept"
KEPT_LIVE = "live_kept"
KEPT_FOLLOW_UPS = "follow_ups_kept"


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


def _export_stream(spark: SparkSession, name: str, folder: str, files: str,
                   max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # In braces, even a plain name is a pattern, which may stand for a single file as well as for a folder.
    return reader.parquet(f"{folder}/{{{files}}}")


def renewal_export_stream(spark: SparkSession, folder: str, files: str = "*.parquet",
                          max_files: int | None = None) -> DataFrame:
    """Renewal exports landing in ``folder`` (files, or folders of them, matching ``files``) as a stream."""
    return _export_stream(spark, "renewing_customers", folder, files, max_files)


def keep_renewals_current(stream: DataFrame, prices: DataFrame, state_root: str, checkpoint: str,
                          once: bool = True) -> None:
    """Upsert each micro-batch of raw renewal rows into the kept rows."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merging.append_renewals(batch, prices, state_root, KEPT_RENEWALS, batch_id)

    _run(stream, upsert, checkpoint, once)


def _kept_renewals(spark: SparkSession, state_root: str) -> DataFrame:
    return merging.latest_rows(merging.read_batches(spark, state_root, KEPT_RENEWALS))


def current_renewals(spark: SparkSession, state_root: str, supplemental_raw: DataFrame) -> DataFrame:
    """The clean renewals table as kept by the stream so far."""
    return merging.read_merged(_kept_renewals(spark, state_root), supplemental_raw)


def current_band_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    """Outcome counts and rates per band over the rows kept so far.

    A superseded or repeated row stops counting as soon as a better row for
    its customer has arrived.
    """
    outcome = cleaning.renewal_outcome(F.col("prospectstatus_raw"), F.col("prospectoutcome_raw"))
    return renewals.outcomes_by_band(
        _kept_renewals(spark, state_root).select("band", outcome.alias("prospectoutcome")))


# --------------------------------------------------------------- follow-ups

def _follow_up_rows(rows: DataFrame) -> DataFrame:
    return cleaning.keep_first_per_key(rows, ["coref_raw"], cleaning.renewal_latest_order())


def keep_follow_ups_current(stream: DataFrame, state_root: str, checkpoint: str, once: bool = True) -> None:
    """Keep each customer's latest renewal row as the export arrives; no prices are needed for it."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _follow_up_rows(cleaning.without_duplicate_entries(cleaning.renewals_dated(batch)))
        merging.append_batch(rows, state_root, KEPT_FOLLOW_UPS, batch_id, _follow_up_rows)

    _run(stream, upsert, checkpoint, once)


def overdue_renewals(spark: SparkSession, state_root: str, grace_days: int = 30) -> DataFrame:
    """Renewals that are still pending after the time that the customer asked for.

    Statuses that name a number of days allow that many from the renewal date,
    all others ``grace_days``. Today is the latest renewal date of all customers.
    The alerts follow from the rows kept so far: one is gone as soon as a later
    row settles or replaces the renewal.
    """
    kept = _follow_up_rows(merging.read_batches(spark, state_root, KEPT_FOLLOW_UPS))
    status = F.col("prospectstatus_raw")
    today = C.scalar(kept.agg(F.max("renewaldate")))
    allowed = F.lit(grace_days)
    for named, days in rules.TIME_ASKED_FOR.items():
        allowed = F.when(status == named, F.lit(days)).otherwise(allowed)
    pending = kept.where(cleaning.renewal_outcome(status, F.col("prospectoutcome_raw")) == rules.PENDING_OUTCOME)
    due = pending.select(F.col("coref_raw").alias("coref"), status.alias("prospectstatus"), "renewaldate", F.date_add("renewaldate", allowed).alias("follow_up_date"))
    return due.where(F.col("follow_up_date") < today).withColumn("days_overdue", F.datediff(today, "follow_up_date"))


# ------------------------------------------------------------------ live

def live_export_stream(spark: SparkSession, folder: str, files: str = "*.parquet",
                       max_files: int | None = None) -> DataFrame:
    """Live-account exports landing in ``folder`` (files, or folders of them, matching ``files``) as a stream."""
    return _export_stream(spark, "current_live_customers", folder, files, max_files)


def _live_candidates(live: DataFrame, latest_stage_date: Column) -> DataFrame:
    """The rows that can still turn out best for their customer, with the latest stage date seen.

    A missing tenure is estimated from the registration date and the latest
    stage date of the whole table, which isn't known before the end. Rows of
    a customer with a known tenure, or without one but with the same
    registration date, compare alike at any such date: of each of these
    groups the best row is enough.
    """
    unknown = F.col("tenure").isNull()
    keyed = live.withColumn("_unknown", unknown).withColumn("_since", F.when(unknown, F.col("registrationdate")))
    best = cleaning.keep_first_per_key(keyed, ["coref", "_unknown", "_since"], cleaning.live_survivor_order(live.columns))
    return best.drop("_unknown", "_since").withColumn("latest_stage_date", latest_stage_date)


def _fold_live(kept: DataFrame) -> DataFrame:
    latest = C.scalar(kept.agg(F.max("latest_stage_date")))
    return _live_candidates(kept.drop("latest_stage_date"), latest)


def keep_live_current(stream: DataFrame, prices: DataFrame, state_root: str, checkpoint: str,
                      once: bool = True, fold_every: int = merging.FOLD_EVERY) -> None:
    """Keep what is needed to tell the best live row per customer as account changes arrive.

    The latest stage date seen is stored with the rows, as the row that bore
    it may be discarded.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        typed = cleaning.live_fill_price(cleaning.live_typed(batch), prices)
        latest = C.scalar(typed.agg(F.max("accountstagedate")))
        merging.append_batch(_live_candidates(typed, latest), state_root, KEPT_LIVE, batch_id, _fold_live, fold_every)

    _run(stream, upsert, checkpoint, once)


def current_live(spark: SparkSession, state_root: str) -> DataFrame:
    """The clean live table over all rows seen so far."""
    kept = merging.read_batches(spark, state_root, KEPT_LIVE)
    latest = C.scalar(kept.agg(F.max("latest_stage_date")))
    return cleaning.live_finish(kept.drop("latest_stage_date"), latest)
