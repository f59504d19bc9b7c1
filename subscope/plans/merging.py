"""Upserting renewal exports into the clean renewals table, batch by batch.

Of each batch only its own best row per coref is written, as prepared by the
clean renewals job (repaired, banded, priced, with its raw columns). The best
row of all batches is chosen when the table is read, under the same ordering.
That choice is commutative, associative and idempotent, so the result does
not depend on how the export is split, in what order batches arrive, or
whether a batch is replayed, and a small batch costs a small write. Now and
then all batches so far are folded into one, which bounds what a read has to
choose from. 'Duplicate Entry' rows are dropped before they can enter. Client
counts, categories and the Pending outcome are derived when the table is
read, exactly as in the one-shot cleaning job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.plans import cleaning
from subscope.sources.tables import committed_folder, committed_versions, publish

#: After this many batches, the rows kept so far are written as one.
FOLD_EVERY = 50


def append_batch(rows: DataFrame, root: str, table: str, number: int,
                 choose: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY) -> None:
    """Add the rows that batch ``number`` contributes; a committed number is never written again.

    ``choose`` reduces the rows of many batches to those worth keeping.
    """
    version = f"batch-{number:012d}"
    publish(rows, root, table, version)
    if (number + 1) % fold_every == 0:
        publish(choose(read_batches(rows.sparkSession, root, table)), root, f"{table}_folded", version)


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of all batches: the newest folded ones and those added since."""
    folded = committed_versions(spark, root, f"{table}_folded")[-1:]
    paths = [committed_folder(spark, root, f"{table}_folded", v) for v in folded]
    paths += [committed_folder(spark, root, table, v) for v in committed_versions(spark, root, table)
              if not folded or v > folded[0]]
    if not paths:
        raise FileNotFoundError(f"no batch of {table} under {root}")
    return spark.read.parquet(*paths)


def latest_rows(prepared: DataFrame) -> DataFrame:
    """The best prepared row per coref."""
    return cleaning.keep_first_per_key(prepared, ["coref_raw"], cleaning.renewal_latest_order())


def append_renewals(batch_raw: DataFrame, prices: DataFrame, root: str, table: str, number: int,
                    fold_every: int = FOLD_EVERY) -> None:
    """Upsert one raw batch of renewal rows."""
    prepared = cleaning.renewals_latest(cleaning.renewals_prepared(batch_raw, prices))
    append_batch(prepared, root, table, number, latest_rows, fold_every)


def read_merged(kept: DataFrame, supplemental_raw: DataFrame) -> DataFrame:
    """The clean renewals table from the kept rows."""
    return cleaning.renewals_finish(kept, cleaning.client_counts(supplemental_raw))


def split_batches(raw: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows into ``batches`` parts by a hash of the whole row."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(batches))
    tagged = raw.withColumn("_batch", bucket)
    return [tagged.where(F.col("_batch") == i).drop("_batch") for i in range(batches)]


def merge_exports(spark: SparkSession, batches: list[DataFrame], prices: DataFrame, table_root: str,
                  table: str = "renewals_kept", fold_every: int = FOLD_EVERY) -> DataFrame:
    """Merge batches into what the table holds already and return the kept rows.

    A stop loses at most the batch in flight, and merging all batches again
    afterwards changes nothing. One job at a time may merge into a table.
    """
    start = len(committed_versions(spark, table_root, table))
    for number, batch in enumerate(batches, start):
        append_renewals(batch, prices, table_root, table, number, fold_every)
    return latest_rows(read_batches(spark, table_root, table))
