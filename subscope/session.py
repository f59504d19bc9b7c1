"""A Spark session configured the way these jobs are meant to run.

The plans rely on adaptive execution: it coalesces small shuffle
partitions, splits skewed join partitions (a parent account with very many
subsidiaries, one customer with very many client rows) and may turn a
shuffle join into a broadcast once the real sizes are known (static size
estimates alone never trigger a broadcast). Dates carry no time zone, so
the session clock is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast a join side only once its real size has been measured at run
    # time (adaptive execution), never on a static estimate alone.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "subscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULTS`` plus ``conf`` (which wins).

    ``spark.checkpoint.dir`` should name a folder shared by the cluster;
    iterative jobs write their checkpoints there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
