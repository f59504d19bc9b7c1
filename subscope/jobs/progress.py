"""Where a job that reads exports bit by bit keeps what it has done so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.sources.tables import committed_versions, new_run_id, publish, read_published, warehouse_root

FILE = ["path", "size", "changed"]


def files_of(export: DataFrame) -> DataFrame:
    """The files of an export as they are now."""
    return export.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                         F.col("_metadata.file_modification_time").alias("changed")).distinct()


class Progress:
    """The folder of one job over one export, and the export's files that it has read.

    New files are read on top of what is kept. Only if a file that was read has
    changed or is gone, or the ``settled`` tables (such as the prices kept
    with the rows) have other files now, does the job start anew in another
    folder.
    """

    def __init__(self, spark: SparkSession, job: str, root: str, export: DataFrame, *settled: DataFrame):
        self.root = f"{warehouse_root(spark)}/{job}"
        self.name = spark.range(1).select(F.hex(F.xxhash64(F.lit(root.rstrip("/"))))).first()[0]
        files = files_of(export)
        for table in settled:
            files = files.unionByName(files_of(table))
        before = read_published(spark, self.root, self.name) if committed_versions(spark, self.root, self.name) else None
        if before is not None:
            gone = before.join(files, FILE, "left_anti").limit(1).count()
            changed = sum(files_of(t).join(before, FILE, "left_anti").limit(1).count() for t in settled)
            before = None if gone or changed else before
        self.run = new_run_id() if before is None else before.first()["run"]
        read = F.lit(False) if before is None else F.coalesce("read", F.lit(False))
        known = files if before is None else files.join(before.select(*FILE, "read"), FILE, "left")
        # Noted before the work begins: a job that is stopped goes on in the same folder.
        self.files = spark.read.parquet(publish(known.select(*FILE, read.alias("read"), F.lit(self.run).alias("run")), self.root, self.name))
        self.folder = f"{self.root}/runs/{self.run}"

    def unread(self, export: DataFrame) -> DataFrame:
        """The export's rows that come from files not read so far."""
        read = self.files.where("read").select(F.col("path").alias("_path"))
        return export.withColumn("_path", F.col("_metadata.file_path")).join(read, "_path", "left_anti").select(export.columns)

    def done(self) -> None:
        """Note that all files have been read."""
        publish(self.files.withColumn("read", F.lit(True)), self.root, self.name)
