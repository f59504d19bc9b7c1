"""Reading raw exports and publishing tables.

Raw exports are read with their declared schemas (``subscope.schemas``);
a file whose columns or types differ fails fast instead of being coerced.

Published tables are written so that readers never see a half-written
table and a rerun never needs to delete anything: each write goes to its
own new data folder, and only after the write has fully committed is a
commit marker created next to it. Readers take the newest marker. An
interrupted write leaves an unreferenced folder and no marker.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS

CSV_NULL_TOKEN = "\u0000<null>\u0000"
_CSV_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
#: A line that is a whole record: each field is free of quotes, or quoted from its first to its last character.
CSV_WHOLE_RECORD = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
ROWS_PER_CSV_FILE = 500_000


class SchemaMismatch(ValueError):
    """A raw export does not have its declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(
            f"{name}: expected {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}")
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export stored as Parquet under ``root``, schema-checked."""
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, RAW_SCHEMAS[name], name)


def _record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files is surely a record of its own."""
    line = F.col("value")
    blank = (line != "") & ~line.rlike(r"[^\x00-\x20]")  # a record of its own only where fields may hold line breaks
    return spark.read.option("lineSep", "\n").text(path).where(~line.rlike(CSV_WHOLE_RECORD) | blank).isEmpty()


def load_staging_csv(spark: SparkSession, path: str, name: str, multi_line: bool = False,
                     unreadable: str | None = None) -> DataFrame:
    """A raw CSV export read with its declared schema (header row, UTF-8).

    An unquoted empty field is NULL and a quoted empty field stays the empty
    string, so the two kinds of "missing" survive the import. Set
    ``multi_line`` when quoted fields may hold line breaks: if any does, each
    file is read by one task, else large files are read by several. A header whose names or order differ, if only in the
    case of a letter, fails the read.
    So does a record with a wrong number of fields or with text in a number
    column, unless ``unreadable`` names a further column to hold such records
    as they came (NULL for all others).
    """
    schema = T.StructType(list(RAW_SCHEMAS[name]))
    multi_line = multi_line and not _record_per_line(spark, path)
    mode = "FAILFAST"
    if unreadable:
        schema, mode = schema.add(unreadable, T.StringType()), "PERMISSIVE"
    df = (spark.read.schema(schema)
          .option("header", True).option("encoding", "UTF-8").option("mode", mode)
          .option("columnNameOfCorruptRecord", unreadable or "_unreadable")
          .option("nullValue", CSV_NULL_TOKEN).option("emptyValue", "").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", multi_line).option("enforceSchema", False)  # the header's names must match
          .csv(path))
    for file in df.inputFiles():  # Spark itself takes COREF for coref; an export is a few files
        header = spark.read.option("header", True).option("encoding", "UTF-8").option("inferSchema", False).csv(file).columns
        if header and header != RAW_SCHEMAS[name].names:
            raise SchemaMismatch(f"{name}: expected the columns {RAW_SCHEMAS[name].names}, found {header} in {file}")
    return df


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV export files that ``load_staging_csv`` reads back exactly.

    NULL is written as an unquoted empty field and empty text as a quoted
    one (``""``), so the two kinds of "missing" survive the round trip;
    surrounding spaces are kept (Spark's writer trims them by default). Files
    stay small enough for one task each, as fields may hold line breaks.
    """
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path))


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """The rows of clean table ``name`` with its declared types; other columns, or values that don't fit, fail."""
    schema = CLEAN_SCHEMAS[name]
    if df.columns != schema.names:
        raise SchemaMismatch(f"{name}: expected the columns {schema.names}, found {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- publishing

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session. Only a local-mode session without
    one gets a fresh temporary folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        import tempfile
        d = tempfile.mkdtemp(prefix="subscope-checkpoints-")
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``subscope.warehouse.dir`` or a folder in the checkpoint dir."""
    configured = spark.conf.get("subscope.warehouse.dir", None)
    return (configured or f"{scratch_root(spark)}/subscope-warehouse").rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder; every later use reads it there."""
    scratch_root(df.sparkSession)  # the checkpoint folder named by the session
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the checkpoint folder; later uses read only the columns they need."""
    path = f"{scratch_root(df.sparkSession)}/tables/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str, run_id: str | None = None) -> str:
    """Write ``df`` as version ``run_id`` of table ``name`` under ``root``.

    Returns the data folder. Every attempt writes to a folder of its own;
    the version is committed by atomically renaming a marker file that
    names that folder, and only after Spark has committed every data file.
    A reader therefore sees the previous version or the new one, never a
    partial one, and an attempt that stopped half-way is simply ignored.
    If the version was already committed (a replayed attempt), the
    committed folder is returned and nothing is written.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    base = f"{root.rstrip('/')}/{name}"
    done = committed_folder(spark, root, name, run_id)
    if done is not None:
        return done
    folder = f"{run_id}-{uuid.uuid4().hex[:12]}"
    data = f"{base}/data/{folder}"
    df.write.mode("errorifexists").parquet(data)
    return _commit(spark, root, name, run_id, folder)


def publish_set(tables: dict[str, DataFrame], root: str, name: str, at_once: int = 6) -> str:
    """Write several tables as one new version of ``name``, which readers see all at once.

    ``at_once`` tables are written side by side, as a small one keeps few
    tasks busy. Returns the folder that holds a sub-folder for each table.
    """
    run_id = new_run_id()

    def write(table: str) -> SparkSession:
        tables[table].write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/data/{run_id}/{table}")
        return tables[table].sparkSession

    with ThreadPoolExecutor(at_once) as pool:
        spark = list(pool.map(write, tables))[0]
    return _commit(spark, root, name, run_id, run_id)


def _commit(spark: SparkSession, root: str, name: str, run_id: str, folder: str) -> str:
    """Make a completely written data folder the version ``run_id``."""
    base = f"{root.rstrip('/')}/{name}"
    fs, tmp = _fs(spark, f"{base}/_commits/.{folder}.tmp")
    fs.mkdirs(tmp.getParent())
    out = fs.create(tmp, False)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()
    _, marker = _fs(spark, f"{base}/_commits/{run_id}")
    if not fs.rename(tmp, marker):
        fs.delete(tmp, False)  # this attempt's own temporary file
        existing = committed_folder(spark, root, name, run_id)
        if existing is None:
            raise RuntimeError(f"could not commit {name} version {run_id}")
        return existing
    return f"{base}/data/{folder}"


def _read_marker(spark: SparkSession, base: str, version: str) -> str:
    fs, marker = _fs(spark, f"{base}/_commits/{version}")
    stream = fs.open(marker)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{base}/data/{text.strip()}"


def committed_folder(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    """The data folder of a committed version, or None if it was never committed."""
    base = f"{root.rstrip('/')}/{name}"
    fs, marker = _fs(spark, f"{base}/_commits/{version}")
    return _read_marker(spark, base, version) if fs.exists(marker) else None


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The names of all committed versions in their order."""
    fs, commits = _fs(spark, f"{root.rstrip('/')}/{name}/_commits")
    if not fs.exists(commits):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(commits)
                  if not st.getPath().getName().startswith("."))


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The data folder of the newest committed version, or None."""
    names = committed_versions(spark, root, name)
    return committed_folder(spark, root, name, names[-1]) if names else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of a published table."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)
