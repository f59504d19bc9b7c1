"""Files that tasks write to, and read from, the folder that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from subscope.sources.tables import scratch_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a folder, not made yet, under the cluster's shared checkpoint folder."""
    root = scratch_root(spark)
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/{name}-{uuid.uuid4().hex}"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; one slash after ``file:`` will do."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[6:].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("%20", " ") if uri.startswith("file") and " " in uri else uri)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The rows of ``df``, written as Parquet to the shared folder and read from there.

    What follows starts from the files: it is not computed again, neither for
    a second use nor after the loss of an executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def paths_of(blocks: DataFrame) -> DataFrame:
    """The files of a ``stored`` table, one row and one task each."""
    paths = blocks.inputFiles()
    return blocks.sparkSession.createDataFrame([(x,) for x in paths], "path string").repartition(max(1, len(paths)))


def rows_of(path: str, columns: list[str], size: int = 1024) -> Iterator[pa.RecordBatch]:
    """The rows of one such file."""
    files, at = opened(path)
    with files.open_input_file(at) as file:
        yield from pq.ParquetFile(file).iter_batches(size, columns=columns)


def numbers_of(path: str, column: str) -> np.ndarray:
    """A whole column of numbers of one such file."""
    return np.concatenate([np.zeros(0, np.int64), *[x[column].to_numpy() for x in rows_of(path, [column], 1 << 16)]])
