"""From raw documents to packed training sequences, stage by stage.

Each stage gets the rows that the one before kept, written and read again, so
a lost executor or a failed stage never repeats earlier work. All but the last
return documents with the columns that they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm import contamination, exact_copies, language, near_copies, packing
from subscope.llm.files import stored


ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row: that of its file and its place there.

    It is the same whenever the rows are read. Documents that aren't read
    straight from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents", compression="zstd")
    path = F.col("_metadata.file_path").alias("__path")
    files = stored(docs.select(path).distinct().coalesce(1).withColumn("__file", F.monotonically_increasing_id()), "files")
    rows = docs.select("*", path, F.col("_metadata.row_index").alias("__place")).join(files, "__path")
    return rows.select(*docs.columns, (F.shiftleft("__file", 36) + F.col("__place")).alias(ROW))


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame], group: str, first: Column) -> DataFrame:
    """One row of each group of copies that ``find`` tells by its column ``group``: the first by ``first``.

    Rows are judged by their own number instead of their doc_id. Equal rows are
    thus copies too, and rows without a doc_id, or that share one, stay or go
    each by itself. The dropped numbers are written first: Spark then knows their
    size and sends them to all tasks if they are few, or else joins by shuffle.
    """
    rows = _numbered(docs)
    found = stored(find(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), F.col(group).alias("__group")), "copies")
    members = rows.select(ROW, "doc_id").join(found, ROW)
    stays = members.groupBy("__group").agg(F.min_by(ROW, F.struct(F.col("doc_id").isNull(), first, ROW)).alias(ROW)).select(ROW)
    dropped = stored(found.select(ROW).join(stays, ROW, "left_anti"), "dropped")
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, as they have no letter; fill in missing languages."""
    rows = _numbered(docs)
    network = language.learn(docs, F.lit(True))
    found = language.identify(rows.select(F.col(ROW).alias("doc_id"), "text"), network)
    unknown = rows.where("lang is null").select(F.col(ROW).alias("doc_id"), F.lit(True).alias("unknown"))
    told = found.join(stored(unknown, "unknown"), "doc_id", "left").where((F.col("lang_pred") == language.UNDETERMINED) | F.col("unknown"))
    told = stored(told.select(F.col("doc_id").alias(ROW), F.col("lang_pred").alias("__lang")), "languages")
    kept = rows.join(told, ROW, "left").where(F.coalesce(F.col("__lang") != language.UNDETERMINED, F.lit(True)))
    return kept.withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, that of the largest doc_id."""
    return _one_of_each(docs, exact_copies.find, "keep_id", -F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that of the smallest doc_id."""
    return _one_of_each(docs, near_copies.find, "component_id", F.col("doc_id"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; drop texts that are mostly such passages."""
    found = contamination.find(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination.cleaned(docs, found)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
