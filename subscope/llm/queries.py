"""The operators applied to the tables of a folder, one function a query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm import contamination, exact_copies, language, language_model, licences, near_copies, packing, periodic_runs, repeated_passages, token_files, toxicity, web_archive, whitening
from subscope.llm.texts import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.find(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels"), fold(5) != 0)
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that it states."""
    return licences.scan(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files, as read back from them."""
    return token_files.read(token_files.write(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    network = language.learn(docs, fold(4) != 2)
    return language.identify(docs, network).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words and test items that it shares with the benchmark."""
    found = contamination.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = contamination.n_hit()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; a fifth of the documents is held out of the model."""
    scored = language_model.score(_table(spark, folder, "documents"), fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of four words."""
    return near_copies.find(_table(spark, folder, "documents"), length=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in the web archive, as looked up there by URL."""
    pages = _table(spark, folder, "pages")
    return web_archive.lookup(web_archive.write(pages), pages, payloads=False).drop("url", "payload")


def repetitions(docs: DataFrame) -> DataFrame:
    """Every document with the number of its periodic runs, the one of most periods, and digests of all.

    Of runs with equally many periods the first counts, then that of the
    smallest period. Without a run, its four columns are null.
    """
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    best = F.aggregate("runs", F.element_at("runs", 1), lambda done, x: F.when(more(x, done), x).otherwise(done))
    listed = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    found = periodic_runs.find(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that repeat an earlier one, and a digest of the others."""
    found = repeated_passages.find(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in 32 uncorrelated coordinates, one row each.

    Embeddings are taken in fixed-point form: 64ths, counted from -1,000,000.
    Those with an entry that is no finite number, or too large for that form,
    are left out.
    """
    finite = "embedding is not null and not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
    fixed = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000).cast("long")))
    found = whitening.whiten(_table(spark, folder, "embeddings").where(finite).select("vec_id", fixed.alias("x")), components=32)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
