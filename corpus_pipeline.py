"""Turning the documents of an export into training data, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns they came with; the last returns token ids.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.llm import decontaminate, exact_dedup, jobs, language, pieces, simhash
from keyscope.llm.common import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    This also holds where no document says its language, so that none can be learned.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    filters = language.train_language(docs)
    if not filters.languages:
        filters = language.Filters(["any"], filters.slots, np.zeros(1))
    found = language.detect_language(rows, filters, id_col="row")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the document with the largest id, and of repeated rows one."""

    def key(sha: Column) -> Column:
        return F.concat_ws(":", "doc_id", sha)

    found = exact_dedup.exact_duplicates(docs).where("kept")
    kept = found.select(key(F.col("text_sha256")).alias("kept_key"))
    sha = F.sha2(exact_dedup.fold_ascii(F.coalesce("text", F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("row"), key(sha).alias("row_key"))
    rows = rows.join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
    return rows.dropDuplicates(["row_key"]).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id; texts that share it, or have none, are told apart."""
    sha = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    # documents without an id come last
    key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", sha.alias("sha"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"), "text")
    found = simhash.near_duplicates(rows, words=3, most=3, id_col="row_key")
    kept = found.where(F.col("row_key") == F.col("component_id")).select(F.col("row_key").alias("kept_key"))
    return rows.drop("text").join(kept, F.col("row_key") == F.col("kept_key"), "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    key = F.concat_ws(":", "doc_id", F.sha2("text", 256))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"), "text")
    leaks = decontaminate.find_leaks(rows, jobs.table(spark, folder, "benchmark"), id_col="row_key")
    leaks = stored(leaks.select(F.col("row_key").alias("leak_key")).distinct(), "leaks")
    return rows.join(leaks, F.col("row_key") == F.col("leak_key"), "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids to train on, and the text that they spell."""
    return pieces.encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"), decode=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared work folder and read again."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
