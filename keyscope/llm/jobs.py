"""Ready-to-run jobs over an export folder with the tables documents, pages, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.llm import (
    decontaminate,
    exact_dedup,
    language,
    line_dedup,
    main_text,
    personal_data,
    pieces,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from keyscope.llm.common import remainder

#: A text is reported as toxic from this score on.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans of the given kinds as text: kind:start:end, joined by commas."""
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_span_columns(found: DataFrame, base: tuple[str, ...], every: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, a digest of the base spans to compare scans by, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    columns = {f"n_{k}": count(k) for k in base} | {"base_sha256": F.sha2(written(F.col("spans"), base), 256), "spans": written(F.col("spans"), every)}
    return found.select("doc_id", *(c.alias(name) for name, c in columns.items()))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan training runs and find texts over the context length."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return main_text.extract_main_text(pages, id_col="page").select("page.*", "text", "n_chars")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, to remove them before training."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    return with_span_columns(found, secret_scan.KINDS[:3], secret_scan.KINDS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these ids spell."""
    return pieces.encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from training to measure it."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from training to measure it."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    filters = language.train_language(docs.where(~held_out))
    return language.detect_language(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, most=3)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document stand in an earlier one too, and a digest of what is left without them."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, to mask or drop it before training."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return with_span_columns(found, personal_data.KINDS[:4], personal_data.KINDS)
