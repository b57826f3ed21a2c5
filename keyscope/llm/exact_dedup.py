"""Exact duplicates among texts, also where one text makes up much of the table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import named, texts

#: Parts that the copies of one text are dealt over before they are combined.
SALTS = 16


def fold_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after :func:`fold_ascii`; null
    counts as empty. Of equal texts the row with the largest id stays:
    ``keep_id`` names it in every row of the group. Ids are compared as they
    are; a null id stays only where the group has no other, and rows that share
    both id and text stand or fall together.

    Copies are combined in three steps: within each task, then among the rows
    of one salt, then across salts. Each step compares the whole text, not just
    its digest, and no step gathers a group: it keeps a maximum and a count.
    """
    rows = texts(docs, id_col, text_col).select(
        named(id_col).alias("id"), fold_ascii(F.col("text")).alias("content")
    )
    hashed = rows.select("id", "content", *_digests("content"))
    # the first aggregate runs in each task before rows move, then once for each salt
    salted = hashed.groupBy(*DIGESTS, "content", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")).agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size")
    )
    groups = salted.groupBy(*DIGESTS, "content").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    winners = groups.select(*(F.col(c).alias(f"of_{c}") for c in DIGESTS), "keep_id", "group_size")
    same = [F.col(c) == F.col(f"of_{c}") for c in DIGESTS]
    return hashed.select("id", *DIGESTS).join(winners, same).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


#: What a row is matched to its group by: two independent digests and the length.
DIGESTS = ("sha", "hash", "length")


def _digests(content: str) -> list[Column]:
    return [F.sha2(content, 256).alias("sha"), F.xxhash64(content).alias("hash"), F.octet_length(content).alias("length")]
