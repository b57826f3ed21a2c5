"""The language of a text, by Bloom filters that answer for all languages at once.

Sequences of three letters that are typical of a language are entered into
bit-sliced filters: each slot holds one bit per language, so that one lookup
returns every language that has the sequence. A text's answers are counted per
language and corrected for the filters' false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import TEXT, by_bytes, map_texts, named, texts

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Documents of each language that the filters are built from, about, a sample by hash of the id ...
MAX_PER_LANGUAGE = 1_000
#: ... and of all languages together at most; rare and common languages get equal parts.
MAX_LABELLED = 50_000
#: A sequence is typical of a language if it makes up this share of the language's text at least ...
LEAST_SHARE = 1e-5
#: ... and is at least this much of what all languages together have of it, by share.
OWN_PART = 0.3
HASHES = 3
SLOTS_PER_SEQUENCE = 16


class Filters(NamedTuple):
    """languages: by bit. slots: by 63 languages, one number per slot. wrong: how often each bit answers by chance."""

    languages: list[str]
    slots: np.ndarray
    wrong: np.ndarray


def sequences(texts_: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of three letters or word borders as numbers, and how many each text has."""
    joined = [" " + NOT_LETTERS.sub(" ", text.lower()).strip() + " " for text in texts_]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(len(texts_), np.int64)
    packed = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    lengths = np.array([len(x) for x in joined])
    ends = np.cumsum(lengths)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = inside[ends - 2] = False  # these would reach into the next text
    counts = np.maximum(lengths - 2, 0)
    return packed[inside[:-2]], counts


def places(packed: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each sequence; size is a power of two."""
    mixed = packed * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [(mixed >> np.uint64(64 - 21 * (i + 1))) & np.uint64(size - 1) for i in range(HASHES)]


def train_language(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = TEXT,
    lang_col: str = "lang",
    max_per_language: int = MAX_PER_LANGUAGE,
) -> Filters:
    """Build the filters from documents whose language is known; rows without one are left out.

    A sequence is entered for each language it is typical of. Their number is
    bounded by LEAST_SHARE, however large the table is.
    """
    known = docs.select(named(id_col).alias("of"), named(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("of").isNotNull()
    )
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").limit(MAX_LABELLED)
    drawn = F.pmod(F.xxhash64("of"), F.lit(1 << 30)) / (1 << 30)  # even, and the same in every run
    sample = known.join(F.broadcast(sizes), "lang").where(drawn * F.col("size") < max_per_language)
    sample = sample.orderBy(drawn * F.col("size"), "of").limit(MAX_LABELLED).select("of", "lang")
    rows = texts(docs.where(named(lang_col).isNotNull()), id_col, text_col)
    labelled = rows.join(F.broadcast(sample), named(id_col) == F.col("of")).select("lang", TEXT)

    def task(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches, 1 << 20):
            packed, counts = sequences(batch.column(1).to_pylist())
            languages, which = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            of = np.repeat(which, counts)
            for i, language in enumerate(languages):
                found, n = np.unique(packed[of == i], return_counts=True)
                yield [pa.array([str(language)] * len(found), pa.string()), found.astype(np.int64), n]

    counted = map_texts(labelled, task, "sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), "lang").select("lang", "sequence", (F.col("n") / F.col("total")).alias("share"))
    typical = [r for r in shares.where(F.col("share") >= LEAST_SHARE).collect()]
    everywhere: dict[int, float] = {}
    for r in typical:
        everywhere[r.sequence] = everywhere.get(r.sequence, 0.0) + r.share
    languages = sorted({r.lang for r in typical})
    size = 1 << max(10, (SLOTS_PER_SEQUENCE * len(everywhere)).bit_length())
    slots = np.zeros((1 + len(languages) // 63, size), np.uint64)
    for bit, language in enumerate(languages):
        own = [r.sequence for r in typical if r.lang == language and r.share >= OWN_PART * everywhere[r.sequence]]
        for place in places(np.array(own, np.int64).astype(np.uint64), size):
            slots[bit // 63, place] |= np.uint64(1 << bit % 63)
    filled = np.array([(slots[b // 63] >> np.uint64(b % 63) & np.uint64(1)).mean() for b in range(len(languages))])
    return Filters(languages, slots, filled**HASHES)


def detect_language(docs: DataFrame, filters: Filters, *, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the share of the answers that name this language.

    The whole text counts. A text that is null or has no letter is ``und`` with
    score 0. A text none of whose sequences is typical of a language gets the
    first language with score 0. Repeated rows are judged each.
    """
    languages, slots, wrong = filters

    def task(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches, 1 << 20):
            found_texts = batch.column(1).to_pylist()
            packed, counts = sequences(found_texts)
            answers = []
            found = places(packed, slots.shape[1])
            for row in slots:
                mask = row[found[0]]
                for place in found[1:]:
                    mask &= row[place]
                answers.append(mask)
            owner = np.repeat(np.arange(len(counts)), counts)
            hits = np.zeros((len(counts), max(1, len(languages))))
            for bit in range(len(languages)):
                has = (answers[bit // 63] >> np.uint64(bit % 63) & np.uint64(1)).astype(bool)
                hits[:, bit] = np.bincount(owner[has], minlength=len(counts))
            if languages:
                hits = np.maximum(hits - counts[:, None] * wrong, 0) / (1 - np.minimum(wrong, 0.99))
            best, total = hits.argmax(axis=1), hits.sum(axis=1)
            score = np.divide(hits.max(axis=1), total, out=np.zeros(len(counts)), where=total > 0)
            letters = np.array([any(map(str.isalpha, text)) for text in found_texts], bool)  # ½ and Ⅷ are none
            predicted = [languages[b] if ok and languages else UNKNOWN for b, ok in zip(best, letters, strict=True)]
            yield [batch.column(0), predicted, np.where(letters, score, 0.0)]

    return map_texts(texts(docs, id_col, text_col), task, "lang_pred string, score double")
