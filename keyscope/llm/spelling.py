"""Spelling variants: rare words that differ in one letter from a much more frequent one.

Every deletion and replacement of a letter of every word is looked up in Bloom
filters over the vocabulary, one for each word length. Only what they let
through is joined with the vocabulary, which removes the false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import TEXT, by_bytes, map_texts, stored, texts

#: Letters of words, after A-Z have become a-z.
LETTERS = "a-zÀ-ÿ"
#: Words that a task counts before it hands the counts on.
MOST_COUNTED = 1 << 19
#: Longer words share one filter.
LONGEST = 64
#: Blocks of 64 bits for all filters together: one for this many words, up to a limit.
WORDS_PER_BLOCK, MOST_BLOCKS = 3, 1 << 23
#: Blocks that are merged, and letters that are edited, at once.
SLICE, CELLS = 1 << 13, 1 << 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def count_words(docs: DataFrame, *, min_chars: int = 7, min_count: int = 2, text_col: str = TEXT) -> DataFrame:
    """``word`` and ``n`` for each run of letters that is long and frequent enough; only A-Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        seen: Counter[str] = Counter()
        for batch in by_bytes(batches):
            for text in pc.ascii_lower(batch.column(1)).to_pylist():
                seen.update(word.findall(text))
            if len(seen) > MOST_COUNTED:
                yield [pa.array(list(seen), pa.string()), list(seen.values())]
                seen.clear()
        yield [pa.array(list(seen), pa.string()), list(seen.values())]

    rows = texts(docs.select(F.lit("").alias("word"), F.col("`" + text_col.replace("`", "``") + "`").alias(TEXT)), "word")
    counted = map_texts(rows, count, "n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, *, ratio: int = 10) -> DataFrame:
    """One row per word of ``words`` (distinct ``word``, and ``n``): also ``form``, ``root``, ``n_near`` and ``form_n``.

    Words are near if one inserted, deleted or replaced letter makes them
    equal; ``n_near`` is how many such words a word has. The most frequent of
    them (of equally frequent ones the first in code-point order) is the
    word's ``form`` if it is at least ``ratio`` times as frequent, and
    ``form_n`` its count; else both are null. ``root`` is the last word that
    is reached by going from form to form, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = stored(words.select("word", "n", word_hash().alias("hash"), F.length("word").alias("length")), "spelling")
    near = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("word"))).alias("best")
    found = words.select("word", "n").join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    is_form = -F.col("best.minus") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word",
            "n",
            F.when(is_form, F.col("best.word")).alias("form"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.minus")).alias("form_n"),
        ),
        "spelling",
    )
    roots = last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until it ends. Every round doubles the steps taken, so that a few suffice."""
    while True:
        further = links.select(F.col("word").alias("at"), F.col("root").alias("further"))
        links = stored(links.join(further, F.col("root") == F.col("at"), "left").drop("at"), "spelling")
        going = links.where("further is not null").limit(1).count()
        links = links.select("word", F.coalesce("further", "root").alias("root"))
        if not going:
            return links


def word_hash():
    """:func:`hashes_of` as a column over ``word``."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        result = np.zeros(len(column), np.uint64)
        for rows, codes in same_length(column):
            result[rows] = hashes_of(codes)
        return pa.array(result.view(np.int64))

    return hashed("word")


def same_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length, as a matrix of code points, with the rows they come from; long ones in small groups."""
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(lengths[order]) > 0])) if len(order) else []
    for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
        length = int(lengths[order[start]])
        step = max(1, CELLS // max(1, length))
        for first in range(start, end, step) if length else ():
            rows = order[first : min(end, first + step)]
            words = np.array(column.take(pa.array(rows)).to_pylist(), f"U{length}")
            yield rows, words.view(np.uint32).reshape(len(rows), length).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, BASE, np.uint64))


def hashes_of(codes: np.ndarray) -> np.ndarray:
    """A polynomial of the code points, modulo 2^64; the hash of an edited word follows from that of the word."""
    return (codes * powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters by word length: all bits of a word lie in one block of 64."""

    def __init__(self, counts: dict[int, int]):
        share = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / max(1, sum(counts.values())))
        self.sizes = np.zeros(LONGEST + 1, np.uint64)
        for length, n in counts.items():
            self.sizes[length] = max(1, int(n * share) // WORDS_PER_BLOCK)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.blocks = np.zeros(0, np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and its bits there."""
        mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        block = self.starts[length] + ((mixed >> np.uint64(32)) * self.sizes[length] >> np.uint64(32))
        bits = np.zeros_like(mixed)
        for shift in range(0, 30, 6):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64), bits

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if not self.sizes[length]:
            return np.zeros(hashes.shape, bool)
        block, bits = self.places(hashes, length)
        return self.blocks[block] & bits == bits


def fill_filters(words: DataFrame) -> Filters:
    """Filters over ``hash`` and ``length`` of all words."""
    words = words.select("hash", F.least("length", F.lit(LONGEST)).alias("length"))
    filters = Filters({r.length: r.n for r in words.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for length in np.unique(lengths).tolist():
                block, bits = filters.places(hashes[lengths == length], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block // SLICE), pa.array((block % SLICE).astype(np.int32)), pa.array(bits.view(np.int64))], ["slice", "at", "bits"]
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers, at, bits = (c.to_numpy() for c in batch.columns)
            for number in np.unique(numbers).tolist():
                own = numbers == number
                np.bitwise_or.at(merged.setdefault(number, np.zeros(SLICE, np.uint64)), at[own], bits[own].view(np.uint64))
        for number, blocks in merged.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int64()), "blocks": [blocks.tobytes()]})

    placed = words.mapInArrow(place, "slice long, at int, bits long")
    blocks = np.zeros(-(-int(filters.sizes.sum()) // SLICE) * SLICE, np.uint64)
    for number, packed in placed.repartition("slice").mapInArrow(merge, "slice long, blocks binary").toLocalIterator():
        blocks[number * SLICE : (number + 1) * SLICE] = np.frombuffer(bytes(packed), np.uint64)
    filters.blocks = blocks
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that are one edit apart, in both directions.

    A pair is found from its longer word by a deletion, or from the word with
    the greater letter by a replacement. Candidates carry hashes instead of
    words, so that very long words cost no more than short ones.
    """
    filters = fill_filters(words)
    blocks, filters.blocks = words.sparkSession.sparkContext.broadcast(filters.blocks), None
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = sorted(ord(r.letter) for r in letters.collect() if r.letter)  # at most as many as LETTERS has

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters.blocks = blocks.value
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            for rows, codes in same_length(batch.column(0)):
                for row, at, letter, target in edits(codes, alphabet, filters):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "of": pa.array(hashes[rows[row]]),
                            "at": pa.array(at.astype(np.int32)),
                            "letter": pa.array([letter] * len(row), pa.string()),
                            "target": pa.array(target.view(np.int64)),
                        }
                    )

    found = words.select("word", "hash").mapInArrow(probe, "of long, at int, letter string, target long")
    target = words.select(F.col("hash").alias("target"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    source = words.select(F.col("hash").alias("of"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    edited = F.concat(F.expr("substring(a, 1, at)"), "letter", F.expr("substring(a, at + 2)"))
    pairs = stored(found.join(target, "target").join(source, "of").where(edited == F.col("b")).select("a", "a_n", "b", "b_n"), "spelling")
    return pairs.selectExpr("a as word", "b as near", "b_n as near_n").union(pairs.selectExpr("b", "a", "a_n"))


def edits(codes: np.ndarray, alphabet: list[int], filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, str, np.ndarray]]:
    """The edits of words of one length that the filters may hold: word, place, new letter (none: deleted) and hash."""
    length = codes.shape[1]
    scale = powers(length)
    terms = codes * scale
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    if length > 1:
        # what follows the deleted letter moves up by one place
        target = before - terms + (whole - before) * np.uint64(INVERSE)
        hit = filters.may_hold(target, min(length - 1, LONGEST))
        hit[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal letters gives the same word
        row, at = np.nonzero(hit)
        yield row, at, "", target[row, at]
    for letter in alphabet:
        row, at = np.nonzero(codes > letter)
        target = whole[row, 0] - terms[row, at] + np.uint64(letter) * scale[at]
        hit = filters.may_hold(target, min(length, LONGEST))
        yield row[hit], at[hit], chr(letter), target[hit]
