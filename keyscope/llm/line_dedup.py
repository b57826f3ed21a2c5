"""Lines that several documents share, such as licence notes and menus, kept in one document only.

Most lines occur once. Two Bloom filters tell them apart without moving any
text: one has the bits that some line has set, the other those set at least
twice. Only lines whose bits were all set twice can occur in two documents;
they alone are shuffled, compared as a whole, and keep their first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import TEXT, by_bytes, is_set, map_texts, named, stored, texts

SPACE = " \t\n\x0b\x0c\r"
#: Bits of each filter: about this many per line, a power of two within these limits.
BITS_PER_LINE, LEAST_BITS, MOST_BITS = 12, 1 << 20, 1 << 29
#: Bytes of a filter that are merged at once.
SLICE = 1 << 16
#: A line with more than this share of all suspected rows is joined by broadcast; there can't be more than 10,000 such lines.
FREQUENT = 1e-4


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 10, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """One row per document: its id, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped``.

    Lines end at a line feed. They are equal if they are the same without white
    space at both ends and with A-Z in lower case. A line of at least
    ``min_chars`` characters that stands in several documents stays in the one
    with the smallest id, as often as it stands there. Shorter lines, empty ones
    too, always stay. A null or empty text is one empty line. Rows with the same
    id count as one document; rows without an id as one that comes last.

    The filters have at most ``MOST_BITS`` bits, so that every task can hold
    them. Over some hundred million lines they let more and more unrepeated
    lines through, which costs a larger shuffle but changes no result.
    """
    rows = texts(docs, id_col, text_col)
    twice = rows.sparkSession.sparkContext.broadcast(seen_twice(rows, min_chars))
    suspects = stored(map_texts(rows, _suspects(twice, min_chars), "line string").withColumn("sha", F.sha2("line", 256)), "lines")
    suspects = suspects.withColumnRenamed(id_col, "id") if id_col != "id" else suspects

    counted = suspects.groupBy("sha", "line").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"), F.count("id").alias("numbered")
    )
    several = (F.col("first") < F.col("last")) | (F.col("numbered") > 0) & (F.col("numbered") < F.col("n"))
    repeated = stored(counted.where(several).select(F.col("sha").alias("of"), "first", "n"), "lines")
    # where one line makes up much of the table, its rows stay where they are
    often = F.col("n") > F.lit(FREQUENT * suspects.count())
    frequent = F.broadcast(repeated.where(often).select("of", "first"))
    places = suspects.select("id", "sha").join(frequent, F.col("sha") == F.col("of"), "left").drop("of")
    others = places.where("first is null").drop("first").join(repeated.where(~often).drop("n"), F.col("sha") == F.col("of")).drop("of")
    later = F.col("id").isNull() | (F.col("id") > F.col("first"))
    drops = places.where("first is not null").unionByName(others).where(later).groupBy("id").agg(F.collect_set("sha").alias("shas"))

    joined = rows.join(drops.withColumnRenamed("id", "of"), named(id_col).eqNullSafe(F.col("of")), "left")
    document = F.struct(named(id_col).alias("id"), F.coalesce("shas", F.array().cast("array<string>")).alias("shas"))
    kept = map_texts(joined.select(document.alias("document"), TEXT), _keep(min_chars), "text string, n_lines long, n_dropped long")
    return kept.select(F.col("document.id").alias(id_col), "text", "n_lines", "n_dropped")


def line_keys(column: pa.Array, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """The lines by which documents are compared: the number of the text that each stands in, and the line."""
    lines = pc.split_pattern(column, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=SPACE))
    long_enough = pc.greater_equal(pc.utf8_length(keys), min_chars)
    return pc.list_parent_indices(lines).filter(long_enough).to_numpy(zero_copy_only=False), keys.filter(long_enough)


def line_hashes(keys: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys.to_pylist()), np.uint64, len(keys))


def filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each hash, one row per hash."""
    halves = np.stack([hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)], axis=1)
    return (halves & np.uint64(bits - 1)).astype(np.int64)


def set_bits(bloom: np.ndarray, places: np.ndarray) -> None:
    """Set bits given in ascending order."""
    if len(places):
        at = places >> 3
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        bloom[at[starts]] |= np.bitwise_or.reduceat(np.left_shift(1, places & 7).astype(np.uint8), starts)


def seen_twice(rows: DataFrame, min_chars: int) -> np.ndarray:
    """The second filter over all texts, packed into bytes.

    Each task fills both filters over its rows. Merging is exact, in any order:
    a bit was set twice if it was so in one task, or once in each of two.
    """
    n_lines = rows.agg(F.sum(F.octet_length(TEXT) - F.octet_length(F.replace(TEXT, F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(BITS_PER_LINE * n_lines).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in by_bytes(batches):
            parents, keys = line_keys(batch.column(1), min_chars)
            hashes = line_hashes(keys)
            order = np.lexsort((hashes, parents))
            parents, hashes = parents[order], hashes[order]
            new = np.ones(len(hashes), bool)  # a line counts once in a document
            new[1:] = (parents[1:] != parents[:-1]) | (hashes[1:] != hashes[:-1])
            places, times = np.unique(filter_places(hashes[new], bits), return_counts=True)
            set_bits(twice, places[(times > 1) | is_set(once, places)])
            set_bits(once, places)
        yield from _slices(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for number, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (np.frombuffer(unpack(x), np.uint8) for x in packed)
                if number in merged:
                    before = merged[number]
                    merged[number] = [before[0] | once, before[1] | twice | before[0] & once]
                else:
                    merged[number] = [once, twice]
        pack = zstandard.ZstdCompressor().compress
        for number, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "twice": [pack(twice.tobytes())]})

    found = rows.mapInArrow(fill, "slice int, once binary, twice binary").repartition("slice").mapInArrow(merge, "slice int, twice binary")
    whole = np.zeros(bits // 8, np.uint8)
    for number, packed in found.toLocalIterator():
        whole[number * SLICE : (number + 1) * SLICE] = np.frombuffer(zstandard.ZstdDecompressor().decompress(bytes(packed)), np.uint8)
    return whole


def _slices(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for start in range(0, len(once), SLICE):
        part = slice(start, start + SLICE)
        if once[part].any():
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array([start // SLICE], pa.int32()), "once": [pack(once[part].tobytes())], "twice": [pack(twice[part].tobytes())]}
            )


def _suspects(twice, min_chars: int):
    """Yield every line whose bits were set twice, once per document."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bloom = twice.value
        for batch in by_bytes(batches):
            parents, keys = line_keys(batch.column(1), min_chars)
            hit = is_set(bloom, filter_places(line_hashes(keys), len(bloom) * 8)).all(axis=1)
            pairs = dict.fromkeys(zip(parents[hit].tolist(), keys.filter(pa.array(hit)).to_pylist(), strict=True))
            yield [batch.column(0).take(pa.array([p for p, _ in pairs], pa.int64())), [line for _, line in pairs]]

    return task


def _keep(min_chars: int):
    """Leave out the lines whose digests a document comes with."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in by_bytes(batches):
            kept, before, dropped = [], [], []
            for shas, text in zip(batch.column(0).field("shas").to_pylist(), batch.column(1), strict=True):
                lines = text.as_py().split("\n")
                before.append(len(lines))
                if shas:
                    _, keys = line_keys(pa.array([text.as_py()]), 0)
                    out = set(shas)
                    lines = [
                        line
                        for line, key in zip(lines, keys.to_pylist(), strict=True)
                        if len(key) < min_chars or sha256(key.encode()).hexdigest() not in out
                    ]
                dropped.append(before[-1] - len(lines))
                kept.append("\n".join(lines))
            yield [batch.column(0), kept, before, dropped]

    return task
