"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Two fingerprints with few differing bits have, for some start, a chain of
neighbouring segments whose differences stay within their proportional part of
the allowed total, however long the chain gets. With 3 bits and 4 segments
around a ring this means: some segment is equal and the next one differs in at
most one bit. Fingerprints that agree on the first and on three quarters of
the second become candidates; the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import TEXT, by_bytes, map_texts, named, stored, texts
from keyscope.llm.components import connected_components

BITS = 64
SEED = 42
#: Fingerprints of one bucket that are compared at once; larger buckets are cut into blocks of about this size.
BLOCK = 2_048


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text over its runs of ``words`` words, A-Z taken as a-z.

    A bit is set if it is set in more than half of the hashes of the runs,
    repeats included. A text with fewer words is one run; one without words has
    the fingerprint 0.
    """
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    last = ends[min(words, len(parts)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    hashed = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)], np.uint64
    )
    bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashed), 1 << 16):
        bits += np.unpackbits(hashed[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashed)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """One row per document: its id and ``fingerprint``, the 64 bits as a signed long."""

    def task(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches):
            found = np.array([fingerprint(text, words) for text in batch.column(1).to_pylist()], np.uint64)
            yield [batch.column(0), found.astype(np.int64)]

    return map_texts(texts(docs, id_col, text_col), task, "fingerprint long")


def chain_keys(column: str = "fingerprint") -> list:
    """The bucket keys of a fingerprint: each segment whole, with each three quarters of the next one."""
    keys = []
    for start in range(4):
        ring = F.expr(f"(shiftleft({column}, {16 * start}) | shiftrightunsigned({column}, {BITS - 16 * start}))") if start else F.col(column)
        chain = F.shiftrightunsigned(ring, 32)  # this segment and the next
        for quarter in range(4):
            kept = 0xFFFFFFFF ^ (0xF << 4 * quarter)
            keys.append(chain.bitwiseAND(F.lit(kept).cast("long")).bitwiseOR(F.lit((4 * start + quarter) << 32).cast("long")))
    return keys


def near_links(found: DataFrame, most: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all that differ in at most ``most`` (up to 3) bits.

    In a bucket of near copies not every pair is returned, only enough of them
    to connect what is within reach. A large bucket is cut into blocks, and
    each two blocks are compared in a task of their own.
    """
    if not 0 <= most <= 3:
        raise ValueError("the segments are made for distances of up to 3 bits")
    keyed = found.select("fingerprint", F.explode(F.array(*chain_keys())).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    shared = stored(sizes.where("size > 1"), "simhash")
    pairs = shared.where("size = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most)

    larger = shared.where("size > 2").select(F.col("key").alias("of"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    members = (
        keyed.join(larger, F.col("key") == F.col("of"))
        .select("key", "fingerprint", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )
    grouped = members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            a, b = spanning_links(group, most)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.union(grouped.mapInArrow(compare, "a long, b long")).distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each run of equal (key, i, j); a run may go on in the next batch."""
    rest, rest_key = [], None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
        values = batch.column(3).to_numpy()
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True):
            if start == end:
                continue
            key = tuple(keys[:, start])
            if rest and key != rest_key:
                yield np.concatenate(rest)
                rest = []
            rest.append(values[start:end])
            rest_key = key
    if rest:
        yield np.concatenate(rest)


def spanning_links(group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of a group as all pairs within ``most`` bits would."""
    values = np.unique(group)
    open_, a, b = np.ones(len(values), bool), [], []
    for first in range(len(values)):
        if not open_[first]:
            continue
        open_[first] = False
        reached = [first]
        while reached:  # each fingerprint looks once for those not reached yet
            at = reached.pop()
            left = np.flatnonzero(open_)
            near = left[np.bitwise_count((values[left] ^ values[at]).view(np.uint64)) <= most]
            open_[near] = False
            reached += near.tolist()
            a.append(np.full(len(near), values[at]))
            b.append(values[near])
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def near_duplicates(
    docs: DataFrame, *, words: int = 3, most: int = 3, id_col: str = "doc_id", text_col: str = TEXT
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Two documents are linked if their fingerprints differ in at most ``most``
    bits; ``component_id`` is the smallest id that a document is linked to,
    directly or through others, its own included. A null or empty text has the
    fingerprint 0 and is linked like any other. Null ids are never the smallest
    unless a group has no other; repeated rows are returned each.
    """
    found = stored(fingerprints(docs, words=words, id_col=id_col, text_col=text_col), "simhash")
    distinct = found.groupBy("fingerprint").agg(F.min(named(id_col)).alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), most))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id")).withColumnRenamed("root", "of_root")
    component = rooted.join(smallest, F.col("root") == F.col("of_root")).select("of", "component_id")
    return found.join(component, F.col("fingerprint") == F.col("of")).select(
        named(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
