"""Documents that contain items of a benchmark, also in another order, by greedy string tiling.

Runs of three words are the seeds. One pass over the documents writes down
which of them have seeds of the benchmark, and where. These are joined with the
items on seeds that no leaked copy can do without. A pair that shares some is
tiled: the longest run of words that both still have unmarked is marked, again
and again. An item that is mostly covered, within a short stretch of text, has
leaked into the document, whatever order its passages stand in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from keyscope.llm.common import TEXT, bitmap, by_bytes, is_set, map_texts, named, stored, texts

#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
SPACELESS = (
    "\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001aff0-\U0001b16f\U00020000-\U0003ffff"
)
#: A word, or one letter of those scripts.
WORD = re.compile(rf"[^\W_{SPACELESS}]+|(?=[^\W_])[{SPACELESS}]")
#: The shortest tile, and the part of an item that tiles must cover.
TILE_WORDS = 3
COVERAGE = 0.7
#: An item with fewer words must stand in the text as a whole, and be rare: in this many documents, or this share of all.
PHRASE_WORDS, RARE_COUNT, RARE_SHARE = 5, 10, 0.001
#: Tiles count if they lie within this many times the item's length.
WINDOW = 2
#: Parts that the pairs of one seed or item are dealt over.
SALTS = 16
#: Bits of the filter for words and seeds of the benchmark, and words that a task remembers.
LEAST_BITS, MOST_BITS, KNOWN = 1 << 22, 1 << 29, 1 << 17


class WordHashes(dict):
    """The hash of each word met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def of(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seeds_of(words: np.ndarray, length: int = TILE_WORDS) -> np.ndarray:
    """A Karp-Rabin hash, modulo 2^64, of every ``length`` words in a row."""
    total = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return total ^ total >> np.uint64(31)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = TEXT,
    item_col: str = "item_id",
    item_text_col: str = TEXT,
    coverage: float = COVERAGE,
) -> DataFrame:
    """One row per document and benchmark item that it contains: both ids, ``n_words`` (of the item) and ``coverage``.

    ``coverage`` is the part of the item that tiles cover, at least the given
    one, within some window of twice the item's length. It must be reached in
    words, and also if words count for more the fewer documents have them, so
    that a question is not found where only its common words are. An item of fewer than ``PHRASE_WORDS`` words must
    stand in the document as a whole; if more than ``RARE_COUNT`` documents and
    a share of ``RARE_SHARE`` have it, it is an everyday phrase and not
    reported. Case and punctuation don't count; in scripts without spaces each
    letter is a word. Null or empty texts match nothing; repeated documents and
    items are reported each.
    """
    items = stored(_as_words(texts(benchmark, item_col, item_text_col)), "leaks")
    distinct = items.select("item", "words").dropDuplicates(["item"])
    rows = texts(docs, id_col, text_col)
    n_docs = rows.count()
    seen = stored(_scan(rows, distinct).withColumn("row", F.monotonically_increasing_id()), "leaks")
    counts = seen.where("hash IS NOT NULL").groupBy("hash").agg(F.sum("n").alias("n"))
    known = stored(_weighed(distinct, counts, n_docs, coverage), "leaks")
    hits = seen.where("hash IS NULL").select("row", "of", "places", "seeds")

    # which documents have seeds that no leaked copy can do without, and where
    salt = F.pmod("row", F.lit(SALTS)).cast("int").alias("salt")
    salted = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    needed = salted.select("item", "n_words", "salt", F.explode("needed").alias("seed"))
    places = hits.select("row", salt, F.explode(F.arrays_zip("places", "seeds")).alias("hit")).select("row", "salt", "hit.places", F.col("hit.seeds").alias("seed"))
    near = places.join(needed, ["seed", "salt"]).groupBy("row").agg(F.collect_set(F.struct("item", "n_words", "places")).alias("near"))
    parts = hits.join(near, "row").select("row", "places", "seeds", "near").mapInArrow(_stretches, "row long, item string, places array<int>, seeds array<long>")
    parts = stored(parts, "leaks")  # so that no task runs two Python processes at a time
    pairs = parts.select("*", salt).join(salted.drop("needed", "n_words"), ["item", "salt"])
    tiled = pairs.select("row", "item", "places", "seeds", "item_seeds", "weights").mapInArrow(_tiled(coverage), "row long, item string, n_words int, coverage double")
    found = stored(tiled.groupBy("row", "item", "n_words").agg(F.max("coverage").alias("coverage")), "leaks")

    often = F.col("count") > max(RARE_COUNT, RARE_SHARE * n_docs)
    everyday = found.where(F.col("n_words") < PHRASE_WORDS).groupBy("item").count().where(often)
    named_items = items.select("item", F.col("of.id").alias("item_id"))
    found = found.join(everyday, "item", "left_anti").join(hits.select("row", "of.id"), "row").join(named_items, "item")
    return found.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "n_words", "coverage")


def _as_words(items: DataFrame) -> DataFrame:
    """Each item's id, its words as hashes, and a digest of them that equal items share."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        hashes = WordHashes()
        for batch in by_bytes(batches):
            words = [hashes.of(text) for text in batch.column(1).to_pylist()]
            yield [batch.column(0), [blake2b(w.tobytes(), digest_size=16).hexdigest() for w in words], [w.view(np.int64) for w in words]]

    of = F.struct(named(items.columns[0]).alias("id")).alias("of")
    return map_texts(items.select(of, TEXT), task, "item string, words array<long>").where(F.size("words") > 0)


def _scan(rows: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with seeds of the benchmark: ``places`` (words before each) and ``seeds``.

    Further rows count in how many documents each ``hash`` of a word or seed
    stands. A filter of bounded size leaves out nearly all that no item has.
    """
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(TILE_WORDS))).distinct().collect()]

    def all_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch.column(0):
                own = words.values.to_numpy().view(np.uint64)
                both = np.concatenate([own, seeds_of(own, min(TILE_WORDS, len(own)))])
                yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64))], ["hash"])

    size = items.agg(F.sum(F.size("words"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(64 * size).bit_length()))
    known = rows.sparkSession.sparkContext.broadcast(bitmap(items.select("words").mapInArrow(all_hashes, "hash long"), bits))
    schema = StructType.fromDDL("places array<int>, seeds array<long>, hash long, n long")
    schema = StructType([StructField("of", StructType([StructField("id", rows.schema[0].dataType)])), *schema])
    arrow = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), Counter()

        def passing(values: np.ndarray) -> np.ndarray:
            return np.flatnonzero(is_set(known.value, (values & np.uint64(bits - 1)).astype(np.int64)))

        def counted() -> pa.RecordBatch:
            found = np.fromiter(counts, np.uint64, len(counts)).view(np.int64)
            empty = [pa.nulls(len(found), field.type) for field in arrow][:3]
            return pa.RecordBatch.from_arrays([*empty, pa.array(found), pa.array(list(counts.values()), pa.int64())], schema=arrow)

        for batch in by_bytes(batches):
            own, places, seeds = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                words = hashes.of(text)
                every = [seeds_of(words, length) for length in lengths]
                at = [passing(x) for x in every]
                place = np.concatenate(at) if at else np.zeros(0, np.int64)
                if len(place):
                    seed = np.concatenate([x[a] for x, a in zip(every, at, strict=True)])
                    order = np.argsort(place, kind="stable")
                    own.append(i)
                    places.append(place[order].astype(np.int32))
                    seeds.append(seed[order].view(np.int64))
                    counts.update(np.unique(seed).tolist())
                counts.update(np.unique(words[passing(words)]).tolist())
            ids = pa.StructArray.from_arrays([batch.column(0).take(pa.array(own, pa.int64()))], ["id"])
            none = pa.nulls(len(own), pa.int64())
            columns = [ids.cast(arrow[0].type), pa.array(places, arrow[1].type), pa.array(seeds, arrow[2].type), none, none]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)
            if len(counts) > KNOWN:
                yield counted()
                counts.clear()
        yield counted()

    return rows.mapInArrow(task, schema)


def _weighed(items: DataFrame, counts: DataFrame, n_docs: int, coverage: float) -> DataFrame:
    """Each item's seeds, the weights of its words by how few documents have them, and the seeds ``needed`` in any leaked copy."""
    words = items.select("item", F.lit(0).alias("kind"), F.posexplode("words").alias("place", "hash"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = own.values.to_numpy().view(np.uint64)
                found = seeds_of(own, min(TILE_WORDS, len(own))).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"item": [item] * len(found), "kind": pa.array([1] * len(found), pa.int32()), "place": pa.array(range(len(found)), pa.int32()), "hash": found}
                )

    both = words.union(items.mapInArrow(seeds, "item string, kind int, place int, hash long")).join(counts, "hash", "left")
    facts = both.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("kind", "place", "hash", F.coalesce("n", F.lit(1)).alias("n")))).alias("facts"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                kind, _, hashes, n = (x.to_numpy() for x in own.values.flatten())
                weights, hashes, often = np.log2(1 + n_docs / n[kind == 0]), hashes[kind == 1], n[kind == 1]
                rows.append((item, len(weights), hashes, weights, needed_seeds(hashes, often, weights, coverage)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    schema = StructType.fromDDL("item string, n_words int, item_seeds array<long>, weights array<double>, needed array<long>")
    arrow = to_arrow_schema(schema)
    return facts.mapInArrow(weigh, schema)


def needed_seeds(seeds: np.ndarray, often: np.ndarray, weights: np.ndarray, coverage: float) -> np.ndarray:
    """The rarest seeds, so many that all others together can't cover enough of the item."""
    least = weights.sum() * (coverage if len(weights) >= PHRASE_WORDS else 1) * (1 - 1e-9)
    length = len(weights) - len(seeds) + 1
    order, covered, total = np.argsort(-often, kind="stable"), np.zeros(len(weights), bool), 0.0
    for k, at in enumerate(order.tolist()):
        new = ~covered[at : at + length]
        total += weights[at : at + length][new].sum()
        if total >= least:
            return np.unique(seeds[order[k:]])
        covered[at : at + length] = True
    return np.unique(seeds)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and item, the stretches of text in which windows with a needed seed lie."""
    for batch in batches:
        for row, places, seeds, near in zip(batch.column(0).to_pylist(), *batch.columns[1:3], batch.column(3).to_pylist(), strict=True):
            places, seeds = places.values.to_numpy(), seeds.values.to_numpy()
            reach = {x["item"]: WINDOW * x["n_words"] for x in near}
            found: dict[str, list[list[int]]] = {}
            for item, at in sorted((x["item"], x["places"]) for x in near):
                stretches = found.setdefault(item, [])
                if not stretches or at - reach[item] > stretches[-1][1]:
                    stretches.append([at - reach[item], at])
                stretches[-1][1] = at + reach[item]
            cuts = [(item, *np.searchsorted(places, stretch).tolist()) for item, stretches in found.items() for stretch in stretches]
            for start in range(0, len(cuts), 64):
                part = cuts[start : start + 64]
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": pa.array([row] * len(part), pa.int64()),
                        "item": [item for item, _, _ in part],
                        "places": pa.array([places[a:b] for _, a, b in part], pa.list_(pa.int32())),
                        "seeds": pa.array([seeds[a:b] for _, a, b in part], pa.list_(pa.int64())),
                    }
                )


def _tiled(least: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, item, *arrays in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *batch.columns[2:], strict=True):
                places, seeds, own, weights = (x.values.to_numpy() for x in arrays)
                share = best_window(own, weights, places, seeds, least)
                if share >= least:
                    found.append({"row": row, "item": item, "n_words": len(weights), "coverage": share})
            yield pa.RecordBatch.from_pylist(found, FOUND)

    return task


FOUND = pa.schema({"row": pa.int64(), "item": pa.string(), "n_words": pa.int32(), "coverage": pa.float64()})


def best_window(item: np.ndarray, weights: np.ndarray, places: np.ndarray, seeds: np.ndarray, least: float) -> float:
    """The largest part of an item that tiles cover in a window, or 0 if that is less than ``least``.

    ``item`` and ``seeds`` are runs of words, ``places`` where those of a text
    begin. Windows are twice as long as the item, and begin at every half of
    its length.
    """
    own = np.isin(seeds, item)
    places, seeds = places[own].astype(np.int64), seeds[own]
    if not len(places):
        return 0.0
    length, width, step = len(weights) - len(item) + 1, WINDOW * len(weights), max(1, len(weights) // 2)
    starts = np.unique(places[:, None] // step - np.arange(-(-width // step) + 1)) * step
    starts = starts[starts >= 0]
    firsts, lasts = np.searchsorted(places, starts), np.searchsorted(places, starts + width - length, side="right")
    best, before = 0.0, None
    for start, first, last in zip(starts.tolist(), firsts.tolist(), lasts.tolist(), strict=True):
        inside, at = seeds[first:last], places[first:last] - start
        same = (inside.tobytes(), at.tobytes())
        if same == before or not last > first:
            continue  # as where one word is repeated again and again
        before = same
        reachable = np.zeros(len(weights), bool)
        for k in range(length):
            reachable[k : k + len(item)] |= np.isin(item, inside)
        if weights[reachable].sum() >= max(least, best) * weights.sum() * (1 - 1e-9):
            best = max(best, tile(item, weights, at, inside, width))
            if best == 1:
                break
    return best if best >= least else 0.0


def tile(item: np.ndarray, weights: np.ndarray, places: np.ndarray, seeds: np.ndarray, width: int) -> float:
    """The part of an item that tiles cover, by words or by weight, whichever is less.

    Tiles are the longest common unmarked runs; each word is used once on both sides.
    """
    length = len(weights) - len(item) + 1
    text, taken = np.zeros(width, np.int64), np.zeros(width, bool)
    text[places], taken[places] = seeds, True
    order = np.argsort(item, kind="stable")
    low, high = np.searchsorted(item[order], seeds, "left"), np.searchsorted(item[order], seeds, "right")
    sizes = high - low
    if sizes.sum() > 4 * (len(item) + width):  # repeated words: compare at every distance
        apart = np.arange(1 - len(item), width)
    else:
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        apart = np.unique(np.repeat(places, sizes) - order[at])
    runs = []
    for d in apart.tolist():
        i, end = max(0, -d), min(len(item), width - d)
        same = np.zeros(end - i + 2, np.int8)
        same[1:-1] = (item[i:end] == text[i + d : end + d]) & taken[i + d : end + d]
        edges = np.flatnonzero(np.diff(same)).tolist()
        runs += [(a - b - length + 1, i + a, i + a + d) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    if len(weights) < PHRASE_WORDS:
        return float(any(-n == len(weights) for n, _, _ in runs))
    heapify(runs)
    marked, used = np.zeros(len(weights), bool), np.zeros(width, bool)
    while runs and not marked.all():
        n, i, j = heappop(runs)
        free = np.zeros(2 - n, np.int8)
        free[1:-1] = ~(marked[i : i - n] | used[j : j - n])
        edges = np.flatnonzero(np.diff(free)).tolist()
        if edges == [0, -n]:
            marked[i : i - n] = used[j : j - n] = True
        else:  # what is left of a run in which words have been marked since
            for a, b in zip(edges[::2], edges[1::2], strict=True):
                if b - a >= length:
                    heappush(runs, (a - b, i + a, j + a))
    return 1.0 if marked.all() else float(min(marked.mean(), weights[marked].sum() / weights.sum()))
