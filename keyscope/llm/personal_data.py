"""Personal data in text: known forms, and identifiers that stand where personal data usually stands.

E-mail addresses, network addresses, card and phone numbers are found by their
form. They are the seeds: the words before them are patterns, and each pattern
is linked to all numbers of that length that follow it anywhere in the corpus.
Trust goes back and forth over this graph. A pattern is trusted for phone or
card numbers if these are most of what follows it, a number if a trusted
pattern precedes it. This goes on until no further pattern becomes trusted.
What stands after a trusted pattern and is as long as such a number is then
reported too, whatever its form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyscope.llm.common import TEXT, by_bytes, map_texts, named, stored, texts

KINDS = ("email", "ip", "card", "phone", "context")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# every run of digits is taken as a whole, so that long ones are read once
ADDRESS = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Anything that could be an identifier.
IDENTIFIER = re.compile(r"(?<![\w@.+-])[A-Za-z]{0,4}[/-]?[0-9][A-Za-z0-9/-]{3,30}[A-Za-z0-9](?![\w@-])")
TOKEN = re.compile(r"[^\W_]+|[^\w\s]")
#: How far back the words of a pattern are looked for.
REACH = 48
#: A pattern must precede so many different identifiers.
SUPPORT = 5
#: Hash values by which words that are no pattern are passed over, a power of two.
SLOTS = 1 << 22
#: The share of personal data among all that follows a pattern from which on it is trusted.
TRUSTED = 0.5
#: Kinds of numbers that also occur in other forms, and the digits that these have.
LENGTHS = {"phone": (7, 15), "card": (12, 19)}


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end) in code points.

    Kinds are ``email``, ``ip``, ``card`` (13 to 19 digits that pass the Luhn
    check), ``phone`` (with a plus sign, 9 to 15 digits) and ``context`` for
    identifiers that only their surroundings give away. Spans are in this order
    of kinds, then by start; ``context`` spans overlap no other. A null or empty
    text has none; repeated rows are searched each.
    """
    rows = texts(docs, id_col, text_col)
    found = map_texts(rows, _find, f"spans {SPANS}, near {NEAR}")
    # numbered before they are written, so that repeated rows stay apart
    found = stored(found.select(F.struct(named(id_col)).alias("id"), "spans", "near", F.monotonically_increasing_id().alias("row")), "personal-data")
    trusted = trusted_patterns(rows, found)
    if trusted is None:
        return found.select("id.*", "spans")
    near = found.select("row", F.explode(F.filter("near", lambda x: ~x["seed"])).alias("near"))
    near = near.select("row", "near.start", "near.end", "near.patterns", F.explode("near.kinds").alias("like"))
    near = near.select("row", "start", "end", "like", F.explode("patterns").alias("pattern"))
    span = F.struct(F.lit("context").alias("kind"), "start", "end")
    context = near.join(trusted, ["pattern", "like"], "left_semi").groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("context"))
    spans = F.when(F.col("context").isNull(), F.col("spans")).otherwise(F.concat("spans", "context"))
    return found.select("id", "spans", "row").join(context, "row", "left").select("id.*", spans.alias("spans"))


SPANS = "array<struct<kind: string, start: int, end: int>>"
NEAR = "array<struct<patterns: array<string>, kinds: array<string>, identifier: string, seed: boolean, start: int, end: int>>"


def trusted_patterns(rows: DataFrame, found: DataFrame) -> DataFrame | None:
    """Trusted patterns: ``pattern`` and ``like``, the kind of number it is trusted for. None if no pattern has SUPPORT."""
    near = found.select(F.explode("near").alias("near")).select("near.*", F.explode("near.kinds").alias("like"))
    near = near.select(F.explode("patterns").alias("pattern"), "like", "identifier", "seed")
    links = near.groupBy("pattern", "like", "identifier").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"))
    links = stored(links, "personal-data")
    frequent = links.groupBy("pattern").agg(F.countDistinct("identifier").alias("identifiers")).where(F.col("identifiers") >= SUPPORT)
    frequent = stored(frequent.select("pattern"), "personal-data")
    sieve = sieve_of(frequent)
    if not sieve.any():
        return None

    def passing(seen: Counter) -> dict[str, int]:
        slots = np.fromiter((xxh64_intdigest(x, 42) & (SLOTS - 1) for x in seen), np.int64, len(seen))
        return dict(compress(seen.items(), sieve[slots].tolist()))

    def count(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches):
            words, pairs = Counter(), Counter()
            split = [TOKEN.findall(text.lower()) for text in batch.column(1).to_pylist()]
            for tokens in split:
                words.update(tokens)
            single = passing(words)
            for tokens in split:  # the last word of a frequent pair is frequent itself
                pairs.update([f"{a} {b}" for a, b in zip(tokens, tokens[1:], strict=False) if b in single])
            seen = single | passing(pairs)
            yield [pa.array(list(seen), pa.string()), list(seen.values())]

    # how often each pattern occurs at all, whatever follows it
    occurrences = map_texts(rows.select(F.lit("").alias("pattern"), TEXT), count, "times long")
    followed = occurrences.groupBy("pattern").agg(F.sum("times").alias("times")).join(frequent, "pattern", "left_semi")
    links = stored(links.join(stored(followed, "personal-data"), "pattern"), "personal-data")
    seeds = links.where("seed").select("identifier", "like").distinct()
    trusted, n_trusted = None, 0
    while True:
        known = seeds if trusted is None else seeds.union(links.join(trusted, ["pattern", "like"], "left_semi").select("identifier", "like")).distinct()
        trust = F.sum("n") / F.max("times")
        scored = links.join(known, ["identifier", "like"], "left_semi").groupBy("pattern", "like").agg(trust.alias("trust"))
        trusted = stored(scored.where(F.col("trust") >= TRUSTED).select("pattern", "like"), "personal-data")
        before, n_trusted = n_trusted, trusted.count()
        if n_trusted == before:  # none is ever lost again
            return trusted


def sieve_of(patterns: DataFrame) -> np.ndarray:
    """Which of SLOTS hash values the patterns have.

    It has the same size for any number of patterns. What else passes it is
    left out by a join, so it only saves counting most other words.
    """
    slot = F.xxhash64("pattern").bitwiseAND(F.lit(SLOTS - 1))
    words = patterns.select(slot.alias("slot")).groupBy(F.expr("shiftright(slot, 6)").alias("word"))
    table = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    packed = np.zeros(SLOTS // 64, "<i8")
    packed[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def _find(batches: Iterator) -> Iterator[list]:
    for batch in by_bytes(batches):
        found, near = [], []
        for text in batch.column(1).to_pylist():
            spans = spans_of(text)
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            near.append(identifiers_of(text, spans) if spans or any(map(str.isdigit, text)) else [])
        yield [batch.column(0), found, near]


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """The known forms, by kind and start."""
    found, at, after = [], text.find("@"), 0
    while at >= 0:
        # the mailbox name is the whole run before the sign, which is read from its end
        start = at
        while start > after and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            found.append(("email", start, after))
        at = text.find("@", max(at + 1, after))
    for m in ADDRESS.finditer(text):
        if m[2] and all(len(p := part.lstrip("0")) < 4 and int(p or "0") <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers_of(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The seeds and the other identifiers of a text, each with the patterns before it: the last word and the last two."""
    taken = sorted((a, b) for _, a, b in spans)
    places, at = [(a, b, [kind], True) for kind, a, b in spans if kind in LENGTHS], 0
    for m in IDENTIFIER.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        n = sum(map(str.isdigit, m[0]))
        kinds = [kind for kind, (least, most) in LENGTHS.items() if least <= n <= most]
        if kinds and not any(a < end and b > start for a, b in taken[at : at + 4]):
            places.append((start, end, kinds, False))
    found = []
    for start, end, kinds, seed in sorted(places):
        before = TOKEN.findall(text[max(0, start - REACH) : start].lower())[-2:]
        if before:
            patterns = list(dict.fromkeys([before[-1], " ".join(before)]))
            found.append({"patterns": patterns, "kinds": kinds, "identifier": text[start:end].lower(), "seed": seed, "start": start, "end": end})
    return found
