"""Secrets left in text: credentials by their form, and strings that nothing around them explains."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import zstandard
from pyspark.sql import DataFrame

from keyscope.llm.common import by_bytes, map_texts, texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that could be keys: long, unbroken, with a letter and a digit.
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
#: What stands between the parts of one secret: the dot of a token, or a line break, also a quoted or written-out one.
JOINT = re.compile(r"""\.|\\(?:r\\)?|["'\\n,+\x20\t]*\r?\n[\x20\t>#*"']*""")
#: The short last line of a key, up to the line that ends it.
LAST_LINE = re.compile(r"""((?:\\r)?\\n|["'\\n,+\x20\t]*\r?\n[\x20\t>#*"']*)([A-Za-z0-9+/]{1,15}={0,2})(?=["'\\rn,+\s>#*]*-----END)""")
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
#: Part of a longer secret can have no digit.
CASES = re.compile(r"[a-z][A-Z]")
#: What stands between the names in a path, link or build name, and what such names look like.
SEPARATOR = re.compile(r"[/_+=-]+")
NAME = re.compile(
    r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z]))*[0-9]{0,4}|[0-9]+|[A-Za-z][0-9]{0,2}|(?=.*[a-z]{3})(?:(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z]))[0-9]{0,4}|[A-Z][0-9](?=[A-Z][a-z]))+"
)
#: Words that say a secret is near, looked for this many characters before a candidate.
SENSITIVE = re.compile(
    r"key|secret|token|passw|passphrase|pwd|credential|auth|bearer|private|signature|certificate", re.ASCII | re.IGNORECASE
)
REACH = 48
#: Text on either side that a candidate is compressed with.
AROUND = 256
#: A candidate is novel if it adds at least this many compressed bytes per character.
NOVELTY = 0.7
#: Words that identifiers, paths and settings are made of; strings built from them compress well.
IDENTIFIERS = """
    import public private static final class return function const string number boolean object array value index
    length default config settings option version package module service client server request response header
    content application json text html http https www com org net example localhost port host path file folder user
    name username account email address password secret token access refresh api_key auth authorization bearer
    credential certificate signature session cookie database table column schema query select insert update delete
    create where from order group limit offset count total created_at updated_at timestamp date time year month day
    hour minute second start end first last next previous parent child node left right top bottom width height color
    image icon button label title description message error warning info debug status code type kind state enabled
    disabled true false null none undefined test tests build release staging production development environment
    variable parameter argument result output input source target 0123456789 abcdefghijklmnopqrstuvwxyz
    ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020 2021 2022 2023 2024 2025 -01- -02- -10- -12- _id Id ID Key Value Name Type
"""


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end) in code points.

    ``assign`` is a value given to a password, secret, token or key; ``access``
    a cloud access key id; ``hex`` a long hexadecimal string. ``novel`` strings
    stand near a sensitive word, or directly follow a string that does, as the
    lines of a key and the parts of a token do, and overlap none of those;
    compressed together with the text around them and a dictionary of common
    identifiers, they still cost nearly their full length, as random keys do.
    A path, link or build name is no such string if it has no part as long as a key beside its names.
    Spans are in order of start, then kind. A null or empty text has none; repeated rows are
    searched each.
    """

    def task(batches: Iterator) -> Iterator[list]:
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(IDENTIFIERS.split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False)

        def cost(text: str) -> int:
            return len(compressor.compress(text.encode("utf-8", "replace")))

        for batch in by_bytes(batches):
            found = [spans_of(text, cost) for text in batch.column(1).to_pylist()]
            yield [batch.column(0), [[{"kind": k, "start": a, "end": b} for a, k, b in spans] for spans in found]]

    return map_texts(texts(docs, id_col, text_col), task, "spans array<struct<kind: string, start: int, end: int>>")


def spans_of(text: str, cost) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret of a text; ``cost`` gives the compressed size of a string."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in found)
    runs: list[list[tuple[int, int]]] = []  # strings in a sensitive context, with those that directly follow
    for m in CANDIDATE.finditer(text) if SENSITIVE.search(text) else ():
        start = m.start()
        if runs and start - runs[-1][-1][1] <= REACH and JOINT.fullmatch(text, runs[-1][-1][1], start):
            runs[-1].append(m.span())
        elif SENSITIVE.search(text, max(0, start - REACH), start):
            runs.append([m.span()])

    def named(string: str) -> bool:
        """Whether a string consists of names, each judged by itself, and of nothing else as long as a key."""
        parts = SEPARATOR.split(string)
        names = [part for part in parts if len(part) > 2 and NAME.fullmatch(part)]
        rest = [part for part in parts if not NAME.fullmatch(part)]
        return bool(names) and max(map(len, rest), default=0) < SHORTEST

    def novel(string: str, start: int, end: int) -> bool:
        around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
        return cost(around + string) - cost(around) >= NOVELTY * len(string)

    at = 0
    for run in runs:
        parts = []
        for start, end in run:
            while at < len(known) and known[at][1] <= start:
                at += 1
            if not any(a < end and b > start for a, b in known[at : at + 3]):
                parts.append((start, end))
        # the lines of a key resemble each other in their letters, so they are also judged as one string
        whole = len(parts) > 1 and novel("".join([text[a:b] for a, b in parts]), run[0][0], run[-1][1])
        for start, end in parts:
            string = text[start:end]
            if named(string):
                continue
            if whole and (MIXED.search(string) or CASES.search(string)) or MIXED.search(string) and novel(string, start, end):
                found.append((start, "novel", end))
                if last := LAST_LINE.match(text, end):
                    found.append((last.start(2), "novel", last.end(2)))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def digest(spans: str) -> str:
    """The SHA-256 of a written list of spans, to compare two scans by."""
    return sha256(spans.encode()).hexdigest()
