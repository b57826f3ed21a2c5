"""Encoding text into SentencePiece ids, and decoding ids into text.

The texts of a batch are cut into words, each distinct word is encoded once.
The words are joined into one string with a suffix array over it; every piece
of the vocabulary is looked up there by binary search, which gives all places
where it occurs. These edges are sorted by position and relaxed from left to
right: in a byte-pair vocabulary exactly one edge into each position continues
the encoding of what comes before it, namely the one whose piece does not merge
with, or across, its left neighbour.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyscope.llm.common import by_bytes, map_texts, named, texts

SPACE = "▁"
LETTER = "A-Za-zÀ-ɏ"
#: Characters of distinct words that are indexed at once, and words remembered within a task.
INDEXED_CHARS = 500_000
KNOWN_WORDS = 300_000
#: Pairs of pieces remembered within a task.
KNOWN_PAIRS = 400_000


class Vocabulary:
    """The pieces of a byte-pair SentencePiece model and how they merge.

    ``rank`` orders merges by score. ``left`` and ``right`` hold, for each
    piece, the chain of pieces at its left and right edge as it is built up
    from single characters. Pieces that the model's own merges never produce
    are left out.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        self.size = len(ids)
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256 or model.normalize("  ① ") != f"{SPACE * 3}①{SPACE}":
            raise ValueError("only byte-pair models with byte fallback and without normalization are supported")
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        by_score = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.piece = {model.id_to_piece(i): i for i in plain}
        self.rank = {model.id_to_piece(i): r for r, i in enumerate(by_score)}
        self.left: dict[int, list[str]] = {}
        self.right: dict[int, list[str]] = {}
        for text, i in self.piece.items():
            self._build(text, i)
        self.piece = {text: i for text, i in self.piece.items() if i in self.left}
        self.spelling = {i: text for text, i in self.piece.items()}
        self.longest = max(map(len, self.piece), default=1)
        self.word = self._word()
        self.known_pairs: dict[int, bool] = {}
        self.written = [b""] * self.size
        for i in plain:
            self.written[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])

    def _word(self) -> str:
        """A pattern that cuts text into parts that encode alike on their own: no piece holds both sides of a cut."""
        held = {text[i : i + 2] for text in self.piece for i in range(len(text) - 1)}
        if any(b == SPACE != a for a, b in held):
            return "(?s:.+)"
        after_letter = {b for a, b in held if re.match(f"[{LETTER}]", a)}
        marks = re.escape("".join(c for c in ".,;:!?)|*#$%&" if c not in after_letter))
        return (f"{SPACE}*[{LETTER}]+(?=[{marks}])|" if marks else "") + f"{SPACE}*[^{SPACE}]+|{SPACE}+"

    def _build(self, text: str, i: int) -> None:
        parts, left, right = list(text), [text[0]], [text[-1]]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, self.size) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == self.size:
                return
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if k == 0:
                left.append(parts[0])
            if k == len(parts) - 1:
                right.append(parts[-1])
        self.left[i], self.right[i] = left, right

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether piece ``b`` can follow piece ``a``: nothing merges across their border while both are built."""
        left, right, rank, never = self.right[a], self.left[b], self.rank, self.size
        i = j = 0
        while True:
            across = rank.get(left[i] + right[j], never)
            grow_a = rank[left[i + 1]] if i + 1 < len(left) else never
            grow_b = rank[right[j + 1]] if j + 1 < len(right) else never
            if across < grow_a and across <= grow_b and across < never:
                return False
            if grow_a == grow_b == never:
                return True
            if grow_a <= grow_b:  # of equal merges the left one comes first
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers; words have no zero character."""
        text = "\0".join(words) + "\0"
        unknown, pairs, size = self.size, self.known_pairs, self.size + 1
        if len(pairs) > KNOWN_PAIRS:
            pairs.clear()
        last = [-1] * (len(text) + 1)  # the piece that ends at each position; -1: none yet
        at = 0
        for word in words:
            last[at] = -2  # the start of a word
            at += len(word) + 1
        for start, end, piece in self._edges(text):
            if last[end] == -1:
                before = last[start]
                if before == -2 or before == unknown or piece == unknown:
                    last[end] = piece
                elif before >= 0:
                    fits = pairs.get(before * size + piece)
                    if fits is None:
                        fits = pairs[before * size + piece] = self.stay_apart(before, piece)
                    if fits:
                        last[end] = piece
        encoded, at = [], 0
        lengths = self.lengths
        for word in words:
            ids, end = [], at + len(word)
            while end > at:
                piece = last[end]
                if piece == unknown:
                    end -= 1
                    ids += [self.bytes[b] for b in reversed(text[end].encode("utf-8", "replace"))]
                else:
                    ids.append(piece)
                    end -= lengths[piece]
            ids.reverse()
            encoded.append(array("i", ids).tobytes())
            at += len(word) + 1
        return encoded

    @property
    def lengths(self) -> dict[int, int]:
        if not hasattr(self, "_lengths"):
            self._lengths = {i: len(text) for text, i in self.piece.items()}
        return self._lengths

    def _edges(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Start, end and piece of every occurrence of a piece, by end; unknown characters are edges too."""
        letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), return_inverse=True)
        order = suffix_array(codes, self.longest)
        pieces = list(self.piece)
        low, high = find_ranges(letters, codes, order, pieces, self.longest)
        count = high - low
        which = np.repeat(np.arange(len(pieces), dtype=np.int32), count)
        start = order[np.arange(len(which)) + np.repeat(low - np.cumsum(count) + count, count)]
        length = np.array([len(p) for p in pieces], np.int32)[which]
        piece = np.array(list(self.piece.values()), np.int32)[which]
        single = letters[codes] != 0
        single[start[length == 1]] = False
        alone = np.flatnonzero(single).astype(np.int32)
        start = np.concatenate([start, alone])
        length = np.concatenate([length, np.ones_like(alone)])
        piece = np.concatenate([piece, np.full_like(alone, self.size)])
        end = start + length
        # longer pieces first: of the edges into a position they are the likelier ones
        by_end = np.argsort(end.astype(np.int64) * (self.longest + 1) - length)
        for i in range(0, len(by_end), 1 << 16):  # as lists of Python numbers they would take much memory
            part = by_end[i : i + (1 << 16)]
            yield from zip(start[part].tolist(), end[part].tolist(), piece[part].tolist())


def suffix_array(codes: np.ndarray, width: int) -> np.ndarray:
    """Positions in the order of the ``width`` characters that follow, by doubling the compared length."""
    rank, compared = codes.astype(np.int64) + 1, 1
    largest = int(rank.max()) + 1
    while compared < width:
        if largest * largest >= 2**62:
            rank = np.unique(rank, return_inverse=True)[1] + 1
            largest = len(rank) + 1
        after = np.zeros_like(rank)
        after[:-compared] = rank[compared:]
        rank = rank * largest + after
        largest *= largest
        compared *= 2
    return np.argsort(rank).astype(np.int32)


def find_ranges(
    letters: np.ndarray, codes: np.ndarray, order: np.ndarray, pieces: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the range of the suffix array whose suffixes begin with it, by binary search.

    The first characters are compared as one number, the rest of longer pieces
    one by one within the range that is left.
    """
    base = len(letters) + 2
    head = min(width, int(62 / np.log2(base)))
    lengths = np.array([len(p) for p in pieces])
    used = np.arange(width) < lengths[:, None]
    own = np.zeros((len(pieces), width), np.int64)
    points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
    place = np.minimum(np.searchsorted(letters, points), len(letters) - 1)
    own[used] = np.where(letters[place] == points, place + 1, -1)  # -1: not in the text
    padded = np.concatenate([codes + 1, np.zeros(width, np.int64)])
    number, first, last = np.zeros(len(codes), np.int64), np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for k in range(head):
        number = number * base + padded[k : k + len(codes)]
        first = first * base + own[:, k]
        last = last * base + np.where(used[:, k], own[:, k], base - 1)
    number = number[order]
    low, high = np.searchsorted(number, first, "left"), np.searchsorted(number, last, "right")
    low = np.where((own < 0).any(axis=1), high, np.minimum(low, high))

    long = np.flatnonzero((lengths > head) & (low < high))
    tails, steps, rows = own[long], np.arange(width), np.arange(len(long))

    def bound(after_equal: bool) -> np.ndarray:
        a, b = low[long], high[long]
        while (unsettled := a < b).any():
            middle = (a + b) // 2
            near = padded[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
            difference = np.where(used[long], near - tails, 0)
            sign = difference[rows, (difference != 0).argmax(axis=1)]
            below = (sign < 0) | (after_equal & (sign == 0))
            a, b = np.where(unsettled & below, middle + 1, a), np.where(unsettled & ~below, middle, b)
        return a

    low[long], high[long] = bound(False), bound(True)
    return low, high


def encode_pieces(
    docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """One row per document: its id and ``pieces``, the ids that the SentencePiece model gives its text.

    With ``decode`` there is a third column, ``text``, with what these ids
    spell, as :func:`decode_pieces` gives it.

    Works for byte-pair models with byte fallback and without normalization
    (others raise ValueError). Begin and end marks are not added. A null or
    empty text has no pieces; repeated rows are encoded each.
    """
    with open(model_file, "rb") as file:
        vocabulary = Vocabulary(file.read())
    word = re.compile(vocabulary.word)

    null = np.int32(vocabulary.bytes[0]).tobytes()

    def task(batches: Iterator) -> Iterator[list]:
        known: dict[str, bytes] = {}
        for batch in by_bytes(batches, 2 << 20):
            marked = [SPACE + x.replace(" ", SPACE) if x else "" for x in batch.column(1).to_pylist()]
            # the zero character separates words in the index, so it is encoded apart
            cut = [word.findall(x) if "\0" not in x else _around_nulls(x, word) for x in marked]
            if len(known) > KNOWN_WORDS:
                known.clear()
            known["\0"] = null
            for new in _groups(set().union(*cut).difference(known)):
                known.update(zip(new, vocabulary.encode_words(new), strict=True))
            encoded = [b"".join(map(known.__getitem__, words)) for words in cut]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = np.frombuffer(b"".join(encoded), np.int32)
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decode:
                columns.append([spell(np.frombuffer(x, np.int32), vocabulary.written) for x in encoded])
            yield columns

    return map_texts(texts(docs, id_col, text_col), task, "pieces array<int>" + ", text string" * decode)


def spell(ids: np.ndarray, written: list[bytes]) -> str:
    """The text of a list of ids."""
    return b"".join(map(written.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


def _around_nulls(text: str, word: re.Pattern) -> list[str]:
    """The words of a text, with each zero character on its own."""
    return [w for part in re.split("(\0)", text) for w in ([part] if part == "\0" else word.findall(part))]


def _groups(words: Iterable[str]) -> Iterator[list[str]]:
    """Words in groups of about INDEXED_CHARS characters."""
    group, size = [], 0
    for w in words:
        group.append(w)
        size += len(w) + 1
        if size >= INDEXED_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def decode_pieces(encoded: DataFrame, model_file: str, *, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """One row per row of ``encoded``: its id, its pieces and ``text``, what they spell.

    The inverse of :func:`encode_pieces`, but for the character U+2581, which
    stands for a space. Null or no pieces give an empty text; ids of marks
    spell nothing.
    """
    with open(model_file, "rb") as file:
        written = Vocabulary(file.read()).written

    def task(batches: Iterator) -> Iterator[list]:
        for batch in batches:
            found = [spell(x.values.to_numpy(), written) if x.is_valid else "" for x in batch.column(1)]
            yield [batch.column(0), batch.column(1), found]

    return map_texts(encoded.select(named(id_col), named(pieces_col)), task, f"`{pieces_col}` array<int>, text string")
