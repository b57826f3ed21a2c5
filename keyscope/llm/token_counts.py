"""How many tokens each text has under a given tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import by_bytes, map_texts, texts

#: Texts longer than this many characters are encoded in parts.
PART_CHARS = 50_000
#: Between a letter, digit or closing mark and a plain space every token ends.
SAFE = re.compile(r"(?<=[0-9A-Za-z.,;:!?]) ")
#: The split pattern of byte-level tokenizers that use their built-in one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_file`` is a .json file of the tokenizers library or a .model
    file of SentencePiece. The tokens are those of ``encode`` without begin,
    end or other added tokens, and without truncation or padding. Batches are
    encoded in groups of equal bytes, and only the lengths leave the task. A
    null or empty text has no tokens; repeated rows are counted each.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    model = tokenizer_file.endswith(".model")

    def task(batches: Iterator) -> Iterator[list]:
        count = _pieces_counter(content) if model else _json_counter(content)
        for batch in by_bytes(batches, 1 << 20):
            parts, owners = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                # SentencePiece puts a mark before each text, so a text stays whole there
                cut = [text] if model else split_text(text)
                parts += cut
                owners += [i] * len(cut)
            lengths = np.bincount(owners, weights=count(parts), minlength=batch.num_rows).astype(np.int64)
            yield [batch.column(0), pc.cast(pc.binary_length(batch.column(1)), "int64"), lengths]

    counted = map_texts(texts(docs, id_col, text_col), task, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def split_text(text: str, most: int = PART_CHARS) -> list[str]:
    """Cut a long text where no token can cross; a text without such a place stays whole."""
    parts, start = [], 0
    while len(text) - start > most and (cut := SAFE.search(text, start + most)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def _pieces_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda parts: [len(x) for x in processor.encode(parts, num_threads=1)]


def _json_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """The quicker of two batch encoders that agree on this file."""
    settings = json.loads(content)
    if ranks := byte_ranks(settings):
        import tiktoken

        special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        return lambda parts: [
            len(x) for x in encoding.encode_batch(parts, num_threads=1, allowed_special="all", disallowed_special=())
        ]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda parts: [len(x) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """Merge ranks by bytes, if the file is a plain byte-level BPE whose ids follow its merges; else None."""
    model, split = settings["model"], settings.get("pre_tokenizer") or {}
    plain = (
        model["type"] == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(model.get(x) for x in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in settings["added_tokens"])
    )
    if not plain:
        return None
    # printable Latin-1 characters stand for their own byte, the other bytes for characters from 256 on
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    added = {x["content"] for x in settings["added_tokens"]}
    vocab = {t: i for t, i in model["vocab"].items() if t not in added}
    merged = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]]
    if merged != sorted(set(merged)) or len(merged) + 256 != len(vocab) or merged[:1] == [-1]:
        return None
    return {bytes(table[c] for c in token): i for token, i in vocab.items()}
