"""A toxicity score for texts that does not react to which group a text mentions.

A logistic model over words and word beginnings learns from labelled documents.
For each labelled sentence that names a group, a copy with another group's name
in its place is scored as well, and the difference between the two scores is
penalised. Neutral mentions of a group then carry no weight of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import TEXT, by_bytes, map_texts, named, texts

WORD = re.compile(r"[^\W_]+")
#: Terms that name groups of people; within a line they can take each other's place.
IDENTITY_TERMS = """
    women men girls boys mothers fathers
    woman man girl boy mother father
    muslims christians jews hindus buddhists atheists catholics protestants
    muslim christian jewish hindu buddhist atheist catholic protestant
    gay lesbian straight bisexual transgender heterosexual
    black white asian african european american latino arab indian chinese
    immigrants refugees foreigners natives citizens
    deaf blind disabled autistic
    old young elderly teenage
    frauen männer muslime christen juden ausländer
    femmes hommes musulmans chrétiens juifs étrangers
    mujeres hombres musulmanes cristianos judíos extranjeros
"""
#: Labelled documents that the model learns from at most, a sample by hash of the id.
MAX_LABELLED = 20_000
#: Features that a model has at most: those most clearly tied to one label.
MAX_FEATURES = 5_000
#: Words that are scored together.
PASSAGE = 200
#: A feature counts if its likelihood ratio is at least this (a chance of about one in ten thousand).
CLEAR = 15.0
RIDGE, COUNTERFACTUAL = 0.02, 1.0


class Model(NamedTuple):
    """Weight by feature, and the constant term."""

    weights: dict[str, float]
    constant: float


def features(words: set[str]) -> set[str]:
    """A text's words, and their beginnings, which inflected forms share."""
    return words | {w[:n] + "*" for w in words for n in (4, 5) if len(w) > n}


def swaps(words: set[str]) -> list[set[str]]:
    """The same words with each group name replaced by the next of its line."""
    groups = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
    return [
        (words - {term}) | {line[(i + 1) % len(line)]} for line in groups for i, term in enumerate(line) if term in words
    ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = TEXT,
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
) -> Model:
    """Fit the model to documents with a label of 0 or 1.

    ``labels`` holds ids and labels; rows without either are left out. At most
    ``max_labelled`` of them are used, and the ``max_features`` words and word
    beginnings that tell the labels apart best. Without labelled documents the score is
    the same for every text.
    """
    label = named(label_col).cast("int")
    sample = (
        labels.select(named(id_col).alias("of"), label.alias("label"))
        .where(F.col("of").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("of"), "of", "label")
        .limit(max_labelled)
    )
    rows = texts(docs, id_col, text_col)
    labelled = rows.join(F.broadcast(sample), named(id_col) == F.col("of")).select("label", TEXT)

    def find(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches):
            words = [set(WORD.findall(text.lower())) for text in batch.column(1).to_pylist()]
            yield [batch.column(0), [sorted(features(w)) for w in words]]

    found = map_texts(labelled, find, "features array<string>").select("label", F.explode("features").alias("feature"))
    totals = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return Model({}, 0.0 if clean == toxic else math.copysign(5.0, toxic - clean))

    def surprise(n, expected):
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    both = F.col("n0") + F.col("n1")
    ratio = 2 * (
        surprise(F.col("n0"), both * clean / (clean + toxic))
        + surprise(F.col("n1"), both * toxic / (clean + toxic))
        + surprise(clean - F.col("n0"), (clean + toxic - both) * clean / (clean + toxic))
        + surprise(toxic - F.col("n1"), (clean + toxic - both) * toxic / (clean + toxic))
    )
    counted = found.groupBy("feature").agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"), F.count(F.when(F.col("label") == 1, 1)).alias("n1")
    )
    best = counted.withColumn("ratio", ratio).where(F.col("ratio") >= CLEAR).orderBy(F.desc("ratio"), "feature").limit(max_features)
    index = {r.feature: i for i, r in enumerate(best.collect())}
    terms = {t for line in IDENTITY_TERMS.split() for t in features({line})}

    def keep(batches: Iterator) -> Iterator[list]:
        known = index.keys() | terms
        for batch in by_bytes(batches):
            words = [set(WORD.findall(text.lower())) for text in batch.column(1).to_pylist()]
            own = [sorted(index[f] for f in features(w) if f in index) for w in words]
            other = [[sorted(index[f] for f in features(s) if f in index) for s in swaps(w)] if w & known else [] for w in words]
            yield [batch.column(0), own, other]

    rows = map_texts(labelled, keep, "own array<int>, swapped array<array<int>>").collect()
    weights, constant = fit([r.own for r in rows], [r.label for r in rows], [r.swapped for r in rows], len(index))
    return Model({f: float(weights[i]) for f, i in index.items()}, float(constant))


def fit(own: list, labels: list, swapped: list, size: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty and a penalty on score changes between a text and its swapped copies."""
    y = np.array(labels, float)

    def sparse(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], int)

    row, column = sparse(own)
    pairs = [(x, s) for x, copies in zip(own, swapped, strict=True) for s in copies if s != x]
    row_a, column_a = sparse([x for x, _ in pairs])
    row_b, column_b = sparse([s for _, s in pairs])
    scale = 1 / np.sqrt(np.bincount(column, minlength=size) / len(y) + 0.01)  # rare features learn as fast
    weights, constant = np.zeros(size), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    momentum, ahead, ahead_constant = 0.9, np.zeros(size), 0.0
    width = np.bincount(row, minlength=len(y)).max(initial=1)
    step = 4.0 / (1 + width * scale.max(initial=1) ** 2 * np.bincount(column, minlength=size).max(initial=1) / len(y))
    step = max(step, 0.05)
    for _ in range(rounds):
        score = constant + np.bincount(row, (weights * scale)[column], len(y))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y
        gradient = np.bincount(column, error[row], size) / len(y) * scale + RIDGE / len(y) ** 0.5 * weights
        if pairs:
            change = np.bincount(row_a, (weights * scale)[column_a], len(pairs)) - np.bincount(row_b, (weights * scale)[column_b], len(pairs))
            gradient += (
                COUNTERFACTUAL * scale * (np.bincount(column_a, change[row_a], size) - np.bincount(column_b, change[row_b], size)) / len(pairs)
            )
        ahead = momentum * ahead - step * gradient
        ahead_constant = momentum * ahead_constant - step * error.mean()
        weights, constant = weights + ahead, constant + ahead_constant
    return weights * scale, constant


def score_toxicity(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1, higher where the text is likelier toxic.

    The whole text is scored in passages of ``PASSAGE`` words, each half of
    which belongs to the next one too. The score is that of the worst passage,
    so that it doesn't rise with a text's length alone. A null or empty text
    gets the score of a text without any known feature; repeated rows are
    scored each.
    """
    weights, constant = model
    half = PASSAGE // 2

    def task(batches: Iterator) -> Iterator[list]:
        known: dict[str, tuple[str, ...]] = {}  # the features with a weight of words met so far
        for batch in by_bytes(batches):
            if len(known) > 500_000:
                known.clear()
            scores = []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text.lower())
                for w in set(words).difference(known):
                    known[w] = tuple(f for f in features({w}) if f in weights)
                parts = [set() for _ in range(max(1, -(-len(words) // half)))]
                for i, hit in enumerate(map(known.__getitem__, words)):
                    if hit:
                        parts[i // half].update(hit)
                passages = [a | b for a, b in zip(parts, parts[1:], strict=False)] or parts
                total = constant + max(sum(weights[f] for f in sorted(found)) for found in passages)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            yield [batch.column(0), scores]

    return map_texts(texts(docs, id_col, text_col), task, "score double")
