"""Scoring primary keys as lookup tables and classifying the linked rows.

Per linked PK (the pointer): fan-in is the number of rows linked to it, its
own row included; the ratio is the mean of min(1, distinct_values /
total_rows_pk) over those rows. Both are one grouped aggregate over the
enriched profile, joined back on the pointer (one row per PK on that side).
Size class, name score and combined score follow from the PK's own columns.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.config import DiscoveryConfig
from keyscope.functions.names import strip_space
from keyscope.functions.scores import (
    capped_ratio,
    lookup_class,
    lookup_flag,
    lookup_score,
    name_score,
    size_class,
)
from keyscope.operators.link import latest_profile, resolve_references
from keyscope.schemas import K4, LOOKUP_COLUMNS, PK_POINTER

#: Decimals that scores are compared by, so that the order of additions doesn't count.
SCORE_DIGITS = 9


def pk_fan_in_and_ratio(enriched: DataFrame) -> DataFrame:
    """pointer -> pk_num_fk_columns, pk_avg_fk_ratio."""
    linked = enriched.filter(F.col("column_name_pk").isNotNull())
    return linked.groupBy(*PK_POINTER).agg(
        F.count(F.lit(1)).cast("bigint").alias("pk_num_fk_columns"),
        F.avg(capped_ratio(F.col("distinct_values"), F.col("total_rows_pk"))).alias(
            "pk_avg_fk_ratio"
        ),
    )


def score_enriched(enriched: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Add the five scores and two labels: the 23-column lookup table."""
    stats = pk_fan_in_and_ratio(enriched)
    joined = enriched.join(stats, PK_POINTER, "left")
    size = size_class(F.col("total_rows_pk"), cfg)
    name = name_score(F.col("table_name_pk"), cfg)
    scored = joined.withColumns(
        {
            "pk_size_class": size,
            "pk_name_score": name,
        }
    ).withColumn(
        "pk_lookup_score",
        F.when(
            F.col("pk_num_fk_columns").isNotNull(),
            lookup_score(
                F.col("pk_num_fk_columns"),
                F.col("pk_avg_fk_ratio"),
                F.col("pk_name_score"),
                F.col("pk_size_class"),
                cfg,
            ),
        ),
    )
    labelled = scored.withColumns(
        {
            "is_lookup_flag": lookup_flag(
                F.col("is_pk_pk"), F.col("pk_size_class"), F.col("pk_lookup_score"), cfg
            ),
            "lookup_class": lookup_class(
                F.col("is_pk_pk"), F.col("pk_size_class"), F.col("pk_lookup_score"), cfg
            ),
        }
    )
    return labelled.select(*LOOKUP_COLUMNS)


def discover_lookups(profile: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Stored profile (any number of rows per key) -> the lookup table."""
    enriched = resolve_references(latest_profile(profile), cfg.link_scope, cfg.name_prefix_pattern)
    return score_enriched(enriched, cfg)


def score_primary_keys(lookup: DataFrame) -> DataFrame:
    """One row per PK row with its fan-in, ratio, size, name score, score, class."""
    return lookup.filter(F.col("is_pk") == 1).select(
        *K4,
        "pk_num_fk_columns",
        "pk_avg_fk_ratio",
        "pk_size_class",
        "pk_name_score",
        "pk_lookup_score",
        "lookup_class",
    )


def _review_score(cfg: DiscoveryConfig) -> Column:
    """The lookup score of a review, from the figures it was made on."""
    size, name = size_class(F.col("total_rows"), cfg), name_score(F.col("table_name"), cfg)
    return lookup_score(F.col("num_fk_columns"), F.col("avg_fk_ratio"), name, size, cfg)


def lookup_probability(keys: DataFrame, reviews: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Scored keys with ``lookup_probability``: how often people called keys with such a score a lookup.

    The probability is the non-decreasing function of the score that is nearest
    to the decisions of all reviews (YES or NO; others are left out). Between
    two reviewed scores the lower one counts. It is NULL without reviews and
    for keys without a score.
    """
    decision = F.upper(strip_space("decision"))
    judged = reviews.where(decision.isin("YES", "NO")).select(
        F.round(_review_score(cfg), SCORE_DIGITS).alias("score"), F.when(decision == "YES", 1.0).otherwise(0.0).alias("outcome")
    )
    per_score = judged.groupBy("score").agg(F.avg("outcome").alias("outcome"), F.count(F.lit(1)).cast("double").alias("n"))
    steps: list[tuple[float, float]] = []
    if not per_score.isEmpty():
        model = IsotonicRegression(featuresCol="score", labelCol="outcome", weightCol="n").fit(per_score)
        for score, fitted in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True):
            if not steps or fitted != steps[-1][1]:
                steps.append((score, fitted))
    score = F.round("pk_lookup_score", SCORE_DIGITS)
    found = F.lit(None).cast("double")
    if steps:  # as many as the function has steps
        reached = F.filter(F.lit([s for s, _ in steps]), lambda s: s <= score)
        found = F.when(score.isNotNull(), F.element_at(F.lit([p for _, p in steps]), F.greatest(F.size(reached), F.lit(1))))
    return keys.select(*K4, "pk_lookup_score", found.alias("lookup_probability"))


def evaluate_cutoffs(reviews: DataFrame, cutoffs: tuple[float, ...], cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Precision and recall of the lookup score against people's decisions, one row per cut-off.

    Each review (YES or NO; others are left out) is scored from the figures it
    was made on. One scan serves all cut-offs.
    """
    size = size_class(F.col("total_rows"), cfg)
    judged = reviews.select(
        F.upper(strip_space("decision")).alias("decision"),
        F.coalesce(size.isin(*cfg.eligible_sizes) & (F.col("num_fk_columns") >= 1), F.lit(False)).alias("eligible"),
        _review_score(cfg).alias("score"),
    )
    yes, no = F.col("decision") == "YES", F.col("decision") == "NO"
    rows, counts = [], [F.count_if(yes).alias("n_yes"), F.count_if(no).alias("n_no")]
    for i, cutoff in enumerate(sorted(set(cutoffs))):
        flagged = F.col("eligible") & (F.col("score") >= cutoff)
        counts += [F.count_if(yes & flagged).alias(f"yes{i}"), F.count_if(no & flagged).alias(f"no{i}")]
        rows.append(
            F.struct(
                F.lit(float(cutoff)).alias("cutoff"),
                "n_yes",
                "n_no",
                F.col(f"yes{i}").alias("flagged_yes"),
                F.col(f"no{i}").alias("flagged_no"),
                F.try_divide(F.col(f"yes{i}"), F.col(f"yes{i}") + F.col(f"no{i}")).alias("precision"),
                F.try_divide(F.col(f"yes{i}"), F.col("n_yes")).alias("recall"),
            )
        )
    return judged.agg(*counts).select(F.inline(F.array(*rows)))
