"""Column expressions that score a primary key as a possible lookup table.

size class   SMALL up to small_max_rows, MEDIUM up to medium_max_rows, else LARGE
name score   1 when the lower-cased table name contains a lookup word, else 0
ratio        min(1, distinct_values / total_rows_pk); NULL when unknown or empty
score        fan_in_weight * min(1, log10(1 + fan_in)) + ratio_weight * ratio
             + name_weight * name + small_weight * [SMALL]
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyscope.config import DiscoveryConfig


def size_class(total_rows: Column, cfg: DiscoveryConfig) -> Column:
    return (
        F.when(total_rows.isNull(), F.lit(None).cast("string"))
        .when(total_rows <= cfg.small_max_rows, F.lit("SMALL"))
        .when(total_rows <= cfg.medium_max_rows, F.lit("MEDIUM"))
        .otherwise(F.lit("LARGE"))
    )


def name_score(table_name: Column, cfg: DiscoveryConfig) -> Column:
    lowered = F.lower(table_name)
    hit = F.lit(False)
    for word in cfg.name_words:
        hit = hit | lowered.contains(word)
    return F.when(table_name.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def capped_ratio(distinct_values: Column, total_rows_pk: Column) -> Column:
    """min(1, distinct / total) with NULL for an unknown count or an empty table.

    ``least`` skips NULLs, so the guard keeps an unknown ratio from becoming 1.
    """
    ratio = F.try_divide(distinct_values.cast("double"), total_rows_pk.cast("double"))
    usable = distinct_values.isNotNull() & total_rows_pk.isNotNull() & (total_rows_pk != 0)
    return F.when(usable & ratio.isNotNull(), F.least(F.lit(1.0), ratio))


def lookup_score(
    fan_in: Column, ratio: Column, name: Column, size: Column, cfg: DiscoveryConfig
) -> Column:
    fan_term = F.least(F.lit(1.0), F.log10(F.lit(1.0) + fan_in.cast("double")))
    small = F.when(size == "SMALL", F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        F.lit(cfg.fan_in_weight) * fan_term
        + F.lit(cfg.ratio_weight) * F.coalesce(ratio, F.lit(0.0))
        + F.lit(cfg.name_weight) * name
        + F.lit(cfg.small_weight) * small
    )


def eligible(is_pk_pk: Column, size: Column, cfg: DiscoveryConfig) -> Column:
    return F.coalesce((is_pk_pk == 1) & size.isin(*cfg.eligible_sizes), F.lit(False))


def lookup_flag(is_pk_pk: Column, size: Column, score: Column, cfg: DiscoveryConfig) -> Column:
    ok = eligible(is_pk_pk, size, cfg) & (score >= cfg.flag_threshold)
    return F.coalesce(ok, F.lit(False))


def lookup_class(is_pk_pk: Column, size: Column, score: Column, cfg: DiscoveryConfig) -> Column:
    ok = eligible(is_pk_pk, size, cfg)
    return (
        F.when(ok & (score >= cfg.strong_threshold), F.lit("STRONG"))
        .when(ok & (score >= cfg.candidate_threshold), F.lit("CANDIDATE"))
        .otherwise(F.lit("OTHER"))
    )
