"""Frozen settings for the registry filter and for lookup scoring.

The scoring defaults are this library's own choices: a lookup table is a small
table whose primary key is referenced by several columns and whose name sounds
like a code list. Every weight and threshold can be changed per run.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RegistryConfig:
    """Which registry jobs feed the profiling worklist."""

    source_type: str = "sqlserver"
    table_type: str = "extraction"
    # None keeps every database; otherwise a case-sensitive allowlist.
    databases: tuple[str, ...] | None = None


# Words that make a primary-key table name look like a lookup (code list).
LOOKUP_NAME_WORDS = (
    "type",
    "status",
    "code",
    "category",
    "lookup",
    "currency",
    "country",
    "region",
    "nation",
)


@dataclass(frozen=True)
class DiscoveryConfig:
    """Size classes, score weights and class thresholds for lookup discovery."""

    small_max_rows: int = 1_000
    medium_max_rows: int = 1_000_000
    name_words: tuple[str, ...] = LOOKUP_NAME_WORDS
    fan_in_weight: float = 0.3
    ratio_weight: float = 0.1
    name_weight: float = 0.3
    small_weight: float = 0.3
    eligible_sizes: tuple[str, ...] = ("SMALL", "MEDIUM")
    flag_threshold: float = 0.6
    strong_threshold: float = 0.75
    candidate_threshold: float = 0.5
    # Linking: where a column looks for the primary key it names ("table",
    # "schema", "database" or "all"), and a regular expression removed from
    # the lower-cased names before comparing (e.g. "^[a-z]_" so o_custkey
    # meets c_custkey).
    link_scope: str = "database"
    name_prefix_pattern: str | None = None
