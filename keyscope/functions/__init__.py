"""Column expressions used by the operators (names, JSON, scores)."""

from keyscope.functions.names import (
    dotted,
    is_key_name,
    json_scalar,
    key_name_matches,
    strip_space,
)
from keyscope.functions.scores import (
    capped_ratio,
    lookup_class,
    lookup_flag,
    lookup_score,
    name_score,
    size_class,
)

__all__ = [
    "capped_ratio",
    "dotted",
    "is_key_name",
    "json_scalar",
    "key_name_matches",
    "lookup_class",
    "lookup_flag",
    "lookup_score",
    "name_score",
    "size_class",
    "strip_space",
]
