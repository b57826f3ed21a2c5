"""Column expressions for identifiers: JSON names, white space, key names.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

# What lies between the last match and the next number of a JSON text, strings
# taken as a whole, and that number.
_JSON_NUMBER = r'\G([^"\-0-9]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\-0-9]*+)*+)(-?[0-9][-+.0-9eE]*+)'

# A key-like column name ends in "id", in any letter case.
KEY_NAME_SUFFIX = "id"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast(T.StringType()), _STRIP_PATTERN, "")


def json_scalar(config: Column | str, key: str) -> Column:
    """A top-level scalar of a JSON object as text.

    Strings give themselves, numbers and booleans their JSON text. A missing
    key, JSON null, an object, an array, a NULL or an unparsable document
    gives NULL.

    A parsed number no longer has its text (1.50 becomes 1.5), so numbers are
    read from a copy of the document in which they stand in quotes.
    """
    c = F.col(config) if isinstance(config, str) else config
    value = F.try_variant_get(F.try_parse_json(c), f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))
    numbers_quoted = F.regexp_replace(c, F.lit(_JSON_NUMBER), F.lit('$1"$2"'))
    return F.when(kind.isin("STRING", "BOOLEAN"), value.cast(T.StringType())).when(
        is_scalar, F.try_variant_get(F.try_parse_json(numbers_quoted), f"$.{key}", "string")
    )


def is_key_name(col: Column | str, suffix: str = KEY_NAME_SUFFIX) -> Column:
    """True for column names ending in ``suffix`` ('id'), ignoring case, so
    UUID and Paid count and SortKey does not."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).endswith(suffix.lower())


def key_name_matches(name: str, suffix: str = KEY_NAME_SUFFIX) -> bool:
    """The same test for a name known on the driver, such as a schema field."""
    return name.lower().endswith(suffix.lower())


def dotted(*cols: str | Column) -> Column:
    """Join names with dots, e.g. database.schema.table.column."""
    return F.concat_ws(".", *[F.col(c) if isinstance(c, str) else c for c in cols])
