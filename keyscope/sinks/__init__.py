"""Sinks: stored tables with snapshot publishing, upserts and file outputs."""

from keyscope.sinks.files import write_json_lines, write_text_lines
from keyscope.sinks.tables import (
    add_missing_columns,
    ensure_table,
    extend_table,
    publish,
    read_current,
    write_dataset,
)

__all__ = [
    "add_missing_columns",
    "ensure_table",
    "extend_table",
    "publish",
    "read_current",
    "write_dataset",
    "write_json_lines",
    "write_text_lines",
]
