"""Readers for the warehouse export, its catalog views and JDBC sources."""

from keyscope.sources.warehouse import (
    DEFAULT_EXPORTS,
    Catalog,
    read_catalog,
    read_exports,
    read_registry,
    read_table,
)

__all__ = [
    "DEFAULT_EXPORTS",
    "Catalog",
    "read_catalog",
    "read_exports",
    "read_registry",
    "read_table",
]
