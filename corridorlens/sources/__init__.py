"""Readers and writers: named tables, the raw snapshot log, landed CSV lines, fact tables."""

from corridorlens.sources.tables import (
    InputError,
    read_table,
    require_columns,
)

__all__ = ["InputError", "read_table", "require_columns"]
