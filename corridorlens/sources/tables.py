"""Named Parquet tables and input validation."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class InputError(ValueError):
    """An input cannot be processed: missing, empty, unreadable or lacking columns."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table.

    A missing or unreadable table is reported as an ``InputError`` naming it.
    """
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise InputError(f"cannot read table {name} at {path}: {err.getCondition() or err}") from err


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged if it has every required column, else raise naming all absent ones."""
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise InputError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
