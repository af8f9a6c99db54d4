"""Fact tables on storage: write (refusing empty results) and read back with the declared schema."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_SCHEMA
from corridorlens.sources.tables import InputError

VERSION_SCHEMA = "number bigint, folder string"

# Columns of a CSV file that a line has beyond the required ones, in header order.
EXTRAS = "extras"
EXTRAS_TYPE = "array<struct<name:string,value:string>>"

# Quotes are doubled and white space is kept, so that any text survives.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_facts(df: DataFrame, path: str, fmt: str = "parquet", nonempty: DataFrame | None = None) -> int:
    """Write a fact table to ``path``, replacing any earlier one; refuse an empty result.

    Returns the number of rows written. An empty result is refused before
    anything is replaced. ``nonempty`` may name a cheaper DataFrame that has
    rows exactly when ``df`` has (for the fact table: raw rows with an id);
    otherwise pass a materialized table (see ``plans.common.materialize``) so
    the check reads stored rows rather than recomputing the plan.
    """
    if (df if nonempty is None else nonempty).isEmpty():
        raise InputError("refusing to write an empty fact table")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        if EXTRAS in df.columns:
            writer = df.withColumn(EXTRAS, F.to_json(EXTRAS, {"ignoreNullFields": "false"})).write.mode("overwrite")
        writer.options(**CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    else:
        writer.format(fmt).save(path)
    return read_facts(df.sparkSession, path, fmt).count()


def publish_facts(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the versioned fact table at ``path`` and return it as stored.

    The rows go to a folder of their own first; one small row then names it as
    current. ``df`` may therefore read the version it replaces, and a run that
    dies in between leaves that version current. An empty result is refused.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/versions/{uuid.uuid4().hex}"
    df.write.parquet(version)
    stored = read_facts(spark, version)
    last = _current_version(spark, path)
    row = [(1 if last is None else last.number + 1, version)]
    spark.createDataFrame(row, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/current")
    return stored


def published_facts(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a versioned fact table, or None before the first."""
    last = _current_version(spark, path)
    return None if last is None else read_facts(spark, last.folder)


def _current_version(spark: SparkSession, path: str) -> Row | None:
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path.rstrip('/')}/current")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return versions.orderBy(F.desc("number")).first()


def read_facts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a fact table written by ``write_facts`` with the declared column types.

    A missing or empty table is an ``InputError``: reports over nothing would look like results.
    """
    try:
        facts = _load_facts(spark, path, fmt)
        empty = facts.isEmpty()
    except AnalysisException as err:
        raise InputError(f"cannot read the fact table at {path}: {err.getCondition() or err}") from err
    if empty:
        raise InputError(f"the fact table at {path} is empty")
    return facts


def _load_facts(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
        if EXTRAS in raw.columns:
            raw = raw.withColumn(EXTRAS, F.from_json(EXTRAS, EXTRAS_TYPE))
        types = {f.name: f.dataType for f in FACT_SCHEMA.fields}
        return raw.select(
            *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns]
        )
    return spark.read.format(fmt).load(path)
