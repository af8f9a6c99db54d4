"""Shared plumbing of the jobs: table access, the shared work folder, materialized tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corridorlens.operators.clean import build_fact_columns, build_facts
from corridorlens.sources.tables import InputError, read_table

RAW_LOG = "transfer_events"
ARCHIVE = "transfer_archive"
CSV_LINES = "event_csv_lines"
LANDING = "landing_files"
SELECTIONS = "slice_requests"


def raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw snapshot log of a folder of tables."""
    return read_table(spark, base_dir, RAW_LOG)


def facts_of(
    spark: SparkSession,
    base_dir: str,
    columns: tuple[str, ...] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Cleaned fact table of the raw log in ``base_dir`` (one row per transfer).

    ``columns`` limits it to the fact columns a query needs, so only their raw
    sources are read and shuffled. With ``stored`` the table is written once to
    the shared folder, for queries that scan it more than once (the period
    anchor is a second scan), so the deduplication shuffle runs once.
    """
    raw = raw_events(spark, base_dir)
    facts = build_facts(raw) if columns is None else build_fact_columns(raw, columns)
    return materialize(spark, facts, "facts") if stored else facts


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: the session's checkpoint folder.

    Reads ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. There is no fallback to a machine-local folder: on a cluster every
    executor must see what is written there.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise InputError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path for ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/corridorlens/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: later jobs scan the written columns (pruned, with pushed
    filters) instead of recomputing the plan, and a lost executor costs a
    re-read, not a re-run of the shuffle that produced the table.
    """
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
