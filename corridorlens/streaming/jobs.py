"""Named streaming queries over a folder of tables.

Each query streams the raw log of the folder to its end (trigger
``availableNow``) into a fresh job folder under the shared folder, then returns
what the job maintains: the fact table, a live KPI, the quality counters or the
arrival monitor. The same job folder can be passed to the ``start_*``
functions again to resume: the checkpoints remember what was consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.operators.clean import raw_columns_for
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.cleaning import FACT_OUTPUT
from corridorlens.plans.common import CSV_LINES, LANDING, RAW_LOG, new_work_path
from corridorlens.sources.tables import read_table, require_columns, table_path
from corridorlens.streaming import live_kpis as live
from corridorlens.streaming import transfer_log as tl
from corridorlens.streaming.csv_landing import LandingPaths, read_loaded_rows, start_listed_stream, start_unlisted_stream


# Raw columns that the live KPIs need.
LIVE_COLUMNS = tuple(raw_columns_for(("corridor", "amount_usd")))


def table_stream(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of ``base_dir``, whether it is one file or a folder of files."""
    path = table_path(base_dir, table)
    static = read_table(spark, base_dir, table)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path))
    if single_file:
        return tl.read_file_stream(spark, base_dir, static.schema, os.path.basename(path), max_files_per_trigger)
    return tl.read_file_stream(spark, path, static.schema, None, max_files_per_trigger)


def raw_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw log table of ``base_dir``."""
    return require_columns(table_stream(spark, base_dir, RAW_LOG, max_files_per_trigger), RAW_TEXT_COLUMNS, "raw transfer stream")


def _paths(spark: SparkSession, name: str) -> tl.StreamPaths:
    return tl.StreamPaths(new_work_path(spark, name))


def stream_transfer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table kept current by the continuous cleaning job."""
    paths = _paths(spark, "stream-facts")
    tl.run_to_end(tl.start_fact_stream(raw_log_stream(spark, base_dir), paths))
    facts = tl.read_fact_table(spark, paths)
    return facts.select(*[c for c in FACT_OUTPUT if c in facts.columns])


def _live_totals(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    paths = _paths(spark, f"stream-{name}")
    raw = raw_log_stream(spark, base_dir).select(*LIVE_COLUMNS)
    tl.run_to_end(tl.start_fact_stream(raw, paths))
    totals = paths.live("totals")
    changes = tl.read_change_stream(spark, paths, raw.schema)
    tl.run_to_end(live.start_live_kpi_stream(changes, totals, f"{paths.root}/checkpoints/totals"))
    return live.current_totals(spark, totals)


def stream_dropoff_by_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live drop-off rate per corridor, revised incrementally as better snapshots arrive."""
    return live.live_dropoff(_live_totals(spark, base_dir, "dropoff"))


def stream_headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live headline figures of the dashboard, revised incrementally."""
    return live.live_headline(_live_totals(spark, base_dir, "headline"))


def stream_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running data-quality counters of the ingestion stream."""
    paths = _paths(spark, "stream-quality")
    raw = raw_log_stream(spark, base_dir)
    tl.run_to_end(tl.start_fact_stream(raw, paths), tl.start_counter_stream(raw_log_stream(spark, base_dir), paths))
    return tl.quality_from_stream(spark, paths)


def stream_hourly_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw snapshots and distinct transfers received per corridor and hour."""
    paths = _paths(spark, "stream-arrivals")
    tl.run_to_end(*tl.start_arrival_streams(raw_log_stream(spark, base_dir), paths))
    return tl.read_arrivals(spark, paths)


def run_landing_streams(spark: SparkSession, base_dir: str, paths: LandingPaths) -> None:
    """Process every file of the landing tables that no earlier run on ``paths`` has processed."""
    lines, listing = read_table(spark, base_dir, CSV_LINES), read_table(spark, base_dir, LANDING)
    # Files without a listing come last: only then is it known that they have none.
    tl.run_to_end(start_listed_stream(table_stream(spark, base_dir, LANDING), lines, paths))
    tl.run_to_end(start_unlisted_stream(table_stream(spark, base_dir, CSV_LINES), lines, listing, paths))


def stream_csv_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the accepted CSV files, each file validated and loaded once as it lands."""
    paths = LandingPaths(new_work_path(spark, "stream-landing"))
    run_landing_streams(spark, base_dir, paths)
    return read_loaded_rows(spark, paths)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_HOURLY_ARRIVALS_SQL = f"""SELECT {sql.cat('send_country')} || ' -> ' || {sql.cat('receive_country')} AS corridor,
  date_trunc('hour', received_at) AS hour, count(*) AS snapshots,
  count(DISTINCT CASE WHEN {sql.HAS_ID} THEN transaction_id END) AS transfers
FROM transfer_events GROUP BY ALL"""
