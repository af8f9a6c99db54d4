"""The nightly job: new log rows and landed CSV files go into the stored fact table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.operators import refresh
from corridorlens.operators.archive import upgrade_facts
from corridorlens.plans.common import ARCHIVE, CSV_LINES, LANDING, materialize, new_work_path, raw_events
from corridorlens.sources import csv_lines
from corridorlens.sources.parted_facts import PartedFacts
from corridorlens.sources.tables import read_table

ARRIVED = (*RAW_TEXT_COLUMNS, *refresh.ORIGIN, "night")


@dataclass
class RefreshReport:
    """What a refresh did: a row per night, and the CSV files left out with the reason."""

    nights: DataFrame
    rejected: DataFrame


def arrivals(log: DataFrame, lines: DataFrame, listing: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Raw rows that came in from ``first`` to ``last`` (both included; None: no bound), with their ``night``.

    A night is the calendar day on which a log row was received or a CSV file
    landed. Files that the listing lacks count with the latest of all nights.
    """
    landed = listing.select("file_name", F.to_date("landed_at").alias("night"))
    files = csv_lines.ingest_csv_lines(lines, listing).join(landed, "file_name", "left")
    files = materialize(log.sparkSession, refresh.with_origin(files, refresh.FROM_CSV).select(*ARRIVED), "landed-rows")
    latest = F.greatest(log.agg(F.to_date(F.max("received_at"))).scalar(), files.agg(F.max("night")).scalar())
    files = files.withColumn("night", F.coalesce("night", latest, F.lit(dt.date(1970, 1, 1))))
    if first:
        start = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
        log, files = log.where(F.col("received_at") >= start), files.where(F.col("night") >= F.lit(first))
    if last:
        end = F.lit(dt.datetime.combine(last + dt.timedelta(1), dt.time())).cast("timestamp_ntz")
        log, files = log.where(F.col("received_at") < end), files.where(F.col("night") <= F.lit(last))
    log = refresh.with_origin(log, refresh.FROM_LOG).withColumn("night", F.to_date("received_at"))
    return log.select(*ARRIVED).unionByName(files)


def refresh_facts(table: PartedFacts, arrived: DataFrame, start: DataFrame) -> DataFrame:
    """Merge raw rows into ``table`` (which begins as the fact rows ``start``) and report every night.

    Parts in which nothing changes are not written, so repeating a night leaves the
    table as it is. The report is stored before the table changes.
    """
    spark = table.spark
    bests = materialize(spark, refresh.night_bests(arrived), "night-bests")
    whole = table.read()
    new = whole is None
    if new:
        whole = materialize(spark, refresh.with_origin(start, refresh.FROM_ARCHIVE).select(*refresh.STORED), "first-facts")
    parts = bests.where("transaction_id is not null").select(table.part_of().alias("part")).distinct()
    held = whole if new else table.read({r.part for r in parts.collect()})
    held = whole.limit(0) if held is None else held
    changed = materialize(spark, refresh.changes(held, bests), "changed-facts")
    report = materialize(spark, refresh.night_report(bests, changed, refresh.table_figures(whole)), "night-report")
    if new:
        table.replace(refresh.merged(whole, bests))
    elif touched := {r.part for r in changed.select(table.part_of().alias("part")).distinct().collect()}:
        held = table.read(touched)
        due = bests.where(table.part_of().isin(*touched))
        table.replace(refresh.merged(whole.limit(0) if held is None else held, due))
    return report


def nightly_refresh_job(
    spark: SparkSession, base_dir: str, table: PartedFacts, first: dt.date | None = None, last: dt.date | None = None
) -> RefreshReport:
    """Bring the nights from ``first`` to ``last`` of the tables in ``base_dir`` into ``table``.

    Run it with one night after another, or once for all that are due: the table
    ends up the same, and so do the figures of each night. Any night may be repeated.
    """
    lines, listing = read_table(spark, base_dir, CSV_LINES), read_table(spark, base_dir, LANDING)
    arrived = arrivals(raw_events(spark, base_dir), lines, listing, first, last)
    nights = refresh_facts(table, arrived, upgrade_facts(read_table(spark, base_dir, ARCHIVE)))
    return RefreshReport(nights, csv_lines.rejected_files(csv_lines.validate_csv_files(lines, listing)))


def nightly_fact_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every night changed in the stored fact table, and its headline figures afterwards."""
    table = PartedFacts(spark, new_work_path(spark, "nightly-facts"))
    return nightly_refresh_job(spark, base_dir, table).nights.orderBy("night")
