"""Jobs over landed CSV event files: validation, loading and cleaning to a fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corridorlens.functions.columns import FACT_COLUMNS
from corridorlens.operators.clean import build_facts
from corridorlens.plans.common import CSV_LINES, LANDING, materialize, new_work_path
from corridorlens.sources import csv_files, csv_lines
from corridorlens.sources.facts import EXTRAS, read_facts, write_facts
from corridorlens.sources.tables import read_table

# Within one transfer id, a later position in the landing breaks a final tie.
POSITION = ("file_name", "line_no")


def _landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, CSV_LINES), read_table(spark, base_dir, LANDING)


def validate_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict per landed file."""
    return csv_lines.validate_csv_files(*_landing(spark, base_dir))


def ingest_csv_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text rows of every accepted file, bound by header name."""
    return csv_lines.ingest_csv_lines(*_landing(spark, base_dir))


def csv_facts(raw_rows: DataFrame) -> DataFrame:
    """Fact rows of loaded CSV rows: as the log cleaning, with landing position as the final tie-break."""
    facts = build_facts(raw_rows, tie_breakers=POSITION)
    return facts.select(*FACT_COLUMNS, "channel")


def clean_csv_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated CSV files cleaned to one fact row per transfer, as the landing job writes it."""
    return clean_csv_landing_job(spark, base_dir, new_work_path(spark, "csv-facts"))


def clean_csv_landing_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Validate, load and clean the landed files of ``base_dir``; write the fact table to ``out_path``.

    Rejected files contribute nothing. The result replaces any earlier table at
    ``out_path``; an empty result is refused.
    """
    lines, listing = _landing(spark, base_dir)
    rows = csv_lines.ingest_csv_lines(lines, listing)
    stored = materialize(spark, csv_facts(rows), "csv-facts-stage")
    write_facts(stored, out_path)
    return spark.read.parquet(out_path)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Lines (numbered exactly) and listing of a folder of real CSV files, names relative to the folder.

    The located lines are stored in the shared folder first so that their
    numbering reads one fixed copy.
    """
    located = materialize(spark, csv_files.located_lines(spark, folder, glob, folder), "landing-lines")
    return csv_files.number_lines(located), csv_files.landing_listing(spark, folder, glob, folder)


@dataclass
class FolderReport:
    """What cleaning a CSV file or folder gave: the fact table, and the files left out with the reason."""

    facts: DataFrame
    rejected: DataFrame


def clean_lines_job(spark: SparkSession, lines: DataFrame, listing: DataFrame, out_path: str) -> FolderReport:
    """Clean the lines of CSV files to a fact table written as CSV, every extra column kept in ``extras``."""
    rows = csv_lines.ingest_csv_lines(lines, listing, optional=(), extras=True)
    facts = build_facts(rows, tie_breakers=POSITION).select(*FACT_COLUMNS, EXTRAS)
    write_facts(materialize(spark, facts, "csv-facts-stage"), out_path, "csv")
    rejected = csv_lines.rejected_files(csv_lines.validate_csv_files(lines, listing))
    return FolderReport(read_facts(spark, out_path, "csv"), rejected)


def clean_csv_folder_job(spark: SparkSession, folder: str, out_path: str, glob: str = "*.csv") -> FolderReport:
    """Validate, load and clean a CSV file or a folder of them; write the fact table as CSV to ``out_path``."""
    return clean_lines_job(spark, *read_landing_folder(spark, folder, glob), out_path)


def clean_csv_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact table of the landed lines, each file taken as a plain CSV file, as read back from the CSV written."""
    lines = read_table(spark, base_dir, CSV_LINES)
    unlisted = spark.createDataFrame([], "file_name string, byte_size bigint")
    return clean_lines_job(spark, lines, unlisted, new_work_path(spark, "csv-folder")).facts
