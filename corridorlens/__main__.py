"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m corridorlens``.

    python -m corridorlens clean  TABLES_DIR OUT_PATH      clean the raw log into a fact table
    python -m corridorlens csv    FILE_OR_FOLDER OUT_PATH   clean CSV files into a fact table written as CSV
    python -m corridorlens refresh TABLES_DIR TABLE_PATH    bring all nights that are due into a fact table kept in parts
    python -m corridorlens report FACTS_PATH [--csv]        print the KPI report of a fact table
    python -m corridorlens slices TABLES_DIR                print headline KPIs of every saved selection

The session's checkpoint folder (``spark.checkpoint.dir``) must name a folder
every executor can reach; jobs keep intermediate tables there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from corridorlens.operators.archive import upgrade_facts
from corridorlens.plans import cleaning, dashboard, landing, nightly, reports
from corridorlens.sources.facts import read_facts
from corridorlens.sources.parted_facts import PartedFacts
from corridorlens.sources.tables import InputError


def _print(df) -> None:
    for row in df.toLocalIterator():
        print("  ".join("n/a" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="corridorlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean the raw log of a folder of tables into a fact table")
    clean.add_argument("tables_dir")
    clean.add_argument("out_path")
    files = sub.add_parser("csv", help="clean a CSV file, or a folder of them, into a fact table written as CSV")
    files.add_argument("path")
    files.add_argument("out_path")
    refresh = sub.add_parser("refresh", help="bring new log rows and landed CSV files into a fact table kept in parts")
    refresh.add_argument("tables_dir")
    refresh.add_argument("table_path")
    refresh.add_argument("--first", type=dt.date.fromisoformat, help="first night to bring in, as YYYY-MM-DD")
    refresh.add_argument("--last", type=dt.date.fromisoformat, help="last night to bring in")
    report = sub.add_parser("report", help="print the KPI report of a written fact table")
    report.add_argument("facts_path")
    report.add_argument("--csv", action="store_true", help="the fact table is CSV with a header")
    slices = sub.add_parser("slices", help="print the headline KPIs of every saved dashboard selection")
    slices.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"corridorlens-{args.command}").getOrCreate()
    try:
        if args.command == "clean":
            result = cleaning.clean_transfer_log_job(spark, args.tables_dir, args.out_path)
            print("quality:")
            _print(result.quality)
            print("outcomes:")
            _print(result.outcomes)
        elif args.command == "csv":
            rejected = landing.clean_csv_folder_job(spark, args.path, args.out_path).rejected
            print("rejected files:")
            _print(rejected)
        elif args.command == "refresh":
            table = PartedFacts(spark, args.table_path)
            done = nightly.nightly_refresh_job(spark, args.tables_dir, table, args.first, args.last)
            print("nights:")
            _print(done.nights.orderBy("night"))
            print("rejected files:")
            _print(done.rejected)
        elif args.command == "report":
            facts = upgrade_facts(read_facts(spark, args.facts_path, "csv" if args.csv else "parquet"))
            for name, table in reports.kpi_tables(facts).items():
                print(f"== {name}")
                _print(table)
        elif args.command == "slices":
            _print(dashboard.slice_headline_kpis(spark, args.tables_dir))
    except InputError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
