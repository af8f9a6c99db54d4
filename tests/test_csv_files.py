"""Real CSV folders: exact line numbers across file splits, and the same verdicts as the lines model."""

from __future__ import annotations

import os

from corridorlens.plans.common import materialize
from corridorlens.sources import csv_files, csv_lines
from tests.helpers import rows_of


def test_line_numbers_survive_file_splits(spark, scratch):
    folder = os.path.join(scratch, "landing-split")
    os.makedirs(folder)
    # Made-up files: one big file that Spark splits into many parts, a CRLF file and an empty one.
    big = [f"row-{i},{'x' * (i % 50)}" for i in range(20000)]
    with open(os.path.join(folder, "big.csv"), "w", newline="") as f:
        f.write("".join(line + "\n" for line in big))
    with open(os.path.join(folder, "crlf.csv"), "w", newline="") as f:
        f.write("a,b\r\n1,2\r\n")
    open(os.path.join(folder, "empty.csv"), "w").close()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        located = materialize(spark, csv_files.located_lines(spark, folder, root=folder), "split-test")
        assert located.select("_block").distinct().count() > 4
        got = csv_files.number_lines(located)
        expected = [("big.csv", i + 1, line) for i, line in enumerate(big)] + [("crlf.csv", 1, "a,b"), ("crlf.csv", 2, "1,2")]
        assert rows_of(got.collect()) == rows_of(expected)
        listing = {r.file_name: r.byte_size for r in csv_files.landing_listing(spark, folder, root=folder).collect()}
        assert listing["empty.csv"] == 0 and listing["crlf.csv"] == 10
        verdicts = {r.file_name: r.verdict for r in csv_lines.validate_csv_files(got, csv_files.landing_listing(spark, folder, root=folder)).collect()}
        assert verdicts == {"big.csv": "missing_columns", "crlf.csv": "missing_columns", "empty.csv": "empty"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
